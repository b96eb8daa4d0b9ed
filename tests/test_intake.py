"""Intake receipts against reference SQL, and the landed and quarantined outputs."""

import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.operators import intake as ops
from tidewater.plans import intake, intake_sql
from tidewater.sources.tables import read_raw


def test_receipts_match_reference_sql(spark, sf001):
    out = tempfile.mkdtemp(prefix="intake-test-")
    assert_same(intake.intake_events(spark, sf001, out=out), intake_sql.INTAKE_EVENTS_SQL, sf001)


def test_landed_events_carry_all_fields_and_stamps(spark):
    # Request bodies below are made up for the test.
    rows = [
        ("r1", "ingest-claim", '{"claim_id": "C1", "policy_id": "P1", "claim_amount": null, "claim_date": "2025-01-02", "timestamp": "2025-01-02T03:04:05", "event_hash": "forged", "extra": {"k": 1}}', "2025-01-02 03:04:09"),
        ("r2", "ingest-claim", '{"claim_id": "C2", "policy_id": "P1", "claim_date": "2025-01-02"}', "2025-01-02 03:05:00"),
        ("r3", "ingest-policy", '{"event_type": 0, "policy_id": "P1"}', "2025-01-02 03:06:00"),
        ("r4", "ingest-policy", '{"event_type": "0", "policy_id": "P1"}', "2025-01-02 03:07:00"),
        ("r5", "ingest-policy", "{bad json", "2025-01-02 03:08:00"),
        ("r6", "ingest-policy", "[]", "2025-01-02 03:09:00"),
        ("r7", "ingest-policy", '{"event_type": false}', "2025-01-02 03:10:00"),
        ("r8", "ingest-policy", '{"event_type": "policy_created", "policy_id": "P1"}', "2025-01-02 03:11:00"),
    ]
    raw = spark.createDataFrame(rows, "request_id string, endpoint string, body string, received_at string").selectExpr(
        "request_id", "endpoint", "body", "CAST(received_at AS TIMESTAMP) AS received_at"
    )
    processed = ops.process_requests(raw)
    got = {r.request_id: r for r in processed.collect()}
    assert [got[k].status_code for k in sorted(got)] == [202, 400, 400, 202, 500, 500, 400, 202]
    # Fingerprint of P1, CL1... as strings run together; here P1 + C1 + the event time.
    assert got["r1"].event_hash == hashlib.md5(b"P1C12025-01-02T03:04:05").hexdigest()
    assert got["r8"].event_hash == hashlib.md5(b"P1NoneNone").hexdigest()
    assert got["r1"].landing_path == f"raw/claims/2025/01/02/03/20250102_030409__{got['r1'].event_hash[:8]}.json"
    assert got["r4"].route == "0"
    landed = json.loads(got["r1"].event_json)
    assert landed["event_hash"] == got["r1"].event_hash and landed["source_system"] == "CP_PLATFORM"
    assert landed["extra"] == {"k": 1} and landed["claim_amount"] is None
    assert landed["ingestion_timestamp"] == "2025-01-02T03:04:09.000000"
    out = tempfile.mkdtemp(prefix="intake-out-")
    intake.write_events(processed, out)
    files = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(out, "landed")) for f in fs if f.endswith(".txt")]
    assert any("route=claims" in f and "hour=03" in f for f in files)
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == 5 and q.where("reject_reason IS NULL").count() == 0


def test_fingerprint_matches_known_values(spark):
    df = spark.createDataFrame([('{"policy_id": "P1", "claim_id": "CL1", "timestamp": "2025-01-02T03:04:05"}',), ('{"policy_id": "P1"}',)], "body string")
    got = [r[0] for r in ops.parse_body(df).select(ops.event_fingerprint(F.col("body"), F.col("_v"))).collect()]
    assert got == ["23fb7d1aea965185e381a4f107fd2329", "1a89b77a48a3f5455a3ed938a6b01ba5"]


def test_landed_events_reach_silver_through_files(spark, sf001):
    from tidewater.operators import cleaning
    from tidewater.sources.schemas import CLAIM_EVENT, POLICY_EVENT
    from tidewater.sources.tables import read_json_tree

    out = tempfile.mkdtemp(prefix="landed-")
    raw = __import__("tidewater.sources.tables", fromlist=["x"]).read_raw(spark, sf001, "intake_requests")
    processed = ops.process_requests(raw)
    intake.write_events(processed, out)
    landed = os.path.join(out, "landed")
    claims = read_json_tree(spark, os.path.join(landed, "route=claims"), CLAIM_EVENT)
    accepted_claims = processed.where("status_code = 202 AND route = 'claims'").count()
    assert claims.count() == accepted_claims > 0
    assert claims.where("source_system <> 'CP_PLATFORM' OR event_hash IS NULL").count() == 0
    silver_claims = cleaning.clean_claims(claims, "2025-12-31")
    assert silver_claims.count() > 0 and silver_claims.where("claim_id IS NULL").count() == 0
    policies = read_json_tree(spark, landed, POLICY_EVENT).where(F.col("event_type").isin("policy_created", "policy_updated"))
    silver_policies = cleaning.clean_policies(policies, "2025-12-31")
    assert silver_policies.count() > 0
    assert silver_policies.where("customer_age IS NOT NULL").count() > 0


def test_bodies_are_one_whole_object_and_numbers_keep_their_text(spark):
    # Made-up requests: text behind the object, a repeated field name, and a number with a closing zero.
    bodies = ['{"event_type":"a"} junk', '{"event_type":"a"},{}', '{"event_type":"","event_type":"b"}', '{"event_type":"c","policy_id":1.50,"claim_id":"1.50"}']
    rows = spark.createDataFrame([(str(i), "ingest-policy", b) for i, b in enumerate(bodies)], "request_id string, endpoint string, body string")
    got = ops.process_requests(rows.withColumn("received_at", F.lit("2025-01-01").cast("timestamp"))).orderBy("request_id").collect()
    assert [r.status_code for r in got] == [500, 500, 202, 202]
    assert got[2].route == "b"
    assert got[3].event_hash == hashlib.md5(b"1.501.50None").hexdigest()


def test_a_number_is_hashed_as_its_own_field_writes_it(spark):
    # Made-up requests whose nested objects, texts and repeated names hold other forms of the same number.
    bodies = {
        '{"event_type":"a","policy_id":1.50,"x":{"policy_id":1.5}}': b"1.50NoneNone",
        '{"x":[{"policy_id":1.5}],"event_type":"a","policy_id" : 1.500 }': b"1.500NoneNone",
        '{"event_type":"a","policy_id":1.50,"policy_id":1.5,"x":"\\"policy_id\\":1.500 } ["}': b"1.5NoneNone",
        '{"event_type":"a","policy_id":1e2,"claim_id":"1.0","timestamp":7}': b"1e21.07",
        '{"event_type":"a","policy_id":true,"claim_id":null}': b"trueNoneNone",
    }
    rows = spark.createDataFrame([(str(i), "ingest-policy", b) for i, b in enumerate(bodies)], "request_id string, endpoint string, body string")
    got = ops.process_requests(rows.withColumn("received_at", F.lit("2025-01-01").cast("timestamp"))).orderBy("request_id").collect()
    assert [r.event_hash for r in got] == [hashlib.md5(text).hexdigest() for text in bodies.values()]


def test_receipts_of_each_run_are_appended_once(spark):
    out, root = tempfile.mkdtemp(prefix="receipts-"), tempfile.mkdtemp(prefix="requests-")
    requests = [("r1", "ingest-policy", '{"event_type":"a"}'), ("r2", "ingest-claim", "{}"), ("r3", "other", "x")]
    spark.createDataFrame(requests, "request_id string, endpoint string, body string").withColumn("received_at", F.lit("2025-01-01").cast("timestamp")).write.parquet(f"{root}/intake_requests.parquet")
    for run in ("monday", "monday", "tues'day", None):
        assert sorted(r.request_id for r in intake.intake_events(spark, root, out=out, run_id=run).collect()) == ["r1", "r2", "r3"]
    count = lambda: sorted(r["count"] for r in spark.table(intake.RECEIPTS_TABLE).groupBy("run_id").count().collect())
    assert count() == [3, 3, 3]
    spark.sql(f"DROP TABLE {intake.RECEIPTS_TABLE}")  # as in a new session without a shared catalog
    intake.intake_events(spark, root, out=out, run_id="tues'day")
    assert count() == [3, 3, 3]


def test_landing_is_spread_over_tasks_however_few_bytes_there_are(spark, sf001):
    landed = ops.landed_events(ops.process_requests(read_raw(spark, sf001, "intake_requests")))
    assert "REPARTITION_BY_NUM" in landed._jdf.queryExecution().executedPlan().toString()
