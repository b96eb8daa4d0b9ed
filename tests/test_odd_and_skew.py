"""Invariants on the odd tables (nulls, repeated rows, repeated keys) and a hot-key case checked by brute force."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators import fraud
from tidewater.operators.dedupe import latest_by
from tidewater.plans import claims_analytics, commerce, insurance, insurance_reports
from tidewater.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_silver_keys_unique_and_present(spark, odd):
    out = tempfile.mkdtemp(prefix="odd-")
    pol = insurance.policies_silver(spark, odd, out=os.path.join(out, "p"))
    clm = insurance.claims_silver(spark, odd, out=os.path.join(out, "c"))
    assert pol.where("policy_id IS NULL").count() == 0 and clm.where("claim_id IS NULL").count() == 0
    assert pol.count() == pol.select("policy_id", "event_hash").distinct().count()
    assert clm.count() == clm.select("claim_id", "event_hash").distinct().count()
    orders = commerce.orders_silver(spark, odd, out=os.path.join(out, "o"))
    assert orders.count() == orders.select("order_id").distinct().count()
    assert orders.where("order_amount <= 0 OR customer_id IS NULL OR shipping_country IS NULL").count() == 0
    inv = commerce.inventory_silver(spark, odd, out=os.path.join(out, "i"))
    assert inv.count() == inv.groupBy("product_id", "warehouse_id").count().count()


def test_scores_bounded_and_consistent(spark, odd):
    s = insurance.claim_fraud_scores(spark, odd, out=tempfile.mkdtemp(prefix="odd-scores-"))
    assert s.count() == s.select("claim_id").distinct().count()
    assert s.where("fraud_score < 0 OR fraud_score > 100").count() == 0
    bad = s.where(
        "(fraud_score >= 70 AND fraud_risk_category <> 'HIGH_RISK') OR (fraud_score < 10 AND fraud_risk_category <> 'NO_RISK')"
    )
    assert bad.count() == 0


def test_layers_reconcile_and_shares_sum(spark, odd):
    assert all(r.balanced for r in commerce.layer_reconciliation(spark, odd).collect())
    mix = insurance_reports.risk_category_mix(spark, odd).agg(F.sum("share_pct")).first()[0]
    assert abs(mix - 100.0) < 1e-9
    hist = insurance_reports.fraud_score_histogram(spark, odd).agg(F.sum("claim_count")).first()[0]
    assert hist == insurance.fact_claims(spark, odd).count()


def test_hot_policy_window_count_matches_brute_force(spark):
    # Made-up claims: one policy carries a third of them, the rest spread over many policies.
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(3000):
        policy = "HOT" if i % 3 == 0 else f"P{rng.randint(0, 400)}"
        rows.append((f"C{i:05d}", policy, start + dt.timedelta(days=rng.randint(0, 700)), "Property", Decimal("100.00"), "R", "x"))
    cols = "claim_id string, policy_id string, claim_date date, claim_type string, claim_amount decimal(12,2), police_report_number string, claim_description string"
    df = spark.createDataFrame(rows, cols).repartition(6)
    got = {r.claim_id: r.claims_in_90days for r in fraud.claims_in_window(df, 90).collect()}
    by_policy = {}
    for cid, pid, d, *_ in rows:
        by_policy.setdefault(pid, []).append(d)
    for cid, pid, d, *_ in rows:
        expected = sum(1 for e in by_policy[pid] if d - dt.timedelta(days=90) <= e <= d)
        assert got[cid] == expected


def test_hot_key_dedupe(spark):
    # Made-up versions: one key repeated 5000 times across partitions, its latest version must win.
    rows = [("HOT", i, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i)) for i in range(5000)] + [(f"K{i}", i, dt.datetime(2025, 1, 1)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v int, ts timestamp").repartition(8)
    got = {r.k: r.v for r in latest_by(df, ["k"], [F.col("ts")]).collect()}
    assert got["HOT"] == 4999 and len(got) == 101


def test_repeated_claims_of_a_busy_customer(spark):
    # Made-up claims: one customer has them all, with amounts at and just beyond 5% of each other, 0 and a cent among them.
    rng = random.Random(11)
    amounts = ["0.00", "0.01", "0.19", "0.20", "0.21", "94.99", "95.00", "95.01", "99.99", "100.00", "100.01", "105.00", "105.26", "105.27", "-5.00"]
    claims = [(f"C{i:04d}", "BUSY", rng.choice(amounts), dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 900)), "Auto") for i in range(1000)]
    schema = RAW_TABLES["claim_events"]
    rows = [dict(zip(("claim_id", "customer_id", "claim_amount", "claim_date", "claim_type"), (c, k, a, d.isoformat(), t))) for c, k, a, d, t in claims]
    root = tempfile.mkdtemp(prefix="busy-")
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(os.path.join(root, "claim_events.parquet"))
    pairs = claims_analytics.repeated_claim_patterns(spark, root).withColumn("task", F.spark_partition_id()).collect()
    expected = {
        (a[0], b[0], (a[3] - b[3]).days) for a in claims for b in claims
        if 0 < (a[3] - b[3]).days <= 365 and abs(Decimal(a[2]) - Decimal(b[2])) * 20 <= Decimal(a[2])
    }
    assert len(pairs) == len(expected) and {(r.claim_id, r.earlier_claim_id, r.days_apart) for r in pairs} == expected
    assert len({r.task for r in pairs}) >= 4
