"""Layout, incremental load and incremental refresh jobs give the same rows as a full recompute."""

import contextlib
import glob
import io
import re
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.operators.layout import cluster_by_z_order, interleave_bits
from tidewater.plans import commerce, commerce_sql, insurance, insurance_sql, maintenance
from tidewater.sources.tables import read_raw


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_partitioned_write_prunes_and_keeps_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="bydate-")
    counts = maintenance.orders_partitioned_write(spark, sf001, out=out)
    silver = commerce.orders_silver(spark, sf001, out=tempfile.mkdtemp(prefix="orders-"))
    assert counts.agg(F.sum("rows")).first()[0] == silver.count()
    back = spark.read.parquet(glob.glob(os.path.join(out, "*", "orders_by_date"))[0])
    assert _bag(back, silver.columns) == _bag(silver, silver.columns)
    one = back.where(F.col("order_date") == F.lit("2025-01-04").cast("date"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain(mode="formatted")
    plan = buf.getvalue()
    assert re.search(r"PartitionFilters: \[isnotnull\(order_date#\d+\), \(order_date#\d+ = 2025-01-04\)\]", plan)
    assert one.count() == silver.where(F.col("order_date") == F.lit("2025-01-04").cast("date")).count()


def test_clustered_rewrite_same_rows_few_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="clustered-")
    got = maintenance.clustered_rewrite(spark, sf001, files=4, out=out)
    silver = insurance.claims_silver(spark, sf001, out=tempfile.mkdtemp(prefix="claims-"))
    cols = maintenance.CLUSTERED_COLUMNS
    assert _bag(got, cols) == _bag(silver, cols)
    files = glob.glob(os.path.join(out, "*", "claims_clustered_*", "*.parquet"))
    assert 1 <= len(files) <= 4


def test_interleave_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3), (2, 1)], "a long, b long")
    got = [r[0] for r in df.select(interleave_bits(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 2, 1, 15, 9]


def test_incremental_upsert_equals_full_silver(spark, sf001):
    got = maintenance.incremental_order_upsert(spark, sf001, out=tempfile.mkdtemp(prefix="upsert-"))
    assert_same(got, commerce_sql.ORDERS_SILVER_SQL, sf001)


def test_refresh_equals_full_daily_metrics(spark, sf001):
    out = tempfile.mkdtemp(prefix="refresh-")
    got = maintenance.refresh_daily_claim_metrics(spark, sf001, cutoff="2025-12-20 00:00:00", out=out)
    assert_same(got, insurance_sql.FACT_CLAIMS_DAILY_SQL, sf001)
    run = glob.glob(os.path.join(out, "*"))[0]
    first, second = ({int(f.split("=")[1]) for f in os.listdir(os.path.join(run, "daily", v)) if "=" in f} for v in ("v1", "v2"))
    touched = {r.date_key for r in spark.read.parquet(os.path.join(run, "refreshed_dates")).where("date_key is not null").collect()}
    assert second == touched & {r.date_key for r in got.select("date_key").collect()}
    assert 0 < len(second) < len(first)
    writers = {os.path.basename(f).split("-")[1] for f in glob.glob(os.path.join(run, "daily", "v1", "*", "part-*"))}
    assert len(writers) >= 4


def test_daily_batch_run_writes_every_table(spark, sf001):
    from tidewater.plans import batch

    out = tempfile.mkdtemp(prefix="batch-")
    rows = {r.table_name: r for r in batch.daily_batch_run(spark, sf001, out=out).collect()}
    assert len(rows) == 13 and all(r.status == "SUCCESS" for r in rows.values())
    assert rows["claim_fraud_scores"].row_count == insurance.fraud_score_summary(spark, sf001).agg(F.sum("claim_count")).first()[0]
    again = {r.table_name: r.row_count for r in batch.daily_batch_run(spark, sf001, out=out).collect()}
    assert again == {k: v.row_count for k, v in rows.items()}
    assert spark.table("dw_insurance.vw_monthly_claims_trend").count() > 0
    assert glob.glob(os.path.join(out, "*", "policies_silver*", "policies_quality"))


def test_daily_batch_run_scores_claims_once(spark, sf001, monkeypatch):
    from tidewater.operators import fraud
    from tidewater.plans import batch

    scored, score = [], fraud.rule_features
    monkeypatch.setattr(fraud, "rule_features", lambda *args, **options: scored.append(args) or score(*args, **options))
    rows = batch.daily_batch_run(spark, sf001, out=tempfile.mkdtemp(prefix="batch-")).collect()
    assert all(r.status == "SUCCESS" for r in rows) and len(scored) == 1
    assert_same(spark.table("dw_insurance.fact_claims_daily"), insurance_sql.FACT_CLAIMS_DAILY_SQL, sf001)


def test_a_failed_step_is_reported_with_its_error(spark, sf001):
    from tidewater.plans import batch

    root, out = tempfile.mkdtemp(prefix="partial-"), tempfile.mkdtemp(prefix="batch-")
    for name in ("order_extract", "product_extract", "customer_extract", "inventory_updates", "policy_events"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    status = {r.table_name: r.status for r in batch.daily_batch_run(spark, root, out=out).collect()}
    assert {n for n, s in status.items() if s == "SUCCESS"} == {"policies_silver", "orders_silver", "products_silver", "customers_silver", "inventory_silver"}
    errors = {r.table_name: r.error for r in spark.read.parquet(os.path.join(out, "run_audit")).collect()}
    assert "claim_events" in errors["claims_silver"] and "claims_silver" in errors["claim_fraud_scores"] and errors["orders_silver"] is None


def test_reload_keeps_surrogate_keys(spark, sf001):
    root = tempfile.mkdtemp(prefix="reload-")
    for name in ("policy_events", "claim_events", "claim_outcomes"):
        df = read_raw(spark, sf001, name)
        ids = "policy_id" if name == "policy_events" else "claim_id"
        df.where(F.crc32(F.col(ids)) % 2 == 0).write.parquet(os.path.join(root, f"{name}.parquet"))
    keys = {"dim_policy": ["policy_id", "policy_key"], "dim_customer": ["customer_id", "customer_key"], "fact_claims": ["claim_id", "claim_key"]}
    insurance.warehouse_load(spark, root, out=tempfile.mkdtemp(prefix="load-"), database="dw_reload")
    before = {table: dict(map(tuple, spark.table(f"dw_reload.{table}").select(*cols).collect())) for table, cols in keys.items()}
    insurance.warehouse_load(spark, sf001, out=tempfile.mkdtemp(prefix="load-"), database="dw_reload")
    for table, cols in keys.items():
        after = dict(map(tuple, spark.table(f"dw_reload.{table}").select(*cols).collect()))
        assert len(after) == len(set(after.values())) > len(before[table])
        assert before[table].items() <= after.items()


def test_reconciliation_notices_a_lost_row(spark):
    bronze = spark.createDataFrame([("a", 1), ("a", 2), ("b", -1), ("c", None), ("d", 3)], "id string, n int")
    silver = spark.createDataFrame([("a",), ("d",)], "id string")
    valid = F.col("n") > 0
    assert tuple(commerce.reconcile("X", bronze, valid, ["id"], silver).first()) == ("X", 5, 2, 1, 2, True)
    assert tuple(commerce.reconcile("X", bronze, valid, ["id"], silver.limit(1)).first()) == ("X", 5, 2, 1, 1, False)


def test_clustering_ignores_far_off_dates(spark):
    rows = spark.range(6400).select(F.format_string("P%03d", F.col("id") % 80).alias("policy_id"), F.expr("date_add(date'2023-01-01', int(id / 80))").alias("day"))
    odd = spark.createDataFrame([("P000",)], "policy_id string").withColumn("day", F.lit("2999-01-01").cast("date"))
    files = cluster_by_z_order(rows.unionByName(odd), "policy_id", "day", 16).where("day < '2999-01-01'").groupBy(F.spark_partition_id()).agg(F.datediff(F.max("day"), F.min("day")).alias("days"))
    assert files.agg(F.expr("median(days)")).first()[0] <= 40
