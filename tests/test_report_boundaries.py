"""Cases at the edges of reports, table registration and stream sources."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import keys
from tidewater.plans import commerce_reports, insurance_reports
from tidewater.sources import sinks
from tidewater.sources.tables import read_raw


def test_trailing_months_follow_the_parameter(spark, sf001):
    whole = {r.month_start: r for r in insurance_reports.claims_trailing_year(spark, sf001).collect()}
    half = insurance_reports.claims_trailing_year(spark, sf001, months=6).collect()
    assert len(whole) == 12 and len(half) == 6
    assert all(r == whole[r.month_start] for r in half)


def test_reports_that_return_no_keys_build_none(spark, sf001, monkeypatch):
    monkeypatch.setattr(keys, "dense_keys", None)
    assert insurance_reports.risk_category_mix(spark, sf001).count() > 0


def test_partitioned_table_is_read_by_name(spark, tmp_path):
    path = f"{tmp_path}/by_day"
    spark.range(30).withColumn("day", F.col("id") % 3).write.partitionBy("day").parquet(path)
    sinks.register_table(spark, "boundary_cases.by_day", path)
    assert spark.table("boundary_cases.by_day").count() == 30


def test_orders_without_status_count_as_new_revenue(spark, sf001, tmp_path):
    """Made-up extracts: every order loses its status, or is delivered, so nothing is cancelled in either."""
    orders = read_raw(spark, sf001, "order_extract")
    steps = {}
    for status in (None, "Delivered"):
        root = f"{tmp_path}/{status}"
        orders.withColumn("OrderStatus", F.lit(status).cast("string")).write.parquet(f"{root}/order_extract.parquet")
        steps[status] = [(r.step, r.amount) for r in commerce_reports.revenue_waterfall(spark, root).collect()]
    assert steps[None] == steps["Delivered"]


def test_furthest_stages_of_random_users(spark):
    """One user has a third of all events; many share a time."""
    import random

    from tidewater.plans.commerce_reports import FUNNEL_STAGES, furthest_stages

    chance, start = random.Random(3), dt.datetime(2025, 1, 1)
    user = lambda: "hot" if chance.random() < 0.33 else f"u{chance.randrange(60)}"
    rows = [(user(), start + dt.timedelta(minutes=20 * chance.randrange(400)), chance.choice([" Visit", "CART", "checkout", "purchase", "other"])) for _ in range(700)]
    found = {r.user_id: r.reached for r in furthest_stages(spark.createDataFrame([*rows, *rows[:50], (None, start, "visit")], "user_id string, ts timestamp, stage string")).collect()}
    for name in {u for u, _, stage in rows if stage != "other"}:
        since, reached = dt.datetime.min, 0
        for stage in FUNNEL_STAGES:
            times = [t for u, t, s in rows if u == name and s.strip().lower() == stage and t >= since]
            if not times:
                break
            since, reached = min(times), reached + 1
        assert found.pop(name) == reached
    assert not found
