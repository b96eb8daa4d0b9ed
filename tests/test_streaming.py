"""Streaming jobs equal their batch counterparts, survive a restart and ignore a replayed batch."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same
from tidewater.operators import intake as intake_ops
from tidewater.plans import commerce, maintenance_sql
from tidewater.sources.tables import read_raw
from tidewater.streaming import intake_stream, storefront


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _split_table(spark, root, name, order_col, parts, dest):
    """Write one raw table as ``parts`` files in ``order_col`` order (the files a stream would see arrive)."""
    df = read_raw(spark, root, name).repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    tmp = os.path.join(dest, "_staging")
    df.write.mode("overwrite").parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return [os.path.join(tmp, f) for f in files]


def test_intake_stream_restart_and_replay_equal_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="intake-stream-")
    files = _split_table(spark, sf001, "intake_requests", "received_at", 4, work)
    src = os.path.join(work, "source")
    os.makedirs(src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    schema = read_raw(spark, sf001, "intake_requests").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        intake_stream.start_intake_stream(stream, out, ck).awaitTermination()

    for i, f in enumerate(files[:2]):
        shutil.copy(f, os.path.join(src, f"part-{i}.parquet"))
    run()
    # Forget the last batch's commit, as after a crash before commit: the batch is replayed on restart.
    commits = sorted(int(x) for x in os.listdir(os.path.join(ck, "commits")) if x.isdigit())
    os.remove(os.path.join(ck, "commits", str(commits[-1])))
    crc = os.path.join(ck, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, os.path.join(src, f"part-{i}.parquet"))
    run()
    got = intake_stream.read_receipts(spark, out)
    expected = intake_ops.receipts(intake_ops.process_requests(read_raw(spark, sf001, "intake_requests")))
    assert got.count() == expected.count() == got.select("request_id").distinct().count()
    assert _rows(got, intake_ops.RECEIPT_COLUMNS) == _rows(expected, intake_ops.RECEIPT_COLUMNS)


def test_stream_inventory_equals_silver(spark, sf001):
    got = storefront.stream_inventory(spark, sf001, out=tempfile.mkdtemp(prefix="inv-stream-"))
    cols = ["product_id", "warehouse_id", "quantity", "last_updated"]
    assert _rows(got, cols) == _rows(commerce.inventory_silver(spark, sf001, out=tempfile.mkdtemp(prefix="inv-batch-")), cols)


def test_hourly_counts_cover_every_event_that_is_not_late(spark, sf001):
    out = tempfile.mkdtemp(prefix="hourly-")
    got = storefront.stream_hourly_stage_counts(spark, sf001, out=out)
    ev = read_raw(spark, sf001, "web_events").dropDuplicates(["event_id"])
    exact = ev.groupBy(F.window("ts", "1 hour").start.alias("window_start"), F.lower(F.trim("stage")).alias("stage")).agg(F.count(F.lit(1)).alias("n"))
    assert got.join(exact, ["window_start", "stage"], "left").where("n IS NULL OR events > n").count() == 0
    late = spark.read.parquet(os.path.join(out, "drop_report")).agg(F.sum("late_rows_dropped")).first()[0]
    assert ev.count() - late <= got.agg(F.sum("events")).first()[0] <= ev.count()


def test_sliding_windows_count_each_event_once_per_window(spark, sf001):
    got = storefront.stream_hourly_stage_counts(spark, sf001, slide="30 minutes", out=tempfile.mkdtemp(prefix="sliding-"))
    hourly = storefront.stream_hourly_stage_counts(spark, sf001, out=tempfile.mkdtemp(prefix="hourly-"))
    cols = ["window_start", "window_end", "stage", "events"]
    assert _rows(got.where(F.minute("window_start") == 0), cols) == _rows(hourly, cols)
    assert got.agg(F.sum("events")).first()[0] == 2 * hourly.agg(F.sum("events")).first()[0]


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (storefront.stream_inventory, "inventory_updates", "LastUpdated"),
        (storefront.stream_hourly_stage_counts, "web_events", "ts"),
        (storefront.stream_user_sessions, "web_events", "ts"),
    ],
)
def test_a_second_call_goes_on_where_the_first_stopped(spark, sf001, job, table, order):
    work = tempfile.mkdtemp(prefix="resume-")
    files = _split_table(spark, sf001, table, order, 2, work)
    results = []
    for name, calls in (("twice", [files[:1], files[1:]]), ("once", [files])):
        folder = os.path.join(work, name, f"{table}.parquet")
        os.makedirs(folder)
        for arrived in calls:
            for file in arrived:
                shutil.copy(file, folder)
            got = job(spark, os.path.join(work, name), out=os.path.join(work, name, "out"))
        results.append(_rows(got, got.columns))
    assert results[0] == results[1]


def test_user_sessions_match_brute_force(spark, sf001):
    got = storefront.stream_user_sessions(spark, sf001, out=tempfile.mkdtemp(prefix="sessions-"))
    ev = read_raw(spark, sf001, "web_events").where("user_id IS NOT NULL").dropDuplicates(["event_id"]).select("user_id", "ts", "stage").collect()
    by_user = {}
    for r in ev:
        by_user.setdefault(r.user_id, []).append(r)
    expected = {}
    gap = 30 * 60
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r.ts)
        cur = [rows[0]]
        for r in rows[1:]:
            if (r.ts - cur[-1].ts).total_seconds() > gap:
                expected[(u, cur[0].ts)] = (len(cur), any(x.stage.strip().lower() == "purchase" for x in cur))
                cur = [r]
            else:
                cur.append(r)
        expected[(u, cur[0].ts)] = (len(cur), any(x.stage.strip().lower() == "purchase" for x in cur))
    rows = got.collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert expected[(r.user_id, r.session_start)] == (r.events, r.purchased)


def test_orders_meet_purchases_near_in_time(spark, sf001):
    """The purchases are made up for the test, some too early or too late, since the given events have none near an order."""
    root = tempfile.mkdtemp(prefix="attribution-")
    for name in ("order_extract", "customer_extract", "product_extract", "inventory_updates", "order_lines"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    minutes = F.explode(F.array(*map(F.lit, (-31, -30, 5, 30, 31)))).alias("minutes")
    orders = read_raw(spark, sf001, "order_extract").where("OrderID is not null and CustomerID is not null and crc32(OrderID) % 5 = 0").select("OrderID", "CustomerID", "CreatedDate", minutes)
    events = orders.select(
        F.concat_ws("/", "OrderID", "CreatedDate", "minutes").alias("event_id"), F.col("CustomerID").alias("user_id"), F.lit("s").alias("session_id"),
        F.timestamp_micros(F.unix_micros("CreatedDate") + F.col("minutes") * 60_000_000).alias("ts"), F.lit(" Purchase").alias("stage"), F.lit("/").alias("page_url"),
    )
    events.coalesce(1).write.parquet(os.path.join(root, "staging"))
    shutil.copy(next(f.path for f in os.scandir(os.path.join(root, "staging")) if f.name.endswith(".parquet")), os.path.join(root, "web_events.parquet"))
    got = storefront.stream_order_attribution(spark, root, out=tempfile.mkdtemp(prefix="attribution-out-"))
    assert got.count() >= 3 * orders.select("OrderID", "CreatedDate").distinct().count() > 0
    assert_same(got, maintenance_sql.STREAM_ORDER_ATTRIBUTION_SQL, root)
