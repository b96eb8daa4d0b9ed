"""Storefront and order streams: hourly stage counts, user sessions, order-to-purchase attribution, live stock."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning
from tidewater.plans.commerce_model import CommerceModel
from tidewater.plans.publish import stream_dir
from tidewater.session import prepare
from tidewater.sources import storage
from tidewater.streaming.sources import dropped_by_watermark, open_groups, run_to_completion, table_stream


def _storefront_events(stream: DataFrame, delay: str) -> DataFrame:
    """Trimmed lower-case stages, event-time watermark, repeated event ids counted once."""
    ev = stream.withColumn("stage", F.lower(F.trim("stage")))
    return ev.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["event_id"])


def hourly_stage_counts(events: DataFrame, delay: str = "6 hours", slide: str = "1 hour") -> DataFrame:
    """Events per stage in one-hour windows that begin every ``slide``; they overlap when it is shorter than an hour."""
    ev = _storefront_events(events, delay)
    w = ev.groupBy(F.window("ts", "1 hour", slide), "stage").agg(F.count(F.lit(1)).alias("events"))
    return w.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "stage", "events")


def _run_append(spark: SparkSession, df: DataFrame, out: str, name: str) -> tuple[DataFrame, int]:
    q = (
        df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True).start(os.path.join(out, name))
    )
    run_to_completion(q)
    dropped = dropped_by_watermark(q)
    spark.createDataFrame([(name, dropped)], "output string, late_rows_dropped long").write.mode("append").parquet(os.path.join(out, "drop_report"))
    return spark.read.schema(df.schema).parquet(os.path.join(out, name)), dropped


def stream_hourly_stage_counts(spark: SparkSession, root: str, delay: str = "6 hours", slide: str = "1 hour", out: str | None = None) -> DataFrame:
    """Events per stage in UTC hours, or in sliding one-hour windows that begin every ``slide``.

    A window is stored once the watermark passes its end. The result adds the
    windows still open when the input ends; they stay in the checkpoint's
    state, so a later call with the same ``out`` goes on counting them. Rows
    more than ``delay`` behind the stream are left out and counted in the drop
    report written beside the output.
    """
    prepare(spark)
    out = stream_dir(spark, out, "stream_hourly_stage_counts")
    closed, _ = _run_append(spark, hourly_stage_counts(table_stream(spark, root, "web_events"), delay, slide), out, "hourly_counts")
    state = open_groups(spark, os.path.join(out, "_checkpoint"), "stateStoreSave")
    return closed.unionByName(state.select("key.window.start", "key.window.end", "key.stage", "value.count").toDF(*closed.columns))


def _session_rows(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    end = F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return sessions.select("user_id", F.col("first").alias("session_start"), end.alias("session_end"), "events", (F.col("bought") == 1).alias("purchased"))


def user_sessions(events: DataFrame, gap_minutes: int = 30, delay: str = "6 hours") -> DataFrame:
    """Sessions per user: consecutive events more than ``gap_minutes`` apart start a new session.

    Spark's session window joins events closer than its gap; a gap one
    microsecond longer also joins events exactly ``gap_minutes`` apart, and the
    reported end is last event + gap.
    """
    ev = _storefront_events(events.where(F.col("user_id").isNotNull()), delay)
    sessions = ev.groupBy("user_id", F.session_window("ts", f"{gap_minutes} minutes 1 microsecond")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.max((F.col("stage") == "purchase").cast("int")).alias("bought"),
    )
    return _session_rows(sessions, gap_minutes)


def stream_user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30, delay: str = "6 hours", out: str | None = None) -> DataFrame:
    """Sessions per storefront user, those still open when the input ends included."""
    prepare(spark)
    out = stream_dir(spark, out, "stream_user_sessions")
    closed, _ = _run_append(spark, user_sessions(table_stream(spark, root, "web_events"), gap_minutes, delay), out, "sessions")
    state = open_groups(spark, os.path.join(out, "_checkpoint"), "sessionWindowStateStoreSaveExec")
    window = "struct<start: timestamp, end: timestamp>"
    value = F.col("value").cast(f"struct<user_id: string, window: {window}, first: timestamp, last: timestamp, events: bigint, bought: int>")
    return closed.unionByName(_session_rows(state.select(value.alias("value")).select("value.*"), gap_minutes))


def order_attribution(orders: DataFrame, events: DataFrame, customers: DataFrame, within_minutes: int = 30, delay: str = "1 day") -> DataFrame:
    """Orders matched to the same customer's purchase events within ``within_minutes``; join state is bounded by both watermarks."""
    o = orders.where(F.col("OrderID").isNotNull() & F.col("CustomerID").isNotNull()).select(
        F.col("OrderID").alias("order_id"), F.col("CreatedDate").alias("created_date"), F.col("CustomerID").alias("customer_id")
    ).withWatermark("created_date", delay).dropDuplicatesWithinWatermark(["order_id", "created_date"])
    e = events.where(F.lower(F.trim("stage")) == "purchase").select(
        "event_id", F.col("ts").alias("event_ts"), F.col("user_id")
    ).withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"])
    within = F.expr(f"INTERVAL {within_minutes} MINUTES")
    cond = (
        (o["customer_id"] == e["user_id"])
        & (e["event_ts"] >= o["created_date"] - within)
        & (e["event_ts"] <= o["created_date"] + within)
    )
    pairs = o.join(e, cond, "inner").select("order_id", "created_date", "event_id", "event_ts", "customer_id")
    return pairs.join(customers.select("customer_id", "country"), "customer_id", "left").select(
        "order_id", "created_date", "event_id", "event_ts", "customer_id", "country"
    )


def stream_order_attribution(spark: SparkSession, root: str, within_minutes: int = 30, out: str | None = None) -> DataFrame:
    m = CommerceModel(spark, root)
    out = stream_dir(spark, out, "stream_order_attribution")
    customers = m.customers.select("customer_id", "country")
    joined = order_attribution(table_stream(spark, root, "order_extract"), table_stream(spark, root, "web_events"), customers, within_minutes)
    result, _ = _run_append(spark, joined, out, "attribution")
    return result


def current_stock_updates(readings: DataFrame) -> DataFrame:
    """Running latest valid reading per (product, warehouse); the latest reading time wins, ties to the larger quantity."""
    valid = cleaning.keep_inventory(cleaning.rename_snake(readings))
    return valid.groupBy("product_id", "warehouse_id").agg(
        F.max_by(F.struct("quantity", "last_updated"), F.struct("last_updated", "quantity")).alias("r")
    ).select("product_id", "warehouse_id", F.col("r.quantity").alias("quantity"), F.col("r.last_updated").alias("last_updated"))


def stream_inventory(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current stock per product and warehouse from the reading stream, in update mode.

    Each micro-batch has every task report on its state to the driver. Unless ``max_files_per_trigger`` is given, all
    waiting readings are therefore taken in at once.

    Each micro-batch writes the keys it changed to a new attempt folder under
    its batch id (skipped on replay once finished); the table is the newest row
    of each key across batches.
    """
    prepare(spark)
    out = stream_dir(spark, out, "stream_inventory")
    changes = os.path.join(out, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        if storage.committed_attempt(spark, changes, batch_id) is None:
            batch.write.mode("errorifexists").parquet(storage.new_attempt_path(changes, batch_id))

    updates = current_stock_updates(table_stream(spark, root, "inventory_updates", max_files_per_trigger))
    q = (
        updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True).start()
    )
    run_to_completion(q)
    return current_stock(spark, changes)


def current_stock(spark: SparkSession, changes: str) -> DataFrame:
    c = spark.read.option("basePath", changes).parquet(*storage.committed_paths(spark, changes))
    latest = c.groupBy("product_id", "warehouse_id").agg(F.max_by(F.struct("quantity", "last_updated"), F.col("batch_id")).alias("r"))
    return latest.select("product_id", "warehouse_id", F.col("r.quantity").alias("quantity"), F.col("r.last_updated").alias("last_updated"))
