"""Table maintenance: partitioned and clustered layouts, incremental loads and incremental aggregate refresh."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import date_key, lit_timestamp
from tidewater.functions.parsing import parse_iso_timestamp
from tidewater.operators import cleaning, fraud, layout, warehouse
from tidewater.operators.dedupe import latest_by
from tidewater.plans.commerce_model import CommerceModel
from tidewater.plans.model import AS_OF, CUTOFF, ClaimsModel
from tidewater.plans.publish import output_dir
from tidewater.sources import sinks
from tidewater.sources.partitions import open_table, replace_partitions

# ---------------------------------------------------------------- layouts


def orders_partitioned_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver orders written with one folder per order_date; returns the rows per written partition.

    A read filtered on one date is pruned to that date's folder.
    """
    m = CommerceModel(spark, root)
    path = os.path.join(output_dir(spark, out, "orders_partitioned_write"), "orders_by_date")
    layout.partitioned_by_date(m.orders, "order_date", "order_id").write.mode("errorifexists").partitionBy("order_date").parquet(path)
    sinks.register_table(spark, "silver.orders_by_date", path)
    back = spark.read.parquet(path)
    return back.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))


CLUSTERED_COLUMNS = ["claim_id", "event_hash", "policy_id", "claim_date", "claim_amount", "claim_status"]


def clustered_rewrite(spark: SparkSession, root: str, files: int = 16, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Rewrite silver claims into at most ``files`` files clustered on (policy_id, claim_date) by Z-order.

    Rows are unchanged; the registered table switches to the new location only
    after the write succeeds.
    """
    m = ClaimsModel(spark, root, as_of)
    base = output_dir(spark, out, "clustered_rewrite")
    path = os.path.join(base, f"claims_clustered_{int(time.time() * 1000)}")
    layout.cluster_by_z_order(m.silver_claims, "policy_id", "claim_date", files).write.mode("errorifexists").parquet(path)
    sinks.register_table(spark, "silver.claims_clustered", path)
    return spark.read.parquet(path).select(*CLUSTERED_COLUMNS)


# ---------------------------------------------------------------- incremental order load


def _change_time() -> F.Column:
    return F.coalesce(F.col("UpdatedDate"), F.col("CreatedDate"))


def _silver_with_source(extract: DataFrame, as_of) -> DataFrame:
    """orders_silver rows plus the extract's raw UpdatedDate, kept so later merges rank versions exactly."""
    kept = cleaning.keep_orders(cleaning.rename_snake(extract), as_of).withColumn("source_updated_date", F.col("updated_date"))
    return cleaning.fill_order_defaults(cleaning.dedupe_orders(kept))


def incremental_order_upsert(spark: SparkSession, root: str, cutoff=CUTOFF, as_of="2025-12-31", out: str | None = None) -> DataFrame:
    """Incremental load of silver orders past a high-water mark, into a new location each run.

    The stored table holds orders changed before ``cutoff``; extract rows
    changed at or after its high-water mark are merged in under the silver
    rules (latest source update wins, nulls last). Merging the same rows again
    changes nothing. The registered name switches to the merged copy and the
    new high-water mark is stored beside it.
    """
    m = CommerceModel(spark, root, as_of)
    base = output_dir(spark, out, "incremental_order_upsert")
    extract = m.raw("order_extract")
    stored_path = os.path.join(base, "orders_v1")
    _silver_with_source(extract.where(_change_time() < lit_timestamp(cutoff)), m.as_of).write.mode("errorifexists").parquet(stored_path)
    sinks.register_table(spark, "silver.orders_incremental", stored_path)
    stored = spark.read.parquet(stored_path)
    mark = stored.agg(F.max("updated_date").alias("m")).first()["m"]
    delta = extract.where(_change_time() >= F.lit(mark)) if mark is not None else extract
    incoming = cleaning.fill_order_defaults(
        cleaning.keep_orders(cleaning.rename_snake(delta), m.as_of).withColumn("source_updated_date", F.col("updated_date"))
    )
    u = F.col("source_updated_date")
    merged = latest_by(stored.unionByName(incoming.select(*stored.columns)), ["order_id"], [u.isNotNull(), u])
    new_path = os.path.join(base, "orders_v2")
    merged.write.mode("errorifexists").parquet(new_path)
    sinks.register_table(spark, "silver.orders_incremental", new_path)
    result = spark.read.parquet(new_path)
    new_mark = result.agg(F.max("updated_date").alias("high_water_mark"))
    new_mark.write.mode("errorifexists").parquet(os.path.join(base, "high_water_mark"))
    return result.drop("source_updated_date")


# ---------------------------------------------------------------- incremental daily metrics

DAILY_FACT_COLUMNS = ["claim_id", "policy_id", "claim_date_key", "claim_amount", "claim_status", "fraud_score", "processing_days"]


def daily_fact_rows(features: DataFrame, outcomes_now: DataFrame) -> DataFrame:
    """The fact columns the daily metrics read, per scored claim."""
    j = features.join(outcomes_now.select("claim_id", "processing_date"), "claim_id", "left")
    return j.select(
        "claim_id", "policy_id", date_key("claim_date").alias("claim_date_key"), "claim_amount", "claim_status", "fraud_score",
        F.datediff("processing_date", "claim_date").cast("int").alias("processing_days"),
    )


def _ingested_before(cutoff) -> F.Column:
    return F.coalesce(parse_iso_timestamp("ingestion_timestamp") < lit_timestamp(cutoff), F.lit(True))


def rescore_for_changes(m: ClaimsModel, all_events: DataFrame, new_events: DataFrame, stored_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact rows of every claim whose score or fields can change with ``new_events``, and the ids they replace.

    Touched policies are the old and new policies of the changed claims; all
    current claims of those policies are rescored (the 90-day count is per
    policy), plus changed claims without a policy. The fact rows are
    persisted, since the replaced ids come from them; the caller releases them.
    """
    new_ids = new_events.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    old_pol = stored_fact.join(new_ids, "claim_id", "left_semi").select("policy_id")
    new_pol = all_events.join(new_ids, "claim_id", "left_semi").select("policy_id")
    touched = old_pol.unionByName(new_pol).where(F.col("policy_id").isNotNull()).distinct()
    cand = all_events.join(touched, "policy_id", "left_semi").select("claim_id").unionByName(new_ids).distinct()
    versions = all_events.join(cand, "claim_id", "left_semi")
    current = cleaning.current_versions(cleaning.clean_claims(versions, m.as_of), "claim_id")
    keep = current.join(touched, "policy_id", "left_semi").unionByName(current.where(F.col("policy_id").isNull()).join(new_ids, "claim_id", "left_semi"))
    rows = daily_fact_rows(fraud.rule_features(keep, m.current_policies, m.rules), m.outcomes_now).persist()
    replaced = rows.select("claim_id").unionByName(new_ids).distinct()
    return rows, replaced


def _by_month(fact: DataFrame) -> DataFrame:
    """Fact rows with the month they are stored under; those without a date share one."""
    return fact.withColumn("month", F.coalesce(F.floor(F.col("claim_date_key") / 100), F.lit(0)).cast("int"))


def _spread_days(daily: DataFrame) -> DataFrame:
    """Daily rows dealt over all shuffle partitions: they are few and small, but each becomes a file."""
    return daily.repartitionByRange(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), "date_key")


def refresh_daily_claim_metrics(spark: SparkSession, root: str, cutoff=CUTOFF, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Recompute the daily claim metrics only for dates touched by claim events ingested at or after ``cutoff``.

    The stored state (fact rows by month and daily metrics by date, from events before the cutoff) is written first. The
    refresh rescores the touched policies, finds the dates whose rows changed, and replaces just these dates' partitions
    of ``gold.daily_claim_metrics``; a date that lost all claims loses its partition. Refreshed dates are recorded beside
    the tables.
    """
    m_all = ClaimsModel(spark, root, as_of)
    base = output_dir(spark, out, "refresh_daily_claim_metrics")
    events = m_all.claim_events
    before = events.where(_ingested_before(cutoff))
    m_before = ClaimsModel(spark, root, as_of, claim_events=before)
    fact_name, daily_name = "silver.scored_claims_by_month", "gold.daily_claim_metrics"
    fact = _by_month(daily_fact_rows(m_before.features, m_before.outcomes_now))
    open_table(spark, fact_name, fact.schema, "month", os.path.join(base, "fact"))
    replace_partitions(spark, fact_name, fact.hint("rebalance", "month"), "month", os.path.join(base, "fact", "v1"))
    stored_fact = spark.table(fact_name)
    daily = warehouse.fact_claims_daily(stored_fact)
    columns = daily.columns
    open_table(spark, daily_name, daily.schema, "date_key", os.path.join(base, "daily"))
    replace_partitions(spark, daily_name, _spread_days(daily), "date_key", os.path.join(base, "daily", "v1"))

    new_events = events.where(~_ingested_before(cutoff))
    rescored, replaced = rescore_for_changes(m_all, events, new_events, stored_fact)
    rows_new = _by_month(rescored)
    old_rows = stored_fact.join(replaced, "claim_id", "left_semi")
    a, b = old_rows.alias("a"), rows_new.alias("b")
    changed = F.lit(False)
    for c in [c for c in DAILY_FACT_COLUMNS if c != "claim_id"]:
        changed = changed | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    diff = a.join(b, F.col("a.claim_id") == F.col("b.claim_id"), "full_outer").where(
        changed | F.col("a.claim_id").isNull() | F.col("b.claim_id").isNull()
    )
    both = F.explode(F.array(*[F.struct(*[F.col(f"{side}.{c}").alias(c) for c in ("claim_id", "claim_date_key", "month")]) for side in "ab"]))
    dates = diff.select(both.alias("row")).where("row.claim_id is not null").select(F.col("row.claim_date_key").alias("date_key"), "row.month").distinct()
    dates_path = os.path.join(base, "refreshed_dates")
    dates.write.mode("errorifexists").parquet(dates_path)
    dates = spark.read.parquet(dates_path)
    days, months = [sorted(r[0] for r in dates.select(c).where(F.col(c).isNotNull()).distinct().collect()) for c in ("date_key", "month")]

    fact_now = stored_fact.where(F.col("month").isin(months)).join(replaced, "claim_id", "left_anti").unionByName(rows_new.where(F.col("month").isin(months)))
    replace_partitions(spark, fact_name, fact_now.hint("rebalance", "month"), "month", os.path.join(base, "fact", "v2"), emptied=months)
    rescored.unpersist()
    touched = spark.table(fact_name).where(F.col("month").isin(months) & F.col("claim_date_key").isin(days))
    replace_partitions(spark, daily_name, _spread_days(warehouse.fact_claims_daily(touched)), "date_key", os.path.join(base, "daily", "v2"), emptied=days)
    return spark.table(daily_name).select(*columns)
