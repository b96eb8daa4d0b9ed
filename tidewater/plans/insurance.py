"""Insurance jobs: silver policies and claims, quality checks, fraud scoring and the claims warehouse."""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date, lit_timestamp
from tidewater.operators import fraud, measures, quality, reports, warehouse
from tidewater.operators.keys import dense_keys, extend_keys
from tidewater.plans.model import AS_OF, CUTOFF, ClaimsModel, stored_keys
from tidewater.plans.publish import output_dir, publish_table, run_summary
from tidewater.sources import sinks

# ---------------------------------------------------------------- silver


def policies_silver(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Bronze-to-silver policies: typed, flattened, keyed rows, one per (policy_id, event_hash).

    Writes the silver table (schema only grows), registers it as
    ``silver.policies`` with owner, update time and checks as properties,
    and writes the policy quality counters and a run summary beside it.
    """
    m = ClaimsModel(spark, root, as_of)
    started = time.time()
    out = output_dir(spark, out, "policies_silver")
    checks = quality.count_violations(m.typed_policies, "POLICIES", quality.policy_checks())
    table = publish_table(spark, m.silver_policies, out, "policies", "silver", checks=list(quality.policy_checks()))
    sinks.write_layer(checks, os.path.join(out, "policies_quality"))
    run_summary(spark, {"silver.policies": table}, started).write.mode("errorifexists").parquet(os.path.join(out, "run_summary"))
    return table


def claims_silver(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Bronze-to-silver claims, one row per (claim_id, event_hash); bad amounts and future dates kept."""
    m = ClaimsModel(spark, root, as_of)
    started = time.time()
    out = output_dir(spark, out, "claims_silver")
    checks = quality.count_violations(m.typed_claims, "CLAIMS", quality.claim_checks(as_of))
    table = publish_table(spark, m.silver_claims, out, "claims", "silver", checks=list(quality.claim_checks(as_of)))
    sinks.write_layer(checks, os.path.join(out, "claims_quality"))
    run_summary(spark, {"silver.claims": table}, started).write.mode("errorifexists").parquet(os.path.join(out, "run_summary"))
    return table


def insurance_quality_checks(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Violation counts over typed policy and claim events, before key filters and deduplication."""
    m = ClaimsModel(spark, root, as_of)
    return quality.count_violations(m.typed_policies, "POLICIES", quality.policy_checks()).unionByName(
        quality.count_violations(m.typed_claims, "CLAIMS", quality.claim_checks(as_of))
    )


# ---------------------------------------------------------------- fraud


def claim_fraud_scores(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None, **layers: DataFrame) -> DataFrame:
    """Gold fraud scores, one row per current claim; written, registered as ``gold.claims_fraud_scores``,
    with the per-category summary written beside it. ``layers`` replaces layers of the model, such as stored silver tables."""
    m = ClaimsModel(spark, root, as_of, **layers)
    out = output_dir(spark, out, "claim_fraud_scores")
    table = publish_table(spark, m.scores, out, "claims_fraud_scores", "gold", checks=["fraud_rules_v1"])
    sinks.write_layer(fraud.fraud_summary(table), os.path.join(out, "fraud_summary"))
    return table


def fraud_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return fraud.fraud_features(ClaimsModel(spark, root, as_of).features)


def flagged_claims(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return fraud.flagged_claims(ClaimsModel(spark, root, as_of).features)


def fraud_score_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How many claims, and how much money, fall in each fraud-risk category."""
    return fraud.fraud_summary(ClaimsModel(spark, root, as_of).scores)


def top_high_risk_claims(spark: SparkSession, root: str, k: int = 20, as_of=AS_OF) -> DataFrame:
    return fraud.top_high_risk(ClaimsModel(spark, root, as_of).scores, k)


SCALED_FEATURES = ("claim_amount", "coverage_amount", "customer_age", "prior_claims_count", "claims_in_90days")


def scaling(df: DataFrame, cols=SCALED_FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column over its non-null values: one aggregate row, read as scalars."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(name: str, mean: float | None, deviation: float | None) -> Column:
    """(value - mean) / deviation; a deviation of 0, or an undefined one, gives 0."""
    value = F.col(name).cast("double")
    if mean is None or deviation is None or deviation != deviation or deviation == 0:
        return F.when(value.isNotNull(), F.lit(0.0))
    return (value - F.lit(float(mean))) / F.lit(float(deviation))


def standardize(df: DataFrame, key: str, cols=SCALED_FEATURES) -> DataFrame:
    """The key and each column scaled to mean 0 and standard deviation 1."""
    return df.select(key, *[scaled(c, *moments).alias(f"scaled_{c}") for c, moments in scaling(df, cols).items()])


def scaled_fraud_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Model-ready standardized numeric fraud features per claim."""
    feats = fraud.fraud_features(ClaimsModel(spark, root, as_of).features)
    return standardize(feats, "claim_id")


# ---------------------------------------------------------------- warehouse


def dim_customer(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ClaimsModel(spark, root, as_of).dim_customer


def dim_policy(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ClaimsModel(spark, root, as_of).dim_policy


def fact_claims(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ClaimsModel(spark, root, as_of).fact


def fact_claims_daily(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return warehouse.fact_claims_daily(ClaimsModel(spark, root, as_of, surrogate_keys=False).fact)


def claims_by_risk_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    return warehouse.claims_by_risk_category(m.fact, m.dim_claim_type)


def customer_claim_history(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per insurance customer, claims and their amounts, frauds and scores. Only customers are numbered; all else joins on natural ids."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    history = warehouse.customer_claim_history(m.dim_customer, m.fact)
    return history.drop("customer_key").join(dense_keys(m.dim_customer, "customer_id", "customer_key"), "customer_id").select(*history.columns)


def monthly_claims_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    return warehouse.monthly_claims_trend(m.fact, m.dim_date)


def elevated_risk_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fact = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact
    return (
        fact.where(F.col("fraud_risk_category").isin("HIGH_RISK", "MEDIUM_RISK"))
        .groupBy("fraud_risk_category")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
            F.avg(F.col("fraud_score").cast("double")).alias("avg_score"),
            F.min("fraud_score").alias("min_score"),
            F.max("fraud_score").alias("max_score"),
        )
        .orderBy(F.col("claim_count").desc())
    )


def investigation_rows(m: ClaimsModel, as_of_date) -> DataFrame:
    """Open claims scoring at least 70 that match a customer, a policy and a calendar day."""
    f = m.fact_wide.where(
        (F.col("fraud_score") >= warehouse.HIGH_RISK_SCORE) & F.col("claim_status").isin(*warehouse.OPEN_STATUSES)
    )
    cust = m.dim_customer.select("customer_key", "customer_name")
    pol = m.dim_policy.select("policy_key", "policy_type")
    dates = F.broadcast(m.dim_date.select(F.col("date_key").alias("claim_date_key"), "full_date"))
    return f.join(cust, "customer_key").join(pol, "policy_key").join(dates, "claim_date_key").select(
        "claim_id", "customer_name", "policy_type", "claim_amount", "fraud_score", "claim_status",
        F.datediff(lit_date(as_of_date), F.col("full_date")).cast("int").alias("days_since_claim"),
    )


def investigation_queue(spark: SparkSession, root: str, k: int = 100, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    rows = investigation_rows(m, as_of)
    order = [F.col("fraud_score").desc(), F.col("claim_amount").desc_nulls_last(), F.col("claim_id").asc()]
    return reports.top_k(rows, order, k)


def processing_efficiency(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    joined = m.fact.join(m.dim_policy.select("policy_key", "policy_type"), "policy_key")
    d = F.col("processing_days")
    return joined.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg(d.cast("double")).alias("avg_processing_days"),
        F.min(d).alias("min_processing_days"),
        F.max(d).alias("max_processing_days"),
        F.percentile(d, 0.5).alias("median_processing_days"),
    )


def customer_risk_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Risk segments from prior claims; customer claims are aggregated before joining the dimension."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    per_customer = m.fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("fraud_score").cast("double")).alias("_score_sum"),
        F.count("fraud_score").alias("_score_n"),
        F.sum("claim_amount").alias("_amount"),
    )
    segment = F.when(F.col("prior_claims_count") >= 3, "High Risk").when(F.col("prior_claims_count") >= 1, "Medium Risk").otherwise("Low Risk")
    joined = m.dim_customer.select("customer_key", "prior_claims_count").join(per_customer, "customer_key", "left")
    return joined.groupBy(segment.alias("segment")).agg(
        F.countDistinct("customer_key").alias("customer_count"),
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("long").alias("joined_rows"),
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n").cast("double")).alias("avg_fraud_score"),
        F.sum("_amount").cast("decimal(22,2)").alias("total_claim_amount"),
    )


def claims_measures(spark: SparkSession, root: str, on_time_days: int = 14, as_of=AS_OF) -> DataFrame:
    """High-risk claims, fraud detection rate, mean processing days and on-time share per claim month."""
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    by = [F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month")]
    return measures.evaluate(
        fw,
        by,
        {
            "high_risk_claims": measures.high_risk_claims(),
            "fraud_detection_rate": measures.fraud_detection_rate(),
            "avg_processing_days": measures.avg_processing_days(),
            "claims_on_time_pct": measures.claims_on_time(on_time_days),
        },
    )


# ---------------------------------------------------------------- warehouse publication


def warehouse_objects(m: ClaimsModel) -> dict[str, DataFrame]:
    return {
        "dim_customer": m.dim_customer,
        "dim_policy": m.dim_policy,
        "dim_claim_type": m.dim_claim_type,
        "dim_date": m.dim_date,
        "fact_claims": m.fact,
        "fact_claims_daily": warehouse.fact_claims_daily(m.fact),
    }


def warehouse_load(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None, database: str = "dw_insurance", **layers: DataFrame) -> DataFrame:
    """Write the six star tables as named tables, create the three views, report each object's size.

    The tables change only when they are loaded, so each view reads the rows computed for it by this load. ``layers``
    replaces layers of the model, such as stored silver tables.

    Surrogate keys of natural keys that ``database`` already holds are kept;
    new natural keys are numbered after them. The facts read the tables written
    before them instead of computing the same rows again.
    """
    known = stored_keys(spark, database)
    m = ClaimsModel(spark, root, as_of, known_keys=known, **layers)
    out = output_dir(spark, out, "warehouse_load")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    written: dict[str, DataFrame] = {}
    stamp = f"{int(time.time() * 1000)}"

    def load(name: str, df: DataFrame) -> None:
        path = os.path.join(out, name, stamp)
        sinks.write_layer(df, path)
        sinks.register_table(spark, f"{database}.{name}", path)
        written[name] = spark.read.parquet(path)
        rows.append((name, "table", written[name].count()))

    for name in ("dim_customer", "dim_policy", "dim_claim_type", "dim_date"):
        load(name, getattr(m, name))
    load("fact_claims", ClaimsModel(spark, root, as_of, known_keys=known, **{**layers, **written}).fact)
    load("fact_claims_daily", warehouse.fact_claims_daily(written["fact_claims"]))
    views = {
        "vw_claims_by_risk_category": warehouse.claims_by_risk_category(written["fact_claims"], written["dim_claim_type"]),
        "vw_customer_claim_history": warehouse.customer_claim_history(written["dim_customer"], written["fact_claims"]),
        "vw_monthly_claims_trend": warehouse.monthly_claims_trend(written["fact_claims"], written["dim_date"]),
    }
    for name, rows_of_view in views.items():
        path = os.path.join(out, name, stamp)
        sinks.write_layer(rows_of_view, path)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
        rows.append((name, "view", spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(rows, "object_name string, object_kind string, row_count bigint")


#: What the star's tables declare, by table, check and column.
STAR_CONSTRAINTS = {
    "dim_customer": {
        "not_null": {"customer_key": None, "customer_id": None}, "unique": {"customer_key": None, "customer_id": None},
        "max_length": {"customer_id": 50, "customer_name": 255, "location": 255},
    },
    "dim_policy": {
        "not_null": {"policy_key": None, "policy_id": None}, "unique": {"policy_key": None, "policy_id": None},
        "max_length": {"policy_id": 50, "policy_number": 100},
    },
    "dim_claim_type": {
        "not_null": {"claim_type_key": None, "claim_type": None}, "unique": {"claim_type_key": None, "claim_type": None},
        "max_length": {"claim_type": 50},
    },
    "dim_date": {"not_null": {"date_key": None, "full_date": None}, "unique": {"date_key": None, "full_date": None}},
    "fact_claims": {
        "not_null": {"claim_key": None, "claim_id": None}, "unique": {"claim_key": None, "claim_id": None},
        "foreign_key": {
            "policy_key": ("dim_policy", "policy_key"), "customer_key": ("dim_customer", "customer_key"), "claim_type_key": ("dim_claim_type", "claim_type_key"),
            "claim_date_key": ("dim_date", "date_key"), "processing_date_key": ("dim_date", "date_key"),
        },
    },
}


def key_integrity_audit(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Constraint audit of the star as a violation report."""
    return quality.audit_constraints(warehouse_objects(ClaimsModel(spark, root, as_of)), STAR_CONSTRAINTS)


def assign_policy_keys(spark: SparkSession, root: str, cutoff=CUTOFF, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Stable dense policy keys across loads: earlier keys unchanged, new policies numbered after them.

    The key table of the load before ``cutoff`` is stored, then extended by
    the whole silver table; the extended key table is stored for the next load.
    """
    m = ClaimsModel(spark, root, as_of)
    out = output_dir(spark, out, "assign_policy_keys")
    before = m.silver_policies.where(F.col("ingestion_timestamp") < lit_timestamp(cutoff))
    first = os.path.join(out, "policy_keys_v1")
    sinks.write_layer(dense_keys(before, "policy_id", "policy_key"), first)
    existing = spark.read.parquet(first)
    extended = extend_keys(existing, m.silver_policies, "policy_id", "policy_key")
    second = os.path.join(out, "policy_keys_v2")
    sinks.write_layer(extended, second)
    return spark.read.parquet(second)
