"""Claims star schema: dimensions, facts and the reporting views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import date_key, lit_timestamp, sunday_week
from tidewater.operators.dedupe import latest_by
from tidewater.operators.keys import with_key

# Claim types: name, description, average settlement days. Keys are 1..5 in this order.
CLAIM_TYPES = (
    ("Auto", "Auto Insurance Claims", 14),
    ("Property", "Property Damage Claims", 21),
    ("Medical", "Medical Insurance Claims", 7),
    ("Life", "Life Insurance Claims", 30),
    ("Disability", "Disability Claims", 45),
)

# Calendar dimension range: 1,826 days from 2021-01-01 (through 2025-12-31).
CALENDAR_START = "2021-01-01"
CALENDAR_DAYS = 1826

OPEN_STATUSES = ("Filed", "Under Review")
APPROVED_STATUSES = ("Approved", "Paid")
HIGH_RISK_SCORE = 70


def risk_tier(prior_claims) -> F.Column:
    """High from 3 prior claims, Medium from 1, else Low (null counts as Low)."""
    return F.when(prior_claims >= 3, "High").when(prior_claims >= 1, "Medium").otherwise("Low")


def dim_customer(policies_silver: DataFrame, surrogate: bool = True, known: DataFrame | None = None) -> DataFrame:
    """One row per insurance customer from its latest policy event, with its key and risk tier."""
    ts = F.col("ingestion_timestamp")
    latest = latest_by(
        policies_silver.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "customer_name", "customer_age", "customer_location", "prior_claims_count", "ingestion_timestamp", "event_hash"
        ),
        ["customer_id"],
        [ts.isNotNull(), ts, F.col("event_hash")],
    )
    return with_key(latest, "customer_id", "customer_key", surrogate, known).select(
        "customer_key", "customer_id", "customer_name",
        F.col("customer_age").alias("age"), F.col("customer_location").alias("location"),
        "prior_claims_count", risk_tier(F.col("prior_claims_count")).alias("risk_tier"),
    )


def dim_policy(current_policies: DataFrame, surrogate: bool = True, known: DataFrame | None = None) -> DataFrame:
    """One row per policy (its current version) with its key."""
    return with_key(current_policies, "policy_id", "policy_key", surrogate, known).select(
        "policy_key", "policy_id", "policy_number", "policy_type", "coverage_amount", "premium_amount",
        "start_date", "end_date", F.col("policy_status").alias("status"),
    )


def dim_claim_type(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name, desc, days) for i, (name, desc, days) in enumerate(CLAIM_TYPES)]
    return spark.createDataFrame(
        rows, "claim_type_key int, claim_type string, claim_type_description string, average_settlement_days int"
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar: yyyymmdd key, parts, Sunday-start week, weekday with Sunday = 1, weekend flag."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("full_date"))
    dow = F.dayofweek("full_date")
    return base.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        sunday_week("full_date").alias("week"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """The current outcome per claim: the latest recorded_at."""
    return latest_by(outcomes, ["claim_id"], [F.col("recorded_at")])


FACT_COLUMNS = [
    "claim_key", "claim_id", "policy_key", "customer_key", "claim_type_key", "claim_date_key",
    "processing_date_key", "claim_amount", "approved_amount", "deductible_amount", "claim_status",
    "processing_days", "fraud_score", "fraud_risk_category", "fraud_flag", "fraud_confirmed",
    "claim_description", "witness_count", "police_report_filed", "created_date",
]

# Extra claim and outcome columns carried for reports; not part of the published fact.
FACT_EXTRA = [
    "policy_id", "customer_id", "claim_type", "claim_date", "processing_date", "confirmed_at",
    "investigator", "team", "processing_cost", "total_fraud_flags",
]


def fact_claims_wide(
    features: DataFrame,
    outcomes_now: DataFrame,
    dim_pol: DataFrame,
    dim_cust: DataFrame,
    dim_type: DataFrame,
    as_of,
    surrogate: bool = True,
    known: DataFrame | None = None,
) -> DataFrame:
    """One row per scored current claim with dimension keys, outcome and fraud fields."""
    out = outcomes_now.select(
        "claim_id", "processing_date", "approved_amount", "deductible_amount", "fraud_confirmed",
        "confirmed_at", "investigator", "team", "processing_cost",
    )
    joined = (
        with_key(features, "claim_id", "claim_key", surrogate, known)
        .join(out, "claim_id", "left")
        .join(dim_pol.select("policy_id", "policy_key"), "policy_id", "left")
        .join(dim_cust.select("customer_id", "customer_key"), "customer_id", "left")
        .join(F.broadcast(dim_type.select("claim_type", "claim_type_key")), "claim_type", "left")
    )
    return joined.select(
        "claim_key", "claim_id", "policy_key", "customer_key", "claim_type_key",
        date_key("claim_date").alias("claim_date_key"),
        date_key("processing_date").alias("processing_date_key"),
        "claim_amount", "approved_amount", "deductible_amount", "claim_status",
        F.datediff("processing_date", "claim_date").cast("int").alias("processing_days"),
        "fraud_score", "fraud_risk_category",
        (F.col("fraud_score") >= HIGH_RISK_SCORE).alias("fraud_flag"),
        F.coalesce(F.col("fraud_confirmed"), F.lit(False)).alias("fraud_confirmed"),
        "claim_description", "witness_count",
        F.col("police_report_number").isNotNull().alias("police_report_filed"),
        lit_timestamp(as_of).alias("created_date"),
        *FACT_EXTRA,
    )


def fact_claims(wide: DataFrame) -> DataFrame:
    return wide.select(*FACT_COLUMNS)


def fact_claims_daily(fact: DataFrame) -> DataFrame:
    """Per claim date: volumes, amounts, approvals, rejections, high-risk claims, truncated mean processing days."""
    status = F.col("claim_status")
    return (
        fact.where(F.col("claim_date_key").isNotNull())
        .groupBy(F.col("claim_date_key").alias("date_key"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("total_claims"),
            F.sum("claim_amount").cast("decimal(15,2)").alias("total_claim_amount"),
            F.round(F.avg("claim_amount"), 2).cast("decimal(12,2)").alias("average_claim_amount"),
            F.count_if(status.isin(*APPROVED_STATUSES)).cast("int").alias("approved_claims"),
            F.count_if(status == "Rejected").cast("int").alias("rejected_claims"),
            F.count_if(F.col("fraud_score") >= HIGH_RISK_SCORE).cast("int").alias("high_risk_fraud_claims"),
            F.avg("processing_days").cast("int").alias("average_processing_days"),
        )
    )


def _mean_score(truncate_avg: bool) -> F.Column:
    """Mean fraud score: fractional by default; ``truncate_avg`` truncates toward zero as an integer average would."""
    mean = F.avg(F.col("fraud_score").cast("double"))
    return mean.cast("long").cast("double") if truncate_avg else mean


def claims_by_risk_category(fact: DataFrame, dim_type: DataFrame, truncate_avg: bool = False) -> DataFrame:
    return (
        fact.join(F.broadcast(dim_type.select("claim_type_key", F.col("claim_type").alias("_ct"))), "claim_type_key")
        .groupBy("fraud_risk_category", "claim_type_key")
        .agg(
            F.first("_ct").alias("claim_type"),
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
            _mean_score(truncate_avg).alias("avg_fraud_score"),
            F.count_if(F.col("fraud_confirmed")).alias("confirmed_fraud_count"),
        )
    )


def customer_claim_history(dim_cust: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer, customers without claims kept; each fact side is aggregated before the join."""
    per_customer = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_claim_amount"),
        F.count_if(F.col("fraud_confirmed")).alias("fraud_count"),
        F.sum(F.col("fraud_score").cast("double")).alias("_score_sum"),
        F.count("fraud_score").alias("_score_n"),
    )
    return dim_cust.select("customer_key", "customer_id", "customer_name").join(per_customer, "customer_key", "left").select(
        "customer_key", "customer_id", "customer_name",
        F.coalesce("total_claims", F.lit(0)).cast("long").alias("total_claims"),
        "total_claim_amount",
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        F.try_divide(F.col("_score_sum"), F.col("_score_n").cast("double")).alias("avg_fraud_score"),
    )


def monthly_claims_trend(fact: DataFrame, dates: DataFrame, truncate_avg: bool = False) -> DataFrame:
    return (
        fact.join(F.broadcast(dates.select(F.col("date_key").alias("claim_date_key"), "year", "month")), "claim_date_key")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
            _mean_score(truncate_avg).alias("avg_fraud_score"),
        )
    )
