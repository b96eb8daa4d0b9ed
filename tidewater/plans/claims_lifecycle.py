"""How policies and claims change over time: terms in force, time spent in each status, and policies up for renewal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date, lit_timestamp
from tidewater.operators.stats import quantile_columns
from tidewater.operators.warehouse import HIGH_RISK_SCORE
from tidewater.plans.model import AS_OF, ClaimsModel
from tidewater.plans.publish import output_dir, publish_table

POLICY_TERMS = ["policy_type", "coverage_amount", "premium_amount", "start_date", "end_date", "policy_status"]
DAY_MICROS = 86_400_000_000


def terms_in_force(policies: DataFrame) -> DataFrame:
    """Every change of a policy's terms (columns of silver policies) with its version and validity period."""
    order = Window.partitionBy("policy_id").orderBy("ingestion_timestamp", "event_hash")
    terms = F.struct(*POLICY_TERMS)
    repeats = F.lag(F.lit(True)).over(order).isNotNull() & F.lag(terms).over(order).eqNullSafe(terms)
    changes = policies.withColumn("repeats", repeats).where(~F.col("repeats"))
    return changes.select(
        "policy_id", F.row_number().over(order).alias("version"), F.col("ingestion_timestamp").alias("valid_from"),
        F.lead("ingestion_timestamp").over(order).alias("valid_to"), F.lead(F.lit(True)).over(order).isNull().alias("is_current"), *POLICY_TERMS,
    )


def policy_history(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Every change of a policy's terms with its validity period, registered as ``dw_insurance.policy_history``.

    Claims can be read against the terms that were in force when they were made. Events that repeat the terms before
    them start no new period, so the periods of a policy have neither gaps nor overlaps.
    """
    history = terms_in_force(ClaimsModel(spark, root, as_of).silver_policies)
    return publish_table(spark, history, output_dir(spark, out, "policy_history"), "policy_history", "dw_insurance")


def claim_stage_durations(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Days that claims stay in each status, and how long the open stays have lasted, to find what holds claims up."""
    now = lit_timestamp(as_of)
    order = Window.partitionBy("claim_id").orderBy("ingestion_timestamp", "event_hash")
    stays_on = F.lag(F.lit(True)).over(order).isNotNull() & F.lag("claim_status").over(order).eqNullSafe(F.col("claim_status"))
    versions = ClaimsModel(spark, root, as_of).silver_claims.where(F.col("ingestion_timestamp") <= now)
    starts = versions.select("claim_id", "claim_status", "ingestion_timestamp", "event_hash", stays_on.alias("stays_on")).where(~F.col("stays_on"))
    end = F.lead("ingestion_timestamp").over(order)
    days = (F.unix_micros(F.coalesce(end, now)) - F.unix_micros("ingestion_timestamp")) / DAY_MICROS
    # A text that is never null stands for the status, so that a null status is a group like any other.
    stays = starts.select("claim_status", F.to_json(F.struct("claim_status")).alias("stage"), end.isNotNull().alias("ended"), days.alias("days"))
    ended, still = F.when(F.col("ended"), F.col("days")), F.when(~F.col("ended"), F.col("days"))
    per = stays.groupBy("stage", "claim_status").agg(
        F.count(ended).alias("ended_stays"), F.count(still).alias("open_stays"), F.avg(ended).alias("avg_days"),
        F.max(ended).alias("max_days"), F.avg(still).alias("avg_open_days"),
    )
    medians = quantile_columns(stays.where("ended"), "days", {"median_days": 0.5}, ["stage"])
    return per.join(medians, "stage", "left").select(
        "claim_status", "ended_stays", "open_stays", "avg_days", "median_days", "max_days", "avg_open_days"
    )


def policy_lapse_risk(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Renewal review: the last year's claims and fraud scores of each active policy against its premium."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    today, score = lit_date(as_of), F.col("fraud_score")
    recent = m.features.where(F.col("claim_date").between(F.date_sub(today, 364), today)).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claimed"), F.count_if(score >= HIGH_RISK_SCORE).alias("high_risk"),
        F.avg(score.cast("double")).alias("avg_fraud_score"), F.max(score).cast("int").alias("max_fraud_score"),
    )
    claimed, premium = F.coalesce("claimed", F.lit(0)).cast("decimal(22,2)"), F.col("premium_amount")
    return m.dim_policy.where(F.col("status") == "Active").join(recent, "policy_id", "left").select(
        "policy_id", "policy_type", "premium_amount", F.datediff("end_date", today).alias("days_to_end"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims_12m"), claimed.alias("claimed_12m"),
        F.coalesce("high_risk", F.lit(0)).cast("long").alias("high_risk_claims"), "avg_fraud_score", "max_fraud_score",
        F.when(premium != 0, claimed.cast("double") / premium.cast("double")).alias("claims_to_premium"),
    )
