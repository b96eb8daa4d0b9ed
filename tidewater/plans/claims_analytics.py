"""Claim analytics beyond the rules: quantiles, outliers, repeated claims and fraud-ring networks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import connected_components, link_edges
from tidewater.operators.joins import join_null_safe
from tidewater.operators.stats import ACCURACY, quantile_columns
from tidewater.plans.model import AS_OF, ClaimsModel

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_claim_amount_quantiles(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Quartiles and tail quantiles of claim amounts per claim type from a mergeable sketch.

    ``percentile_approx`` returns values present in the data with rank error
    at most n / accuracy (here 1/10000 of the group), in bounded memory.
    """
    c = ClaimsModel(spark, root, as_of).current_claims.where(F.col("claim_amount").isNotNull())
    per = c.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("claim_amount", list(QUANTILES), ACCURACY).alias("_v")
    )
    qarr = F.array(*[F.lit(q) for q in QUANTILES])
    return per.select("claim_type", "n", F.posexplode("_v").alias("_i", "value")).select(
        "claim_type", F.element_at(qarr, F.col("_i") + 1).alias("q"), "n", F.col("value").cast("decimal(12,2)").alias("value")
    )


def claim_outliers(spark: SparkSession, root: str, z: float = 3.0, as_of=AS_OF) -> DataFrame:
    """Claims whose amount is a z-score or interquartile-fence outlier within its claim type (null type is a group)."""
    c = ClaimsModel(spark, root, as_of).current_claims.where(F.col("claim_amount").isNotNull()).select("claim_id", "claim_type", "claim_amount")
    moments = c.groupBy("claim_type").agg(
        F.avg(F.col("claim_amount").cast("double")).alias("_mean"), F.stddev_samp(F.col("claim_amount").cast("double")).alias("_sd")
    )
    quart = quantile_columns(c, "claim_amount", {"_q1": 0.25, "_q3": 0.75}, ["claim_type"]).drop("n")
    stats = join_null_safe(moments, quart, ["claim_type"])
    j = join_null_safe(c, stats, ["claim_type"])
    amount = F.col("claim_amount").cast("double")
    zs = F.when((F.col("_sd") != 0) & ~F.isnan("_sd"), (amount - F.col("_mean")) / F.col("_sd"))
    iqr = F.col("_q3") - F.col("_q1")
    out = j.select(
        "claim_id", "claim_type", "claim_amount", zs.alias("z_score"),
        F.coalesce(F.abs(zs) > F.lit(z), F.lit(False)).alias("is_z_outlier"),
        ((amount < F.col("_q1") - 1.5 * iqr) | (amount > F.col("_q3") + 1.5 * iqr)).alias("is_iqr_outlier"),
    )
    return out.where(F.col("is_z_outlier") | F.col("is_iqr_outlier"))


# Amounts match when they differ by at most one part in AMOUNT_PARTS (5%) of the later claim's amount.
AMOUNT_PARTS = 20


def repeated_claim_patterns(spark: SparkSession, root: str, days: int = 365, as_of=AS_OF) -> DataFrame:
    """Pairs (claim, earlier claim) of one customer and claim type, within ``days`` and 5% in amount.

    Candidates are generated by an equi-join on (customer, type, amount band,
    period band): amount bands are logarithmic with 2.5% width and periods are
    ``days`` long, and each claim probes only the few bands its matches can
    fall into. A busy customer is therefore paired only with claims close in
    both amount and time, never with all of its claims.

    The pairs of a busy customer grow with the square of its claims, so the
    exact conditions compare whole numbers (cents and days), and the bands are
    spread over all shuffle partitions: a partition's size says little about
    the number of its pairs.
    """
    c = ClaimsModel(spark, root, as_of).current_claims.where(
        F.col("customer_id").isNotNull() & F.col("claim_type").isNotNull() & F.col("claim_amount").isNotNull()
        & F.col("claim_date").isNotNull() & (F.col("claim_amount") >= 0)
    ).select(
        "claim_id", "customer_id", "claim_type", "claim_amount", (F.col("claim_amount") * 100).cast("long").alias("_cents"), F.unix_date("claim_date").alias("_day")
    )
    step = math.log1p(1 / AMOUNT_PARTS) / 2

    def band(cents):
        return F.when(cents <= 0, F.lit(-1)).otherwise(F.floor(F.log(cents) / F.lit(step))).cast("int")

    cents, period = F.col("_cents"), F.floor(F.col("_day") / F.lit(days)).cast("int")
    tolerance = F.floor(cents / F.lit(AMOUNT_PARTS)).cast("long")
    keys = ["customer_id", "claim_type", "_band", "_period"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    earlier = c.select(
        F.col("claim_id").alias("earlier_claim_id"), "customer_id", "claim_type", F.col("claim_amount").alias("earlier_claim_amount"),
        cents.alias("_earlier_cents"), F.col("_day").alias("_earlier_day"), band(cents).alias("_band"), period.alias("_period"),
    ).repartition(partitions, *keys)
    probes = c.select(
        "claim_id", "customer_id", "claim_type", "claim_amount", "_day", (cents - tolerance).alias("_low"), (cents + tolerance).alias("_high"),
        F.explode(F.array(period, period - 1)).alias("_period"),
    ).select("*", F.explode(F.sequence(band(F.col("_low")), band(F.col("_high")))).alias("_band")).repartition(partitions, *keys)
    # A claim has one current version, so an earlier date means another claim.
    match = (
        F.col("_earlier_cents").between(F.col("_low"), F.col("_high"))
        & (F.col("_earlier_day") < F.col("_day")) & (F.col("_earlier_day") >= F.col("_day") - days)
    )
    return probes.join(earlier, keys).where(match).select(
        "claim_id", "earlier_claim_id", "customer_id", "claim_type", (F.col("_day") - F.col("_earlier_day")).alias("days_apart"), "claim_amount", "earlier_claim_amount"
    )


def related_claim_groups(spark: SparkSession, root: str, hub: int = 50, as_of=AS_OF) -> DataFrame:
    """Connected components of claims sharing a medical provider or police report number, hub values ignored."""
    c = ClaimsModel(spark, root, as_of).current_claims
    edges = link_edges(c, "claim_id", ["medical_provider", "police_report_number"], hub)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.where(F.col("group_size") >= 2), "label").select(
        F.col("id").alias("claim_id"), F.col("label").alias("group_id"), F.col("group_size").cast("long")
    )


def claims_by_provider(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per medical provider (exact text, non-empty): claims, distinct customers, amount, mean score,
    claims firing any rule and high-risk claims, busiest first.

    A provider that appears on a large share of claims is a hub; this table
    shows which providers concentrate suspicious claims. One aggregation over
    the scored current claims, combined map-side.
    """
    f = ClaimsModel(spark, root, as_of).features.where(F.col("medical_provider").isNotNull() & (F.col("medical_provider") != ""))
    return f.groupBy("medical_provider").agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
        F.count_if(F.col("total_fraud_flags") >= 1).alias("flagged_claims"),
        F.count_if(F.col("fraud_score") >= 70).alias("high_risk_claims"),
    ).orderBy(F.col("claims").desc(), F.col("medical_provider"))
