"""Weighted fraud rules over current claims enriched with their current policy.

Each rule is data: a name, a 0/1 flag column and a weight. A null input makes
a rule's condition null, and a null condition gives flag 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_timestamp

# Keywords of rule 5, matched as substrings with ASCII case ignored.
FRAUD_KEYWORDS = ("accidental", "intentional", "third party", "gang related")

# Rule weights: over coverage, claim velocity, young high claim, no police report, keywords.
RULE_WEIGHTS = (30, 20, 15, 25, 10)

# Score bands, highest first.
RISK_BANDS = ((70, "HIGH_RISK"), (40, "MEDIUM_RISK"), (10, "LOW_RISK"))
NO_RISK = "NO_RISK"

POLICY_FIELDS = ["policy_type", "coverage_amount", "premium_amount", "customer_age", "prior_claims_count"]


@dataclass(frozen=True)
class RuleParams:
    window_days: int = 90
    velocity_limit: int = 3
    young_age: int = 25
    coverage_share: Decimal = Decimal("0.8")
    report_amount: Decimal = Decimal("50000")
    keywords: tuple[str, ...] = FRAUD_KEYWORDS


def enrich_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Left join of claims to policy attributes; unknown policies keep null policy fields.

    ``policies`` must hold one row per policy_id (the current versions).
    Small policy tables are broadcast by adaptive execution at run time; a
    policy holding a large share of claims is split by the skew-join rule.
    """
    return claims.join(policies.select("policy_id", *POLICY_FIELDS), "policy_id", "left")


def claims_in_window(claims: DataFrame, days: int = 90) -> DataFrame:
    """Adds ``claims_in_90days``: claims on the same policy dated d - days .. d, itself and same-day peers included.

    The count is taken over (policy, date) pre-aggregates, so the window for
    one policy holds at most one row per distinct date, however many claims a
    busy policy has. Null policy or date gives null.
    """
    keyed = claims.where(F.col("policy_id").isNotNull() & F.col("claim_date").isNotNull())
    daily = keyed.groupBy("policy_id", "claim_date").agg(F.count(F.lit(1)).alias("_day_n"))
    frame = Window.partitionBy("policy_id").orderBy(F.unix_date("claim_date")).rangeBetween(-days, 0)
    counted = daily.select("policy_id", "claim_date", F.sum("_day_n").over(frame).cast("long").alias("claims_in_90days"))
    return claims.join(counted, ["policy_id", "claim_date"], "left")


def flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def keyword_pattern(keywords) -> str:
    return "(?i)(" + "|".join(re.escape(k) for k in keywords) + ")"


def rule_columns(p: RuleParams = RuleParams()) -> dict[str, Column]:
    amount, coverage = F.col("claim_amount"), F.col("coverage_amount")
    return {
        "rule1_fraud_flag": flag(amount > coverage),
        "rule2_fraud_flag": flag(F.col("claims_in_90days") > p.velocity_limit),
        "rule3_fraud_flag": flag((F.col("customer_age") < p.young_age) & (amount > coverage * F.lit(p.coverage_share))),
        "rule4_fraud_flag": flag(
            (F.col("claim_type") == "Auto") & (amount > F.lit(p.report_amount)) & F.col("police_report_number").isNull()
        ),
        "rule5_fraud_flag": flag(F.col("claim_description").rlike(keyword_pattern(p.keywords))),
    }


RULE_FLAGS = [f"rule{i}_fraud_flag" for i in range(1, 6)]


def apply_rules(enriched: DataFrame, p: RuleParams = RuleParams()) -> DataFrame:
    """The five 0/1 flags, their total and the two count-based risk flags."""
    flagged = enriched.withColumns(rule_columns(p))
    total = sum((F.col(c) for c in RULE_FLAGS[1:]), F.col(RULE_FLAGS[0])).cast("int")
    return flagged.withColumn("total_fraud_flags", total).withColumns(
        {
            "is_fraud_high_risk": F.col("total_fraud_flags") >= 3,
            "is_fraud_medium_risk": F.col("total_fraud_flags").between(1, 2),
        }
    )


def fraud_score(weights=RULE_WEIGHTS) -> Column:
    return sum((F.col(c) * w for c, w in zip(RULE_FLAGS[1:], weights[1:])), F.col(RULE_FLAGS[0]) * weights[0]).cast("int")


def risk_category(score: Column, bands=RISK_BANDS) -> Column:
    out = None
    for threshold, name in bands:
        out = F.when(score >= threshold, name) if out is None else out.when(score >= threshold, name)
    return out.otherwise(NO_RISK)


def rule_features(claims: DataFrame, policies: DataFrame, p: RuleParams = RuleParams(), count_after_join: bool = False) -> DataFrame:
    """Claims with window count, policy attributes, flags, score and category.

    The 90-day count is taken over the claims before they meet their policy,
    or, with ``count_after_join``, over the joined rows (one per claim and
    policy row), which is how scores over all policy versions are counted.
    """
    if count_after_join:
        enriched = claims_in_window(enrich_claims(claims, policies), p.window_days)
    else:
        enriched = enrich_claims(claims_in_window(claims, p.window_days), policies)
    flagged = apply_rules(enriched, p)
    scored = flagged.withColumn("fraud_score", fraud_score())
    return scored.withColumn("fraud_risk_category", risk_category(F.col("fraud_score")))


def fraud_features(features: DataFrame) -> DataFrame:
    coverage = F.col("coverage_amount")
    ratio = F.when(coverage != 0, F.col("claim_amount").cast("double") / coverage.cast("double"))
    return features.select(
        "claim_id", "policy_id", "claim_amount", "coverage_amount", "premium_amount", "customer_age",
        "prior_claims_count", F.col("claims_in_90days").cast("long").alias("claims_in_90days"), *RULE_FLAGS,
        "total_fraud_flags", "is_fraud_high_risk", "is_fraud_medium_risk", ratio.alias("claim_to_coverage_ratio"),
    )


def flagged_claims(features: DataFrame) -> DataFrame:
    return features.where(F.col("total_fraud_flags") >= 1).select(
        "claim_id", "claim_amount", *RULE_FLAGS, "total_fraud_flags", "is_fraud_high_risk"
    )


def score_table(features: DataFrame, as_of) -> DataFrame:
    """The gold fraud-score rows."""
    return features.select(
        "claim_id", "policy_id", "claim_amount", "fraud_score", "fraud_risk_category", "total_fraud_flags",
        lit_timestamp(as_of).alias("fraud_detection_timestamp"), F.lit("PRODUCTION").alias("model_version"),
    )


def fraud_summary(scores: DataFrame) -> DataFrame:
    """Per risk category: claim count, fractional mean score and total amount."""
    return scores.groupBy("fraud_risk_category").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg(F.col("fraud_score").cast("double")).alias("avg_fraud_score"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_claim_amount"),
    )


def top_high_risk(scores: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring HIGH_RISK claims, ties by claim_id; a top-k, not a global sort."""
    top = scores.where(F.col("fraud_risk_category") == "HIGH_RISK").orderBy(
        F.col("fraud_score").desc(), F.col("claim_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("fraud_score").desc(), F.col("claim_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "claim_id", "claim_amount", "fraud_score"
    )
