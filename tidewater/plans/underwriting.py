"""Reviews of the insurance business: loss ratio, overpaid claims, the claims backlog and how well the fraud rules work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date
from tidewater.plans.claims_lifecycle import terms_in_force
from tidewater.plans.model import AS_OF, ClaimsModel

SCORE_THRESHOLDS = (10, 40, 70)


def _approved_claims(m: ClaimsModel) -> DataFrame:
    """Current claims with the money approved in their current outcome, if any."""
    return m.current_claims.select("claim_id", "policy_id", "claim_date").join(m.outcomes_now.select("claim_id", "approved_amount"), "claim_id", "left")


def monthly_loss_ratio(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Premium earned and claims money approved per month and policy type, to see where claims eat up the premium.

    A policy earns its premium in equal parts on each day of its term, up to ``as_of``. Policies are summed per term and
    type before they are spread over months.
    """
    m, today = ClaimsModel(spark, root, as_of), lit_date(as_of)
    last = F.date_sub("end_date", 1)
    terms = m.current_policies.where("end_date > start_date and premium_amount is not null").groupBy("policy_type", "start_date", "end_date").agg(F.sum("premium_amount").cast("double").alias("premium"))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(F.least(last, today), "month"), F.expr("interval 1 month"))
    spread = terms.where(F.col("start_date") <= today).withColumn("month_start", F.explode(months))
    days = F.datediff(F.least(last, today, F.last_day("month_start")), F.greatest("start_date", "month_start")) + 1
    earned = spread.select("month_start", "policy_type", (F.col("premium") * days / F.datediff("end_date", "start_date")).alias("earned"), F.lit(0).alias("claim"), F.lit(0).cast("decimal(12,2)").alias("approved"))
    claims = _approved_claims(m).where(F.col("claim_date") <= today).join(m.current_policies.select("policy_id", "policy_type"), "policy_id", "left").select(
        F.trunc("claim_date", "month").alias("month_start"), "policy_type", F.lit(0.0).alias("earned"), F.lit(1).alias("claim"), F.coalesce("approved_amount", F.lit(0)).cast("decimal(12,2)").alias("approved")
    )
    both = earned.unionByName(claims).groupBy("month_start", "policy_type").agg(
        F.sum("earned").alias("earned_premium"), F.sum("claim").alias("claims"), F.sum("approved").cast("decimal(22,2)").alias("approved_amount")
    )
    return both.withColumn("loss_ratio", F.when(F.col("earned_premium") > 0, F.col("approved_amount").cast("double") / F.col("earned_premium")))


def overpaid_claims(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Approved claims that the policy terms in force on the claim date didn't cover, wholly or partly, with the money to recover."""
    m = ClaimsModel(spark, root, as_of)
    paid = _approved_claims(m).where("approved_amount > 0")
    terms = terms_in_force(m.silver_policies).drop("valid_to", "is_current", "policy_type", "premium_amount")
    known = F.coalesce((F.col("valid_from") < F.date_add("claim_date", 1)) | F.col("valid_from").isNull() | F.col("claim_date").isNull(), F.lit(False))
    # The last version known by the claim date, else the first one there is.
    nearness = F.when(F.col("version").isNotNull(), F.when(known, F.col("version")).otherwise(-F.col("version")))
    chosen = paid.join(terms, "policy_id", "left").groupBy("claim_id", "policy_id", "claim_date", "approved_amount").agg(
        F.max_by(F.struct("version", "coverage_amount", "start_date", "end_date", "policy_status"), nearness).alias("terms")
    ).select("claim_id", "policy_id", "claim_date", "approved_amount", "terms.*")
    outside = (F.col("claim_date") < F.col("start_date")) | (F.col("claim_date") > F.col("end_date"))
    reason = F.when(F.col("version").isNull(), "NO_POLICY").when(~F.col("policy_status").eqNullSafe("Active"), "NOT_ACTIVE").when(outside, "OUTSIDE_PERIOD").otherwise("OVER_COVERAGE")
    limit = F.when(F.col("reason") == "OVER_COVERAGE", F.greatest("coverage_amount", F.when(F.col("coverage_amount").isNotNull(), 0))).otherwise(0)
    judged = chosen.withColumn("reason", reason).withColumn("covered_amount", limit.cast("decimal(12,2)"))
    over = judged.withColumn("overpaid_amount", (F.col("approved_amount") - F.col("covered_amount")).cast("decimal(13,2)")).where("overpaid_amount > 0")
    return over.select("claim_id", "policy_id", "version", "reason", "approved_amount", "covered_amount", "overpaid_amount")


def claims_backlog(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How many claims stood in each status at each month end, worth how much and how old, to see backlogs build up.

    A claim enters a status in one month and leaves it in another. These changes are summed per month and status, and
    their running totals are the standing claims, so no claim is repeated for the months it stands.
    """
    events = ClaimsModel(spark, root, as_of).typed_claims.where("claim_id is not null and ingestion_timestamp is not null")
    month, state = F.trunc("ingestion_timestamp", "month").alias("month"), F.struct("ingestion_timestamp", "event_hash", F.isnull("claim_status").alias("unknown"), "claim_status", F.coalesce("claim_amount", F.lit(0)).alias("amount"))
    monthly = events.groupBy("claim_id", month).agg(
        F.max(state).alias("state"), F.min(F.to_date("ingestion_timestamp")).alias("first_day")
    )
    claim = Window.partitionBy("claim_id").orderBy("month")
    first = F.unix_date(F.first("first_day").over(claim))
    stays = monthly.select("state.claim_status", "state.amount", first.alias("day"), "month", F.lead("month").over(claim).alias("until"))
    change = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("claims"), (F.col("amount") * sign).cast("decimal(13,2)").alias("amount"), (F.col("day") * sign).cast("bigint").alias("days"))
    changes = stays.select("claim_status", F.explode(F.array(change("month", 1), change("until", -1))).alias("change")).select("claim_status", "change.*")
    changes = changes.where(F.col("month") <= lit_date(as_of)).groupBy("claim_status", "month").agg(*[F.sum(c).alias(c) for c in ("claims", "amount", "days")])
    every = changes.groupBy("claim_status").agg(F.min("month").alias("since")).select("claim_status", F.explode(F.sequence("since", F.trunc(lit_date(as_of), "month"), F.expr("interval 1 month"))).alias("month"))
    filled = every.unionByName(changes, allowMissingColumns=True).groupBy("claim_status", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("claims", "amount", "days")])
    so_far = Window.partitionBy("claim_status").orderBy("month")
    standing = filled.select(F.last_day("month").alias("month_end"), "claim_status", *[F.sum(c).over(so_far).alias(c) for c in ("claims", "amount", "days")]).where("claims > 0")
    age = F.unix_date("month_end") - F.col("days") / F.col("claims")
    return standing.select("month_end", "claim_status", F.col("claims").cast("bigint"), F.col("amount").cast("decimal(22,2)").alias("claimed_amount"), age.alias("avg_age_days"))


def fraud_rule_backtest(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How well each fraud rule and each score threshold finds confirmed frauds, to retune weights and thresholds."""
    m = ClaimsModel(spark, root, as_of)
    judged = m.features.join(m.outcomes_now.where("fraud_confirmed is not null").select("claim_id", "fraud_confirmed"), "claim_id")
    signals = {f"rule{i}": F.col(f"rule{i}_fraud_flag") == 1 for i in range(1, 6)} | {f"score{t}": F.col("fraud_score") >= t for t in SCORE_THRESHOLDS}
    count = lambda name, hit: F.struct(F.lit(name).alias("signal"), F.count_if(hit).alias("flagged"), F.count_if(hit & F.col("fraud_confirmed")).alias("frauds"))
    totals = judged.agg(F.array(*[count(*s) for s in signals.items()]).alias("rows"), F.count(F.lit(1)).alias("claims"), F.count_if("fraud_confirmed").alias("all_frauds"))
    rows = totals.select(F.explode("rows").alias("row"), "claims", "all_frauds").select("row.*", "claims", "all_frauds")
    precision = F.try_divide(F.col("frauds").cast("double"), F.col("flagged"))
    return rows.select(
        "signal", "flagged", "frauds", (100 * precision).alias("precision_pct"), (100 * F.try_divide(F.col("frauds").cast("double"), F.col("all_frauds"))).alias("recall_pct"),
        F.try_divide(precision, F.try_divide(F.col("all_frauds").cast("double"), F.col("claims"))).alias("lift"),
    )
