"""Insurance dashboard tables: one function per visual, each returning the table behind it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date, lit_date, lit_timestamp, same_day_last_year
from tidewater.operators import reports
from tidewater.operators.dedupe import latest_by
from tidewater.operators.running import ranks
from tidewater.operators.warehouse import APPROVED_STATUSES, HIGH_RISK_SCORE, OPEN_STATUSES
from tidewater.plans.model import AS_OF, ClaimsModel
from tidewater.sources.tables import read_raw

STATUSES = ("Filed", "Under Review", "Approved", "Rejected", "Paid")
RESOLVED_STATUSES = ("Approved", "Rejected", "Paid")


def _mean(c) -> F.Column:
    return F.avg(F.col(c).cast("double"))


def high_risk_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    now = lit_timestamp(as_of)
    is_open = F.col("claim_status").isin(*OPEN_STATUSES)
    recent = F.col("fraud_confirmed") & (F.col("confirmed_at") > now - F.expr("INTERVAL 24 HOURS")) & (F.col("confirmed_at") <= now)
    return fw.agg(
        F.count_if(is_open & (F.col("fraud_score") >= HIGH_RISK_SCORE)).alias("open_high_risk_claims"),
        F.count_if(recent).alias("confirmed_last_24h"),
        F.avg(F.when(is_open, F.col("fraud_score").cast("double"))).alias("avg_open_fraud_score"),
    )


def risk_category_mix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fact = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact
    per = fact.groupBy("fraud_risk_category").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount")
    )
    return per.withColumn("share_pct", reports.share_pct("claim_count"))


def fraud_score_histogram(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Ten 10-point bins; a score of 100 joins the 90 bin; empty bins kept."""
    fact = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact
    binned = fact.where(F.col("fraud_score").isNotNull()).select(
        F.least((F.floor(F.col("fraud_score") / 10) * 10).cast("int"), F.lit(90)).alias("bin_start")
    )
    counts = binned.groupBy("bin_start").agg(F.count(F.lit(1)).alias("claim_count"))
    spine = spark.range(10).select((F.col("id") * 10).cast("int").alias("bin_start"))
    return spine.join(counts, "bin_start", "left").select(
        "bin_start", (F.col("bin_start") + 10).cast("int").alias("bin_end"), F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count")
    )


def fraud_alert_timeline(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90, avg_days: int = 7) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    end = as_date(as_of)
    first = end - dt.timedelta(days=days - 1)
    lead_in = first - dt.timedelta(days=avg_days - 1)
    series = reports.daily_series(
        spark, fw, "claim_date", lead_in, end,
        {"high_risk_count": F.count_if(F.col("fraud_score") >= HIGH_RISK_SCORE)}, {"high_risk_count": F.lit(0)}, "claim_date",
    )
    series = series.withColumn("moving_avg_7d", reports.trailing_mean("high_risk_count", "claim_date", avg_days))
    return series.where(F.col("claim_date") >= F.lit(first)).select(
        "claim_date", F.col("high_risk_count").cast("long").alias("high_risk_count"), "moving_avg_7d"
    )


def investigator_workload(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    status = F.col("claim_status")
    return (
        fw.where(F.col("investigator").isNotNull())
        .groupBy("investigator")
        .agg(
            F.count(F.lit(1)).alias("assigned"),
            F.count_if(status.isin(*RESOLVED_STATUSES)).alias("resolved"),
            F.count_if(status.isin(*OPEN_STATUSES)).alias("pending"),
        )
        .orderBy(F.col("pending").desc(), F.col("investigator"))
    )


def _customer_scores(m: ClaimsModel) -> DataFrame:
    """Per customer key: claim count and score sums, aggregated before any join to the dimension."""
    return m.fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("fraud_score").cast("double")).alias("_score_sum"),
        F.count("fraud_score").alias("_score_n"),
    )


def customer_risk_distribution(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    p = F.col("prior_claims_count")
    tier = F.when(p >= 3, "3+").when(p >= 1, "1-2").otherwise("0")
    joined = m.dim_customer.select("customer_key", "prior_claims_count").join(_customer_scores(m), "customer_key", "left")
    per = joined.groupBy(tier.alias("tier")).agg(
        F.countDistinct("customer_key").alias("customers"),
        F.try_divide(F.sum("_score_sum"), F.sum("_score_n").cast("double")).alias("avg_fraud_score"),
    )
    return per.select("tier", "customers", reports.share_pct("customers").alias("share_pct"), "avg_fraud_score")


def claims_by_segment_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Claim counts by customer risk tier x status, one column per status (a conditional-count pivot)."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    joined = m.fact.join(m.dim_customer.select("customer_key", "risk_tier"), "customer_key", "left")
    s = F.col("claim_status")
    cols = {name.lower().replace(" ", "_"): F.count_if(s == name) for name in STATUSES}
    return joined.groupBy("risk_tier").agg(
        *[c.alias(k) for k, c in cols.items()],
        F.count_if(s.isNull() | ~s.isin(*STATUSES)).alias("other_status"),
    )


def _with_policy_type(m: ClaimsModel) -> DataFrame:
    return m.fact_wide.join(m.dim_policy.select("policy_key", "policy_type"), "policy_key", "left")


def fraud_score_by_policy_type(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    per = _with_policy_type(m).groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        _mean("fraud_score").alias("avg_fraud_score"),
        F.sum(F.col("fraud_score").cast("double")).alias("_s"),
        F.count("fraud_score").alias("_c"),
    )
    everyone = Window.partitionBy(F.lit(1))
    return per.select(
        "policy_type", "claim_count", "avg_fraud_score",
        (F.sum("_s").over(everyone) / F.sum("_c").over(everyone).cast("double")).alias("overall_avg_fraud_score"),
    )


def customer_claim_heatmap(spark: SparkSession, root: str, k: int = 50, as_of=AS_OF) -> DataFrame:
    """Monthly claims of the k most frequent claimants, zero-filled, with sudden rises marked."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    dates = F.broadcast(m.dim_date.select(F.col("date_key").alias("claim_date_key")))
    rows = m.fact_wide.where(F.col("customer_key").isNotNull()).join(dates, "claim_date_key").select(
        "customer_key", F.trunc("claim_date", "month").alias("month_start")
    )
    per_customer = rows.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    named = per_customer.join(m.dim_customer.select("customer_key", "customer_id"), "customer_key")
    top = reports.top_k(named, [F.col("n").desc(), F.col("customer_id").asc()], k).select("customer_key", "customer_id")
    b = reports.scalars(rows.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")))
    counts = rows.join(top.select("customer_key"), "customer_key").groupBy("customer_key", "month_start").agg(
        F.count(F.lit(1)).alias("claim_count")
    )
    months = F.sequence(F.lit(b.get("lo")).cast("date"), F.lit(b.get("hi")).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = top.select("customer_key", "customer_id", F.explode(months).alias("month_start"))
    filled = grid.join(counts, ["customer_key", "month_start"], "left").withColumn(
        "claim_count", F.coalesce("claim_count", F.lit(0)).cast("long")
    )
    prev3 = Window.partitionBy("customer_key").orderBy("month_start").rowsBetween(-3, -1)
    prior_mean = F.coalesce(F.sum("claim_count").over(prev3), F.lit(0)).cast("double") / 3.0
    return filled.select(
        "customer_id", "month_start", "claim_count",
        ((F.col("claim_count") >= 2) & (F.col("claim_count") > 2 * prior_mean)).alias("sudden_rise"),
    )


def risk_by_age_group(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    base = _with_policy_type(m).join(m.dim_customer.select("customer_key", "age"), "customer_key", "left")
    corr = base.where(F.col("age").isNotNull()).agg(F.corr(F.col("age").cast("double"), F.col("fraud_score").cast("double")).alias("c"))
    per = base.groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "policy_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        _mean("fraud_score").alias("avg_fraud_score"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_amount"),
    )
    value = corr.first()["c"]
    return per.withColumn("age_score_corr", F.lit(value).cast("double"))


def prior_claims_regression(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    base = m.fact.join(m.dim_customer.select("customer_key", "prior_claims_count"), "customer_key").where(
        F.col("prior_claims_count").isNotNull()
    )
    per = base.groupBy("prior_claims_count").agg(F.count(F.lit(1)).alias("claim_count"), _mean("fraud_score").alias("avg_fraud_score"))
    everyone = Window.partitionBy(F.lit(1))
    x, y = F.col("prior_claims_count").cast("double"), F.col("avg_fraud_score")
    distinct_x = F.count(F.lit(1)).over(everyone)
    fit = per.select(
        "prior_claims_count", "claim_count", "avg_fraud_score",
        F.regr_slope(y, x).over(everyone).alias("slope"),
        F.regr_intercept(y, x).over(everyone).alias("intercept"),
        F.regr_r2(y, x).over(everyone).alias("r2"),
        distinct_x.alias("_n"),
    )
    return fit.select(
        "prior_claims_count", "claim_count", "avg_fraud_score",
        *[F.when(F.col("_n") >= 2, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")],
    )


def daily_claim_volume(spark: SparkSession, root: str, as_of=AS_OF, target: int = 100, days: int = 30) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    end = as_date(as_of)
    first = end - dt.timedelta(days=days - 1)
    series = reports.daily_series(
        spark, fw, "claim_date", first - dt.timedelta(days=1), end,
        {"claim_count": F.count(F.lit(1))}, {"claim_count": F.lit(0)}, "claim_date",
    )
    prior = F.lag("claim_count").over(reports.series_window("claim_date"))
    return series.select(
        "claim_date", F.col("claim_count").cast("long").alias("claim_count"),
        (F.col("claim_count") - prior).cast("long").alias("change_vs_prior_day"),
        (F.col("claim_count") - F.lit(target)).cast("long").alias("gap_to_target"),
    ).where(F.col("claim_date") >= F.lit(first))


def processing_time_gauge(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    today = lit_date(as_of)
    per = _with_policy_type(m).groupBy("policy_type").agg(
        F.avg(F.when(F.col("processing_date") == today, F.col("processing_days").cast("double"))).alias("today_avg_days"),
        _mean("processing_days").alias("type_avg_days"),
    )
    t = F.col("today_avg_days")
    return per.withColumn("status", F.when(t.isNull(), None).when(t < 14, "green").when(t < 21, "yellow").otherwise("red"))


def _status_counts(fact: DataFrame) -> DataFrame:
    s = F.col("claim_status")
    return fact.agg(*[F.count_if(s == name).alias(name) for name in STATUSES])


def _stage(order: int, name: str, count) -> F.Column:
    return F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), count.cast("long").alias("claim_count"))


def _step(order: int, name: str, delta) -> F.Column:
    return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"), delta.cast("long").alias("delta"))


def claims_funnel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Filed < Under Review < Approved or Rejected; Paid implies Approved."""
    c = _status_counts(ClaimsModel(spark, root, as_of, surrogate_keys=False).fact)
    filed = sum((F.col(n) for n in STATUSES[1:]), F.col(STATUSES[0]))
    stages = F.array(
        _stage(1, "Filed", filed),
        _stage(2, "Under Review", filed - F.col("Filed")),
        _stage(3, "Approved", F.col("Approved") + F.col("Paid")),
        _stage(4, "Rejected", F.col("Rejected")),
        _stage(5, "Paid", F.col("Paid")),
    )
    rows = c.select(filed.alias("_filed"), F.explode(stages).alias("s"))
    return rows.select(
        F.col("s.stage_order").cast("int").alias("stage_order"), F.col("s.stage").alias("stage"),
        F.col("s.claim_count").cast("long").alias("claim_count"),
        F.try_divide(F.lit(100.0) * F.col("s.claim_count"), F.col("_filed").cast("double")).alias("pct_of_filed"),
    )


def claim_status_waterfall(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    c = _status_counts(ClaimsModel(spark, root, as_of, surrogate_keys=False).fact)
    total = sum((F.col(n) for n in STATUSES[1:]), F.col(STATUSES[0]))
    steps = F.array(
        _step(1, "Total filed", total),
        *[_step(i + 2, n, -F.col(n)) for i, n in enumerate(STATUSES[1:])],
        _step(6, "Still filed", F.lit(None)),
    )
    rows = c.select(F.explode(steps).alias("s")).select(
        F.col("s.step_order").cast("int").alias("step_order"), F.col("s.step").alias("step"), F.col("s.delta").alias("delta")
    )
    w = reports.series_window("step_order").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("running_total", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long"))


def sla_by_policy_type(spark: SparkSession, root: str, on_time_days: int = 14, target_pct: float = 90.0, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    d = F.col("processing_days")
    per = _with_policy_type(m).groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(d <= on_time_days).alias("_on"),
        F.count_if(d > on_time_days).alias("_late"),
    )
    n = F.col("claim_count").cast("double")
    return per.select(
        "policy_type", "claim_count",
        (F.lit(100.0) * F.col("_on") / n).alias("on_time_pct"),
        (F.lit(100.0) * F.col("_late") / n).alias("late_pct"),
        (F.lit(100.0) * F.col("_on") / n >= F.lit(float(target_pct))).alias("meets_target"),
    )


def weekly_approval_rate(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Weekly approval rate overall and per claim type, as two grouping sets of one aggregate."""
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    dates = F.broadcast(m.dim_date.select(F.col("date_key").alias("claim_date_key"), "year", "week"))
    types = F.broadcast(m.dim_claim_type.select("claim_type_key", F.col("claim_type").alias("dim_claim_type")))
    base = m.fact.join(dates, "claim_date_key").join(types, "claim_type_key", "left")
    s = F.col("claim_status")
    agg = base.groupingSets([["year", "week", "dim_claim_type"], ["year", "week"]], "year", "week", "dim_claim_type").agg(
        F.count_if(s.isin(*APPROVED_STATUSES)).alias("_ok"),
        F.count_if(s == "Rejected").alias("_no"),
        F.grouping("dim_claim_type").alias("_g"),
    )
    decided = F.col("_ok") + F.col("_no")
    out = agg.select(
        "year", "week", F.when(F.col("_g") == 0, F.col("dim_claim_type")).alias("claim_type"), (F.col("_g") == 1).alias("is_total"),
        decided.cast("long").alias("decided"), F.try_divide(F.col("_ok").cast("double"), decided.cast("double")).alias("approval_rate"),
    )
    return out.where(F.col("is_total") | F.col("claim_type").isNotNull())


def cost_impact(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    per = _with_policy_type(m).groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_claimed"),
        F.sum("approved_amount").cast("decimal(22,2)").alias("total_approved"),
        _mean("processing_cost").alias("avg_processing_cost"),
        F.sum("processing_cost").alias("_cost"),
    )
    allin = F.coalesce(F.col("total_approved"), F.lit(0)).cast("double") + F.coalesce(F.col("_cost"), F.lit(0)).cast("double")
    return per.select(
        "policy_type", "claim_count", "total_claimed", "total_approved", "avg_processing_cost",
        (allin / F.col("claim_count").cast("double")).alias("cost_per_claim"),
    )


def claims_executive_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    end = as_date(as_of)
    month = fw.where(F.col("claim_date").between(F.lit(end.replace(day=1)), F.lit(end)))
    fraud = F.col("fraud_confirmed")
    return month.agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("claim_value"),
        F.count_if(fraud).alias("fraud_cases"),
        F.try_divide(F.lit(100.0) * F.count_if(fraud & (F.col("claim_status") == "Rejected")), F.count_if(fraud).cast("double")).alias(
            "prevention_rate"
        ),
        _mean("processing_days").alias("avg_processing_days"),
    )


def claims_trailing_year(spark: SparkSession, root: str, as_of=AS_OF, months: int = 12) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    end = as_date(as_of).replace(day=1)
    months_back = end.year * 12 + end.month - 1 - (months + 11)  # the first month shown needs the one a year before it
    start = end.replace(year=months_back // 12, month=months_back % 12 + 1)
    first_shown = F.add_months(F.lit(end), -(months - 1))
    series = reports.monthly_series(
        spark, fw, F.trunc("claim_date", "month"), start, end,
        {"claim_count": F.count(F.lit(1)), "avg_fraud_score": _mean("fraud_score")}, {"claim_count": F.lit(0)},
    )
    w = reports.series_window("month_start")
    return series.select(
        "month_start", F.col("claim_count").cast("long").alias("claim_count"), "avg_fraud_score",
        F.lag("claim_count", 12).over(w).cast("long").alias("prior_year_count"),
        F.lag("avg_fraud_score", 12).over(w).alias("prior_year_avg_score"),
    ).where(F.col("month_start") >= first_shown)


def fraud_effectiveness(spark: SparkSession, root: str, benchmark_pct: float = 10.0, as_of=AS_OF) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    per = fw.where(F.col("claim_date").isNotNull()).groupBy(F.trunc("claim_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("claims"),
        (F.lit(100.0) * F.count_if(F.col("total_fraud_flags") >= 1) / F.count(F.lit(1))).alias("flagged_pct"),
    )
    w = reports.series_window("month_start")
    prev_month, prev_pct = F.lag("month_start").over(w), F.lag("flagged_pct").over(w)
    adjacent = prev_month == F.add_months(F.col("month_start"), -1)
    return per.select(
        "month_start", "claims", "flagged_pct",
        (F.col("flagged_pct") - F.lit(float(benchmark_pct))).alias("vs_benchmark"),
        F.when(adjacent, F.signum(F.col("flagged_pct") - prev_pct).cast("int")).alias("trend"),
    )


def policy_type_mix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    dp = ClaimsModel(spark, root, as_of, surrogate_keys=False).dim_policy
    per = dp.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("policy_count"), F.sum("coverage_amount").cast("decimal(22,2)").alias("total_coverage")
    )
    return per.select("policy_type", "policy_count", reports.share_pct("policy_count").alias("share_pct"), "total_coverage")


def regional_fraud_rate(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = ClaimsModel(spark, root, as_of, surrogate_keys=False)
    base = m.fact.join(m.dim_customer.select("customer_key", "location"), "customer_key", "left")
    per = base.groupBy("location").agg(
        F.count(F.lit(1)).alias("claim_count"),
        (F.lit(100.0) * F.count_if(F.col("fraud_confirmed")) / F.count(F.lit(1))).alias("fraud_rate"),
    )
    return ranks(per, "fraud_rate", "rate_rank", descending=True).withColumn("rate_rank", F.col("rate_rank").cast("int"))


def claimant_nps(surveys: DataFrame, as_of=AS_OF) -> DataFrame:
    """Net promoter score of claimants as one row: the share scoring 9 or 10 minus the share scoring 0 to 6, times 100.

    Each claim counts with its latest valid answer up to ``as_of``; answers that name no claim count one by one.
    """
    valid = surveys.where(F.col("score").between(0, 10) & (F.col("survey_date") <= lit_date(as_of)))
    answers = latest_by(valid.withColumn("about", F.coalesce("claim_id", "response_id")), ["about"], [F.col("survey_date"), F.col("response_id")])
    return answers.agg((100 * F.avg(F.when(F.col("score") >= 9, 1.0).when(F.col("score") <= 6, -1.0).otherwise(0.0))).alias("nps"))


def department_scorecard(
    spark: SparkSession, root: str, as_of=AS_OF, on_time_days: int = 14, targets: DataFrame | None = None
) -> DataFrame:
    """Claims department scorecard: each metric against a target, with a traffic light.

    Metrics: SLA met (share of claims processed within ``on_time_days``), confirmed fraud cases, claimant satisfaction
    (net promoter score) and cost per claim (approved plus processing cost). ``targets`` (metric, target, warn,
    higher_is_better) replaces the table ``department_targets``; a metric without a target has no light.
    """
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    n = F.count(F.lit(1)).cast("double")
    cost = F.coalesce(F.sum("approved_amount"), F.lit(0)) + F.coalesce(F.sum("processing_cost"), F.lit(0))
    claims = fw.agg(
        F.try_divide(100.0 * F.count_if(F.col("processing_days") <= on_time_days), n).alias("sla_met_pct"),
        F.count_if(F.col("fraud_confirmed")).cast("double").alias("fraud_cases"),
        F.try_divide(cost.cast("double"), n).alias("cost_per_claim"),
    )
    kpi = reports.side_by_side(claims, claimant_nps(read_raw(spark, root, "claimant_surveys"), as_of))
    values = kpi.unpivot([], kpi.columns, "metric", "value")
    joined = values.join(read_raw(spark, root, "department_targets") if targets is None else targets, "metric", "left")
    light = reports.traffic_light(F.col("value"), F.col("target"), F.col("warn"), F.col("higher_is_better"))
    return joined.select(
        "metric", "value", F.col("target").cast("double").alias("target"), F.col("warn").cast("double").alias("warn"),
        "higher_is_better", F.when(F.col("target").isNotNull(), light).alias("status"),
    )


def claims_year_over_year(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    end = as_date(as_of)
    start = end.replace(month=1, day=1)
    last_end, last_start = same_day_last_year(end), start.replace(year=start.year - 1)
    d = F.col("claim_date")
    this = d.between(F.lit(start), F.lit(end))
    last = d.between(F.lit(last_start), F.lit(last_end))
    scoped = fw.where(this | last)

    def period(cond):
        return [
            F.count_if(cond).cast("double"),
            F.sum(F.when(cond, F.col("claim_amount"))).cast("double"),
            F.count_if(cond & F.col("fraud_confirmed")).cast("double"),
            F.avg(F.when(cond, F.col("processing_days").cast("double"))),
        ]

    metrics = ["claims", "claim_amount", "fraud_cases", "avg_processing_days"]
    a, b = period(this), period(last)
    row = scoped.agg(*[x.alias(f"t_{i}") for i, x in enumerate(a)], *[x.alias(f"l_{i}") for i, x in enumerate(b)])
    long = row.select(
        F.explode(F.array(*[F.struct(F.lit(mname).alias("metric"), F.col(f"t_{i}").alias("this_period"), F.col(f"l_{i}").alias("last_period")) for i, mname in enumerate(metrics)])).alias("m")
    ).select("m.*")
    change = F.when(F.col("last_period") != 0, F.lit(100.0) * (F.col("this_period") - F.col("last_period")) / F.col("last_period"))
    return long.withColumn("change_pct", change)


def claims_for_team(spark: SparkSession, root: str, teams=("SIU-1",), as_of=AS_OF) -> DataFrame:
    """Entitlement filter: claims whose current outcome's team is one of ``teams``."""
    fw = ClaimsModel(spark, root, as_of, surrogate_keys=False).fact_wide
    allowed = spark.createDataFrame([(t,) for t in teams], "team string")
    return fw.join(F.broadcast(allowed), "team", "left_semi").select("claim_id", "team", "investigator", "claim_status", "fraud_score")
