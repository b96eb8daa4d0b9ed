"""Subscription revenue: recurring revenue, retention, unit economics and customer health.

A subscription is active on day d when start_date <= d and (end_date is null
or end_date > d); one ending before it starts is never active. Each
subscription is expanded to the month ends at which it is active (bounded by
the calendar), and every metric is an aggregate over that expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date
from tidewater.operators import reports
from tidewater.plans.commerce_model import AS_OF, CommerceModel
from tidewater.sources.tables import read_raw


def _active_on(day: Column) -> Column:
    s, e = F.col("start_date"), F.col("end_date")
    return (s <= day) & (e.isNull() | (e > day)) & (e.isNull() | (e >= s))


def _month_end_range(m: CommerceModel) -> tuple[dt.date | None, int]:
    lo = reports.scalars(m.subscriptions.agg(F.min("start_date").alias("lo"))).get("lo")
    if lo is None:
        return None, 0
    end = m.as_of
    return lo, (end.year - lo.year) * 12 + end.month - lo.month + 1


def active_month_ends(m: CommerceModel) -> tuple[DataFrame, DataFrame]:
    """(subscription rows exploded to each month end they are active at, the month-end spine)."""
    lo, n = _month_end_range(m)
    spine = m.spark.range(max(n, 0)).select(F.last_day(F.add_months(F.lit(lo), F.col("id").cast("int"))).alias("month_end")) if lo else m.spark.createDataFrame([], "month_end date")
    if not lo:
        return m.spark.createDataFrame([], "customer_id string, month_end date, fee decimal(12,2)"), spine
    first_me = F.last_day(F.col("start_date"))
    # The last month end before end_date: the day before end_date's month starts.
    last_me = F.when(F.col("end_date").isNull(), F.last_day(F.lit(m.as_of))).otherwise(F.date_sub(F.trunc("end_date", "month"), 1))
    last_me = F.least(last_me, F.last_day(F.lit(m.as_of)))
    # Each subscription becomes a row for every month, so they are dealt over a fixed number of tasks before. Later groups by customer stay where they are.
    tasks = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    valid = m.subscriptions.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))).repartition(tasks, "customer_id")
    n_months = F.months_between(F.trunc(last_me, "month"), F.trunc(first_me, "month")).cast("int")
    exploded = valid.select(
        "subscription_id", "customer_id", F.coalesce(F.col("monthly_fee"), F.lit(0).cast("decimal(12,2)")).alias("fee"),
        F.explode(F.transform(F.sequence(F.lit(0), n_months), lambda i: F.last_day(F.add_months(first_me, i)))).alias("month_end"),
    ).where(n_months >= 0)
    return exploded, spine


def recurring_revenue(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    active, spine = active_month_ends(m)
    per = active.groupBy("month_end").agg(
        F.sum("fee").alias("_mrr"), F.count(F.lit(1)).alias("_subs"), F.countDistinct("customer_id").alias("_cust")
    )
    j = spine.join(per, "month_end", "left")
    mrr = F.coalesce(F.col("_mrr"), F.lit(0)).cast("decimal(22,2)")
    return j.select(
        "month_end", mrr.alias("mrr"), (mrr * 12).cast("decimal(24,2)").alias("arr"),
        F.coalesce("_subs", F.lit(0)).cast("long").alias("active_subscriptions"),
        F.coalesce("_cust", F.lit(0)).cast("long").alias("active_customers"),
    )


def customer_mrr(m: CommerceModel) -> tuple[DataFrame, DataFrame]:
    active, spine = active_month_ends(m)
    return active.groupBy("customer_id", "month_end").agg(F.sum("fee").alias("mrr")), spine


def revenue_retention(spark: SparkSession, root: str, months: int = 12, as_of=AS_OF) -> DataFrame:
    """Net revenue retention and churn of each month-end cohort of paying customers after ``months`` months."""
    m = CommerceModel(spark, root, as_of)
    cm, spine = customer_mrr(m)
    # A month's revenue counts as that month's and as the start of the one `months` later; both meet in one group. Rows without a customer start only.
    later = F.when(F.col("mrr") > 0, F.last_day(F.add_months("month_end", months)))
    none = F.lit(None).cast(cm.schema["mrr"].dataType)
    now = F.struct("month_end", none.alias("_start"), F.when(F.col("customer_id").isNotNull(), F.col("mrr")).alias("_now"))
    start = F.struct(later.alias("month_end"), F.col("mrr").alias("_start"), none.alias("_now"))
    both = cm.select("customer_id", F.inline(F.array(now, start))).where(F.col("month_end").isNotNull())
    joined = both.groupBy("customer_id", "month_end").agg(F.max("_start").alias("_start"), F.max("_now").alias("_now")).where(F.col("_start").isNotNull())
    per = joined.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("starting_customers"),
        F.sum("_start").cast("decimal(22,2)").alias("starting_mrr"),
        F.coalesce(F.sum("_now"), F.lit(0)).cast("decimal(22,2)").alias("current_mrr"),
        F.count_if(F.coalesce(F.col("_now"), F.lit(0)) == 0).alias("_lost"),
    )
    eligible = spine.select("month_end", F.last_day(F.add_months("month_end", -months)).alias("_s")).join(
        spine.select(F.col("month_end").alias("_s")), "_s", "left_semi"
    )
    j = eligible.join(per, "month_end", "left")
    sc = F.coalesce(F.col("starting_customers"), F.lit(0))
    s_mrr = F.coalesce(F.col("starting_mrr"), F.lit(0).cast("decimal(22,2)"))
    c_mrr = F.coalesce(F.col("current_mrr"), F.lit(0).cast("decimal(22,2)"))
    return j.select(
        "month_end", sc.cast("long").alias("starting_customers"), s_mrr.alias("starting_mrr"), c_mrr.alias("current_mrr"),
        F.when(s_mrr != 0, F.lit(100.0) * c_mrr.cast("double") / s_mrr.cast("double")).alias("nrr_pct"),
        F.when(sc > 0, F.lit(100.0) * F.col("_lost") / sc.cast("double")).alias("churn_pct"),
    )


def unit_economics(spark: SparkSession, root: str, as_of=AS_OF, spend: DataFrame | None = None) -> DataFrame:
    """Per month end: new paying customers, MRR, revenue per customer, churn, lifetime value and acquisition cost.

    ``ltv`` = average MRR per active customer / monthly customer churn;
    ``cac`` = acquisition spend of the month, credit notes taken off, over new
    customers. ``spend`` (month, amount) replaces the table ``acquisition_spend``.
    """
    m = CommerceModel(spark, root, as_of)
    cm, spine = customer_mrr(m)
    paying = cm.where(F.col("mrr") > 0)
    first = paying.groupBy("customer_id").agg(F.min("month_end").alias("month_end")).groupBy("month_end").agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    cur = paying.select("customer_id", "month_end")
    prev = paying.select("customer_id", F.last_day(F.add_months("month_end", 1)).alias("month_end"))
    lost = prev.join(cur, ["customer_id", "month_end"], "left_anti").groupBy("month_end").agg(F.count(F.lit(1)).alias("_lost"))
    base = prev.groupBy("month_end").agg(F.count(F.lit(1)).alias("_prev"))
    per = paying.groupBy("month_end").agg(F.sum("mrr").alias("_mrr"), F.count(F.lit(1)).alias("_active"))
    j = spine.join(per, "month_end", "left").join(first, "month_end", "left").join(base, "month_end", "left").join(lost, "month_end", "left")
    spend = read_raw(spark, root, "acquisition_spend") if spend is None else spend
    j = j.join(spend.groupBy(F.last_day("month").alias("month_end")).agg(F.sum("amount").alias("_spend")), "month_end", "left")
    arpu = F.try_divide(F.col("_mrr").cast("double"), F.col("_active").cast("double"))
    churn = F.try_divide(F.coalesce(F.col("_lost"), F.lit(0)).cast("double"), F.col("_prev").cast("double"))
    return j.select(
        "month_end", F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        F.coalesce(F.col("_mrr"), F.lit(0)).cast("decimal(22,2)").alias("mrr"), arpu.alias("arpu"), churn.alias("monthly_churn"),
        F.when(churn > 0, arpu / churn).alias("ltv"),
        F.try_divide(F.col("_spend").cast("double"), F.col("new_customers").cast("double")).alias("cac"),
    )


def customer_health(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One point each for recent storefront use, steady use over three 30-day spans, and non-declining MRR."""
    m = CommerceModel(spark, root, as_of)
    end = m.as_of
    earlier = end - dt.timedelta(days=90)
    subs = m.subscriptions.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    fee = F.coalesce(F.col("monthly_fee"), F.lit(0))
    mrr = subs.groupBy("customer_id").agg(
        F.sum(F.when(_active_on(lit_date(end)), fee)).alias("mrr"),
        F.sum(F.when(_active_on(lit_date(earlier)), fee)).alias("_before"),
    ).where(F.col("mrr") > 0)
    day = F.to_date("ts")

    def span(k: int) -> Column:
        hi = end - dt.timedelta(days=30 * k)
        return day.between(F.lit(hi - dt.timedelta(days=29)), F.lit(hi))

    ev = m.web_events.where(F.col("user_id").isNotNull() & day.between(F.lit(end - dt.timedelta(days=89)), F.lit(end)))
    use = ev.groupBy(F.col("user_id").alias("customer_id")).agg(*[F.max(span(k).cast("int")).alias(f"_s{k}") for k in range(3)])
    j = mrr.join(use, "customer_id", "left")
    recent = F.coalesce(F.col("_s0") == 1, F.lit(False))
    steady = F.coalesce((F.col("_s0") == 1) & (F.col("_s1") == 1) & (F.col("_s2") == 1), F.lit(False))
    steady_mrr = F.col("mrr") >= F.coalesce(F.col("_before"), F.lit(0))
    return j.select(
        "customer_id", F.col("mrr").cast("decimal(22,2)").alias("mrr"), recent.alias("recent_use"), steady.alias("steady_use"),
        steady_mrr.alias("steady_mrr"),
        (recent.cast("int") + steady.cast("int") + steady_mrr.cast("int")).alias("health_score"),
    )
