"""Commerce dashboard tables and gold marts: sales, customers, inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date, lit_date, same_day_last_year
from tidewater.operators import reports
from tidewater.operators.running import ranks
from tidewater.operators.stats import quantile_columns
from tidewater.plans.commerce_model import AS_OF, CommerceModel
from tidewater.plans.publish import output_dir, publish_table
from tidewater.sources import sinks

# Payment methods reported by name; every other value, null included, is Other.
PAYMENT_METHODS = ("Credit Card", "PayPal", "Bank Transfer")
OTHER_METHOD = "Other"


def _money(c: Column) -> Column:
    return c.cast("decimal(22,2)")


def _periods(as_of) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """This year to date and the same dates a year earlier."""
    end = as_date(as_of)
    start = end.replace(month=1, day=1)
    return start, end, start.replace(year=start.year - 1), same_day_last_year(end)


def _between(c: str, lo, hi) -> Column:
    return F.col(c).between(F.lit(lo), F.lit(hi))


def sales_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    s, e, ls, le = _periods(as_of)
    this, last = _between("order_date", s, e), _between("order_date", ls, le)
    row = o.where(this | last).agg(
        _money(F.sum(F.when(this, F.col("order_amount")))).alias("ytd_revenue"),
        F.count_if(this).alias("ytd_orders"),
        _money(F.sum(F.when(last, F.col("order_amount")))).alias("last_ytd_revenue"),
    )
    return row.select(
        "ytd_revenue", "ytd_orders",
        F.try_divide(F.col("ytd_revenue").cast("double"), F.col("ytd_orders").cast("double")).alias("avg_order_value"),
        "last_ytd_revenue",
        F.when(F.col("last_ytd_revenue") != 0, F.lit(100.0) * (F.col("ytd_revenue") - F.col("last_ytd_revenue")).cast("double") / F.col("last_ytd_revenue").cast("double")).alias("revenue_growth_pct"),
    )


def daily_sales_trend(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    end = as_date(as_of)
    first = end - dt.timedelta(days=days - 1)
    series = reports.daily_series(
        spark, o, "order_date", first - dt.timedelta(days=6), end,
        {"revenue": _money(F.sum("order_amount")), "orders": F.count(F.lit(1))},
        {"revenue": F.lit(0).cast("decimal(22,2)"), "orders": F.lit(0)}, "order_date",
    )
    series = series.withColumn("moving_avg_7d", reports.trailing_mean("revenue", "order_date", 7))
    return series.where(F.col("order_date") >= F.lit(first)).select(
        "order_date", "revenue", F.col("orders").cast("long"), "moving_avg_7d"
    )


def revenue_by_country(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    return o.groupBy("shipping_country").agg(_money(F.sum("order_amount")).alias("revenue"), F.count(F.lit(1)).alias("orders"))


def _customer_spend(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        _money(F.sum("order_amount")).alias("lifetime_spend"), F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order")
    )


def top_customers(spark: SparkSession, root: str, k: int = 10, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    top = reports.top_k(_customer_spend(m.orders), [F.col("lifetime_spend").desc(), F.col("customer_id").asc()], k)
    named = top.join(m.customers.select("customer_id", "full_name"), "customer_id", "left")
    return named.select("position", "customer_id", "full_name", "lifetime_spend", "orders")


def commerce_measures(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Revenue, average order value, known-customer revenue and repeat rate per order month.

    Orders are first reduced to one row per (month, customer); the month
    aggregate then runs over those rows.
    """
    m = CommerceModel(spark, root, as_of)
    known = m.customers.select("customer_id").withColumn("_known", F.lit(True))
    o = m.orders.join(known, "customer_id", "left")
    per_cm = o.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("order_amount").alias("_rev"),
        F.sum(F.when(F.col("_known"), F.col("order_amount"))).alias("_known_rev"),
    )
    return per_cm.groupBy("order_year", "order_month").agg(
        _money(F.sum("_rev")).alias("total_revenue"),
        (F.sum("_rev").cast("double") / F.sum("_n").cast("double")).alias("avg_order_value"),
        _money(F.sum("_known_rev")).alias("known_customer_revenue"),
        (F.count_if(F.col("_n") > 1).cast("double") / F.count(F.lit(1)).cast("double")).alias("repeat_customer_rate"),
    )


def order_status_mix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    per = o.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return per.withColumn("share_pct", reports.share_pct("orders"))


def payment_method_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    method = F.when(F.col("payment_method").isin(*PAYMENT_METHODS), F.col("payment_method")).otherwise(OTHER_METHOD)
    keyed = o.select(F.trunc("order_date", "month").alias("month_start"), method.alias("method"), "order_amount")
    per = keyed.groupBy("month_start", "method").agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("order_amount")).alias("revenue"))
    bounds = keyed.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = reports_months(bounds)
    grid = months.select("month_start", F.explode(F.array(*[F.lit(x) for x in (*PAYMENT_METHODS, OTHER_METHOD)])).alias("method"))
    filled = grid.join(per, ["month_start", "method"], "left").select(
        "month_start", "method", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.partitionBy("method").orderBy("month_start"))
    return filled.withColumn("revenue_change", (F.col("revenue") - prev).cast("decimal(23,2)"))


def reports_months(bounds: DataFrame, lo: str = "lo", hi: str = "hi", name: str = "month_start") -> DataFrame:
    """Month starts between two month starts of a one-row frame, computed on the cluster."""
    return bounds.where(F.col(lo).isNotNull()).select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 MONTH"))).alias(name))


def _lines_with_products(m: CommerceModel) -> DataFrame:
    return m.lines.join(m.products.select("product_id", "category", "cost"), "product_id")


def sales_by_category(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    lp = _lines_with_products(CommerceModel(spark, root, as_of))
    return lp.groupBy("category").agg(
        _money(F.sum("line_amount")).alias("revenue"), F.countDistinct("order_id").alias("order_count"), F.sum("quantity").cast("long").alias("units")
    )


def customer_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    end = as_date(as_of)
    recent = _between("order_date", end - dt.timedelta(days=89), end)
    before = _between("order_date", end - dt.timedelta(days=179), end - dt.timedelta(days=90))
    per = m.orders.where(recent | before).groupBy("customer_id").agg(
        F.max(recent.cast("int")).alias("_recent"), F.max(before.cast("int")).alias("_before")
    )
    buyers = per.agg(
        F.count_if(F.col("_recent") == 1).alias("active_90d"),
        F.count_if(F.col("_before") == 1).alias("_prev"),
        F.count_if((F.col("_before") == 1) & (F.col("_recent") == 0)).alias("_lost"),
    )
    cust = m.customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(_between("join_date", end.replace(day=1), end)).alias("new_this_month"),
    )
    return reports.side_by_side(cust, buyers).select(
        "total_customers", "active_90d", "new_this_month",
        F.try_divide(F.lit(100.0) * F.col("_lost"), F.col("_prev").cast("double")).alias("churn_pct"),
    )


def rfm_table(m: CommerceModel) -> DataFrame:
    """Recency, frequency, monetary value and quadrant per ordering customer.

    Medians are exact; both are integer-valued, so the median aggregate keeps
    one count per distinct value (bounded by days and order counts).
    """
    per = m.orders.groupBy("customer_id").agg(
        F.datediff(lit_date(m.as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        _money(F.sum("order_amount")).alias("monetary"),
    )
    med = reports.scalars(per.agg(F.percentile("recency_days", 0.5).alias("r"), F.percentile("frequency", 0.5).alias("f")))
    joined = per
    recent, frequent = F.col("recency_days") <= F.lit(med.get("r")), F.col("frequency") >= F.lit(med.get("f"))
    seg = F.when(recent & frequent, "Champions").when(recent, "Loyal").when(frequent, "At-Risk").otherwise("Lost")
    return joined.select("customer_id", "recency_days", "frequency", "monetary", seg.alias("segment"))


def rfm_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return rfm_table(CommerceModel(spark, root, as_of))


def clv_distribution(spark: SparkSession, root: str, bins: int = 10, as_of=AS_OF) -> DataFrame:
    """Lifetime-value histogram over equal-width bins, with exact quartiles and the mean."""
    m = CommerceModel(spark, root, as_of)
    ltv = m.orders.groupBy("customer_id").agg(F.sum("order_amount").cast("double").alias("v"))
    st = reports.scalars(ltv.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean")))
    q = reports.scalars(quantile_columns(ltv, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}))
    lo, hi = st.get("lo"), st.get("hi")
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = spine.select("bin", F.lit(0).cast("long").alias("customers"))
        lo = hi = None
        width = None
    else:
        width = (hi - lo) / bins
        b = F.lit(1) if width == 0 else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
        counts = ltv.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    base = spine.join(counts, "bin", "left")
    low = F.lit(None).cast("double") if lo is None else F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    high = F.lit(None).cast("double") if lo is None else F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
    return base.select(
        "bin", low.cast("double").alias("bin_low"), high.cast("double").alias("bin_high"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        *[F.lit(q.get(c)).cast("double").alias(c) for c in ("q1", "median", "q3")], F.lit(st.get("mean")).cast("double").alias("mean"),
    )


def repeat_rate_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Monthly share of buyers whose cumulative orders up to that month's end exceed one.

    The running count is over one row per (customer, month), so a busy
    customer's window holds at most one row per month.
    """
    o = CommerceModel(spark, root, as_of).orders
    per = o.groupBy("customer_id", F.trunc("order_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("_n"))
    cum = F.sum("_n").over(Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0))
    flagged = per.withColumn("_cum", cum)
    return flagged.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_cum") > 1).alias("repeat_buyers")
    ).withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


# Storefront funnel stages, in order.
FUNNEL_STAGES = ("visit", "cart", "checkout", "purchase")


def furthest_stages(events: DataFrame, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """(user_id, reached): how many stages each user has gone through in order, each at or after the one before.

    The events of one hour are a step that leads from each stage a user may have reached before to the one reached after.
    Steps are combined in order of time, so a very active user's events are dealt out by the hour and only their steps
    meet. Repeated events change nothing.
    """
    number = F.array_position(F.array(*map(F.lit, stages)), F.lower(F.trim("stage"))).cast("int")
    known = events.where(F.col("user_id").isNotNull()).select("user_id", "ts", number.alias("no")).where("no > 0")
    hours = known.groupBy("user_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.array_sort(F.collect_set(F.struct("ts", "no"))).alias("events"))
    advance = lambda leads, event: F.transform(leads, lambda stage: F.when(stage == event["no"] - 1, event["no"]).otherwise(stage))
    steps = hours.select("user_id", "hour", F.aggregate("events", F.array(*map(F.lit, range(len(stages) + 1))), advance).alias("leads"))
    ordered = F.array_sort(F.collect_list(F.struct("hour", "leads")))
    return steps.groupBy("user_id").agg(F.aggregate(ordered, F.lit(0), lambda stage, step: F.element_at(step["leads"], stage + 1)).alias("reached"))


def acquisition_funnel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Users reaching each storefront stage in order, with the drop-off from stage to stage."""
    users = furthest_stages(CommerceModel(spark, root, as_of).web_events)
    stages = range(1, len(FUNNEL_STAGES) + 1)
    row = lambda i: F.struct(F.lit(i).alias("stage_order"), F.lit(FUNNEL_STAGES[i - 1]).alias("stage"), F.count_if(F.col("reached") >= i).alias("users"))
    rows = users.agg(F.array(*map(row, stages)).alias("rows")).select(F.explode("rows").alias("row")).select("row.*")
    prev_users = F.lag("users").over(Window.partitionBy(F.lit(1)).orderBy("stage_order"))
    pct = F.when(prev_users > 0, F.lit(100.0) * F.col("users") / prev_users)
    return rows.select("stage_order", "stage", "users", pct.alias("pct_of_previous")).withColumn("drop_off_pct", F.lit(100.0) - F.col("pct_of_previous"))


def customer_geography(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    spend = m.orders.groupBy("customer_id").agg(F.sum("order_amount").alias("_rev"))
    joined = m.customers.select("customer_id", "country").join(spend, "customer_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_rev").alias("buyers"),
        F.coalesce(_money(F.sum("_rev")), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
    )


def customer_segment_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Value tiers per customer, first match: Inactive, VIP, Regular, Occasional."""
    m = CommerceModel(spark, root, as_of)
    end = as_date(as_of)
    per = m.orders.groupBy("customer_id").agg(
        F.sum("order_amount").alias("_spend"), F.count(F.lit(1)).alias("_orders"),
        F.max(_between("order_date", end - dt.timedelta(days=179), end).cast("int")).alias("_a180"),
        F.max(_between("order_date", end - dt.timedelta(days=89), end).cast("int")).alias("_a90"),
    )
    cust = m.customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("spend"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_a180"), F.lit(0)).alias("_a180"), F.coalesce(F.col("_a90"), F.lit(0)).alias("_a90"),
    )
    p90 = reports.scalars(quantile_columns(cust, "spend", {"p90": 0.9})).get("p90")
    med = reports.scalars(cust.agg(F.percentile("orders", 0.5).alias("m"))).get("m")
    t = cust
    tier = (
        F.when(F.col("_a180") == 0, "Inactive").when(F.col("spend") >= F.lit(p90), "VIP").when(F.col("orders") >= F.lit(med), "Regular").otherwise("Occasional")
    )
    return t.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("avg_spend"), F.avg(F.col("orders").cast("double")).alias("avg_orders"),
        (F.lit(100.0) * F.count_if(F.col("_a90") == 0) / F.count(F.lit(1))).alias("churn_pct"),
    )


def _nps(scores: Column) -> tuple[Column, Column]:
    valid = scores.between(0, 10)
    n = F.count_if(valid)
    promoters, detractors = F.count_if(valid & (scores >= 9)), F.count_if(valid & (scores <= 6))
    return n, F.when(n > 0, F.lit(100.0) * (promoters - detractors) / n)


def commerce_executive_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    s, e, ls, le = _periods(as_of)
    this, last = _between("order_date", s, e), _between("order_date", ls, le)
    o = m.orders.where(this | last).agg(
        _money(F.sum(F.when(this, F.col("order_amount")))).alias("ytd_revenue"), F.count_if(this).alias("ytd_orders"),
        _money(F.sum(F.when(last, F.col("order_amount")))).alias("last_ytd_revenue"), F.count_if(last).alias("last_ytd_orders"),
    )
    lp = _lines_with_products(m).where(_between("order_date", s, e) & F.col("cost").isNotNull())
    margin = lp.agg(
        F.try_divide(
            F.lit(100.0) * (F.sum("line_amount") - F.sum(F.col("quantity") * F.col("cost"))).cast("double"), F.sum("line_amount").cast("double")
        ).alias("gross_margin_pct")
    )
    _, nps = _nps(F.col("score"))
    sv = m.surveys.where(_between("survey_date", s, e)).agg(nps.alias("nps"))
    return reports.side_by_side(o, margin, sv).select(
        "ytd_revenue", "ytd_orders", "last_ytd_revenue", "last_ytd_orders", "gross_margin_pct", "nps"
    )


def revenue_waterfall(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Last year-to-date revenue to this year's: new, repeat, seasonal (the balancing residual) and cancelled."""
    m = CommerceModel(spark, root, as_of)
    s, e, ls, le = _periods(as_of)
    o = m.orders
    this, last = _between("order_date", s, e), _between("order_date", ls, le)
    live = ~F.col("order_status").eqNullSafe("Cancelled")
    per = o.groupBy("customer_id").agg(
        F.sum(F.when(this, F.col("order_amount"))).alias("_this"),
        F.sum(F.when(this & live, F.col("order_amount"))).alias("_this_live"),
        F.sum(F.when(last, F.col("order_amount"))).alias("_last"),
        F.sum(F.when(this & (F.col("order_status") == "Cancelled"), F.col("order_amount"))).alias("_cancel"),
        F.count_if(F.col("order_date") < F.lit(s)).alias("_before"),
        F.count_if(last).alias("_last_n"),
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    tot = per.agg(
        F.sum(z("_last")).alias("A"), F.sum(z("_this")).alias("B"),
        F.sum(F.when(F.col("_before") == 0, z("_this_live"))).alias("_new"),
        F.sum(F.when(F.col("_last_n") > 0, z("_this_live") - z("_last"))).alias("_repeat"),
        F.sum(z("_cancel")).alias("_cancel"),
    )
    def d(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(24,2)")

    seasonal = d("B") - d("A") - d("_new") - d("_repeat") + d("_cancel")
    steps = [("start", d("A")), ("new", d("_new")), ("repeat", d("_repeat")), ("seasonal", seasonal), ("cancelled", -d("_cancel")), ("end", d("B"))]
    rows = tot.select(
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("step_order"), F.lit(n).alias("step"), c.cast("decimal(24,2)").alias("amount")) for i, (n, c) in enumerate(steps)])).alias("r")
    ).select("r.*")
    upto = Window.partitionBy(F.lit(1)).orderBy("step_order").rowsBetween(Window.unboundedPreceding, 0)
    running = F.when(F.col("step") == "end", F.col("amount")).otherwise(F.sum(F.when(F.col("step") != "end", F.col("amount"))).over(upto))
    return rows.select(F.col("step_order").cast("int"), "step", "amount", running.cast("decimal(24,2)").alias("running_total"))


def monthly_revenue_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    o = CommerceModel(spark, root, as_of).orders
    keyed = o.select(F.trunc("order_date", "month").alias("month_start"), "order_amount")
    per = keyed.groupBy("month_start").agg(_money(F.sum("order_amount")).alias("revenue"))
    months = reports_months(keyed.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")))
    filled = months.join(per, "month_start", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")))
    w = Window.partitionBy(F.lit(1)).orderBy("month_start")
    prev = F.lag("revenue").over(w)
    growth = F.when(prev != 0, F.lit(100.0) * (F.col("revenue") - prev).cast("double") / prev.cast("double"))
    last_year = filled.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("last_year_revenue"))
    return filled.select("month_start", "revenue", growth.alias("growth_pct")).join(last_year, "month_start", "left").select(
        "month_start", "revenue", "growth_pct", F.coalesce("last_year_revenue", F.lit(0).cast("decimal(22,2)")).alias("last_year_revenue")
    )


def category_performance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    s, e, ls, le = _periods(as_of)
    this, last = _between("order_date", s, e), _between("order_date", ls, le)
    lp = _lines_with_products(m).where(this | last)
    per = lp.groupBy("category").agg(
        F.coalesce(_money(F.sum(F.when(this, F.col("line_amount")))), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        F.coalesce(_money(F.sum(F.when(last, F.col("line_amount")))), F.lit(0).cast("decimal(22,2)")).alias("last_revenue"),
    )
    share = F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"), F.sum("revenue").over(Window.partitionBy(F.lit(1))).cast("double"))
    yoy = F.when(F.col("last_revenue") != 0, F.lit(100.0) * (F.col("revenue") - F.col("last_revenue")).cast("double") / F.col("last_revenue").cast("double"))
    return per.select("category", "revenue", "last_revenue", share.alias("share_pct"), yoy.alias("yoy_change_pct"))


def sales_mart(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Gold sales fact per day, country, currency, status and payment method; written and registered."""
    o = CommerceModel(spark, root, as_of).orders
    mart = o.groupBy("order_date", "shipping_country", "currency", "order_status", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), _money(F.sum("order_amount")).alias("revenue"), F.countDistinct("customer_id").alias("customers")
    )
    path = output_dir(spark, out, "sales_mart") + "/sales_mart"
    sinks.write_layer(mart, path)
    sinks.register_table(spark, "gold.sales_mart", path)
    return spark.read.parquet(path)


def product_mart(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    lp = _lines_with_products(CommerceModel(spark, root, as_of))
    per = lp.groupBy("product_id", "category").agg(
        F.sum("quantity").cast("long").alias("units"),
        _money(F.sum("line_amount")).alias("revenue"),
        F.sum(F.col("quantity") * F.col("cost")).cast("decimal(32,2)").alias("cost"),
    )
    ranked = ranks(per, "revenue", "category_rank", ["category"], descending=True, dense=True).select(
        "product_id", "category", "units", "revenue", "cost", (F.col("revenue") - F.col("cost")).cast("decimal(33,2)").alias("margin"),
        F.col("category_rank").cast("int"),
    )
    return publish_table(spark, ranked, output_dir(spark, out, "product_mart"), "product_mart", "gold")


def customer_mart(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    rfm = rfm_table(m)
    mart = m.customers.select("customer_id", "full_name", "email", "country").join(rfm, "customer_id", "left").select(
        "customer_id", "full_name", "email", "country", "recency_days", F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
        "monetary", "segment",
    )
    return publish_table(spark, mart, output_dir(spark, out, "customer_mart"), "customer_mart", "gold")


def customer_acquisition(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    signups = m.customers.groupBy(F.trunc("join_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("signups"))
    first = m.orders.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    buyers = first.groupBy(F.trunc("_first", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("first_time_buyers"))
    both = signups.join(buyers, "month_start", "full")
    return both.select(
        "month_start", F.coalesce("signups", F.lit(0)).cast("long").alias("signups"),
        F.coalesce("first_time_buyers", F.lit(0)).cast("long").alias("first_time_buyers"),
    ).where(F.col("month_start").isNotNull())


def approx_daily_visitors(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Exact daily event counts and HyperLogLog++ distinct visitors (1% relative error target)."""
    ev = CommerceModel(spark, root, as_of).web_events.dropDuplicates(["event_id"])
    return ev.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", 0.01).alias("visitors_approx")
    )
