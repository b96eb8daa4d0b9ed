"""Forward-looking and target-based commerce tables: sales forecast, scorecard, markets against targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date, same_day_last_year
from tidewater.operators import reports
from tidewater.plans.commerce_model import AS_OF, CommerceModel
from tidewater.sources.tables import read_raw


def sales_forecast(spark: SparkSession, root: str, as_of=AS_OF, horizon: int = 30) -> DataFrame:
    """Daily revenue forecast: an ordinary least-squares trend over the zero-filled history plus a weekday effect.

    The history has one row per day (bounded by the calendar); the fit and the
    weekday means are aggregates over it.
    """
    m = CommerceModel(spark, root, as_of)
    end = m.as_of
    first = reports.scalars(m.orders.agg(F.min("order_date").alias("d"))).get("d")
    if first is None:
        return spark.createDataFrame([], "forecast_date date, trend double, forecast double")
    hist = reports.daily_series(
        spark, m.orders, "order_date", first, end, {"revenue": F.sum("order_amount")}, {"revenue": F.lit(0)}, "d"
    ).select("d", F.col("revenue").cast("double").alias("y"), F.datediff("d", F.lit(first)).cast("double").alias("t"))
    fit = reports.scalars(hist.agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"), F.avg("y").alias("mean")))
    a = fit.get("a") if fit.get("a") is not None else fit.get("mean")
    b = fit.get("b") or 0.0
    resid = hist.withColumn("r", F.col("y") - (F.lit(a) + F.lit(b) * F.col("t")))
    effect = resid.groupBy(F.dayofweek("d").alias("dow")).agg(F.avg("r").alias("effect"))
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(end), F.col("id").cast("int")).alias("forecast_date"))
    trend = F.lit(a) + F.lit(b) * F.datediff("forecast_date", F.lit(first)).cast("double")
    out = future.withColumn("dow", F.dayofweek("forecast_date")).join(F.broadcast(effect), "dow", "left")
    return out.select("forecast_date", trend.alias("trend"), (trend + F.coalesce(F.col("effect"), F.lit(0.0))).alias("forecast"))


def category_sales_forecast(spark: SparkSession, root: str, as_of=AS_OF, horizon: int = 30) -> DataFrame:
    """Daily revenue forecast per product category, each from its own trend and weekday effects.

    Lines are summed per category and day first; what follows has at most one row per category and day.
    """
    m = CommerceModel(spark, root, as_of)
    end = F.lit(m.as_of)
    lines = m.lines.where(F.col("order_date") <= end).join(m.products.select("product_id", "category"), "product_id")
    daily = lines.groupBy("category", F.col("order_date").alias("day")).agg(F.sum("line_amount").cast("double").alias("revenue"))
    spine = daily.groupBy("category").agg(F.min("day").alias("first")).select("category", F.explode(F.sequence("first", end)).alias("day"))
    history = spine.join(daily, ["category", "day"], "left").select(
        "category", "day", F.datediff("day", end).cast("double").alias("t"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    slope = F.coalesce(F.regr_slope("revenue", "t"), F.lit(0.0))
    fits = history.groupBy("category").agg(slope.alias("slope"), (F.avg("revenue") - slope * F.avg("t")).alias("level"))
    residual = F.col("revenue") - F.col("level") - F.col("slope") * F.col("t")
    effects = history.join(fits, "category").groupBy("category", F.dayofweek("day").alias("weekday")).agg(F.avg(residual).alias("effect"))
    ahead = fits.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "category", F.date_add(end, F.col("t")).alias("forecast_date"), (F.col("level") + F.col("slope") * F.col("t")).alias("trend")
    )
    return ahead.withColumn("weekday", F.dayofweek("forecast_date")).join(effects, ["category", "weekday"], "left").select(
        "category", "forecast_date", "trend", (F.col("trend") + F.coalesce("effect", F.lit(0.0))).alias("forecast")
    )


# Default scorecard targets: metric, target, warn, higher is better.
SCORECARD_TARGETS = (
    ("revenue_growth_pct", 10.0, 0.0, True),
    ("order_growth_pct", 5.0, 0.0, True),
    ("gross_margin_pct", 30.0, 20.0, True),
    ("retention_pct", 80.0, 60.0, True),
)


def _ytd_bounds(as_of):
    end = as_date(as_of)
    start = end.replace(month=1, day=1)
    return start, end, start.replace(year=start.year - 1), same_day_last_year(end)


def commerce_scorecard(spark: SparkSession, root: str, as_of=AS_OF, targets: DataFrame | None = None) -> DataFrame:
    """Revenue growth, order growth, gross margin and retention, each against a target with a traffic light.

    Growth compares year to date with the same dates last year; margin is over
    this period's order lines at silver product cost; retention is 100 minus
    the churn of the previous 90 days' buyers.
    """
    m = CommerceModel(spark, root, as_of)
    s, e, ls, le = _ytd_bounds(as_of)
    d = F.col("order_date")
    this, last = d.between(F.lit(s), F.lit(e)), d.between(F.lit(ls), F.lit(le))
    o = m.orders.agg(
        F.sum(F.when(this, F.col("order_amount"))).cast("double").alias("r"), F.sum(F.when(last, F.col("order_amount"))).cast("double").alias("lr"),
        F.count_if(this).cast("double").alias("n"), F.count_if(last).cast("double").alias("ln"),
    )
    lp = m.lines.join(m.products.select("product_id", "cost"), "product_id").where(
        d.between(F.lit(s), F.lit(e)) & F.col("cost").isNotNull()
    )
    mg = lp.agg(
        F.try_divide(F.lit(100.0) * (F.sum("line_amount") - F.sum(F.col("quantity") * F.col("cost"))).cast("double"), F.sum("line_amount").cast("double")).alias("gm")
    )
    recent = d.between(F.lit(e - dt.timedelta(days=89)), F.lit(e))
    before = d.between(F.lit(e - dt.timedelta(days=179)), F.lit(e - dt.timedelta(days=90)))
    per = m.orders.where(recent | before).groupBy("customer_id").agg(F.max(recent.cast("int")).alias("a"), F.max(before.cast("int")).alias("b"))
    ret = per.agg(F.try_divide(F.lit(100.0) * F.count_if((F.col("b") == 1) & (F.col("a") == 1)), F.count_if(F.col("b") == 1).cast("double")).alias("ret"))
    row = reports.side_by_side(o, mg, ret)
    def growth(a, b):
        return F.when(F.col(b) != 0, F.lit(100.0) * (F.col(a) - F.col(b)) / F.col(b))

    metrics = {
        "revenue_growth_pct": growth("r", "lr"), "order_growth_pct": growth("n", "ln"),
        "gross_margin_pct": F.col("gm"), "retention_pct": F.col("ret"),
    }
    long = row.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in metrics.items()])).alias("m")).select("m.*")
    if targets is None:
        targets = spark.createDataFrame(list(SCORECARD_TARGETS), "metric string, target double, warn double, higher_is_better boolean")
    j = long.join(targets, "metric", "left")
    return j.select(
        "metric", "value", "target", "warn",
        reports.traffic_light(F.col("value"), F.col("target"), F.col("warn"), F.col("higher_is_better")).alias("status"),
    )


def market_vs_target(spark: SparkSession, root: str, as_of=AS_OF, growth_target_pct: float = 10.0) -> DataFrame:
    """Year-to-date revenue, orders and growth per market as variance from their targets.

    The table ``markets`` gives each country's market and its targets for the year, which count in proportion to the
    days gone. Countries match whatever their case and padding; orders from others form the market ``Other``, which has
    no targets. Markets without orders are listed. Growth compares revenue with the same dates last year.
    """
    m = CommerceModel(spark, root, as_of)
    s, e, ls, le = _ytd_bounds(as_of)
    d, amount, country = F.col("order_date"), F.col("order_amount"), F.upper(F.trim("country")).alias("country")
    this, last = d.between(F.lit(s), F.lit(e)), d.between(F.lit(ls), F.lit(le))
    orders = m.orders.where(this | last).groupBy(F.upper(F.trim("shipping_country")).alias("country")).agg(
        F.sum(F.when(this, amount)).alias("revenue"), F.count_if(this).alias("orders"), F.sum(F.when(last, amount)).alias("last_revenue")
    )
    markets = read_raw(spark, root, "markets").groupBy(country).agg(
        F.min("market").alias("market"), F.sum("revenue_target").alias("revenue_target"), F.sum("orders_target").alias("orders_target")
    )
    gone = e.timetuple().tm_yday / dt.date(e.year, 12, 31).timetuple().tm_yday
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    per = markets.join(orders, "country", "full").groupBy(F.coalesce("market", F.lit("Other")).alias("market")).agg(
        total("revenue").cast("decimal(22,2)").alias("revenue"), (F.sum("revenue_target").cast("double") * gone).alias("revenue_target"),
        total("orders").cast("long").alias("orders"), (F.sum("orders_target").cast("double") * gone).alias("orders_target"),
        total("last_revenue").cast("decimal(22,2)").alias("last_revenue"),
    )

    def above(value: str, base: str) -> Column:
        return F.when(F.col(base) != 0, 100.0 * (F.col(value).cast("double") - F.col(base).cast("double")) / F.col(base).cast("double"))

    growth = above("revenue", "last_revenue")
    return per.select(
        "market", "revenue", "revenue_target", above("revenue", "revenue_target").alias("revenue_variance_pct"),
        "orders", "orders_target", above("orders", "orders_target").alias("orders_variance_pct"),
        "last_revenue", growth.alias("growth_pct"), (growth - growth_target_pct).alias("growth_variance_points"),
    )
