"""Marketing: what each campaign channel returns, and training data on customers who stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date, lit_date
from tidewater.plans.commerce_model import AS_OF, CommerceModel
from tidewater.plans.publish import output_dir, publish_table

CHURN_DAYS = 90


def attribute_orders(orders: DataFrame, visits: DataFrame, lookback: int = 90) -> DataFrame:
    """`orders` with the `channel` of their customer's latest visit in the `lookback` days up to the order, null without one.

    `visits` has user_id, ts and channel; of visits at one time the alphabetically first channel counts. Visits and
    orders are lined up per customer and month, and the last visit of earlier months is carried over, so a very active
    customer's rows are dealt out by the month.
    """
    month = F.trunc("at", "month")
    seen = visits.where("user_id is not null and channel is not null").groupBy(F.col("user_id").alias("customer_id"), F.col("ts").alias("at")).agg(F.min("channel").alias("channel"))
    seen = seen.select("customer_id", "at", F.struct("at", "channel").alias("visit"))
    bought = orders.select("customer_id", F.col("created_date").alias("at"), F.struct("*").alias("order"))
    both = seen.unionByName(bought, allowMissingColumns=True).withColumn("month", month)
    months = both.groupBy("customer_id", "month").agg(F.max("visit").alias("latest"))
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("customer_id", "month", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    # A visit at the very time of the order comes first, as do the visits of a range that ends with the current time.
    so_far = Window.partitionBy("customer_id", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lined = both.withColumn("visit", F.max("visit").over(so_far))
    found = lined.where("order is not null").join(carried, ["customer_id", "month"]).withColumn("visit", F.coalesce("visit", "carried"))
    recent = F.col("visit.at") >= F.col("at") - F.make_dt_interval(F.lit(lookback))
    return found.select("order.*", F.when(recent, F.col("visit.channel")).alias("channel"))


def channel_returns(orders: DataFrame, visits: DataFrame, spend: DataFrame, lookback: int = 90) -> DataFrame:
    """Orders and revenue that each campaign channel brought per month, against its spend, to steer the budget.

    Orders without a visit from a campaign belong to the null channel, so orders, revenue and spend add up to their totals.
    """
    none = F.lit(0).cast("decimal(12,2)")
    earned = attribute_orders(orders, visits, lookback).select(F.trunc("order_date", "month").alias("month_start"), "channel", F.lit(1).alias("order"), F.col("order_amount").alias("revenue"), none.alias("spend"))
    name = F.lower(F.trim("channel"))
    paid = spend.select(F.trunc("month", "month").alias("month_start"), F.when(name != "", name).alias("channel"), F.lit(0).alias("order"), none.alias("revenue"), F.coalesce("amount", none).alias("spend"))
    both = earned.unionByName(paid).groupBy("month_start", "channel").agg(F.sum("order").alias("orders"), *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("revenue", "spend")])
    return both.withColumn("return_on_spend", F.when(F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double")))


def _month_ends(day: str) -> F.Column:
    """The month ends of which a day is among the last CHURN_DAYS days."""
    last = F.date_add(day, CHURN_DAYS - 1)
    ends = F.transform(F.sequence(F.trunc(day, "month"), F.trunc(last, "month"), F.expr("interval 1 month")), lambda month: F.last_day(month))
    return F.explode(F.filter(ends, lambda end: end <= last)).alias("snapshot_date")


def churn_training_set(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Per month end and recent buyer, what was known by then and whether the customer stayed away for the next 90 days.

    Published as ``gold.churn_training_set``. Orders are summed per customer and day first, and what lies before or after
    a month end comes from one row per customer and month.
    """
    m, customer = CommerceModel(spark, root, as_of), "customer_id"
    daily = m.orders.groupBy(customer, "order_date").agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("amount"))
    recent = daily.select(customer, _month_ends("order_date"), "n", "amount").groupBy(customer, "snapshot_date").agg(F.sum("n").alias("orders_90d"), F.sum("amount").alias("revenue_90d"))
    monthly = daily.groupBy(customer, F.last_day("order_date").alias("snapshot_date")).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    by_month = Window.partitionBy(customer).orderBy("snapshot_date")
    known, ahead = by_month.rowsBetween(Window.unboundedPreceding, 0), by_month.rowsBetween(1, Window.unboundedFollowing)
    past = monthly.join(recent, [customer, "snapshot_date"], "full").select(
        customer, "snapshot_date", "orders_90d", "revenue_90d", F.sum("n").over(known).alias("orders_total"), F.sum("amount").over(known).alias("revenue_total"),
        F.min("first").over(known).alias("first"), F.max("last").over(known).alias("last"), F.min("first").over(ahead).alias("next"),
    )
    visits = m.web_events.where("user_id is not null").dropDuplicates(["event_id"]).groupBy(F.col("user_id").alias(customer), F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    visits = visits.select(customer, _month_ends("day"), "events").groupBy(customer, "snapshot_date").agg(F.sum("events").alias("web_events_90d"))
    buyers = past.where(F.col("orders_90d").isNotNull() & (F.col("snapshot_date") <= F.date_sub(lit_date(as_date(as_of)), CHURN_DAYS)))
    rows = buyers.join(visits, [customer, "snapshot_date"], "left").select(
        "snapshot_date", customer, "orders_90d", F.col("revenue_90d").cast("decimal(22,2)"), "orders_total", F.col("revenue_total").cast("decimal(22,2)"),
        F.datediff("snapshot_date", "first").alias("days_since_first"), F.datediff("snapshot_date", "last").alias("days_since_last"),
        F.coalesce("web_events_90d", F.lit(0)).cast("bigint").alias("web_events_90d"), F.coalesce(F.datediff("next", "snapshot_date") > CHURN_DAYS, F.lit(True)).alias("churned"),
    )
    return publish_table(spark, rows, output_dir(spark, out, "churn_training_set"), "churn_training_set", "gold")
