"""Inventory dashboard tables: stock health, warehouses, alerts, aging, availability and turnover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date
from tidewater.operators import cleaning, reports
from tidewater.operators.joins import join_null_safe
from tidewater.plans.commerce_model import AS_OF, CommerceModel


def inventory_health(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    st = CommerceModel(spark, root, as_of).stock
    stock, reorder = F.col("stock"), F.col("reorder_level")
    row = st.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if((stock > 0) & (stock < reorder)).alias("low_stock"),
        F.count_if(stock == 0).alias("out_of_stock"),
        F.avg(stock.cast("double")).alias("avg_stock"),
    )
    return row.withColumn(
        "health_index", F.try_divide(F.lit(100.0) * (F.col("skus") - F.col("low_stock") - F.col("out_of_stock")), F.col("skus").cast("double"))
    )


def stock_by_warehouse(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    joined = m.inventory.join(m.products.select("product_id", "category"), "product_id")
    return joined.groupBy("warehouse_id", "category").agg(
        F.sum("quantity").cast("long").alias("units"), F.countDistinct("product_id").alias("products")
    )


def _units_sold(m: CommerceModel, days: int = 30) -> DataFrame:
    end = m.as_of
    recent = m.lines.where(F.col("order_date").between(F.lit(end - dt.timedelta(days=days - 1)), F.lit(end)))
    return recent.groupBy("product_id").agg(F.sum("quantity").alias("_units"))


def low_stock_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    low = m.stock.where(F.col("stock") < F.col("reorder_level"))
    j = low.join(_units_sold(m), "product_id", "left")
    daily = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / 30.0
    days = F.when(daily > 0, F.col("stock").cast("double") / daily)
    return j.select(
        "product_id", "product_name", "stock", "reorder_level", daily.alias("daily_units"), days.alias("days_to_stockout"),
        F.when(days < 7, "critical").otherwise("reorder").alias("action"),
    )


def stock_aging(spark: SparkSession, root: str, k: int = 50, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    per = m.inventory.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("stock"),
        F.datediff(lit_date(m.as_of), F.min(F.to_date("last_updated"))).cast("int").alias("days_in_inventory"),
    )
    d = F.col("days_in_inventory")
    scored = per.select(
        "product_id", "stock", "days_in_inventory", (F.col("stock") * d).cast("long").alias("aging_score"),
        F.when(d <= 30, "0-30").when(d <= 60, "31-60").when(d <= 90, "61-90").otherwise("over 90").alias("age_bucket"),
    )
    return reports.top_k(scored, [F.col("aging_score").desc(), F.col("product_id").asc()], k)


def reorder_analysis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    j = m.stock.join(_units_sold(m), "product_id", "left")
    return j.select(
        "product_id", "category", "stock", "reorder_level", F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units_sold_30d"),
        F.coalesce(F.col("stock") < F.col("reorder_level"), F.lit(False)).alias("needs_reorder"),
    )


def month_end_stock(m: CommerceModel) -> DataFrame:
    """Stock per silver product at every month end from the earliest valid reading's month to as_of's month.

    A (product, warehouse) key's stock at a month end is its latest valid
    reading at or before that day. Readings are first reduced to the last one
    per key and month (a combining aggregate, safe for busy keys); the
    carry-forward window then holds at most one row per month for each key.
    Products without a reading count 0.
    """
    valid = cleaning.keep_inventory(cleaning.rename_snake(m.raw("inventory_updates")))
    valid = valid.where(F.to_date("last_updated") <= F.last_day(F.lit(m.as_of)))
    keyed = valid.withColumn("month_end", F.last_day(F.to_date("last_updated")))
    monthly = keyed.groupBy("product_id", "warehouse_id", "month_end").agg(
        F.max_by("quantity", F.struct("last_updated", "quantity")).alias("quantity")
    )
    b = reports.scalars(monthly.agg(F.min("month_end").alias("lo")))
    if b.get("lo") is None:
        return m.spark.createDataFrame([], "product_id string, month_end date, stock long")
    lo, hi = b["lo"], m.as_of
    n_months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    months = F.transform(F.sequence(F.lit(0), F.lit(n_months - 1)), lambda i: F.last_day(F.add_months(F.lit(lo), i)))
    first_seen = monthly.groupBy("product_id", "warehouse_id").agg(F.min("month_end").alias("_first"))
    grid = first_seen.select("product_id", "warehouse_id", F.explode(F.filter(months, lambda d: d >= F.col("_first"))).alias("month_end"))
    filled = join_null_safe(grid, monthly, ["product_id", "warehouse_id", "month_end"], "left")
    carry = Window.partitionBy("product_id", "warehouse_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    held = filled.withColumn("quantity", F.last("quantity", ignorenulls=True).over(carry))
    per_product = held.groupBy("product_id", "month_end").agg(F.sum("quantity").alias("stock"))
    products = m.products.select("product_id", "category", "cost")
    spine = products.select("product_id", "category", "cost", F.explode(months).alias("month_end"))
    return spine.join(per_product, ["product_id", "month_end"], "left").withColumn("stock", F.coalesce(F.col("stock"), F.lit(0)).cast("long"))


def stock_availability(spark: SparkSession, root: str, target_pct: float = 95.0, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    s = month_end_stock(m)
    per = s.groupBy("month_end").agg(F.count(F.lit(1)).alias("products"), F.count_if(F.col("stock") > 0).alias("in_stock"))
    pct = F.try_divide(F.lit(100.0) * F.col("in_stock"), F.col("products").cast("double"))
    out = per.select("month_end", "products", "in_stock", pct.alias("availability_pct"))
    prev = F.lag("availability_pct").over(Window.partitionBy(F.lit(1)).orderBy("month_end"))
    return out.select(
        "month_end", "products", "in_stock", "availability_pct", (F.col("availability_pct") >= F.lit(float(target_pct))).alias("meets_target"),
        (F.col("availability_pct") - prev).alias("change_pct"),
    )


def _turnover_parts(m: CommerceModel, by: list[str]) -> tuple[DataFrame, DataFrame]:
    end = m.as_of
    months_back = end.year * 12 + end.month - 1 - 11
    period_start = dt.date(months_back // 12, months_back % 12 + 1, 1)
    lines = m.lines.where(F.col("order_date").between(F.lit(period_start), F.lit(end)))
    lp = lines.join(m.products.select("product_id", "category", "cost"), "product_id")
    cogs = lp.groupBy(*by).agg(F.sum(F.col("quantity") * F.col("cost")).cast("decimal(38,2)").alias("cogs"), F.sum("quantity").alias("units_sold"))
    stock = month_end_stock(m).where(F.col("month_end") >= F.last_day(F.lit(period_start)))
    value = stock.groupBy(*by, "month_end").agg(F.sum(F.col("stock") * F.col("cost")).alias("_v"))
    avg_value = value.groupBy(*by).agg((F.coalesce(F.sum("_v"), F.lit(0)).cast("double") / 12.0).alias("avg_inventory_value"))
    return cogs, avg_value


def inventory_turnover(spark: SparkSession, root: str, target: float = 6.0, as_of=AS_OF) -> DataFrame:
    """Per category over the twelve months ending with as_of's month: COGS over mean month-end stock at cost.

    Month ends before the first reading hold no stock and count as 0 in the mean.
    """
    m = CommerceModel(spark, root, as_of)
    cogs, avg_value = _turnover_parts(m, ["category"])
    cats = m.products.select("category").distinct()
    j = cats.join(cogs, "category", "left").join(avg_value, "category", "left")
    turnover = F.when(F.col("avg_inventory_value") != 0, F.coalesce(F.col("cogs"), F.lit(0)).cast("double") / F.col("avg_inventory_value"))
    return j.select(
        "category", F.coalesce(F.col("cogs"), F.lit(0).cast("decimal(38,2)")).alias("cogs"),
        F.coalesce(F.col("avg_inventory_value"), F.lit(0.0)).alias("avg_inventory_value"), turnover.alias("turnover"),
    ).withColumn("status", F.when(F.col("turnover").isNull(), None).when(F.col("turnover") >= F.lit(float(target)), "green").otherwise("red"))


def product_turnover(spark: SparkSession, root: str, target: float = 6.0, as_of=AS_OF) -> DataFrame:
    """Turnover and days of stock of every product over the same twelve months, to find slow movers."""
    m = CommerceModel(spark, root, as_of)
    cogs, avg_value = _turnover_parts(m, ["product_id"])
    turnover, value = F.col("turnover"), F.col("avg_inventory_value")
    return (
        m.products.select("product_id", "category").join(cogs, "product_id", "left").join(avg_value, "product_id", "left")
        .select(
            "product_id", "category", F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
            F.coalesce("cogs", F.lit(0)).cast("decimal(32,2)").alias("cogs"), F.coalesce(value, F.lit(0.0)).alias("avg_inventory_value"),
        )
        .withColumn("turnover", F.when(value != 0, F.col("cogs").cast("double") / value))
        .withColumn("days_of_stock", F.when(turnover != 0, F.lit(365.0) / turnover))
        .withColumn("status", F.when(turnover >= F.lit(float(target)), "green").when(turnover.isNotNull(), "red"))
    )


def operational_efficiency(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = CommerceModel(spark, root, as_of)
    cogs, avg_value = _turnover_parts(m, [])
    t = reports.side_by_side(cogs, avg_value)
    turnover_days = t.select(
        F.when(
            (F.col("avg_inventory_value") != 0) & (F.coalesce(F.col("cogs"), F.lit(0)) != 0),
            F.lit(365.0) / (F.coalesce(F.col("cogs"), F.lit(0)).cast("double") / F.col("avg_inventory_value")),
        ).alias("turnover_days")
    )
    status = F.col("order_status")
    fulfil = m.orders.agg(
        F.try_divide(F.lit(100.0) * F.count_if(status == "Delivered"), F.count_if(~(status == "Cancelled") | status.isNull()).cast("double")).alias(
            "fulfilment_pct"
        )
    )
    returns = m.lines.agg(F.try_divide(F.lit(100.0) * F.count_if(F.col("returned")), F.count(F.lit(1)).cast("double")).alias("return_rate_pct"))
    s = F.col("score")
    valid = s.between(0, 10)
    nps = m.surveys.agg(
        F.try_divide(F.lit(100.0) * (F.count_if(valid & (s >= 9)) - F.count_if(valid & (s <= 6))), F.count_if(valid).cast("double")).alias("nps")
    )
    return reports.side_by_side(turnover_days, fulfil, returns, nps).select("turnover_days", "fulfilment_pct", "return_rate_pct", "nps")
