"""Report building blocks: zero-filled calendar spines, trailing windows, shares, top-k.

Windows here run over aggregated rows (one per day, month or group), never
over raw facts, so their size is bounded by the calendar or the group count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date, date_spine, month_spine


def daily_series(
    spark: SparkSession, facts: DataFrame, date_col: str, start, end, aggs: dict[str, Column], zero: dict[str, Column], name: str
) -> DataFrame:
    """Per-day aggregates of ``facts`` for every date in [start, end], zero-filled.

    Facts are filtered to the range before aggregating, so only the needed
    days are shuffled.
    """
    s, e = as_date(start), as_date(end)
    rng = facts.where(F.col(date_col).between(F.lit(s), F.lit(e)))
    per_day = rng.groupBy(F.col(date_col).alias(name)).agg(*[c.alias(k) for k, c in aggs.items()])
    spine = date_spine(spark, s, e, name)
    joined = spine.join(per_day, name, "left")
    return joined.select(name, *[F.coalesce(F.col(k), zero[k]).alias(k) if k in zero else F.col(k) for k in aggs])


def monthly_series(
    spark: SparkSession, facts: DataFrame, month_col: Column, start, end, aggs: dict[str, Column], zero: dict[str, Column], name: str = "month_start"
) -> DataFrame:
    s, e = as_date(start).replace(day=1), as_date(end).replace(day=1)
    keyed = facts.withColumn(name, month_col).where(F.col(name).between(F.lit(s), F.lit(e)))
    per_month = keyed.groupBy(name).agg(*[c.alias(k) for k, c in aggs.items()])
    joined = month_spine(spark, s, e, name).join(per_month, name, "left")
    return joined.select(name, *[F.coalesce(F.col(k), zero[k]).alias(k) if k in zero else F.col(k) for k in aggs])


def series_window(order_col: str, partition: Sequence[str] = ()) -> Window:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1))
    return w.orderBy(order_col)


def trailing_mean(value: str, order_col: str, rows: int, partition: Sequence[str] = ()) -> Column:
    """Mean of ``value`` over this row and the ``rows - 1`` before it (a series must be zero-filled)."""
    return F.avg(F.col(value).cast("double")).over(series_window(order_col, partition).rowsBetween(-(rows - 1), 0))


def share_pct(count_col: str) -> Column:
    """100 x a group's value over the sum of all groups' values (window over aggregated rows)."""
    return F.lit(100.0) * F.col(count_col).cast("double") / F.sum(count_col).over(Window.partitionBy(F.lit(1))).cast("double")


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first k rows by ``order`` with a 1-based position; Spark plans this as a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def traffic_light(value: Column, target: Column, warn: Column, higher_is_better: Column) -> Column:
    """green at or past target, yellow at or past warn, else red; null value gives null."""
    good = F.when(higher_is_better, value >= target).otherwise(value <= target)
    ok = F.when(higher_is_better, value >= warn).otherwise(value <= warn)
    return F.when(value.isNull(), F.lit(None)).when(good, "green").when(ok, "yellow").otherwise("red")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row, without a join."""
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in u.columns])


def scalars(df: DataFrame) -> dict:
    """The values of a one-row aggregate, read back on the driver (bounded: one row)."""
    row = df.first()
    return row.asDict() if row is not None else {}
