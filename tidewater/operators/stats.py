"""Exact quantiles over any number of tasks.

Spark's exact ``percentile`` keeps every distinct value of a group in one task, which fails for a group that holds a
large share of all rows. Here rows are counted per value first, so equal values are one row however many they are, and
running totals of these counts over range partitions tell which ranks each value takes. Interpolation is linear between
the two order statistics around (n - 1) x q, as in the usual continuous quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import join_null_safe
from tidewater.operators.running import running_totals

#: Accuracy of approximate quantiles: the rank error is one part in this many.
ACCURACY = 10000


def quantile_columns(df: DataFrame, value: str, named: dict[str, float], group: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``value`` as columns: one row per group with ``n`` and a double column per name.

    Null values are ignored. A null group value is a group of its own.
    """
    keys = list(group) or ["_all"]
    rows = df.select(*(group or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v")).where("_v is not null")
    counts = rows.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counts, ["_v"], "_n", "_upto", keys)
    ranked = join_null_safe(placed, placed.groupBy(*keys).agg(F.max("_upto").alias("n")), keys)
    columns = []
    for name, q in named.items():
        place = (F.col("n") - 1).cast("double") * F.lit(float(q))
        at = lambda rank: F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_n") <= rank), F.col("_v")))
        low, high = at(F.floor(place)), at(F.ceil(place))
        part = F.max(place - F.floor(place))
        columns.append((low + (high - low) * part).alias(name))
    found = ranked.groupBy(*keys).agg(F.max("n").alias("n"), *columns)
    return found.select(*group, "n", *named)
