"""Running totals over any number of tasks.

A window ordered over a whole group runs in one task, however large the group is. Here the rows are range-partitioned by
group and order, each partition is summed up (one small row per partition and group), and a row's total is the sum of
the partitions before its own plus the running total inside it. A group with most of the rows is thus spread over many
tasks. The partitions are fixed by a reliable checkpoint, so an executor loss can't move rows between the steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import join_null_safe
from tidewater.session import checkpoint_root


def running_totals(df: DataFrame, order: Sequence[str | Column], amount: str, total: str, group: Sequence[str] = ()) -> DataFrame:
    """`df` with `total`: the sum of `amount` over the rows of the group up to and including this one.

    Rows equal in the whole `order` stay in one partition and are added up in any order; where they can be many, count
    them per value first. A null group value is a group of its own, and null amounts add nothing.
    """
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("_part", *group).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_part", *group, F.sum("_sum").over(earlier).alias("_before"))
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("_inside", F.sum(amount).over(inside))
    joined = join_null_safe(summed, before, ["_part", *group])
    zero = F.lit(0).cast(summed.schema["_inside"].dataType)
    return joined.select(*df.columns, (F.coalesce("_before", zero) + F.coalesce("_inside", zero)).alias(total))


def ranks(df: DataFrame, value: str, rank: str, group: Sequence[str] = (), descending: bool = False, dense: bool = False) -> DataFrame:
    """`df` with `rank`: one more than the number of rows of the group (if `dense`, of different values) before its own.

    Equal values share a rank; nulls come first, or last if `descending`. Values are counted before they are ranked, so
    neither a large group nor a value that most rows share is held by one task.
    """
    counts = df.groupBy(*group, value).agg((F.max(F.lit(1)) if dense else F.count(F.lit(1))).cast("long").alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    placed = running_totals(counts, [order], "_n", "_upto", group).select(*group, value, (F.col("_upto") - F.col("_n") + 1).alias(rank))
    return join_null_safe(df, placed, [*group, value])
