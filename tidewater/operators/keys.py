"""Dense surrogate keys numbered in natural-key order.

A global ``row_number`` would pull every key into one task. Instead the keys
are range-partitioned and sorted, materialized once with a reliable
checkpoint (so counting and numbering see identical partitions even after an
executor loss), each partition is counted (one small row per partition) and a
key is its position inside its partition plus the sizes of all partitions
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def dense_keys(df: DataFrame, natural_key: str, key_col: str, start: int = 1) -> DataFrame:
    """Distinct non-null ``natural_key`` values numbered ``start..`` in ordinal string order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ids = (
        df.select(natural_key)
        .where(F.col(natural_key).isNotNull())
        .distinct()
        .orderBy(natural_key)
    )
    pid = F.spark_partition_id()
    ids = ids.select(
        natural_key,
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    ).checkpoint(eager=True)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ids.join(F.broadcast(offsets), "_pid").select(
        natural_key, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long").alias(key_col)
    )


def with_key(df: DataFrame, natural_key: str, key_col: str, surrogate: bool = True, known: DataFrame | None = None) -> DataFrame:
    """Rows with a non-null ``natural_key`` and their key: a dense number, or the natural key itself.

    Natural keys in ``known`` keep the number they have there. Reports that never return the key take the natural one,
    which needs no sort, checkpoint or join.
    """
    if surrogate and known is not None:
        return df.join(extend_keys(known, df, natural_key, key_col).drop("is_new"), natural_key)
    if surrogate:
        return df.join(dense_keys(df, natural_key, key_col), natural_key)
    return df.where(F.col(natural_key).isNotNull()).withColumn(key_col, F.col(natural_key))


def extend_keys(existing: DataFrame, candidates: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """Keep existing keys unchanged; number unseen natural keys after the current maximum.

    Returns ``natural_key, key_col, is_new``.
    """
    new_ids = candidates.select(natural_key).where(F.col(natural_key).isNotNull()).distinct().join(
        existing.select(natural_key), natural_key, "left_anti"
    )
    # One scalar, the current maximum key, comes back to the driver.
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top")).first()["_top"]
    fresh = dense_keys(new_ids, natural_key, key_col, start=int(top) + 1).withColumn("is_new", F.lit(True))
    kept = existing.select(natural_key, F.col(key_col).cast("long").alias(key_col), F.lit(False).alias("is_new"))
    return kept.unionByName(fresh)
