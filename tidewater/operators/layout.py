"""Storage layout: date-partitioned writes and Z-order clustering for data skipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.keys import dense_keys

Z_BITS = 16


def interleave_bits(a: Column, b: Column, bits: int = Z_BITS) -> Column:
    """Z-order (Morton) value of two non-negative ``bits``-bit integers: their bits interleaved."""
    one = F.lit(1).cast("long")
    a, b = a.cast("long"), b.cast("long")
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(one), 2 * i + 1)).bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(one), 2 * i))
    return z


def z_order_key(df: DataFrame, text_col: str, date_col: str) -> DataFrame:
    """Adds ``_z``: the Morton value of both columns' ranks among their distinct values, each scaled to 16 bits.

    Ranks, unlike distances, are not squeezed together by a few far-off dates. They are dense keys (range-partitioned,
    never one task); nulls sort first.
    """
    columns, scaled = df.columns, []
    for column in (text_col, date_col):
        rank = f"_{column}_rank"
        ranks = dense_keys(df, column, rank)
        last = ranks.agg(F.max(rank).alias("last")).first()["last"] or 1
        df = df.join(ranks, column, "left")
        scaled.append(F.coalesce(F.floor(F.col(rank) * ((1 << Z_BITS) - 1) / F.lit(last)), F.lit(0)))
    return df.select(*columns, interleave_bits(*scaled).alias("_z"))


def cluster_by_z_order(df: DataFrame, text_col: str, date_col: str, files: int) -> DataFrame:
    """Rows range-partitioned into at most ``files`` partitions of neighbouring Z values, sorted within each."""
    keyed = z_order_key(df, text_col, date_col)
    return keyed.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")


def partitioned_by_date(df: DataFrame, date_col: str, tie_col: str) -> DataFrame:
    """Rows range-partitioned on (date, tie column): a busy date spreads over several tasks and files,
    quiet dates share one task, so no date is written by a single oversized task."""
    return df.repartitionByRange(date_col, tie_col)
