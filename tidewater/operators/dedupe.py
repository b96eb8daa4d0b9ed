"""Keep one row per key.

``row_number() = 1`` over a window on the key. Spark plans this filter as a
window group limit in two steps: a partial one in every map task before the
shuffle, so each task sends at most one row per key however many rows a hot
key holds, and a final one after it. Unlike packing rows into an aggregate
buffer, the window passes columns through, so the scan reads only the columns
that later steps use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (nulls lowest).

    A null key value is a key of its own. Rows tying on the whole ``order``
    tuple are interchangeable; any one of them is kept. Put ``c.isNotNull()``
    before ``c`` in ``order`` to rank nulls last.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
