"""Full extracts of source database tables into bronze Parquet, read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on a numeric ``split_column``.

    ``lower`` and ``upper`` only shape the slices; rows outside them still
    land in the first and last slice, so the extract is complete.
    """
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties or {}
    )


def extract_to_bronze(df: DataFrame, path: str) -> None:
    """Write an extract as a new bronze Parquet copy at ``path`` (which must not exist yet)."""
    df.write.mode("errorifexists").parquet(path)
