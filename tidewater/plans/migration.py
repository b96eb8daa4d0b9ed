"""Checks around the migration of the commerce database: a profile of every source column, and record differences afterwards."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.publish import output_dir
from tidewater.session import prepare
from tidewater.sources import sinks
from tidewater.sources.tables import read_raw

#: Source tables and their id columns.
SOURCE_TABLES = {"order_extract": "OrderID", "product_extract": "ProductID", "customer_extract": "CustomerID", "inventory_updates": "InventoryID"}


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, different values, rows with the most frequent value and longest text of every column of some tables.

    Every row gives one value per column, tagged with the column. They are counted per value in one aggregation for all
    tables, so a value that most rows share is counted before it is shuffled. Columns of empty tables are listed as well.
    """
    columns = [(table, field.name, field.dataType.typeName() == "string") for table, df in tables.items() for field in df.schema]
    number = {key[:2]: i for i, key in enumerate(columns)}
    tagged = [
        df.select(F.explode(F.array(*[F.struct(F.lit(number[table, c]).alias("no"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])).alias("cell"))
        for table, df in tables.items()
    ]
    values = reduce(DataFrame.unionByName, tagged).groupBy("cell.no", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    counts = values.groupBy("no").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_count"), F.max(F.char_length("value")).alias("length"),
    )
    names = values.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(columns)], "no int, source_table string, column_name string, is_text boolean")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "distinct_values", "top_count")]
    return names.join(counts, "no", "left").select("source_table", "column_name", *filled, F.when(F.col("is_text"), F.col("length")).alias("max_length"))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, gaps, distinct values, skew and text length of every source column, to plan the migration."""
    prepare(spark)
    return profile({table: read_raw(spark, root, table) for table in SOURCE_TABLES})


def compare_records(source: DataFrame, lake: DataFrame, id_col: str) -> DataFrame:
    """(record_id, difference) for every id of a source table and its copy in the lake.

    MISSING: the lake lacks the id. EXTRA: only the lake has it. CHANGED: some source row equals none of the id's lake
    rows in all columns. Otherwise null. Older versions that the lake keeps, repeated rows and row order do no harm; rows
    without an id are ignored.
    """
    side = lambda df, name: df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("record_id"), F.struct(*source.columns).alias("row"), F.lit(name == "source").alias("source"), F.lit(name == "lake").alias("lake"))
    rows = side(source, "source").unionByName(side(lake, "lake")).groupBy("record_id", "row").agg(F.max("source").alias("source"), F.max("lake").alias("lake"))
    ids = rows.groupBy("record_id").agg(F.max("source").alias("source"), F.max("lake").alias("lake"), F.max(F.col("source") & ~F.col("lake")).alias("changed"))
    return ids.select("record_id", F.when(~F.col("lake"), "MISSING").when(~F.col("source"), "EXTRA").when(F.col("changed"), "CHANGED").alias("difference"))


def validate_migration(spark: SparkSession, copies: dict[str, tuple[DataFrame, DataFrame, str]], out: str | None = None) -> DataFrame:
    """Every record that differs between the source tables and the lake; `copies` has source, lake and id column by table.

    How many records of each table were compared, and how many differ, is published as ``audit.migration_summary``.
    """
    base = output_dir(spark, out, "validate_migration")
    compared = reduce(DataFrame.unionByName, [compare_records(*copy).select(F.lit(table).alias("source_table"), "record_id", "difference") for table, copy in copies.items()])
    sinks.write_layer(compared, os.path.join(base, "records"))
    compared = spark.read.parquet(os.path.join(base, "records"))
    summary = compared.groupBy("source_table").agg(F.count(F.lit(1)).alias("compared"), F.count("difference").alias("different"))
    sinks.write_layer(summary, os.path.join(base, "summary"))
    sinks.register_table(spark, "audit.migration_summary", os.path.join(base, "summary"))
    return compared.where("difference is not null")
