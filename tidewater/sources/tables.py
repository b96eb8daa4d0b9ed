"""Scans of raw inputs and layered tables.

Every raw input is read with its fixed schema, so column pruning and filter
pushdown reach the Parquet scan and no inference job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of one input table below a data root (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw input table with its explicit schema."""
    schema = RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_extract(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Scan one bronze commerce extract (orders, products, customers, inventory)."""
    names = {
        "orders": "order_extract",
        "products": "product_extract",
        "customers": "customer_extract",
        "inventory": "inventory_updates",
    }
    return read_raw(spark, root, names.get(entity, entity))


def read_json_tree(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """Read every JSON file below a folder.

    With a schema no inference pass runs. JSON Lines is the default layout;
    ``multiline`` reads files that each hold one (possibly indented) document.
    The two layouts must not be mixed in one folder.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a silver or gold table by path."""
    return spark.read.format(fmt).load(path)
