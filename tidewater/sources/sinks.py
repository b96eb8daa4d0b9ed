"""Writers and catalog registration for layered tables."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a table version to a new ``path``; an existing path is an error, never overwritten.

    Jobs replace a table by writing a new version and re-registering its name.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def evolve_schema(df: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Rows of ``df`` with the previous schema's columns kept: old columns plus new ones.

    Columns the new rows lack come back as nulls, so a table's schema only grows.
    """
    if previous is None:
        return df
    empty_old = previous.limit(0)
    return empty_old.unionByName(df, allowMissingColumns=True)


def write_layer_evolving(spark: SparkSession, df: DataFrame, path: str, previous_path: str | None = None, fmt: str = "parquet") -> None:
    """Replace the rows at ``path``; the schema becomes the old one plus any new columns.

    ``previous_path`` names the table version being replaced. It must differ
    from ``path``: a plan never overwrites a path it reads.
    """
    previous = None
    if previous_path:
        try:
            previous = spark.read.format(fmt).load(previous_path)
        except Exception:
            previous = None
    write_layer(evolve_schema(df, previous), path, fmt)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point a table name at a path, replacing an earlier registration of an external table.

    Dropping an external table removes only its catalog entry. A managed table
    of the same name (whose data the catalog owns) is left alone and raises.
    """
    name = check_name(name)
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)


def tag_table(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    """Record table properties such as the data owner, update time and checks applied."""
    name = check_name(name)
    items = ", ".join(f"'{k}' = '{str(v).replace(chr(39), '')}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({items})")


def standard_tags(owner: str, checks: list[str]) -> dict[str, str]:
    return {
        "data_owner": owner,
        "updated_at": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "quality_checks": ",".join(checks),
    }


def land_json_lines(df: DataFrame, path: str, partition_by: list[str], mode: str = "append") -> None:
    """Store one JSON object per line from a ``value`` text column, partitioned by folder columns."""
    df.select("value", *partition_by).write.mode(mode).partitionBy(*partition_by).text(path)
