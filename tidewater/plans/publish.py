"""Writing a job's tables: replace the rows, keep the schema growing, register and tag."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_path
from tidewater.sources import sinks


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """A new run folder for a job: inside ``out`` when given, else under the session's checkpoint root.

    Every run writes new paths only; nothing that already exists is replaced.
    """
    if not out:
        return work_path(spark, job)
    return os.path.join(out, f"{job}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def stream_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """The folder of a streaming job: ``out`` itself, so that the next call resumes from the checkpoint in it, or a new one."""
    return out or work_path(spark, job)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    out: str,
    name: str,
    database: str,
    previous_path: str | None = None,
    owner: str = "data-engineering",
    checks: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``out/name``, register it as ``database.name`` and return it read back.

    When the name already points at an earlier version, the new version keeps
    that version's columns (null where the new rows lack them) and adds its own:
    the schema only grows. The earlier version is read for its schema only.
    """
    path = os.path.join(out, name)
    table = f"{database}.{name}"
    if previous_path is None and spark.catalog.tableExists(table):
        df = sinks.evolve_schema(df, spark.table(table))
    sinks.write_layer_evolving(spark, df, path, previous_path)
    sinks.register_table(spark, table, path)
    sinks.tag_table(spark, table, sinks.standard_tags(owner, checks or []))
    return spark.read.parquet(path)


def run_summary(spark: SparkSession, written: dict[str, DataFrame], started: float) -> DataFrame:
    """Rows and columns of each written table, read back, with the run's duration."""
    rows = []
    for name, df in written.items():
        rows.append((name, df.count(), len(df.columns)))
    elapsed = time.time() - started
    out = spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
    return out.withColumns({"run_seconds": F.lit(round(elapsed, 3)), "status": F.lit("SUCCESS")})
