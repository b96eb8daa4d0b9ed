"""Intake job: raw requests to receipts, landed JSON events and a quarantine table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import intake
from tidewater.plans.publish import output_dir
from tidewater.session import prepare, shared_path
from tidewater.sources import sinks, storage
from tidewater.sources.partitions import open_table, partition_values, point_partitions, replace_partitions
from tidewater.sources.tables import read_raw

#: The audit table: the receipts of all runs, by run.
RECEIPTS_TABLE = "audit.intake_receipts"


def write_events(processed: DataFrame, out: str) -> None:
    """Land accepted events (JSON Lines by route and arrival hour) and quarantine rejected requests."""
    sinks.land_json_lines(intake.landed_events(processed), os.path.join(out, "landed"), ["route", "year", "month", "day", "hour"])
    intake.quarantined(processed).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))


def open_receipts(spark: SparkSession, base: str, receipts: DataFrame) -> set[str]:
    """Open the audit table of the receipts below ``base``; return the runs it has.

    Where the catalog doesn't know the table, as in a new session without a shared catalog, the runs stored are found again.
    """
    open_table(spark, RECEIPTS_TABLE, receipts.schema, "run_id", base)
    if not (known := partition_values(spark, RECEIPTS_TABLE)):
        for folder in storage.child_dirs(spark, base):
            if storage.exists(spark, os.path.join(base, folder, "_SUCCESS")):
                point_partitions(spark, RECEIPTS_TABLE, "run_id", os.path.join(base, folder))
        known = partition_values(spark, RECEIPTS_TABLE)
    return known


def intake_events(spark: SparkSession, root: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """One receipt per intake request; accepted events landed, rejects quarantined, receipts appended to the audit table.

    Receipts are written last and make the run count. A ``run_id`` whose receipts the audit table has already is not run
    again, so a scheduler may repeat a run without repeating receipts. Without a ``run_id`` each call is a new run. The
    processed requests are persisted once so the three writes do not re-parse every body.
    """
    prepare(spark)
    run_id = run_id or uuid.uuid4().hex
    base = os.path.join(out, "receipts") if out else shared_path(spark, "intake_receipts")
    processed = intake.process_requests(read_raw(spark, root, "intake_requests")).persist()
    receipts = intake.receipts(processed).withColumn("run_id", F.lit(run_id))
    try:
        if run_id not in open_receipts(spark, base, receipts):
            write_events(processed, output_dir(spark, out, "intake_events"))
            replace_partitions(spark, RECEIPTS_TABLE, receipts, "run_id", os.path.join(base, uuid.uuid4().hex))
    finally:
        processed.unpersist()
    return spark.table(RECEIPTS_TABLE).where(F.col("run_id") == run_id).select(*intake.RECEIPT_COLUMNS)
