"""Continuous intake: the intake projection over a stream of requests, exactly once per request.

Each micro-batch writes its receipts, landed events and quarantine rows into a
new attempt folder under its batch id. A batch replayed after a failure finds
its finished attempt and skips that output, and readers take exactly one
finished attempt per batch, so a restart from the checkpoint neither loses
nor repeats a row and nothing is overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import intake
from tidewater.plans.publish import stream_dir
from tidewater.session import prepare
from tidewater.sources import sinks, storage
from tidewater.sources.schemas import RAW_TABLES
from tidewater.streaming.sources import read_committed, run_to_completion, table_stream


OUTPUTS = ("landed", "quarantine", "receipts")


def intake_batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = [n for n in OUTPUTS if storage.committed_attempt(spark, os.path.join(out, n), batch_id) is None]
        if not pending or batch.isEmpty():
            return
        processed = intake.process_requests(batch).persist()
        try:
            if "landed" in pending:
                sinks.land_json_lines(
                    intake.landed_events(processed), storage.new_attempt_path(os.path.join(out, "landed"), batch_id),
                    ["route", "year", "month", "day", "hour"], "errorifexists",
                )
            if "quarantine" in pending:
                intake.quarantined(processed).write.mode("errorifexists").parquet(storage.new_attempt_path(os.path.join(out, "quarantine"), batch_id))
            if "receipts" in pending:
                intake.receipts(processed).write.mode("errorifexists").parquet(storage.new_attempt_path(os.path.join(out, "receipts"), batch_id))
        finally:
            processed.unpersist()

    return write


def start_intake_stream(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = requests.writeStream.foreachBatch(intake_batch_writer(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_receipts(spark: SparkSession, out: str) -> DataFrame:
    return read_committed(spark, os.path.join(out, "receipts"), intake.receipts(intake.process_requests(spark.createDataFrame([], RAW_TABLES["intake_requests"]))).schema).select(
        *intake.RECEIPT_COLUMNS
    )


def intake_stream(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run intake over the request table as a stream until it is drained; return all receipts.

    Each micro-batch opens a file for every route and hour it has events of. Unless ``max_files_per_trigger`` is given, all
    waiting requests are therefore taken in at once.
    """
    prepare(spark)
    out = stream_dir(spark, out, "intake_stream")
    source = table_stream(spark, root, "intake_requests", max_files_per_trigger)
    run_to_completion(start_intake_stream(source, out, os.path.join(out, "_checkpoint")))
    return read_receipts(spark, out)
