"""Claims per medical provider in sliding windows, kept current as claim events arrive.

Windows are numbered by their start, so an event falls into a run of numbers. Of each event only the windows that its
claim was not yet counted in are stored, as one run; the ends of these runs are summed per provider before windows are
spelled out. A micro-batch thus reads and counts again only the windows near its own events, however long the stream has run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.parsing import parse_iso_timestamp
from tidewater.operators.dedupe import latest_by
from tidewater.plans.publish import stream_dir
from tidewater.session import prepare
from tidewater.streaming.live_table import MERGE_EVERY, LiveTable
from tidewater.streaming.sources import duration_seconds, run_to_completion, table_stream

#: Successive windows that one partition of the stored tables holds.
SPAN = 32
RUN_COLUMNS = "medical_provider string, claim_id string, first_window bigint, last_window bigint, new_from bigint, new_to bigint"
COUNT_COLUMNS = "medical_provider string, window_number bigint, claims bigint"


def window_tables(spark: SparkSession, out: str) -> tuple[LiveTable, LiveTable]:
    """The runs of windows that each claim was counted in, and the gold table of claims per provider and window."""
    runs = LiveTable(spark, "silver.provider_claim_runs", os.path.join(out, "runs"), T.StructType.fromDDL(RUN_COLUMNS), "last_window", span=SPAN)
    latest = lambda rows: latest_by(rows, ["medical_provider", "window_number"], [F.col("batch_id")])
    counts = LiveTable(spark, "gold.provider_claim_windows", os.path.join(out, "counts"), T.StructType.fromDDL(COUNT_COLUMNS), "window_number", latest, span=SPAN)
    return runs, counts


def claim_runs(events: DataFrame, length: int, slide: int) -> DataFrame:
    """The different runs of windows that provider's claims fall into; `length` and `slide` are in microseconds."""
    number = lambda shift: F.expr(f"(unix_micros(ts) - {shift} - pmod(unix_micros(ts) - {shift}, {slide})) div {slide}")
    named = events.where(F.col("claim_id").isNotNull() & (F.col("medical_provider") != "")).select(
        "medical_provider", "claim_id", parse_iso_timestamp("ingestion_timestamp").alias("ts")
    )
    runs = named.where(F.col("ts").isNotNull()).select("medical_provider", "claim_id", (number(length) + 1).alias("first_window"), number(0).alias("last_window"))
    return runs.distinct()


def uncounted(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The `fresh` runs with the windows that neither a `stored` run nor an earlier fresh one of the claim holds.

    All runs of a claim start and end in the order of their events, so only the run before and the stored run after one
    can overlap what is new in it, and what is new has no gap. Runs with nothing new are left out.
    """
    keys = ["medical_provider", "claim_id", "first_window", "last_window"]
    runs = fresh.select(*keys, F.lit(True).alias("fresh")).unionByName(stored.select(*keys, F.lit(False).alias("fresh"))).groupBy(*keys).agg(F.min("fresh").alias("fresh"))
    claim = Window.partitionBy("medical_provider", "claim_id")
    before = claim.orderBy("last_window", "first_window")
    after = claim.orderBy(F.desc("last_window"), F.desc("first_window")).rowsBetween(Window.unboundedPreceding, -1)
    new = runs.withColumns({
        "new_from": F.greatest("first_window", F.lag("last_window").over(before) + 1),
        "new_to": F.least("last_window", F.min(F.when(~F.col("fresh"), F.col("first_window"))).over(after) - 1),
    })
    return new.where("fresh and new_from <= new_to").drop("fresh")


def added_claims(runs: DataFrame) -> DataFrame:
    """How many claims the new windows of `runs` add per provider and window."""
    edge = lambda at, change: F.struct(at.alias("window_number"), F.lit(change).alias("change"))
    edges = runs.select("medical_provider", F.inline(F.array(edge(F.col("new_from"), 1), edge(F.col("new_to") + 1, -1))))
    provider = Window.partitionBy("medical_provider").orderBy("window_number")
    levels = edges.groupBy("medical_provider", "window_number").agg(F.sum("change").alias("change")).select(
        "medical_provider", "window_number", F.sum("change").over(provider).alias("added"), F.lead("window_number").over(provider).alias("until")
    )
    return levels.where("added > 0").select("medical_provider", F.explode(F.sequence("window_number", F.col("until") - 1)).alias("window_number"), "added")


def _partitions(table: LiveTable, runs: DataFrame, first: Column, last: Column) -> list[int]:
    """The partitions of a table that hold windows of any run; their number is bounded by the time that the runs span."""
    return [r[0] for r in runs.select(F.explode(F.sequence(table.bucket(first), table.bucket(last)))).distinct().collect()]


def window_writer(runs: LiveTable, counts: LiveTable, length: int, slide: int):
    """foreachBatch handler: store what is new in the batch, and count the windows it adds claims to again.

    A replayed batch is known to the tables and changes nothing.
    """
    reach = -(-length // slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        if counts.has(batch_id):
            return
        if not runs.has(batch_id):
            fresh = claim_runs(batch, length, slide)
            near = runs.rows(_partitions(runs, fresh, F.col("first_window"), F.col("last_window") + reach))
            runs.add(uncounted(fresh, near.join(fresh, ["medical_provider", "claim_id"], "left_semi")), batch_id)
        new = runs.waiting_batch(batch_id)
        stored = counts.rows(_partitions(counts, new, F.col("new_from"), F.col("new_to"))).select("medical_provider", "window_number", "claims")
        total = (F.col("added") + F.coalesce("claims", F.lit(0))).alias("claims")
        counts.add(added_claims(new).join(stored, ["medical_provider", "window_number"], "left").select("medical_provider", "window_number", total), batch_id)
        for table in (runs, counts):
            table.merge(MERGE_EVERY)

    return write


def stream_provider_claims(
    spark: SparkSession, root: str, length: str = "7 days", slide: str = "1 day", out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Different claims per medical provider in sliding windows of ingestion time, to spot surges.

    Late events and resends count as if they had come in time, and the result does not depend on the micro-batches. It is
    published as the table ``gold.provider_claim_windows``. Each length and slide has its own stream below `out`. Events
    without a claim, provider or time are ignored.
    """
    prepare(spark)
    length_s, slide_s = duration_seconds(length), duration_seconds(slide)
    if not 0 < slide_s <= length_s:
        raise ValueError("windows must start at least once in their length")
    out = os.path.join(stream_dir(spark, out, "stream_provider_claims"), f"windows-{length_s:g}-{slide_s:g}")
    micros = [round(seconds * 1_000_000) for seconds in (length_s, slide_s)]
    runs, counts = window_tables(spark, out)
    source = table_stream(spark, root, "claim_events", max_files_per_trigger)
    run_to_completion(
        source.writeStream.foreachBatch(window_writer(runs, counts, *micros)).option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(availableNow=True).start()
    )
    counts.merge()
    start = F.col("window_number") * micros[1]
    return spark.table(counts.name).select(
        F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + micros[0]).alias("window_end"), "medical_provider", "claims"
    )
