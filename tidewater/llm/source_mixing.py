"""Mixing of document sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled queue, over again if its target needs more than the source has. A document
finishes at a virtual time: the words its queue has offered up to and including it, divided by the source's target.
Sources with a larger target thus advance faster, and all reach their targets together. One sort of all offers by finish
time, cut off where the total budget is reached, is the mix. Queues and the final cut are running totals over range
partitions, so a source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import join_null_safe
from tidewater.operators.running import running_totals
from tidewater.session import work_path
from tidewater.sources.tables import table_path

#: How often a document may be taken at most.
MAX_REPEATS = 3
#: A word is what white space separates.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, the words each source gives to a mix.

    The mix has `share` times the words of all sources, split by weight. No target exceeds `max_repeats` times the
    source's size; what is left over goes to the other sources by weight, until none exceeds its limit. Each round finds
    at least one more source at its limit and needs two sums of the driver. Null and negative weights count as 0.
    """
    weight, limit = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)), F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, level, found = F.lit(False), 0.0, -1
    while True:
        left = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("used"), F.sum(F.when(~full, weight)).alias("weights")).first()
        if left.n == found or not left.weights:
            break
        found, level = left.n, (total * share - (left.used or 0)) / left.weights
        full = weight * F.lit(level) >= limit
    return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(weight * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", share: float = 1.0, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Choose how often each document enters a mix in which sources have the given `weights` (source, weight).

    Returns one row per input row: its id, size in words, source_size and target of its source, and `taken`, the words
    that the mix takes from it, repeats counted. Documents are taken whole, so a source may miss its target by about one
    document. Null texts have no words; a null source is a source like others, and one without a weight gives nothing.
    The order of a queue follows from the ids and `seed`, so a rerun takes the same documents. Other columns are ignored.
    An empty table gives no rows.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "mix")
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")
    docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    sized = spark.read.parquet(path)
    sources = join_null_safe(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights.select("source", "weight"), ["source"], "left")
    targets = source_targets(sources.checkpoint(), share, max_repeats).drop("weight")

    queue = sized.where("size > 0").withColumn("turn", F.xxhash64("id", F.lit(seed)))
    queue = running_totals(queue, ["turn", "id", "size"], "size", "offered", ["source"])
    rounds = F.sequence(F.lit(0), F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats - 1)).cast("int"))
    offers = join_null_safe(queue, targets, ["source"]).where("target > 0").withColumn("round", F.explode(rounds))
    finish = (F.col("round") * F.col("source_size") + F.col("offered")) / F.col("target")
    offers = offers.select("row", "size", finish.alias("finish"), "turn")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    mix = running_totals(offers, ["finish", "turn", "row"], "size", "total").where(F.col("total") <= F.lit(round(budget)))
    taken = mix.groupBy("row").agg(F.sum("size").alias("taken"))
    return join_null_safe(sized, targets, ["source"]).join(taken, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def rotating_weights(docs: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight) of all sources in code-point order, a null source last, which take the `weights` in turn."""
    names = docs.select(F.col(source_col).alias("source")).distinct().withColumn("one", F.lit(1))
    placed = running_totals(names, [F.col("source").asc_nulls_last()], "one", "place")
    return placed.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents below `root`, with sources weighing 1, 2 and 3 in turn."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix_sources(docs, rotating_weights(docs))
