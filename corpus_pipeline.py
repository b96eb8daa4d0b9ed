"""Preparation of a text corpus for training, stage by stage.

Documents in no known language go, repeated passages are deleted, one document of each near-duplicate class stays,
documents with benchmark items go, and the rest is packed into token sequences. Each stage's result is written before
the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.benchmark_search import without_items
from tidewater.llm.language_network import with_known_language
from tidewater.llm.line_winnowing import without_repeats
from tidewater.llm.ngram_join import without_near_duplicates
from tidewater.llm.sequence_packing import pack
from tidewater.session import prepare, work_path
from tidewater.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents whose language can't be told. The session gets the settings that all stages rely on."""
    prepare(spark)
    return with_known_language(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that occurred earlier; n_chars follows the text, and documents left without text go."""
    kept = without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(table_path(root, "benchmark")))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return pack(docs)


STAGES = [
    ("language", known_languages),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`; returns the packed pieces."""
    docs, out = spark.read.parquet(table_path(root, "documents")), work_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
