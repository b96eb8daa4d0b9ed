"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with the id that stays for each text. A new batch is reduced to one
row per digest, an anti-join by sort and merge leaves the digests that the index lacks, and these are appended. Since
the index keeps ids, running a batch again after a failure gives the same answer and appends nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

#: Buckets of a new index. Fix it for the size the index shall reach: about 10^8 digests fit a bucket well.
BUCKETS = 32


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Add a batch of documents to the index table `index` and tell for each row whether it stays.

    Texts are equal when identical; null counts as empty. Of equal texts in a batch the row with the largest id stays;
    of texts known from earlier batches none does, and `keep_id` names the earlier row. Of fully repeated rows, and of
    rows without an id whose text has no other row, one stays. Returns one row per input row: the id, keep_id,
    group_size (rows of the batch with this text), kept and text_sha256. Other columns are ignored. An empty batch
    creates an empty index and returns no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = digests.groupBy("id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    groups = rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    fresh = groups.select("digest", "keep_id")
    add = lambda rows: rows.write.format("parquet").bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index)
    if not spark.catalog.tableExists(index):
        add(fresh.limit(0))
    add(fresh.join(spark.table(index).hint("merge"), "digest", "left_anti").repartition(buckets, "digest"))
    known = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return (
        rows.join(known, "digest")
        .select("id", "keep_id", "group_size", "digest", copy.alias("copy"))
        .select(
            F.col("id").alias(id_col), "keep_id", "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def deduplicate_documents(spark: SparkSession, root: str, index: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Deduplicate all documents below `root` against the index table `index`, which stays for later batches.

    Without a name the documents are a corpus of their own and get a new index.
    """
    index = index or f"document_digests_{uuid.uuid4().hex}"
    return deduplicate(spark.read.parquet(table_path(root, "documents")), index, buckets=buckets)
