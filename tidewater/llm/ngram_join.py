"""Near-duplicate documents by an n-gram Jaccard join.

MinHash signatures are cut into bands; texts that agree on a band meet in a bucket. Inside a bucket every pair is
verified on the full sets of word n-grams. A bucket of many texts is dealt out in blocks, and each pair of blocks is a
cell of bounded size, so no task ever holds a whole bucket. A cell returns link counts and one edge per text instead of
its pairs; a pair that meets in several bands counts in the first of them only.

Band and row counts follow from the recall that pairs exactly at the threshold must reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import mix, segment_hashes, shingles, text_chunks, word_bounds
from tidewater.operators.graph import component_roots
from tidewater.session import checkpoint_root
from tidewater.sources.tables import table_path

#: Signature values per band. More rows mean fewer chance meetings and more bands for the same recall.
ROWS = 4
#: Texts per block of a large bucket; a cell compares two blocks.
BLOCK = 400
#: N-grams compared at once in a cell, which bounds its memory.
SLICE = 4096


def bands_for(threshold: float, recall: float, rows: int = ROWS) -> int:
    """The fewest bands that let a pair at the threshold meet with at least the given probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def _ngrams(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, offsets in text_chunks(texts, lower=True):
        starts, ends, first = word_bounds(data, offsets)
        yield shingles(segment_hashes(data, starts, ends), first, size)


def _band_keys(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """The band values of each text, null for a text without words."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        parts, some = [], []
        for grams, bounds in _ngrams(batch["text"], size):
            filled = np.diff(bounds) > 0
            keys = np.zeros((len(filled), bands), np.uint64)
            if filled.any():
                at = bounds[:-1][filled]
                for band in range(bands):
                    key = np.full(len(at), band + 1, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        key = mix(key ^ np.minimum.reduceat(grams * factor, at))
                    keys[filled, band] = key
            parts.append(keys)
            some.append(filled)
        if parts:
            keys = np.concatenate(parts)
            begins = pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32))
            lists = pa.ListArray.from_arrays(begins, pa.array(keys.view(np.int64).ravel()), mask=pa.array(~np.concatenate(some)))
        else:
            lists = pa.array([], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["text_key"], lists], ["text_key", "bands"])


def _ngram_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sorted set of n-gram hashes of each text, as bytes."""
    for batch in batches:
        sets = [np.unique((grams[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for grams, bounds in _ngrams(batch["text"], size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["text_key"], batch["bands"], batch["cells"], pa.array(sets, pa.binary())], ["text_key", "bands", "cells", "grams"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets has in common."""
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        n = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    values = values[counts > 1]
    common = np.zeros((len(sets), len(sets)), np.float64)
    where = [np.searchsorted(s, values) for s in sets]
    for a in range(0, len(values), SLICE):
        part = values[a : a + SLICE]
        has = np.zeros((len(sets), len(part)), np.float32)
        for row, (s, at) in enumerate(zip(sets, where, strict=True)):
            at = at[a : a + SLICE]
            has[row] = s[np.minimum(at, len(s) - 1)] == part
        common += has @ has.T
    return common


def _cell_links(sets: list[np.ndarray], keys: np.ndarray, blocks: np.ndarray, band: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text of a cell, and the first text it is connected to (itself if to none)."""
    n = len(sets)
    fresh = ~np.eye(n, dtype=bool)
    if blocks[0] != blocks[-1]:
        fresh &= blocks[:, None] != blocks[None, :]
    for earlier in range(band):
        fresh &= keys[:, None, earlier] != keys[None, :, earlier]
    sizes = np.array([len(s) for s in sets])
    fresh &= np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes) - 1e-9
    root = np.arange(n)
    if not fresh.any():
        return np.zeros(n, np.int64), root
    common = _shared(sets)
    linked = fresh & (common >= threshold * (sizes[:, None] + sizes - common) - 1e-9)
    while True:
        nearest = np.minimum(root, np.where(linked, root, n).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == root).all():
            return linked.sum(axis=1), root
        root = nearest


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each cell; rows arrive sorted by cell."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("links", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        cell = np.stack([rows[c].to_numpy() for c in ("bucket", "low", "high")])
        edges = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
        band, block = rows["band"].to_numpy(), rows["block"].to_numpy()
        keys = rows["bands"].chunk(0).flatten().to_numpy().reshape(len(rows), -1)
        grams, names = rows["grams"].chunk(0), rows["text_key"].chunk(0)
        own, other, links = [], [], []
        for a, b in zip([0, *edges], [*edges, len(rows)], strict=True):
            if b - a > 1:
                sets = [np.frombuffer(grams[i].as_buffer(), np.uint32) for i in range(a, b)]
                count, root = _cell_links(sets, keys[a:b], block[a:b], int(band[a]), threshold)
                some = np.flatnonzero(count)
                own.append(a + some)
                other.append(a + root[some])
                links.append(count[some])
        take = lambda parts: names.take(pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))
        return pa.RecordBatch.from_arrays([take(own), take(other), pa.array(np.concatenate([np.zeros(0, np.int64), *links]))], schema=schema)

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        last = {c: rows[c][-1] for c in ("bucket", "low", "high")}
        same = np.logical_and.reduce([rows[c].to_numpy() == v.as_py() for c, v in last.items()])
        begin = len(rows) - int(same.sum())
        if begin:
            yield compare(rows.slice(0, begin))
        held = rows.slice(begin)
    if held is not None and len(held):
        yield compare(held)


def _text_classes(docs: DataFrame, threshold: float, size: int, recall: float) -> DataFrame:
    """(text_key, class_id, stays, n_links, n_copies) for each distinct text of `docs` (columns id, text_key, text).

    `stays` tells the text of the class that holds its smallest id.
    """
    checkpoint_root(docs.sparkSession)
    count = bands_for(threshold, recall)
    signed = docs.select("text_key", "text").mapInArrow(partial(_band_keys, size=size, bands=count, rows=ROWS), "text_key binary, bands array<bigint>")
    signed = signed.where("bands is not null").groupBy("text_key").agg(F.first("bands").alias("bands")).checkpoint()
    meets = signed.select("text_key", F.posexplode("bands").alias("band", "bucket"))
    sizes = meets.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    cells = meets.join(sizes, "bucket").groupBy("text_key").agg(F.collect_list(F.struct("band", "bucket", "texts")).alias("cells"))
    # Copies are dropped in the scan tasks, before their texts are shuffled.
    sets = docs.select("text_key", "text").dropDuplicates(["text_key"]).join(signed.join(cells, "text_key"), "text_key")
    sets = sets.select("text_key", "text", "bands", "cells").mapInArrow(
        partial(_ngram_sets, size=size), "text_key binary, bands array<bigint>, cells array<struct<band:int,bucket:bigint,texts:bigint>>, grams binary"
    )
    blocks = F.ceil(F.col("cell.texts") / BLOCK).cast("int")
    placed = (
        sets.select("text_key", "bands", "grams", F.explode("cells").alias("cell"))
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
        .select("text_key", "bands", "grams", "block", "cell.band", "cell.bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("text_key", "bands", "grams", "block", "band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = (
        placed.repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "block")
        .mapInArrow(partial(_verify, threshold=threshold), "a binary, b binary, links bigint")
        .checkpoint()
    )
    links = found.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("n_links"))
    roots = component_roots(found.select("a", "b")).withColumnRenamed("node", "text_key")
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    texts = docs.groupBy("text_key").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    texts = texts.join(links, "text_key", "left").join(roots, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    classes = texts.groupBy("root").agg(F.min("first").alias("head"))
    return texts.join(classes, "root").select(
        "text_key", F.col("head.id").alias("class_id"), (F.col("head.text_key") == F.col("text_key")).alias("stays"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("text_key"), text.alias("text"), *more)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, size: int = 5, recall: float = 0.9995) -> DataFrame:
    """One row per input row: its id, class_id, number of links and of exact copies.

    Two texts are linked when the Jaccard similarity of their sets of `size`-word runs reaches `threshold`; classes are
    the connected groups, named by their smallest id. `n_links` counts the other distinct texts linked with the row's
    text, `n_copies` the rows with exactly this text. Texts of fewer than `size` words count as one run. Null texts
    count as empty, and texts without words are only grouped with exact copies. Rows with a null id count like others;
    a class of only such rows has a null class_id. Other columns are ignored. An empty table gives an empty result.
    """
    keyed = _keyed(docs, id_col, text_col)
    classes = _text_classes(keyed, threshold, size, recall).drop("stays")
    return keyed.select("id", "text_key").join(classes, "text_key").select(F.col("id").alias(id_col), "class_id", "n_links", "n_copies")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, size: int = 5, recall: float = 0.9995) -> DataFrame:
    """One row of each near-duplicate class, the one with the smallest id; all columns as they were.

    Classes and odd rows are as in `near_duplicates`; of fully repeated rows one stays.
    """
    keyed = _keyed(docs, id_col, text_col, F.struct("*").alias("row"))
    stays = _text_classes(keyed, threshold, size, recall).where("stays").select("text_key", "class_id")
    kept = keyed.select("text_key", "id", "row").join(stays, "text_key").where("id <=> class_id")
    return kept.dropDuplicates(["text_key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents below `root`."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
