"""Document quality by gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics and stored as flat arrays, one row per tree, so a batch of
documents walks down all of them with a few array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import segment_hashes, text_chunks, word_bounds
from tidewater.sources.tables import table_path

#: Labelled documents that a model is fitted on at most.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, RIDGE = 80, 4, 64, 0.15, 1.0, 1.0

FEATURES = (
    "log_bytes", "upper_share", "digit_share", "space_share", "break_share", "symbol_share", "bar_share", "shout_share", "stop_share",
    "mean_word", "log_words", "repeat_share", "distinct_share", "long_word_share", "capital_word_share", "mean_line",
)


def _byte_class(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in chars])


_SYMBOLS = _byte_class("#$%&*+/<=>@[]^_`{|}~\\")
_CLASSES = [np.array([chr(b).isupper() and b < 128 for b in range(256)]), _byte_class("0123456789"), _byte_class(" \t"), _byte_class("\n"), _SYMBOLS, _byte_class("|"), _byte_class("!?"), _byte_class(".,;:")]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty text has zeros."""
    parts = []
    for _, _, data, offsets in text_chunks(texts):
        sizes = np.diff(offsets)
        per_byte = np.maximum(sizes, 1)
        starts, ends, first = word_bounds(data, offsets)
        words, lengths = np.diff(first), ends - starts
        per_word = np.maximum(words, 1)
        doc = np.repeat(np.arange(len(sizes)), words)
        hashes = segment_hashes(data, starts, ends)
        count = lambda flags: np.bincount(doc[flags], minlength=len(sizes)) / per_word
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        keys = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
        shares = []
        for flags in _CLASSES:
            total = np.concatenate([[0], np.cumsum(flags[data])])
            shares.append(np.diff(total[offsets]) / per_byte)
        capital = _CLASSES[0][data[starts]] if len(starts) else np.zeros(0, bool)
        parts.append(np.stack([
            np.log1p(sizes), *shares,
            np.bincount(doc, lengths, len(sizes)) / per_word, np.log1p(words), count(again), distinct / np.sqrt(per_word), count(lengths > 20), count(capital),
            np.log1p(sizes / (1 + shares[3] * sizes)),
        ], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, own = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[own, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost trees for the logistic loss; without rows, or with one label only, the score is constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    model = BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return model
    columns = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, c], rows[:, c], "left") for c in range(columns)], axis=1)
    total = np.full(len(rows), base)
    features, thresholds, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            begin, nodes = 2**level - 1, 2**level
            cell = ((at - begin)[:, None] * columns + np.arange(columns)) * BINS + binned
            sums = [np.bincount(cell.ravel(), np.repeat(v, columns), nodes * columns * BINS).reshape(nodes, columns, BINS).cumsum(axis=2) for v in (slope, weight)]
            (left, left_weight), (every, every_weight) = sums, [s[:, :, -1:] for s in sums]
            gain = left**2 / (left_weight + RIDGE) + (every - left) ** 2 / (every_weight - left_weight + RIDGE) - every**2 / (every_weight + RIDGE)
            gain[(left_weight < LEAST_WEIGHT) | (every_weight - left_weight < LEAST_WEIGHT)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            column, split = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(nodes), best] > 1e-9
            feature[begin : begin + nodes] = column
            threshold[begin : begin + nodes] = np.where(useful, cuts[split, column], np.inf)
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > threshold[at])
        at -= inner
        leaf = RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, weight, inner + 1) + RIDGE)
        total += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(leaves))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = document_statistics(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32)), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch["label"], lists], ["label", "statistics"])


def _scores(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], pa.array(model.score(document_statistics(batch["text"])))], ["id", "held_out", "score"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Fit trees to the texts of `docs` (doc_id, text) and `labels` (doc_id, quality).

    At most `sample` labelled documents are used, those whose ids have the smallest hashes. Null ids and labels are left out.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("label", "text").limit(2 * sample)
    found = rows.mapInArrow(_statistics, "label double, statistics array<double>").toArrow()
    return fit_trees(np.array(found["statistics"].to_pylist(), np.float64).reshape(-1, len(FEATURES)), found["label"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, accept: float = 0.3) -> DataFrame:
    """Score every document for quality: doc_id, held_out, score from 0 to 1, and predicted (1 from `accept` on).

    Labels are learnt only from documents outside the held-out fold, which has the ids whose crc32 as text is a multiple
    of `folds`. Null texts count as empty and get a score like others; rows without an id are never held out. Repeated
    rows are scored each. Without usable labels every score is 0.5. An empty table gives no rows.
    """
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % folds == 0, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out("doc_id")))
    rows = docs.select(F.col("doc_id").alias("id"), held_out("doc_id").alias("held_out"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(partial(_scores, model=model), f"id {kind}, held_out boolean, score double")
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents below `root`."""
    return score_quality(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
