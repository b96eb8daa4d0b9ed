"""Benchmark passages in documents, found by SimHash over windows of each item's size.

A document's words are read in windows as long as a benchmark item, or all at once if there are fewer. Windows whose
5-word shingles cannot reach the similarity, since too few of them occur in any item, are left out; the others get a
SimHash fingerprint. How far fingerprints may differ follows from the similarity and the wanted recall. Fingerprints are cut into one block more than the search radius, so any two within the radius agree on a block: a lookup per block
finds them all. Each candidate is then verified by the exact weighted Jaccard similarity of its shingles.

Items are searched in groups of bounded number and size; each group is sent to the tasks whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import segment_hashes, shingles, text_chunks, word_bounds
from tidewater.sources.tables import table_path

SHINGLE = 5
BITS = 64
#: Share of the windows at the threshold whose fingerprint lies within the search radius.
RECALL = 0.9995
#: Shingles fingerprinted at once, besides the length of an item; bounds memory for long texts.
SLICE = 1 << 15
#: Items and characters of text that are sent to the tasks at once.
GROUP_ITEMS, GROUP_CHARS = 20_000, 16_000_000

_BITS = np.arange(BITS, dtype=np.uint64)
FOUND = "doc_id bigint, item_id bigint, first_word bigint, words bigint, similarity double"


def radius_for(threshold: float, recall: float = RECALL) -> int:
    """The fingerprint bits that may differ so that windows of this similarity are found with the given probability.

    A bit differs with the angle between two bags of shingles, as a share of half a turn. Equally large bags of Jaccard
    similarity s have the cosine 2s / (1 + s).
    """
    differs = math.acos(min(1.0, 2 * threshold / (1 + threshold))) / math.pi
    reached, radius = 0.0, -1
    while reached < recall and radius < BITS - 1:
        radius += 1
        reached += math.comb(BITS, radius) * differs**radius * (1 - differs) ** (BITS - radius)
    return radius


def _word_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingle hashes, where each text's shingles begin, and its number of words, for runs of texts."""
    for _, _, data, offsets in text_chunks(texts, lower=True):
        starts, ends, first = word_bounds(data, offsets)
        grams, bounds = shingles(segment_hashes(data, starts, ends), first, SHINGLE)
        yield grams, bounds, np.diff(first)


def simhashes(grams: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The 64-bit SimHash of `count` shingles from each start on."""
    votes = np.zeros((len(grams) + 1, 64), np.int32)
    np.cumsum(((grams[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    bits = votes[starts + count] - votes[starts] > 0
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each weighing as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """A group of benchmark items, looked up by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.items, self.threshold, self.radius = items, threshold, radius_for(threshold)
        self.bits = np.array_split(np.arange(BITS), self.radius + 1)

    def __getstate__(self) -> dict:
        return {"items": self.items, "threshold": self.threshold, "radius": self.radius, "bits": self.bits}

    @cached_property
    def grams(self) -> list[np.ndarray]:
        parts = _word_shingles(pa.array([text for _, text in self.items], pa.string()))
        return [grams[a:b] if n >= SHINGLE else grams[:0] for grams, bounds, words in parts for a, b, n in zip(bounds[:-1], bounds[1:], words, strict=True)]

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """All shingles of the group, sorted, and a table of their low bits that rules most others out."""
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.grams]))
        low = np.zeros(1 << 22, bool)
        low[every & np.uint64(len(low) - 1)] = True
        return every, low

    @cached_property
    def blocks(self) -> dict[int, tuple[np.ndarray, np.ndarray, list[dict[int, list[int]]]]]:
        """By number of shingles: item numbers, their fingerprints, and for each block the items by its value."""
        sizes = defaultdict(list)
        for number, grams in enumerate(self.grams):
            if len(grams):
                sizes[len(grams)].append(number)
        out = {}
        for size, numbers in sizes.items():
            prints = np.concatenate([simhashes(self.grams[i], np.zeros(1, np.int64), size) for i in numbers])
            tables: list[dict[int, list[int]]] = [defaultdict(list) for _ in self.bits]
            for table, block in zip(tables, self.bits, strict=True):
                for place, value in enumerate(_block(prints, block)):
                    table[int(value)].append(place)
            out[size] = np.array(numbers), prints, tables
        return out

    def search(self, grams: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item number, first word, words, similarity) of the best window for each item found in one text."""
        every, low = self.known
        hit = low[grams & np.uint64(len(low) - 1)]
        if not hit.any():
            return []
        at = np.flatnonzero(hit)
        place = np.minimum(np.searchsorted(every, grams[at]), len(every) - 1)
        at = at[every[place] == grams[at]]
        if not len(at):
            return []
        begin = max(0, int(at[0]) - max(self.blocks))
        grams = grams[begin : at[-1] + max(self.blocks)]
        hit = np.zeros(len(grams), np.int64)
        hit[at - begin] = 1
        hits = np.concatenate([[0], np.cumsum(hit)])
        best: dict[int, tuple[float, int, int]] = {}
        for size, (numbers, prints, tables) in self.blocks.items():
            window = min(size, len(grams))  # a text shorter than the item is one window
            least = (window + size) * self.threshold / (1 + self.threshold) - 1e-9
            if hits[-1] < least:
                continue
            starts = np.flatnonzero(hits[window:] - hits[:-window] >= least)
            if not len(starts):
                continue
            slices = np.split(starts, np.flatnonzero(np.diff(starts // SLICE)) + 1)
            own = np.concatenate([simhashes(grams[part[0] : part[-1] + window], part - part[0], window) for part in slices])
            values = np.stack([_block(own, block) for block in self.bits], axis=1)
            for start, fingerprint, keys in zip(starts, own, values, strict=True):
                places = np.array(sorted({p for table, key in zip(tables, keys, strict=True) for p in table.get(int(key), ())}), np.int64)
                for p in places[np.bitwise_count(prints[places] ^ fingerprint) <= self.radius]:
                    similarity = weighted_similarity(grams[start : start + window], self.grams[numbers[p]])
                    if similarity >= self.threshold - 1e-9 and similarity > best.get(int(numbers[p]), (0.0,))[0]:
                        best[int(numbers[p])] = similarity, begin + int(start), window + SHINGLE - 1
        return [(number, start, words, similarity) for number, (similarity, start, words) in sorted(best.items())]

    def search_all(self, texts: pa.Array) -> Iterator[list[tuple[int, int, int, float]]]:
        _, low = self.known
        for grams, bounds, _ in _word_shingles(texts):
            seen = np.concatenate([[0], np.cumsum(low[grams & np.uint64(len(low) - 1)])])[bounds]
            for a, b, some in zip(bounds[:-1], bounds[1:], np.diff(seen) > 0, strict=True):
                yield self.search(grams[a:b]) if some else []


def _block(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(bits[0])) & np.uint64((1 << len(bits)) - 1)


def item_groups(items: DataFrame, threshold: float, id_col: str = "item_id", text_col: str = "text") -> Iterator[ItemIndex]:
    """The items in groups of bounded number and size, read one partition at a time."""
    group, chars = [], 0
    for number, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if group and (len(group) == GROUP_ITEMS or chars + len(text) > GROUP_CHARS):
            yield ItemIndex(group, threshold)
            group, chars = [], 0
        group.append((number, text))
        chars += len(text)
    if group:
        yield ItemIndex(group, threshold)


def _hits(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, index.items[n][0], start, words, s) for doc, found in zip(batch["doc_id"].to_pylist(), index.search_all(batch["text"]), strict=True) for n, start, words, s in found]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64()] * 4 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FOUND.split(", ")])


def _clean(batches: Iterator[pa.RecordBatch], index: ItemIndex, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([not found for found in index.search_all(batch[text_col])], pa.bool_()))


def search_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ids, the best window and its similarity.

    A window matches from a weighted Jaccard similarity of 5-word shingles of `threshold` on. Null and empty texts, and
    items of fewer than five words, match nothing. Repeated documents and items each give their own rows; null ids stay
    null. Other columns are ignored. An empty table on either side gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for index in item_groups(items, threshold):
        found = found.unionByName(docs.mapInArrow(partial(_hits, index=index), FOUND))
    return found


def without_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; odd rows are as in `search_items`."""
    for index in item_groups(items, threshold):
        docs = docs.mapInArrow(partial(_clean, index=index, text_col=text_col), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in the documents below `root`."""
    return search_items(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
