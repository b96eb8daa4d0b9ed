"""Removal of repeated passages by winnowing over line hashes.

Texts break their lines anywhere, so lines are laid over the words instead: every word begins a line of LINE_WORDS words. Of
each WINDOW neighbouring lines the one with the smallest hash is a fingerprint. Two texts that share a longer passage
therefore share a fingerprint, wherever the passage is cut and however it is punctuated. Fingerprints that occur more than
once are joined by position with their first occurrence, the matches are extended both ways to the last equal word, and
every long run that occurred earlier is deleted. Words are what white space separates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.hash_filter import bitmap, may_contain
from tidewater.llm.textarrays import range_hashes, segment_hashes, text_chunks, word_bounds
from tidewater.session import work_path
from tidewater.sources.tables import table_path

LINE_WORDS = 16
#: Neighbouring lines of which one is a fingerprint. Any 31 words shared by two texts then hold a common fingerprint.
WINDOW = 16
#: Words on either side of a fingerprint by which a match may go on before the next one, or to its end.
REACH = WINDOW - 1
#: Shortest repeated run that is deleted, in words.
MIN_WORDS = 40

_IN_WORD = np.array([chr(b) not in " \t\n\r" for b in range(256)])
_NONE = np.uint64((1 << 64) - 1)


class Lines:
    """The lines of some texts: their hashes, first words and texts. `first_word` tells where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.first_word = word_bounds(data, offsets, _IN_WORD)
        self.words = segment_hashes(data, self.starts, self.ends)
        counts = np.maximum(np.diff(self.first_word) - LINE_WORDS + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        self.begin = np.arange(len(self.text)) + (self.first_word[:-1] - before)[self.text]
        self.hashes = range_hashes(self.words, self.begin, self.begin + LINE_WORDS)

    def fingerprints(self) -> np.ndarray:
        """The lines with the smallest hash of some WINDOW neighbouring lines of their text, or of those there are.

        A line is the smallest of some window if its hash equals the largest of the minima of all windows around it.
        """
        place = np.arange(len(self.hashes)) + (self.text + 1) * WINDOW
        padded = np.full(len(self.hashes) + (self.text[-1] + 2 if len(self.text) else 1) * WINDOW, _NONE)
        padded[place] = self.hashes
        least, size = padded.copy(), 1
        while size < WINDOW:
            step = min(size, WINDOW - size)
            least[:-step] = np.minimum(least[:-step], least[step:])
            size += step
        most, size = least, 1
        while size < WINDOW:
            step = min(size, WINDOW - size)
            most[step:] = np.maximum(most[step:], most[:-step])
            size += step
        return np.flatnonzero(most[place] == self.hashes)

    def surroundings(self, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """16-bit hashes of the REACH words before and behind each line, nearest first; 0 where the text has no more words."""
        steps = np.arange(REACH)
        at = np.concatenate([begin[:, None] - 1 - steps, begin[:, None] + LINE_WORDS + steps], axis=1)
        inside = (at >= self.first_word[text][:, None]) & (at < self.first_word[text + 1][:, None])
        short = np.maximum(self.words >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return np.where(inside, short[np.where(inside, at, 0)], np.uint16(0))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"]):
            lines = Lines(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(lines.hashes[lines.fingerprints()].view(np.int64))], ["line"])


def _places(batches: Iterator[pa.RecordBatch], shared: np.ndarray, around: bool) -> Iterator[pa.RecordBatch]:
    """Where the shared fingerprints stand (document and number of the first word), with the words `around` them or without."""
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch["text"]):
            lines = Lines(data, offsets)
            chosen = lines.fingerprints()
            chosen = chosen[may_contain(shared, lines.hashes[chosen])]
            text, begin = lines.text[chosen], lines.begin[chosen]
            rows = pa.array(row + text)
            columns = {"line": pa.array(lines.hashes[chosen].view(np.int64)), "document": batch["document"].take(rows), "at": pa.array((begin - lines.first_word[text]).astype(np.int32))}
            if around:
                words = pa.py_buffer(np.ascontiguousarray(lines.surroundings(text, begin)))
                ends = pa.py_buffer(np.arange(len(text) + 1, dtype=np.int32) * 4 * REACH)
                columns |= {"id": batch["id"].take(rows), "around": pa.Array.from_buffers(pa.binary(), len(text), [None, ends, words])}
            yield pa.RecordBatch.from_pydict(columns)


def _repeated_words(lines: Lines, text: np.ndarray, begin: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Which words belong to the lines that begin at the given words, or to equal words next to these and to their source."""
    own = lines.surroundings(text, begin)
    equal = (own == around) & (own != 0)
    back, ahead = (np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in (equal[:, :REACH], equal[:, REACH:]))
    change = np.zeros(len(lines.starts) + 1, np.int64)
    np.add.at(change, begin - back, 1)
    np.add.at(change, begin + LINE_WORDS + ahead, -1)
    return np.cumsum(change)[:-1] > 0


def _delete_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Take the long runs of repeated words out of each text.

    `places` tells where the text has lines that occurred earlier, in which row, and the words around them there.
    """
    for batch in batches:
        texts, removed, sources = batch["text"], np.zeros(len(batch), np.int64), [None] * len(batch)
        rows, changed = np.flatnonzero(batch["places"].is_valid()), {}
        some = batch.take(pa.array(rows))
        for row, end, data, offsets in text_chunks(some["text"]):
            lines = Lines(data, offsets)
            lists = some["places"].slice(row, end - row)
            places, text = lists.flatten(), np.repeat(np.arange(end - row), pc.list_value_length(lists).to_numpy())
            begin = pc.struct_field(places, "at").to_numpy() + lines.first_word[text]
            around = np.frombuffer(b"".join(pc.struct_field(places, "around").to_pylist()), np.uint16).reshape(len(begin), -1)
            repeated = _repeated_words(lines, text, begin, around)
            for i in range(end - row):
                first, last = lines.first_word[i], lines.first_word[i + 1]
                edge = np.diff(np.concatenate([[0], repeated[first:last].astype(np.int8), [0]]))
                runs = [(a, b) for a, b in zip(first + np.flatnonzero(edge == 1), first + np.flatnonzero(edge == -1), strict=True) if b - a >= min_words]
                if not runs:
                    continue
                own, kept, done = rows[row + i], [], offsets[i]
                for a, b in runs:
                    kept.append(data[done : lines.starts[a]].tobytes())
                    done = min(lines.ends[b - 1] + 1, offsets[i + 1])
                    removed[own] += b - a
                changed[own] = b"".join([*kept, data[done : offsets[i + 1]].tobytes()]).decode()
                inside = np.flatnonzero((begin >= runs[0][0]) & (begin < runs[0][1]))
                sources[own] = places[int(inside[np.argmin(begin[inside])])]["source"].as_py()
        if changed:
            mask = np.zeros(len(batch), bool)
            mask[list(changed)] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array([changed[i] for i in sorted(changed)], texts.type))
        names = [c for c in batch.schema.names if c not in ("text", "places")]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), texts, pa.array(removed), pa.array(sources, pa.int64())], [*names, "text", "removed_words", "repeats_id"])


def _repeated_places(docs: DataFrame) -> DataFrame:
    """(document, places) of the documents (columns id, document, text) that have fingerprints of an earlier place.

    What is shared is found with bare hashes first, so that only lines which occur again are shuffled with their places.
    Each step is written before the next one reads it, which frees the disk that its shuffle took.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "lines")
    docs = docs.select("id", "document", "text")
    docs.select("text").mapInArrow(_fingerprints, "line bigint").groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line").write.parquet(f"{path}/shared")
    shared = bitmap(spark.read.parquet(f"{path}/shared"), "line")
    place = "line bigint, document bigint, at int"
    told = docs.mapInArrow(partial(_places, shared=shared, around=True), f"{place}, id bigint, around binary")
    first = told.groupBy("line").agg(F.min(F.struct("id", "document", "at", "around")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first.select("line", F.col("first.id").alias("source"), F.col("first.document").alias("owner"), F.col("first.at").alias("there"), "first.around").write.parquet(f"{path}/first")
    later = docs.select("document", "text").mapInArrow(partial(_places, shared=shared, around=False), place).join(spark.read.parquet(f"{path}/first"), "line")
    return later.where("document != owner or at != there").groupBy("document").agg(F.collect_list(F.struct("at", "source", "around")).alias("places"))


def _marked(docs: DataFrame, id_col: str, text_col: str, min_words: int, *more: Column) -> DataFrame:
    """The columns id, `more`, text without repeats, removed_words and repeats_id."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = F.col(id_col).cast("bigint")
    keyed = docs.select(own.alias("id"), F.xxhash64(own, text).alias("document"), text.alias("text"), *more)
    joined = keyed.join(_repeated_places(keyed), "document", "left").drop("document")
    rest = joined.drop("text", "places").schema
    schema = T.StructType([*rest, *(T.StructField(c, t) for c, t in (("text", T.StringType()), ("removed_words", T.LongType()), ("repeats_id", T.LongType())))])
    return joined.select(*rest.names, "text", "places").mapInArrow(partial(_delete_runs, min_words=min_words), schema)


def delete_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of words of at least `min_words` (at least 31) words that occurred earlier.

    Earlier means in a row with a smaller id (null ids come first), or further up in the same text. Returns one row per
    input row: its id, the remaining text, removed_words, and repeats_id, the row that has the first deleted run. Null
    texts count as empty. Rows that repeat fully are one document, so they don't delete each other. Other columns are
    ignored. An empty table gives no rows.

    Matches are followed to their ends in the earliest row that has their last line. Where that row breaks off sooner than
    another one, up to 15 words of the passage stay, and once in some 65,000 ends a word too many goes.
    """
    return _marked(docs, id_col, text_col, min_words).withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with their repeats deleted and all other columns as they were; rows as in `delete_repeats`.

    A document of which nothing but white space is left goes, unless it lost nothing.
    """
    others = [c for c in docs.columns if c != text_col]
    marked = _marked(docs, id_col, text_col, min_words, F.struct(*others).alias("row"))
    columns = [F.col("text") if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return marked.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S")).select(*columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents below `root` without the passages that repeat earlier ones."""
    return delete_repeats(spark.read.parquet(table_path(root, "documents")))
