"""Collocations: phrases whose words occur together far more often than their parts would by chance.

Prefix polynomials over the words of a text give a fingerprint of every phrase in it (Rabin-Karp). Only fingerprints are
shuffled and counted, each with a pointer to one place where it occurs; the words of a phrase are read from there once it
has proved frequent, and hashed again to make sure that the place holds this phrase. A second, independent fingerprint
keeps phrases apart whose first ones collide.

A frequent phrase has frequent parts. So bare fingerprints of single words are counted first, then those of pairs of
frequent words, and pointers are shuffled only for phrases made of frequent pairs. What is frequent travels as a bitmap of
fixed size: phrases that share a bit with a frequent one are counted needlessly, but none is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.hash_filter import bitmap, may_contain
from tidewater.llm.textarrays import mix, range_hashes, text_chunks, word_bounds
from tidewater.session import work_path
from tidewater.sources.tables import table_path

#: Characters between which a phrase can't reach.
BREAKS = ".,;:!?\n\v\f\r"
#: Text hashed at once, in bytes.
CHUNK = 1 << 20
#: Parts in which the phrases of one language are ranked first.
RANK_PARTS = 256

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_BREAK = np.isin(_BYTES, list(BREAKS.encode()))
_IN_WORD = ~np.isin(_BYTES, list(f"{BREAKS} \t".encode()))
_WORD = re.compile(f"[^{re.escape(BREAKS)} \t]+".encode())
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_VALUES = [mix(np.arange(1, 257, dtype=np.uint64) * seed) for seed in _SEEDS]

BARE_COUNTS = "print bigint, n bigint"
COUNTS = f"{BARE_COUNTS}, check bigint, document bigint, place bigint"


class Phrases:
    """The words of some texts, in lower case, and the fingerprints of all phrases of a given number of words.

    `spaces` has a number for each text; equal phrases of texts with different numbers are different phrases. Without
    `checked` there are only the first fingerprints.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray, checked: bool = True):
        data = _LOWER[data]
        self.starts, ends, self.first = word_bounds(data, offsets, _IN_WORD)
        self.text = np.repeat(np.arange(len(spaces)), np.diff(self.first))
        self.spaces = spaces.view(np.uint64)
        self.words = [range_hashes(values[data], self.starts, ends) for values in _VALUES[: 1 + checked]]
        piece = np.cumsum(_IS_BREAK[data])[self.starts] + self.text
        edges = np.flatnonzero(np.diff(piece)) + 1
        self.stop = np.repeat([*edges, len(piece)], np.diff([0, *edges, len(piece)]))

    def begins(self, size: int) -> np.ndarray:
        """The first words of all phrases of `size` words."""
        at = np.arange(len(self.starts))
        return at[at + size <= self.stop]

    def prints(self, begins: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
        """The fingerprints of the phrases between the given words of the given texts."""
        return [mix(range_hashes(words, begins, ends) + self.spaces[texts] * seed) for words, seed in zip(self.words, _SEEDS, strict=False)]


def _totals(prints: list[np.ndarray], n: np.ndarray, *places: np.ndarray) -> pa.RecordBatch:
    """Equal phrases as one row, with one of their places. Phrases that differ in the second fingerprint stay apart."""
    order = np.argsort(prints[0])
    ordered = [p[order] for p in prints]
    new = np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([p[1:] != p[:-1] for p in ordered])])[: len(order)])
    first, *second = (p[new].view(np.int64) for p in ordered)
    sums = np.add.reduceat(n[order], new) if len(new) else n
    columns = [first, sums, *second, *(p[order[new]] for p in places)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in COUNTS.split(", ")[: len(columns)]])


def _count(batches: Iterator[pa.RecordBatch], sizes: Sequence[int], known: dict[int, np.ndarray], pointers: bool) -> Iterator[pa.RecordBatch]:
    """Count the phrases of the given sizes whose parts are all frequent.

    `known` has bitmaps of frequent phrases by their size; a phrase is judged by its parts of the largest such size. The
    phrase of no words stands before every word, so its count is the number of words. A place is the byte where a phrase
    begins, times 8, plus its number of words.
    """
    for batch in batches:
        documents, spaces = batch["document"].to_numpy(), batch["space"].to_numpy()
        for row, end, data, offsets in text_chunks(batch["text"], limit=CHUNK):
            phrases = Phrases(data, offsets, spaces[row:end], pointers)
            frequent = {size: np.zeros(len(phrases.starts), bool) for size in known}
            for size, bits in known.items():
                at = phrases.begins(size)
                frequent[size][at] = may_contain(bits, phrases.prints(at, at + size, phrases.text[at])[0])
            for size in sizes:
                if size:
                    at = phrases.begins(size)
                    part = max((k for k in known if k <= size), default=0)
                    for step in range(size - part + 1 if part else 0):
                        at = at[frequent[part][at + step]]
                    texts, n = phrases.text[at], np.ones(len(at), np.int64)
                    place = (phrases.starts[at] - offsets[texts]) * 8 + size
                else:
                    at, texts, n = phrases.first[:-1], np.arange(end - row), np.diff(phrases.first)
                    place = np.zeros(len(at), np.int64)
                yield _totals(phrases.prints(at, at + size, texts), n, *([documents[row + texts], place] if pointers else []))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the phrases that each text is to tell, if they have the fingerprints sought."""
    for batch in batches:
        for row in range(len(batch)):
            text, places = batch["text"][row].as_py().encode().translate(_LOWER.tobytes()), batch["places"][row].values
            found = []
            for place in pc.struct_field(places, "place").to_pylist():
                words, end = [], place >> 3
                for _ in range(place & 7):
                    word = _WORD.search(text, end)
                    words.append(word[0])
                    end = word.end()
                found.append(b" ".join(words).decode())
            names, same = pa.array(found, pa.string()), []
            for _, _, data, offsets in text_chunks(names):
                phrases = Phrases(data, offsets, np.full(len(offsets) - 1, batch["space"][row].as_py()))
                same.append(phrases.prints(phrases.first[:-1], phrases.first[1:], np.arange(len(offsets) - 1)))
            wanted = [pc.struct_field(places, c).to_numpy().view(np.uint64) for c in ("print", "check")]
            right = np.logical_and.reduce([np.concatenate(own) == other for own, other in zip(zip(*same, strict=True), wanted, strict=True)])
            lang = pa.array([batch["lang"][row].as_py()] * len(found), pa.string())
            size = pa.array(pc.struct_field(places, "place").to_numpy() & 7)
            yield pa.RecordBatch.from_arrays([lang, names, size, pc.struct_field(places, "n")], ["lang", "phrase", "size", "n"]).filter(pa.array(right))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", min_count: int = 100, max_words: int = 5) -> DataFrame:
    """(lang, phrase, size, n): the phrases of up to `max_words` (at most 7) words with at least `min_count` occurrences.

    Phrases are counted per language, those that overlap included, and don't cross punctuation or line ends. Words are
    what spaces and tabs separate, with A to Z in lower case. The empty phrase, of size 0, has the number of all words. A
    null language is `und`; null texts count as empty.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "phrases")
    lang, text = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(lang.alias("lang"), text.alias("text"), F.xxhash64(lang).alias("space"), F.xxhash64(F.col(id_col), lang, text).alias("document"))
    counted = lambda sizes, known, pointers: keyed.select("document", "space", "text").mapInArrow(
        partial(_count, sizes=sizes, known=known, pointers=pointers), COUNTS if pointers else BARE_COUNTS
    )
    known = {}
    for size in (1, 2):
        counted([size], known, False).groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("print").write.parquet(f"{path}/{size}")
        known = known | {size: bitmap(spark.read.parquet(f"{path}/{size}"), "print")}
    pointers = counted(range(max_words + 1), known, True).groupBy("print", "check").agg(F.sum("n").alias("n"), F.min_by("place", "document").alias("place"), F.min("document").alias("document"))
    pointers.where(F.col("n") >= min_count).write.parquet(f"{path}/places")
    pointers = spark.read.parquet(f"{path}/places")
    places = pointers.groupBy("document").agg(F.collect_list(F.struct("print", "check", "n", "place")).alias("places"))
    # Pointers lead to the document with the smallest hash, so most texts need not be moved.
    last = pointers.agg(F.max("document")).first()[0]
    told = keyed.where(F.col("document") <= F.lit(last)).join(places, "document")
    return told.select("lang", "space", "text", "places").mapInArrow(_read, "lang string, phrase string, size bigint, n bigint").dropDuplicates(["lang", "phrase"])


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", min_count: int = 100, max_words: int = 5, top: int = 2000, cover: int = 100) -> DataFrame:
    """The `top` collocations of each language among its frequent phrases of two and more words.

    A phrase scores 1000 * a * n / (l * r), rounded down, where a is its count, n the number of words, and l and r are the
    counts of the two parts into which it is cut; the cut with the lowest score counts, of equal ones the first. A phrase
    goes if a longer frequent one contains it and has at least `cover` percent of its count. Returns lang, rank, phrase,
    a, l, r, n and score, ranked by score, then count, then phrase. Odd rows are as in `frequent_phrases`; other columns
    are ignored. An empty table gives no rows.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "collocations")
    frequent_phrases(docs, text_col, lang_col, id_col, min_count, max_words).write.parquet(path)
    phrases = spark.read.parquet(path)
    longer = phrases.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("size") - 1)))
    part = lambda begin, size: F.array_join(F.slice("words", begin, size), " ")
    cuts = cuts.select("lang", "phrase", "size", "a", "cut", part(F.lit(1), F.col("cut").cast("int")).alias("left"), part((F.col("cut") + 1).cast("int"), (F.col("size") - F.col("cut")).cast("int")).alias("right"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(phrases.where("size = 0").select("lang", F.col("n").alias("all")), "lang")
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "all")}
    cuts = cuts.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * whole["a"] * whole["all"], "below": whole["l"] * whole["r"]}).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.explode(F.array(part(F.lit(1), (F.col("size") - 1).cast("int")), part(F.lit(2), (F.col("size") - 1).cast("int"))))
    around = longer.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where((F.col("around").isNull()) | (F.col("around") * 100 < F.col("a") * cover))
    free = free.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    return free.withColumn("rank", place("lang", "part")).where(F.col("rank") <= top).withColumn("rank", place("lang")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language in all documents below `root`."""
    return collocations(spark.read.parquet(table_path(root, "documents")))
