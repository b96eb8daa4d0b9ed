"""Spelling variants grouped with the common form of a word, by a reduced alphabet.

Every letter is hashed to one of a few symbols, which turns words into short strings over a small alphabet. A string over
few symbols has few neighbours one edit away, so all of them are generated and joined with the reduced vocabulary. Words
that are one edit apart always meet this way; those that meet are compared letter by letter. Each pair is searched from
one side only, and the strings travel as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import mix
from tidewater.session import work_path
from tidewater.sources.tables import table_path

#: Symbols of the reduced alphabet. More symbols mean more neighbours to join and fewer words to compare.
SYMBOLS = 8
#: Letters whose neighbours are generated at once, which bounds memory.
SLICE = 1 << 15

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of at least five basic Latin letters and characters from À to ÿ.
LONG_RUN = r"[A-Za-zÀ-ÿ]{5,}"
MIN_LETTERS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)


class ReducedWords:
    """Words over the reduced alphabet, laid end to end, and hashes of what one edit makes of them."""

    def __init__(self, words: pa.Array, symbols: int):
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        self.values = mix(np.arange(1, symbols + 1, dtype=np.uint64) * _BASE)
        self.letters = letters % symbols
        self.word = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.lengths.max(initial=0) + 1, _BASE)]))
        terms = self.values[self.letters] * self.power[np.arange(len(letters)) - self.first[self.word]]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
        self.totals = self.sums[self.first[1:]] - self.sums[self.first[:-1]]
        self.inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))

    def keys(self) -> np.ndarray:
        return mix(self.totals + self.lengths.astype(np.uint64))

    def neighbours(self, begin: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, hash) of each string one edit from a word, for edits at the letters `begin` to `end`.

        A string that several edits make is given once: a symbol is deleted where its run begins, and inserted anywhere
        but behind its equal.
        """
        at = np.arange(begin, end)
        word, letter = self.word[at], self.letters[at]
        place = at - self.first[word]
        total, length, power = self.totals[word], self.lengths[word].astype(np.uint64), self.power[place]
        before = self.sums[at] - self.sums[self.first[word]]
        own = self.values[letter] * power
        new_run = (place == 0) | (letter != self.letters[at - 1])
        yield word[new_run], mix(before + (total - before - own) * self.inverse + length - np.uint64(1))[new_run]
        last = place + 1 == self.lengths[word]
        for symbol, value in enumerate(self.values):
            other = letter != symbol
            yield word[other], mix(total - own + value * power + length)[other]
            grown = mix(before + value * power + (total - before) * _BASE + length + np.uint64(1))
            free = (place == 0) | (self.letters[at - 1] != symbol)
            yield word[free], grown[free]
            ends = last & other
            yield word[ends], mix(total + value * power * _BASE + length + np.uint64(1))[ends]


def _with_keys(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    """Add the hash of each word's reduced form."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(ReducedWords(batch["word"], symbols).keys().view(np.int64))], ["word", "n", "key"])


def _probes(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    """The reduced forms at which each word looks for others: its own and the neighbouring ones of a larger hash."""
    for batch in batches:
        words, names = ReducedWords(batch["word"], symbols), batch["word_no"].to_numpy()
        own = words.keys().view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["word_no"], pa.array(own)], ["word_no", "key"])
        for begin in range(0, len(words.word), SLICE):
            found = list(words.neighbours(begin, min(begin + SLICE, len(words.word))))
            word, key = np.concatenate([w for w, _ in found]), np.concatenate([k for _, k in found]).view(np.int64)
            larger = key > own[word]
            yield pa.RecordBatch.from_arrays([pa.array(names[word[larger]]), pa.array(key[larger])], ["word_no", "key"])


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of words one edit apart, in both directions: (word_no, near, near_n).

    `words` has one row per word: word, n, and the columns that `stored_words` adds.
    """
    probes = words.select("word_no", "word").mapInArrow(partial(_probes, symbols=symbols), "word_no bigint, key bigint")
    others = words.select("key", F.col("word_no").alias("other_no"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = probes.join(others, "key")
    edit = F.levenshtein("word", "other", 1) == 1
    once = (F.col("own_key") != F.col("key")) | (F.col("word_no") < F.col("other_no"))
    pairs = met.join(words.select("word_no", "word", "n", F.col("key").alias("own_key")), "word_no").where(once & edit)
    both = F.array(
        F.struct(F.col("word_no"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other_no").alias("word_no"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def stored_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Write the vocabulary (word, n) with a number and the hash of its reduced form, so that all steps see the same."""
    path = work_path(words.sparkSession, "words")
    words.select("word", "n").mapInArrow(partial(_with_keys, symbols=symbols), "word string, n bigint, key bigint").withColumn("word_no", F.monotonically_increasing_id()).write.parquet(path)
    return words.sparkSession.read.parquet(path)


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) for each word of `links` (word, form), where following forms ends.

    Each round doubles the steps taken. Counts at least double along a chain, so a few rounds do.
    """
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, ratio: float = 2, symbols: int = SYMBOLS) -> DataFrame:
    """Name the common form of each word of a vocabulary (`word`, `n`; one row per word).

    A word's form is the most frequent word one inserted, deleted or replaced letter away (of equally frequent ones the
    first in code-point order), if it occurs at least `ratio` times as often. `root` is where following forms ends.
    Returns word, form, root, n, n_near (words one edit away) and form_n. An empty vocabulary gives no rows.
    """
    words = stored_words(words.where("word is not null"), symbols)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words, symbols).groupBy("word_no").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.rank") >= F.col("n") * ratio
    path = work_path(words.sparkSession, "forms")
    words.join(near, "word_no", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n")
    ).write.parquet(path)
    forms = words.sparkSession.read.parquet(path)
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without texts, one row per word of at least five letters (column `word`); only A to Z are lower-cased.

    Null texts have no words.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(LONG_RUN), F.lit(0)))
    others = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, runs.alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def vocabulary(runs: DataFrame, min_count: int = 3) -> DataFrame:
    """(word, n): the words of at least five letters that occur at least `min_count` times in `runs` (column word)."""
    return runs.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents below `root`."""
    return group_variants(vocabulary(letter_runs(spark.read.parquet(table_path(root, "documents")).select("text"))))
