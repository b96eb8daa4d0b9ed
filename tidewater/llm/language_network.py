"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text word by word, forwards and backwards, and gives every byte position a probability for each
language; a document's probabilities are the mean over its positions. As the network starts anew at each word, a word
that occurs again in a batch is read only once. Training is backpropagation through time in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.textarrays import segment_hashes, text_chunks, word_bounds
from tidewater.sources.tables import table_path

#: Bounds of the training sample: documents per language, and words taken at even distances from each.
SAMPLE_DOCS, SAMPLE_WORDS = 1000, 40
#: Groups of scan tasks that choose their part of the sample first.
SCAN_GROUPS = 256
#: A longer run of letters is read in pieces of so many bytes.
LONGEST = 24
HIDDEN, STEPS, BATCH, RATE = 16, 900, 384, 0.01
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _read(weights: dict[str, np.ndarray], side: str, letters: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states after each byte of equally long words, and what the way back needs."""
    table, recur, bias = (weights[side + name] for name in ("table", "recur", "bias"))
    h, n = np.zeros((len(letters), HIDDEN), np.float32), HIDDEN
    states, steps = np.empty((letters.shape[1], len(letters), HIDDEN), np.float32), []
    for t in range(letters.shape[1]):
        x, u = table[letters[:, t]], h @ recur + bias
        gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * u[:, 2 * n :])
        steps.append((h, keep, reset, new, u[:, 2 * n :]))
        h = new + keep * (h - new)
        states[t] = h
    return states, steps


def _read_back(weights: dict[str, np.ndarray], side: str, letters: np.ndarray, steps: list[tuple], slopes: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction's weights, from the last byte to the first."""
    recur = weights[side + "recur"]
    out = {name: np.zeros_like(weights[side + name]) for name in ("table", "recur", "bias")}
    carried = np.zeros_like(slopes[0])
    for t in range(len(steps) - 1, -1, -1):
        h, keep, reset, new, u = steps[t]
        dh = slopes[t] + carried
        d_new = dh * (1 - keep) * (1 - new**2)
        d_keep = dh * (h - new) * keep * (1 - keep)
        d_reset = d_new * u * reset * (1 - reset)
        d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        np.add.at(out["table"], letters[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
        out["recur"] += h.T @ d_u
        out["bias"] += d_u.sum(axis=0)
        carried = dh * keep + d_u @ recur.T
    return {side + name: value for name, value in out.items()}


@dataclass
class LanguageNetwork:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def _forward(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, steps = _read(self.weights, "ahead_", letters)
        behind, back_steps = _read(self.weights, "behind_", letters[:, ::-1])
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        logits = states @ self.weights["out"] + self.weights["out_bias"]
        chances = np.exp(logits - logits.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), states, steps, back_steps

    def positions(self, letters: np.ndarray) -> np.ndarray:
        """Language probabilities at each byte of equally long words: position, word, language."""
        return self._forward(letters)[0]

    def gradients(self, letters: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over all positions."""
        chances, states, steps, back_steps = self._forward(letters)
        slopes = chances.copy()
        slopes[:, np.arange(len(labels)), labels] -= 1
        slopes /= slopes.shape[0] * slopes.shape[1]
        into = slopes @ self.weights["out"].T
        out = {"out": np.einsum("twh,twl->hl", states, slopes), "out_bias": slopes.sum(axis=(0, 1))}
        out |= _read_back(self.weights, "ahead_", letters, steps, into[:, :, :HIDDEN])
        return out | _read_back(self.weights, "behind_", letters[:, ::-1], back_steps, into[::-1, :, HIDDEN:])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each byte range, the sum of its positions' probabilities."""
        hashes = segment_hashes(data, starts, ends)
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        starts, sizes = starts[first], (ends - starts)[first]
        totals = np.zeros((len(first), len(self.languages)), np.float32)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for some in np.array_split(same, len(same) // 4096 + 1):
                totals[some] = self.positions(data[starts[some][:, None] + np.arange(size)]).sum(axis=0)
        return totals[place]

    def documents(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        names, scores = [], []
        for row, _, data, offsets in text_chunks(texts, lower=True, limit=1 << 22):
            starts, ends, _ = pieces(data, offsets)
            doc = np.searchsorted(offsets, starts, "right") - 1
            totals = np.zeros((len(offsets) - 1, len(self.languages)))
            if len(starts) and self.languages:
                chances = self.words(data, starts, ends)
                totals = np.stack([np.bincount(doc, column, len(totals)) for column in chances.T], axis=1)
            letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]
            for i, (total, plain) in enumerate(zip(totals, np.diff(letters) > 0, strict=True)):
                known = total.sum() > 0 and (plain or _LETTER.search(texts[row + i].as_py() or ""))
                names.append(self.languages[int(total.argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(total.max() / total.sum())) if known else 0.0)
        return names, np.array(scores, np.float64)


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that aren't numbers, cut where they are longer than LONGEST; starts, ends and words per text."""
    starts, ends, first = word_bounds(data, offsets)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    counts = np.where(digits[ends] - digits[starts] == ends - starts, 0, -(-(ends - starts) // LONGEST))
    at = np.repeat(starts, counts) + LONGEST * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    return at, np.minimum(at + LONGEST, np.repeat(ends, counts)), np.diff(np.concatenate([[0], np.cumsum(counts)])[first])


def fit_network(words: list[bytes], labels: list[str], seed: int = 0) -> LanguageNetwork:
    """Train on words with their document's language; languages weigh alike however many words they have."""
    languages, chance = sorted(set(labels)), np.random.default_rng(seed)
    shapes = {"out": (2 * HIDDEN, len(languages)), "out_bias": (len(languages),)}
    for side in ("ahead_", "behind_"):
        shapes |= {side + "table": (256, 3 * HIDDEN), side + "recur": (HIDDEN, 3 * HIDDEN), side + "bias": (3 * HIDDEN,)}
    weights = {name: (chance.normal(0, 0 if "bias" in name else 0.3, shape)).astype(np.float32) for name, shape in shapes.items()}
    network = LanguageNetwork(languages, weights)
    if len(languages) < 2:
        return network
    numbers = np.searchsorted(languages, labels)
    sizes = np.array([len(w) for w in words])
    weight = 1 / np.bincount(numbers)[numbers]
    groups = []
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        groups.append((np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(-1, size), numbers[rows], weight[rows] / weight[rows].sum(), weight[rows].sum() * size))
    share = np.array([g[3] for g in groups]) / sum(g[3] for g in groups)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        letters, own, odds, _ = groups[chance.choice(len(groups), p=share)]
        rows = chance.choice(len(own), BATCH, p=odds)
        rate = RATE * (1 - 0.9 * step / STEPS)
        for name, slope in network.gradients(letters[rows], own[rows]).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            weights[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def _sample_words(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, labels = [], []
        for row, _, data, offsets in text_chunks(batch["text"], lower=True):
            starts, ends, counts = pieces(data, offsets)
            begin = 0
            for i, n in enumerate(counts):
                for at in np.unique(np.linspace(begin, begin + n - 1, min(n, count)).astype(np.int64)):
                    found.append(data[starts[at] : ends[at]].tobytes())
                    labels.append(batch["lang"][row + i].as_py())
                begin += n
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(labels, pa.string())], ["word", "lang"])


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS) -> LanguageNetwork:
    """Fit a network to `docs` (doc_id, text, lang) on at most `sample_docs` documents of each language.

    They are those whose ids have the smallest hashes; each gives at most `sample_words` words. Null languages are left out.
    """
    def first(rows: DataFrame, *group: str) -> DataFrame:
        by_hash = Window.partitionBy("lang", *group).orderBy("order", "doc_id")
        return rows.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_docs)

    ids = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    # Every scan task offers `sample_docs` rows of a frequent language, so groups of tasks choose among theirs first.
    chosen = first(first(ids.withColumn("scan", F.spark_partition_id() % SCAN_GROUPS), "scan")).select("doc_id", "lang")
    rows = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text")).join(chosen.distinct(), ["doc_id", "lang"], "left_semi")
    found = rows.select("text", "lang").mapInArrow(partial(_sample_words, count=sample_words), "word binary, lang string").orderBy("lang", "word").toArrow()
    return fit_network(found["word"].to_pylist(), found["lang"].to_pylist())


def _label(batches: Iterator[pa.RecordBatch], network: LanguageNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = network.documents(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], pa.array(names, pa.string()), pa.array(scores)], ["id", "held_out", "lang_pred", "score"])


def _known(batches: Iterator[pa.RecordBatch], network: LanguageNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, _ = network.documents(batch["text"])
        yield batch.filter(pa.array([name != UNKNOWN for name in names], pa.bool_()))


def _held_out(folds: int, fold: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred and its probability as score.

    Only documents outside the held-out fold teach the network: `fold` is the remainder of the crc32 of the id as text.
    A null text, or one without a letter, is `und` with score 0; so is every text when no language is given to learn
    from. Rows without an id are labelled but never held out. Repeated rows are labelled each, other columns are
    ignored, and an empty table gives no rows.
    """
    network = fit_languages(docs.where(~_held_out(folds, fold)))
    rows = docs.select(F.col("doc_id").alias("id"), _held_out(folds, fold).alias("held_out"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_label, network=network), f"id {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", "doc_id")


def with_known_language(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """The documents in a language that the network knows, with all their columns; `und` documents go."""
    network = fit_languages(docs.where(~_held_out(folds, fold)))
    return docs.mapInArrow(partial(_known, network=network), docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents below `root`."""
    return identify_languages(spark.read.parquet(table_path(root, "documents")))
