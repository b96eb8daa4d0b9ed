"""Secrets in documents: three fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags tokens as the beginning of a secret, its inside, or outside, from a token's shape, the words around it
and features of the whole file, and is decoded by Viterbi. It reads every token near a keyword or behind a colon or equals
sign, and elsewhere those of at least MIN_TOKEN characters with a digit; all others are outside, so a text falls apart
into short chains, and most texts have none. The weights are learnt from the patterns' own matches, also with the words
around them hidden and with their shape hidden, so that a secret is recognised by either where no pattern applies.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import text_chunks
from tidewater.sources.tables import table_path

#: The patterns in order, each with the group and the number of characters that this must have at least.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
TAGGED = "tagged"
#: Documents that the field is fitted on at most, and the longest chain used for it.
SAMPLE, LONGEST_CHAIN = 20_000, 6
MIN_TOKEN = 12
STEPS, RATE, RIDGE = 150, 0.2, 1e-3
#: Penalty on the weights of neighbouring words, so that no word counts for what a few examples show.
WORD_RIDGE = 1e-2

_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_TOKEN)
#: What stands behind a colon or equals sign, with quotes around it left out.
_VALUE = re.compile(r"""[:=][ \t]*["']?([^\s"']+)""")
_WORD = re.compile(r"""[^\s"':=]+""")
_KEYWORD = re.compile(r"passw|passphrase|pwd|secret|token|api_?key|auth|bearer|credential|private|access", re.I | re.A)
_ASSIGNED = re.compile(r"""(?:passw\w*|passphrase|pwd|secret|token|(?:api|private|access)[_ ]?key|auth|bearer|credentials?)["']?[ \t]*[:=][ \t]*["']?$""", re.I | re.A)
#: Characters before a token in which a keyword counts as near, and the shortest value of a keyword that may be a secret.
NEAR, MIN_VALUE = 40, 8
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_HEX = np.array([chr(b) in "0123456789abcdef" for b in range(256)])
_LETTERS = re.compile(r"(?<!\w)[^\W\d_]{2,}(?!\w)")
#: Features of a token: a constant, then its shape, keywords before it, the file, whether it is a keyword's long or short
#: value, and last the neighbouring words, each hashed with its place to one of WORDS features.
WORDS = 128
FEATURES = 16 + WORDS
CONTEXT, LONG_VALUE, NEIGHBOURS = [9, 10, 14, 15], 14, slice(16, None)
BEGIN, INSIDE, OUTSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches, by start and then in the order of the patterns."""
    rank = {kind: i for i, kind in enumerate(PATTERNS)}
    found = [(*m.span(), kind) for kind, (pattern, group, least) in PATTERNS.items() for m in _matches(kind, pattern, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], rank[s[2]]))


def _matches(kind: str, pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    if kind == "hex":  # a match is a whole run of these characters, so short ones can be skipped while searching
        pattern = re.compile(pattern.pattern.replace("+", "{32,}"))
    return pattern.finditer(text)


def tokens(text: str) -> list[tuple[int, int]]:
    """Spans of the tokens that may be secrets, in order; none overlap.

    The value of a keyword is one token whatever characters it has. Elsewhere long tokens with a digit go first.
    """
    values, others = [], [m.span() for m in _LONG_TOKEN.finditer(text) if any(map(m[0].__contains__, "0123456789"))]
    for m in _VALUE.finditer(text):
        span = m.start(1), m.start(1) + len(m[1].rstrip(".,;)"))
        (values if _ASSIGNED.search(text, max(0, span[0] - NEAR), span[0]) else others).append(span)
    for m in _KEYWORD.finditer(text):
        others += [w.span() for w in _WORD.finditer(text, m.end(), m.end() + NEAR) if text[w.start() - 1] in " \t\n\"'" and w.end() < m.end() + NEAR]
    found: list[tuple[int, int]] = []
    for start, end in [*values, *dict.fromkeys(others)]:
        at = bisect(found, (start, end))
        if start < end and (not at or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
            found.insert(at, (start, end))
    return found


def neighbours(before: str, after: str) -> np.ndarray:
    """Features of the two words before a token and the one after it, whatever their case."""
    found = np.zeros(WORDS)
    near = [*enumerate(reversed(_LETTERS.findall(before)[-2:])), *((2, word) for word in _LETTERS.findall(after)[:1])]
    found[[zlib.crc32(f"{place} {word.lower()}".encode()) % WORDS for place, word in near]] = 1
    return found


def chains(text: str) -> list[tuple[list[tuple[int, int]], np.ndarray]]:
    """Runs of neighbouring tokens that may be secrets: their spans and features."""
    out: list[tuple[list[tuple[int, int]], list[np.ndarray]]] = []
    digits_in_file = sum(map(text.count, "0123456789")) / max(len(text), 1)
    code = min(1.0, 20 * sum(map(text.count, "{};=")) / max(len(text), 1))
    for start, end in tokens(text):
        token, before = text[start:end], text[max(0, start - NEAR) : start]
        digits, value = sum(map(token.count, "0123456789")), bool(_ASSIGNED.search(before))
        lower, upper = any(c.islower() for c in token), any(c.isupper() for c in token)
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
        features = np.array([
            1, digits == len(token), lower and not upper, upper and not lower, lower and upper, digits / len(token), min(1.0, changes / len(token) * 2), min(1.0, len(token) / 40),
            len(set(token)) / len(token), bool(_KEYWORD.search(before)), not value and before.rstrip(" \"'")[-1:] in (":", "="), text[end : end + 1] == "@" or before[-1:] in ("@", ".", "/"),
            digits_in_file, code, value and len(token) >= MIN_VALUE, value and len(token) < MIN_VALUE, *neighbours(before, text[end : end + NEAR]),
        ], np.float64)
        if out and text[out[-1][0][-1][1] : start] in (".", ":", ",", "~"):
            out[-1][0].append((start, end))
            out[-1][1].append(features)
        else:
            out.append(([(start, end)], [features]))
    return [(spans, np.array(features)) for spans, features in out]


@dataclass
class SecretField:
    """Weights of the tags by feature, and of each tag after another; chains begin and end outside."""

    emission: np.ndarray
    transition: np.ndarray

    def _steps(self) -> np.ndarray:
        steps = self.transition.copy()
        steps[OUTSIDE, INSIDE] = -np.inf
        return steps

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest tags of one chain, by Viterbi."""
        steps, back = self._steps(), []
        best = steps[OUTSIDE] + features[0] @ self.emission
        for row in features[1:]:
            paths = best[:, None] + steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row @ self.emission
        tags = [int((best + steps[:, OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def slopes(self, features: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of equally long chains, by the forward-backward recursions."""
        steps, n = self._steps(), features.shape[1]
        scores = features @ self.emission
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        ahead, behind = [steps[OUTSIDE] + scores[:, 0]], [np.broadcast_to(steps[:, OUTSIDE], scores[:, 0].shape)]
        for t in range(1, n):
            ahead.append(total(ahead[-1][:, :, None] + steps, 1) + scores[:, t])
            behind.append(total(steps + (scores[:, n - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        whole = total(ahead[-1] + behind[-1], 1)
        emission, transition = np.zeros_like(self.emission), np.zeros_like(self.transition)
        for t in range(n):
            chance = np.exp(ahead[t] + behind[t] - whole[:, None])
            emission += features[:, t].T @ (np.eye(3)[tags[:, t]] - chance)
            if t:
                pair = np.exp(ahead[t - 1][:, :, None] + steps + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None])
                transition -= pair.sum(axis=0)
                np.add.at(transition, (tags[:, t - 1], tags[:, t]), 1)
            else:
                transition[OUTSIDE] -= chance.sum(axis=0)
                np.add.at(transition[OUTSIDE], tags[:, 0], 1)
        transition[:, OUTSIDE] -= np.exp(ahead[-1] + behind[-1] - whole[:, None]).sum(axis=0)
        np.add.at(transition[:, OUTSIDE], tags[:, -1], 1)
        return emission, transition


def fit_field(examples: list[tuple[np.ndarray, np.ndarray]]) -> SecretField | None:
    """Fit a field to chains of features and tags by gradient ascent; None if no chain has a secret."""
    if not any((tags != OUTSIDE).any() for _, tags in examples):
        return None
    lengths = {len(tags) for _, tags in examples}
    groups = [tuple(np.stack([e[i] for e in examples if len(e[1]) == n]) for i in range(2)) for n in lengths]
    field, count = SecretField(np.zeros((FEATURES, 3)), np.zeros((3, 3))), len(examples)
    speeds = np.full((FEATURES, 3), 1e-8), np.full((3, 3), 1e-8)
    ridges = np.full((FEATURES, 1), RIDGE), RIDGE
    ridges[0][NEIGHBOURS] = WORD_RIDGE
    for _ in range(STEPS):
        found = [field.slopes(*group) for group in groups]
        for weights, slope, speed, ridge in zip((field.emission, field.transition), map(sum, zip(*found, strict=True)), speeds, ridges, strict=True):
            slope = slope / count - ridge * weights
            speed += slope**2
            weights += RATE * slope / np.sqrt(speed)
    return field


def worth_reading(texts: pa.Array) -> np.ndarray:
    """Which texts may hold a pattern's match or a token for the field; the others surely have no secret."""
    parts = [np.zeros(0, bool)]
    for _, _, data, offsets in text_chunks(texts):
        flags = _DIGIT[data] | (data == ord(":")) | (data == ord("="))
        runs = np.concatenate([[0], np.cumsum(~_HEX[data])])
        if len(data) >= 32:
            flags[: len(data) - 31] |= runs[32:] == runs[:-32]
            flags[: len(data) - 3] |= (data[:-3] == ord("A")) & (data[1:-2] == ord("K")) & (data[2:-1] == ord("I")) & (data[3:] == ord("A"))
        else:
            flags[:] = True
        total = np.concatenate([[0], np.cumsum(flags)])[offsets]
        parts.append(np.diff(total) > 0)
    near = pc.match_substring_regex(texts, _KEYWORD.pattern, ignore_case=True)
    return np.concatenate(parts) | pc.fill_null(near, False).to_numpy(zero_copy_only=False)


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of the documents in which a pattern matches."""
    for batch in batches:
        some = pa.array(worth_reading(batch["text"]))
        keys, texts = batch["key"].filter(some), batch["text"].filter(some).to_pylist()
        yield pa.RecordBatch.from_arrays([keys.filter(pa.array([bool(pattern_spans(t or "")) for t in texts], pa.bool_()))], ["key"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the sample with the tags that the patterns give them."""
    for batch in batches:
        rows, tags = [], []
        for text in batch["text"].filter(pa.array(worth_reading(batch["text"]))).to_pylist():
            spans = pattern_spans(text)
            for places, features in chains(text):
                own = [next((i for i, (a, b, _) in enumerate(spans) if a < end and start < b), -1) for start, end in places]
                marks = [OUTSIDE if i < 0 else INSIDE if t and own[t - 1] == i else BEGIN for t, i in enumerate(own)]
                marks, features = marks[:LONGEST_CHAIN], features[:LONGEST_CHAIN]
                if any(f[LONG_VALUE] and mark == OUTSIDE for f, mark in zip(features, marks, strict=True)):
                    continue  # perhaps a secret that the patterns lack
                plain, words = features.copy(), np.zeros_like(features)
                plain[:, NEIGHBOURS] = 0
                words[:, NEIGHBOURS] = features[:, NEIGHBOURS]
                no_context, no_shape = plain.copy(), np.zeros_like(features)
                no_context[:, CONTEXT] = 0
                no_shape[:, [0, *CONTEXT]] = features[:, [0, *CONTEXT]]
                secret = marks != [OUTSIDE] * len(marks)
                for seen in [features, plain, words, *[no_context] * secret, *[no_shape] * (secret and bool(features[:, LONG_VALUE].any()))]:
                    rows.append(seen.ravel().astype(np.float32))
                    tags.append(marks)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32())), pa.array(tags, pa.list_(pa.int32()))], ["features", "tags"])


def _scan(batches: Iterator[pa.RecordBatch], field: SecretField | None) -> Iterator[pa.RecordBatch]:
    nothing = hashlib.sha256(b"").hexdigest()
    for batch in batches:
        counts, digests, lines = np.zeros((3, len(batch)), np.int64), [nothing] * len(batch), [""] * len(batch)
        for row in np.flatnonzero(worth_reading(batch["text"])):
            text = batch["text"][row].as_py() or ""
            spans = pattern_spans(text)
            for i, kind in enumerate(PATTERNS):
                counts[i, row] = sum(s[2] == kind for s in spans)
            write = lambda found: ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)
            digests[row] = hashlib.sha256(write(spans).encode()).hexdigest()
            more: list[tuple[int, int, str]] = []
            for places, features in chains(text) if field else []:
                for (start, end), tag in zip(places, field.decode(features), strict=True):
                    if tag == INSIDE and more:
                        more[-1] = (more[-1][0], end, TAGGED)
                    elif tag != OUTSIDE:
                        more.append((start, end, TAGGED))
            more = [m for m in more if all(m[1] <= a or b <= m[0] for a, b, _ in spans)]
            lines[row] = write(sorted([*spans, *more], key=lambda s: s[0]))
        yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, counts), pa.array(digests), pa.array(lines)], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Find secrets in every document: the id, matches of each pattern, their digest, and all spans.

    `spans` lists kind:start:end in characters, by start; the kind of what only the field finds is `tagged`.
    `base_sha256` is the SHA-256 of the same list of the patterns' matches alone. The field is fitted on at most
    `sample` different documents, half of them chosen among those with a match, by hash; if no document has one, it adds
    nothing. Null and empty texts have no spans. Repeated rows and rows without an id are scanned like others, other columns are ignored,
    and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = rows.select(F.xxhash64("id", "text").alias("key"), "text")
    some = lambda keys, most: keys.select("key").distinct().orderBy("key").limit(most)
    chosen = some(keyed.mapInArrow(_matched, "key bigint"), sample - sample // 2).union(some(keyed, sample // 2)).distinct()
    found = keyed.join(F.broadcast(chosen), "key", "left_semi").select("text").mapInArrow(_examples, "features array<float>, tags array<int>").orderBy("features").toArrow()
    examples = zip(found["features"], found["tags"], strict=True)
    field = fit_field([(features.values.to_numpy().reshape(-1, FEATURES), tags.values.to_numpy()) for features, tags in examples])
    kind = rows.schema["id"].dataType.simpleString()
    scanned = rows.mapInArrow(partial(_scan, field=field), f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    return scanned.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents below `root`."""
    return scan_secrets(spark.read.parquet(table_path(root, "documents")))
