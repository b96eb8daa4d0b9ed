"""Packing of tokenised documents into training sequences by reciprocal length classes.

A sequence of class k holds exactly k pieces of at most capacity / k tokens. Pieces of a class fit by construction, so
every task fills its own sequences without looking at any other. Documents are cut where a class would waste space. What
is left in unfinished sequences when a task ends is packed once more, longest piece first.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import table_path

#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens a piece may leave unused in its place before the document is cut instead.
SLACK = 8
#: Words whose ids a worker remembers at most.
REMEMBERED = 400_000

SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordEncoder(dict):
    """Token ids of text, looked up word by word.

    Added tokens such as the end of a text are found first. The tokenizer never merges across the start of a space that a
    word follows, so the ids of the rest are those of its words. The dictionary maps words to their place in `flat`.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = {token["content"]: np.array([token["id"]], np.uint32) for token in spec["added_tokens"]}
        self.around_added = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        self.begin, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def __missing__(self, word: str) -> int:
        ids, place = self.encoding.encode_ordinary(word), len(self)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        if place == len(self.begin):
            self.begin, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.size))
        self.flat[self.used : self.used + len(ids)] = ids
        self.begin[place], self.size[place] = self.used, len(ids)
        self.used += len(ids)
        self[word] = place
        return place

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit integers. The tokens added to the vocabulary have their own ids in it."""
        parts, done = [], 0
        for m in self.around_added.finditer(text):
            parts += [self._encode_plain(text[done : m.start()]), self.added[m[0]]]
            done = m.end()
        return np.concatenate([*parts, self._encode_plain(text[done:])]) if parts else self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        if "\0" in text or re.search(r" \s", text):
            words = re.split(r"(?= \S)", text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        if len(self) > REMEMBERED:
            self.forget()
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        sizes = self.size[places]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(ends[-1]) + np.repeat(self.begin[places] - ends + sizes, sizes)]


encoder = cache(WordEncoder)


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(length, class) of the pieces a document of so many tokens is cut into."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if capacity // k - rest > SLACK:
            k += 1
        length = min(rest, capacity // k)
        pieces.append((length, k))
        rest -= length
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], path: str | None, capacity: int) -> Iterator[pa.RecordBatch]:
    words = encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    schema = pa.schema([(c.split()[0], pa.int64()) for c in SCHEMA.split(", ")])
    next_id = TaskContext.get().partitionId() << 33
    open_pieces: dict[int, list[tuple]] = defaultdict(list)
    rows: list[tuple] = []

    def close(pieces: list[tuple]) -> None:
        nonlocal next_id
        offset = 0
        for piece in pieces:
            rows.append((*piece, next_id, offset))
            offset += piece[2]
        next_id += 1

    def table() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(schema)
        out = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], schema=schema)
        rows.clear()
        return out

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = np.append(words.encode(text.as_py() or ""), np.uint32(0)).astype("<u4", copy=False)
            start = 0
            for length, k in cut(len(ids), capacity):
                pieces = open_pieces[k]
                pieces.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)))
                start += length
                if len(pieces) == k:
                    close(open_pieces.pop(k))
            if len(rows) > 50_000:
                yield table()
    bins: list[tuple[int, list[tuple]]] = []
    for piece in sorted((p for pieces in open_pieces.values() for p in pieces), key=lambda p: -p[2]):
        at = next((i for i, (room, _) in enumerate(bins) if room >= piece[2]), None)
        if at is None:
            bins.append((capacity - piece[2], [piece]))
        else:
            bins[at][1].append(piece)
            bins[at] = (bins[at][0] - piece[2], bins[at][1])
    for _, pieces in bins:
        close(pieces)
    yield table()


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens; one row per piece of a document.

    A document is its token ids followed by id 0. `tokenizer` is the path of a byte-level BPE file, readable on every
    executor (by default byte_bpe_50k.json in the folder TOKENIZER_DIR names). Each row has the document's id, `start`
    (its ids before the piece), `length`, `ids_crc32` (of the ids as little-endian 32-bit integers), `doc_tokens`,
    `sequence_id` and `offset` in the sequence. Null texts count as empty: one piece with id 0. Repeated rows and rows
    without an id are packed like others; other columns are ignored. An empty table gives no rows.
    """
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(partial(_pack, path=tokenizer, capacity=capacity), SCHEMA)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents below `root` into sequences of at most 1024 tokens."""
    return pack(spark.read.parquet(table_path(root, "documents")))
