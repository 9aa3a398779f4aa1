"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encoding is a reduction over halves: a text is halved until the parts are
short, the parts are encoded on their own, and neighbours are joined again. A
join re-encodes only a window around the border. It grows to both sides until
it ends where the split pattern always cuts, whatever stands around: there, ids
outside the window can't change. Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Every match is at most one space and then a run of one class (or white space alone), so it
#: ends wherever the class changes, except behind a space and between an apostrophe and letters.
ALWAYS_CUT = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])"
LEAF_CHARS = 4096
SCHEMA = "doc_id long, ids array<int>, decoded binary"


class TreeCodec:
    """Encodes and decodes texts; ``ranks`` is the content of a rank file."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import regex
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)
        self.cut, self.leaf = regex.compile(ALWAYS_CUT), leaf_chars

    def leaf_ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.plain.encode_to_numpy(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return self.reduced(text, 0, len(text))

    def reduced(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self.leaf_ids(text[start:end])
        middle = (start + end) // 2
        return self.joined(text, start, middle, end, self.reduced(text, start, middle), self.reduced(text, middle, end))

    def joined(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of text[start:end] from those of its parts before and after ``middle``."""
        size, a, b = 32, None, None
        while a is None:  # the last sure cut before the border
            low = max(start, middle - size)
            cuts = [m.start() for m in self.cut.finditer(text, low, middle) if low < m.start() < middle]
            a = cuts[-1] if cuts else start if low == start else None
            size *= 2
        size = 32
        while b is None:  # the first sure cut behind it
            high = min(end, middle + size)
            cuts = (m.start() for m in self.cut.finditer(text, middle, high) if middle < m.start() < high)
            b = next(cuts, end if high == end else None)
            size *= 2
        kept = len(left) - self.tokens_in(left[::-1], len(text[a:middle].encode()))
        dropped = self.tokens_in(right, len(text[middle:b].encode()))
        return np.concatenate([left[:kept], self.leaf_ids(text[a:b]), right[dropped:]])

    def tokens_in(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ``ids`` make up ``n_bytes``; a token has one byte at least."""
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.plain.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encoded(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text",
            leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes ``decoded`` from them, for every row.

    A null or empty text has no ids. Null and repeated keys are carried through,
    and other columns aren't read. Ids are those of a single pass over the text.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks, leaf_chars)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array([codec.decode(i) for i in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, SCHEMA)
