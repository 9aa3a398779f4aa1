"""Removal of long passages that occur more than once in a corpus.

A passage is a window of consecutive words. Counting every window exactly would
move many times the corpus, so a count-min sketch goes first: each block of
documents sends only the cells its windows fall in, the sketch adds them up,
and since cells can only overcount, every repeated window is among those in
cells with a count over one. A second pass compares just these windows by full
128-bit fingerprints and reports back the few that shared a cell by chance.

The sketch is never held whole. Its cells are dealt over shards by range, and
each shard is a sorted list of the cells in use, so it grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ODD_1, ODD_2, full_sequences, sequence_hashes, word_hashes

#: Count-min cells per shard.
CELLS = 1 << 32
ASKED = "shard long, block long, cells binary, twice binary"
ANSWER = "block long, shard long, exact boolean, cells binary"


def block_windows(texts: pa.ChunkedArray | pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block, its row offsets, and where its windows start."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    words, offsets = word_hashes(texts, lower=False)
    return words, offsets, full_sequences(offsets, length)


def by_shard(values: np.ndarray, shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal ``shards``, which are sorted like ``values``."""
    marks = np.flatnonzero(np.diff(shards, prepend=-1))
    for first, last in zip(marks, [*marks[1:], len(values)]):
        yield int(shards[first]), slice(first, last)


def cells_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Sketch cell of each window: its shard in the upper half, the cell there in the lower."""
    return ((hashes >> np.uint64(32)) % np.uint64(shards) << np.uint64(32)) | (hashes & np.uint64(CELLS - 1))


def rows_of(columns: list[list], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.table([pa.array(c, kinds[t]) for c, t in zip(columns or [[]] * len(names), types)], list(names))


def sketch_block(length: int, shards: int):
    """First pass over a block: its distinct sketch cells, and which it fills twice itself."""
    def sketch(block: pa.Table) -> pa.Table:
        words, _, starts = block_windows(block["text"], length)
        cells, counts = np.unique(cells_of(sequence_hashes(words, length)[starts], shards), return_counts=True)
        own, key = (cells >> np.uint64(32)).astype(np.int64), block["block"][0].as_py()
        rows = [(s, key, cells[r].astype(np.uint32).tobytes(), np.packbits(counts[r] > 1).tobytes()) for s, r in by_shard(cells, own)]
        return rows_of([list(c) for c in zip(*rows)], ASKED)
    return sketch


def shared(values: list[np.ndarray], twice: list[np.ndarray]) -> np.ndarray:
    """Sorted distinct values that come from two blocks or twice from one."""
    every = np.concatenate(values)
    found, place = np.unique(every, return_inverse=True)
    return found[np.bincount(place, 1 + np.concatenate(twice), len(found)) > 1]


def merge_sketch(part: pa.Table) -> pa.Table:
    """Add up one shard of the sketch and tell each block which of its cells count over one."""
    cells = [np.frombuffer(c, np.uint32) for c in part["cells"].to_pylist()]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(c)) for t, c in zip(part["twice"].to_pylist(), cells)]
    repeated = shared(cells, twice)
    answers = [c[np.isin(c, repeated, assume_unique=True)].tobytes() for c in cells]
    return rows_of([part["block"].to_pylist(), part["shard"].to_pylist(), [False] * len(cells), answers], ANSWER)


def answered(answers: pa.Table, exact: bool) -> list[tuple[int, bytes]]:
    rows = zip(answers["shard"].to_pylist(), answers["cells"].to_pylist(), answers["exact"].to_pylist())
    return [(shard, cells) for shard, cells, kind in rows if kind == exact]


def estimated(answers: pa.Table, hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which windows lie in a cell that counts over one."""
    cells = [np.frombuffer(c, np.uint32) | np.uint64(s << 32) for s, c in answered(answers, exact=False)]
    cells = np.concatenate([np.zeros(0, np.uint64), *cells])
    return np.isin(cells_of(hashes, shards), cells)


FINGERPRINT = np.dtype([("a", "<u8"), ("b", "<u8")])


def fingerprint_block(length: int, shards: int):
    """Second pass over a block: full fingerprints of the windows estimated repeated."""
    def fingerprints(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block) or not len(answers):
            return rows_of([], ASKED)
        words, _, starts = block_windows(block["text"], length)
        hashes = sequence_hashes(words, length)[starts]
        some = estimated(answers, hashes, shards)
        found = np.empty(int(some.sum()), FINGERPRINT)
        found["a"], found["b"] = hashes[some], sequence_hashes(words, length, ODD_2)[starts[some]]
        found = found[np.lexsort((found["b"], found["a"], cells_of(found["a"], shards)))]
        marks = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, int)
        counts, found = np.diff(marks, append=len(found)), found[marks]
        own, key = (cells_of(found["a"], shards) >> np.uint64(32)).astype(np.int64), block["block"][0].as_py()
        rows = [(s, key, found[r].tobytes(), np.packbits(counts[r] > 1).tobytes()) for s, r in by_shard(found, own)]
        return rows_of([list(c) for c in zip(*rows)], ASKED)
    return fingerprints


def refute(part: pa.Table) -> pa.Table:
    """Group fingerprints exactly and tell each block which of its windows occur only once."""
    prints = [np.frombuffer(c, FINGERPRINT) for c in part["cells"].to_pylist()]
    twice = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8), count=len(c)) for t, c in zip(part["twice"].to_pylist(), prints)])
    every = np.concatenate(prints)
    order = np.lexsort((every["b"], every["a"]))
    groups = np.cumsum(np.concatenate([[False], every[order][1:] != every[order][:-1]]))
    once = np.empty(len(every), bool)
    once[order] = np.bincount(groups, 1 + twice[order])[groups] == 1
    ends = np.cumsum([len(p) for p in prints])
    answers = [p[o].tobytes() for p, o in zip(prints, np.split(once, ends[:-1]))]
    return rows_of([part["block"].to_pylist(), part["shard"].to_pylist(), [True] * len(prints), answers], ANSWER)


CLEANED = "doc_id long, n_words long, n_removed long, kept_text string"


def clean_block(length: int, shards: int):
    """Last pass over a block: drop each word that a repeated window covers."""
    def clean(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return rows_of([], CLEANED)
        words, offsets, starts = block_windows(block["text"], length)
        covered = np.zeros(len(words) + 1, np.int32)
        if len(answers):
            hashes = sequence_hashes(words, length)[starts]
            repeated = estimated(answers, hashes, shards)
            refuted = np.frombuffer(b"".join(c for _, c in answered(answers, exact=True)), FINGERPRINT)
            unsure = np.flatnonzero(repeated & np.isin(hashes, refuted["a"]))
            if len(unsure):
                single, second = set(refuted.tolist()), sequence_hashes(words, length, ODD_2)[starts[unsure]]
                repeated[unsure] = [x not in single for x in zip(hashes[unsure].tolist(), second.tolist())]
            begins = starts[repeated]
            np.add.at(covered, begins, 1)
            np.add.at(covered, begins + length, -1)
        kept = np.cumsum(covered)[:-1] == 0
        texts = []
        for text, first, last in zip(block["text"].cast(pa.binary()), offsets[:-1], offsets[1:]):
            own = (text.as_py() or b"").split()
            own = own if kept[first:last].all() else compress(own, kept[first:last].tolist())
            texts.append(b" ".join(own).decode())
        before = np.concatenate([[0], np.cumsum(~kept)])
        return rows_of([block["doc_id"], np.diff(offsets), before[offsets[1:]] - before[offsets[:-1]], texts], CLEANED)
    return clean


def without_repeats(docs: DataFrame, length: int = 35, block_bytes: int = 8 << 20, shard_windows: int = 1 << 22,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's words without those in a passage of ``length`` words that occurs again anywhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (words
    joined by single spaces). Occurrences in the same text count, all copies
    lose the passage, and windows are judged on the input. A null, blank or
    short text has no windows and keeps its words. Rows that repeat an id, or
    have none, are separate texts. Other columns aren't read.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    shards = max(1, math.ceil(size / 6 / shard_windows))  # a word and its space are six bytes or so
    rows = docs.select(F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(blocks)).alias("block"),
                       F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    repeated = rows.groupBy("block").applyInArrow(sketch_block(length, shards), ASKED).groupBy("shard").applyInArrow(merge_sketch, ANSWER)
    repeated = repeated.where("octet_length(cells) > 0")
    prints = rows.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(fingerprint_block(length, shards), ASKED)
    refuted = prints.groupBy("shard").applyInArrow(refute, ANSWER).where("octet_length(cells) > 0")
    return rows.groupBy("block").cogroup(repeated.union(refuted).groupBy("block")).applyInArrow(clean_block(length, shards), CLEANED)
