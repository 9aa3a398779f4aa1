"""Runs: stretches of text that repeat one sequence of words again and again.

Every run is made of copies of one Lyndon word, a sequence smaller than all its
proper suffixes, and that word is the longest Lyndon word at the places where
the copies begin, under one of two opposite orders of the words. The first
phase of Baier's suffix sorting groups positions by just these longest Lyndon
words. So it runs once under each order, and what it finds is extended to both
sides for as long as words one period apart are equal.

Most words of most texts are in no run. A run holds word sequences that occur
twice in the document, so only stretches of such sequences are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ODD_1, full_sequences, mixed, sequence_hashes, word_hashes

#: Bytes of text handled at a time, unless one text has more.
PART_BYTES = 4 << 20
RUN = "struct<start: long, length: long, period: long>"


def lyndon_lengths(ranks: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Positions are grouped by a prefix, their word at first, and groups are taken
    from the greatest to the smallest. A group taken is final. Each of its
    positions lengthens the prefix of the nearest position before it that isn't
    taken yet; positions of one group that are lengthened equally often form a
    new group just above their old one.
    """
    size, n = len(ranks), max(ranks) + 1
    members: list[list[int]] = [[] for _ in range(n)]
    group = [0] * (size + 2)
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
        group[place] = rank
    length, lower, upper = [1] * n, list(range(-1, n - 1)), list(range(1, n + 1))
    left, right = list(range(-1, size + 1)), list(range(1, size + 3))
    found = [0] * (size + 1)
    top = n - 1
    while top >= 0:
        own, counts = length[top], {}
        for place in members[top]:
            if group[place] != top:
                continue
            found[place] = own
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            group[place] = -1
            if before:
                counts[before] = counts.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in counts.items():
            moved.setdefault((times, group[place]), []).append(place)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, above = len(members), upper[old]
            members.append(moved[times, old])
            length.append(length[old] + times * own)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
            for place in members[new]:
                group[place] = new
        top = lower[top]
    return np.array(found[1:])


def equal_ahead(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on (``a < b``)."""
    done, step = 0, 16
    while True:
        x, y = words[a + done:a + done + step], words[b + done:b + done + step]
        differ = x[:len(y)] != y
        if differ.any():
            return done + int(differ.argmax())
        done += len(y)
        if len(y) < step:
            return done
        step *= 2


def runs_of(words: np.ndarray, least_length: int, least_times: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of one stretch of word hashes."""
    _, ranks = np.unique(words, return_inverse=True)
    size, back, found = len(words), words[::-1], set()
    for order in (ranks, ranks.max() - ranks):
        roots = lyndon_lengths(order.tolist())
        at = np.flatnonzero(np.arange(size) + (least_times - 1) * roots <= size)
        for k in range(1, least_times - 1):  # a run has this many whole roots in a row
            at = at[roots[at + k * roots[at]] == roots[at]]
        ends: dict[int, int] = {}
        for start, period in zip(at.tolist(), roots[at].tolist()):
            if start + period <= ends.get(period, 0):
                continue
            end = start + period + equal_ahead(words, start, start + period)
            start -= equal_ahead(back, size - start - period, size - start)
            if end - start >= max(least_length, least_times * period):
                found.add((start, end - start, period))
                ends[period] = end
    return found


def repeated_stretches(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of all stretches covered by ``length``-word sequences that their row holds twice."""
    places = full_sequences(offsets, length)
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    keys = mixed(sequence_hashes(words, length)[places] + rows.astype(np.uint64) * np.uint64(ODD_1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(places), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.bincount(places[twice], minlength=len(words) + 1) - np.bincount(places[twice] + length, minlength=len(words) + 1)
    inside = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    changes = inside[1:] != inside[:-1]
    # A stretch may touch the next row's: the rows' borders cut them.
    begins = np.flatnonzero(changes & inside[1:])
    stops = np.flatnonzero(changes & inside[:-1])
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(words))]
    cuts = np.unique(inner[inside[inner] & inside[inner + 1]])
    return np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([stops, cuts]))


def finder(least_length: int, least_times: int):
    """A function over (doc_id, text) batches that finds the runs of every text and cuts them to one period."""
    repeated = min(max(least_length, least_times * q) - q for q in range(1, least_length + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            parts = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
            for first, last in zip(*(np.searchsorted(parts, np.unique(parts), side) for side in ("left", "right"))):
                yield from_part(batch.slice(first, last - first))

    def from_part(part: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = word_hashes(part.column(1), lower=False)
        runs: dict[int, set[tuple[int, int, int]]] = {}
        for begin, end in zip(*repeated_stretches(words, offsets, repeated)):
            row = int(np.searchsorted(offsets, begin, "right")) - 1
            shift = int(begin - offsets[row])
            runs.setdefault(row, set()).update((s + shift, n, p) for s, n, p in runs_of(words[begin:end], least_length, least_times))
        n_words, found, texts = np.diff(offsets), [], []
        for row, text in enumerate(pc.fill_null(part.column(1), "").cast(pa.large_binary())):
            kept, of_row = text.as_py().split(), sorted(runs.get(row, ()), key=lambda run: (run[0], run[2]))
            if of_row:
                drop = np.zeros(len(kept) + 1, np.int64)
                for start, length, period in of_row:
                    drop[start + period] += 1
                    drop[start + length] -= 1
                kept = [kept[i] for i in np.flatnonzero(np.cumsum(drop)[:-1] == 0)]
            found.append([dict(zip(("start", "length", "period"), run)) for run in of_row])
            texts.append(b" ".join(kept).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words), pa.array(found, kind), pa.array(texts, pa.string())],
                                          ["doc_id", "n_words", "runs", "collapsed"])
    return find


def periodic_runs(docs: DataFrame, least_length: int = 6, least_times: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All runs of every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and then period) and ``collapsed`` (the words
    that stay, joined by single spaces) for every row. A run has its smallest
    period, can't be extended to either side, and counts from ``least_length``
    words and ``least_times`` periods on. Words are split at ASCII white space
    and compared as they are. A null text has no words. Ids may be null or
    repeat: every row is read on its own. Other columns aren't read.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(finder(least_length, least_times), f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def most_repeated(runs: str = "runs"):
    """The run with the most periods; of several, the first, then the one with the smallest period."""
    return F.expr(f"aggregate({runs}, get({runs}, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
