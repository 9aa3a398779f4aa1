"""Finding benchmark items inside documents, also slightly changed ones.

A SimHash fingerprint is taken of every window of a document that is about as
long as a benchmark item. Fingerprints within a Hamming radius of an item's are
found through an index over four blocks of 16 bits: if two fingerprints differ
in at most seven bits, one of their blocks differs in at most one, so looking
up every block with its one-bit variants misses none. Each candidate is then
compared with the item by the weighted overlap of five-word shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import sequence_hashes, word_hashes

WORDS = 5
RADIUS = 7
BLOCKS, BLOCK_BITS = 4, 16
CHUNK = 1 << 13
FOUND = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def folded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and row offsets of texts with the case of all letters folded, accented ones too."""
    return word_hashes(pc.utf8_lower(texts.cast(pa.large_string())), lower=False)


def window_size(n_words: int) -> int:
    """Largest size not above ``n_words`` with at most two leading binary digits (5, 6, 8, 10, 12, 16, 20, ...)."""
    top = 1 << (n_words.bit_length() - 1)
    return next(top + part for part in (top // 2, top // 4, 0) if top + part <= n_words)


def simhashes(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprints of the windows from each position on, by size and part of the text.

    A bit is set when most of the window's words have it set. Bit counts of
    windows of doubled length are joined from halves and shared by all sizes.
    """
    longest = max(sizes, default=1)
    kind = np.uint8 if longest < 256 else np.int32
    for first in range(0, len(words), CHUNK):
        part = words[first:first + CHUNK + longest]
        sums, size = {1: np.unpackbits(part.view(np.uint8)).reshape(-1, 64).astype(kind, copy=False)}, 1
        while size * 2 <= min(longest, len(part)):
            sums[size * 2] = sums[size][:-size] + sums[size][size:]
            size *= 2
        for wanted in sizes:
            n = min(CHUNK, len(part) - wanted + 1)
            if n > 0:
                total, done = None, 0
                for size in (s for s in sums if wanted & s):
                    some = sums[size][done:done + n]
                    total, done = some if total is None else total + some, done + size
                yield wanted, first, np.packbits(total > wanted // 2, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items of one block with their fingerprints by window size."""

    def __init__(self, keys: list[int], texts: pa.Array):
        words, offsets = folded_words(texts)
        self.keys, self.lengths, self.shingles = keys, np.diff(offsets), []
        prints: dict[int, list[tuple[int, int, int]]] = {}
        for item, (first, last) in enumerate(zip(offsets[:-1], offsets[1:])):
            own = words[first:last]
            self.shingles.append(Counter(sequence_hashes(own, WORDS).tolist()))
            if len(own) < WORDS:
                continue
            # Windows of half the item's length too: a changed word leaves one of them as it was.
            for size in {window_size(n) for n in (len(own), len(own) // 2) if n >= WORDS}:
                found = np.concatenate([f for _, _, f in simhashes(own, [size])])
                for place in {0, len(own) - size}:
                    prints.setdefault(size, []).append((int(found[place]), item, place))
        self.sizes = sorted(prints)
        self.prints = {s: tuple(np.array(c, t) for c, t in zip(zip(*p), (np.uint64, np.int64, np.int64))) for s, p in prints.items()}
        self.blocks = {s: [self.block(p[0].view(np.uint16)[i::BLOCKS]) for i in range(BLOCKS)] for s, p in self.prints.items()}

    @staticmethod
    def block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints by block value, the value itself and all that differ in one bit."""
        variants = values[:, None] ^ np.array([0, *(1 << i for i in range(BLOCK_BITS))], np.uint16)
        order = np.argsort(variants.ravel(), kind="stable")
        starts = np.searchsorted(variants.ravel()[order], np.arange((1 << BLOCK_BITS) + 1))
        return starts, order // variants.shape[1]

    def near(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and fingerprints of this size within the radius of each other."""
        own, pairs = hashes.view(np.uint16).reshape(-1, BLOCKS), []
        for i, (starts, order) in enumerate(self.blocks[size]):
            counts = np.diff(starts)[own[:, i]]
            places = np.flatnonzero(counts)
            counts = counts[places]
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            entries = order[np.repeat(starts[own[places, i]], counts) + nth]
            places = np.repeat(places, counts)
            close = np.bitwise_count(hashes[places] ^ self.prints[size][0][entries]) <= RADIUS
            pairs.append(np.stack([places[close], entries[close]]))
        places, entries = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return places, entries

    def search(self, least: float):
        """A function over (doc_id, text) batches that returns confirmed matches."""
        def similarity(shingles: np.ndarray, item: int) -> float:
            own, other = Counter(shingles.tolist()), self.shingles[item]
            shared = sum((own & other).values())
            return shared / (own.total() + other.total() - shared)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    words, offsets = folded_words(part.column(1))
                    asked = set()
                    for size, first, hashes in simhashes(words, self.sizes):
                        places, entries = self.near(size, hashes)
                        _, items, shifts = self.prints[size]
                        starts = (first + places - shifts[entries]).tolist()
                        # The item's start may lie before its document, and a window may reach over a border.
                        for within in (0, size // 2, size - 1):
                            rows = np.searchsorted(offsets, first + places + within, "right") - 1
                            asked.update(zip(starts, items[entries].tolist(), rows.tolist()))
                    best: dict[tuple[int, int], tuple[float, int]] = {}
                    shingles = sequence_hashes(words, WORDS) if asked else None
                    for place, item, row in asked:
                        first, last = max(place, int(offsets[row])), min(place + int(self.lengths[item]), int(offsets[row + 1]))
                        if last - first >= WORDS:
                            found = similarity(shingles[first:last - WORDS + 1], item)
                            if found >= least:
                                best[row, item] = max(best.get((row, item), (0.0, 0)), (found, int(offsets[row]) - first))
                    keys = part.column(0).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": keys[row], "item_id": self.keys[item], "similarity": found, "first_word": -place, "n_words": int(self.lengths[item])}
                         for (row, item), (found, place) in best.items()],
                        pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, block_items: int = 20_000,
                      key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item whose text it holds.

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted overlap of
    five-word shingles, case folded, at least ``least``), ``first_word`` (0-based
    place in the document) and ``n_words`` of the item. Several occurrences of an
    item give its best, then earliest one. Null and blank texts match nothing,
    nor do items of under five words, which have no shingle. Repeated rows each
    give their matches. Other columns aren't read.

    Items are taken in blocks of about ``block_items``, each of which goes to all tasks.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("long").alias("item_id"), F.col("text")).where("text is not null")
    blocks = max(1, math.ceil(items.count() / block_items))
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = some["text"].chunk(0) if some["text"].num_chunks else pa.array([], pa.string())
        matches = rows.mapInArrow(ItemIndex(some["item_id"].to_pylist(), texts).search(least), FOUND)
        found = matches if found is None else found.union(matches)
    return found
