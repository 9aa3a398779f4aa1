"""Vectorised hashing of words and word sequences over Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything works on whole column batches,
so cost per word is a few numpy operations and no Python object is made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
ODD_1 = 0x9E3779B97F4A7C15
ODD_2 = 0xC2B2AE3D27D4EB4F


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte, 0 for white space; ``lower`` folds A-Z onto a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD_1)) | np.uint64(1)
    values[WHITE_SPACE] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array, and where each row starts in it (n + 1 offsets)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets):
        offsets = np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each row's words start (n + 1 offsets)."""
    data, offsets = string_bytes(column)
    values, found, counts = byte_values(lower), [], []
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        rows = offsets[first:last + 1] - offsets[first]
        value = values[part]
        inside = value != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = rows[:-1][rows[:-1] < rows[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if len(starts):
            spans = np.diff(starts, append=len(part))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, spans)
            powers = np.full(int(spans.max()), ODD_2, np.uint64)
            powers[0] = 1
            value[starts[0]:] *= np.cumprod(powers)[place]
            found.append(mixed(np.add.reduceat(value, starts)))
        counts.append(np.diff(np.searchsorted(starts, rows)))
        first = last
    counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))


def sequence_hashes(words: np.ndarray, length: int, factor: int = ODD_1) -> np.ndarray:
    """Hash of the ``length`` words from each position on, ignoring row borders.

    The last ``length - 1`` positions have no full sequence and are left out.
    Sequences of doubled length are joined from halves, so the cost is
    logarithmic in ``length``.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, size = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(factor, size, 1 << 64)) + block[done:done + n]
            done += size
        if size * 2 > length:
            return mixed(total)
        block = block[:-size] * np.uint64(pow(factor, size, 1 << 64)) + block[size:]
        size *= 2


def full_sequences(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions from which a row still has ``length`` words."""
    spans = np.maximum(np.diff(offsets) - length + 1, 0)
    before = np.cumsum(spans) - spans
    return np.arange(int(spans.sum())) + np.repeat(offsets[:-1] - before, spans)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of every row, sorted, and where each row's start.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    sizes = np.diff(offsets)
    places = full_sequences(offsets, length)
    shingles = sequence_hashes(words, length)[places]
    rows = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    for n in np.unique(sizes[short]):
        some = short[sizes[short] == n]
        whole = sequence_hashes(words, int(n))[offsets[some]] + np.uint64(n)
        shingles, rows = np.concatenate([shingles, whole]), np.concatenate([rows, some])
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    counts = np.bincount(rows[new], minlength=len(sizes))
    return shingles[new], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
