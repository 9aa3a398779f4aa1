"""Importance resampling: draw the documents that look most like a target set of texts.

A text is its bag of word n-grams, hashed into a fixed number of buckets. What
a bucket says about the target is the logarithm of how much more frequent it is
there than in the documents (its gain). A document weighs the mean gain of its
n-grams, and random noise added to the weights turns the highest scores into a
weighted draw without replacement.

Texts are read many at a time: a batch is joined into one byte string with an
end mark after each text, one pass of a regular expression finds all words and
marks, and the places of the marks tell which n-grams would join two texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import stored

END = b"\0"
#: Words are runs of digits, small letters and everything beyond ASCII.
WORD_OR_END = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
OUTSIDE_WORDS = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Folds A-Z onto a-z, and takes the end mark out of the texts themselves.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + END, b"abcdefghijklmnopqrstuvwxyz ")
#: Bytes searched at a time. Their words are held as Python objects.
PIECE = 4 << 20


def ngrams(column: pa.Array, most: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(n, rows, buckets)`` of the n-grams of 1 to ``most`` words of a text column, piece by piece."""
    texts = pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()
    data = END.join([t.translate(FOLD) for t in texts] + [b""])
    held, row, first = [], 0, 0
    while first < len(data):
        gap = OUTSIDE_WORDS.search(data, min(first + PIECE, len(data) - 1))
        found = held + WORD_OR_END.findall(data, first, gap.end())
        first = gap.end()
        crcs = np.fromiter(map(crc32, found), np.uint32, len(found))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = (sizes == 1) & (crcs == crc32(END))
        rows = row + np.searchsorted(np.flatnonzero(ends), np.arange(len(found)))
        for n in range(1, most + 1):
            if n > 1:  # every n-gram is the one before it, a space and one more word
                spaced = map(crc32, repeat(b" "), crcs[:-1].tolist())
                crcs = np.fromiter(map(crc32, found[n - 1:], spaced), np.uint32, max(0, len(found) - n + 1))
            last = np.arange(n - 1, len(found))
            whole = (rows[last - n + 1] == rows[last]) & ~ends[last] & (last >= len(held))
            yield n, rows[last[whole]], crcs[whole] % np.uint32(buckets)
        keep = min(most - 1, len(found))
        row = int(rows[-keep]) if keep else row + int(ends.sum())
        held = found[len(found) - keep:]


def bucket_counts(texts: DataFrame, most: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` (one column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in ngrams(batch.column(0), most, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    t, s, all_t, all_s = target.tolist(), source.tolist(), int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([math.floor(1000 * math.log((x + 1) * all_s / ((y + 1) * all_t))) for x, y in zip(t, s)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, most: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of (doc_id, text) rows."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(batch)
            words, features, total = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
            for n, rows, found in ngrams(batch.column(1), most, len(gains)) if size else ():
                counts = np.bincount(rows, minlength=size)
                features += counts
                words += counts if n == 1 else 0
                total += np.bincount(rows, gains[found], size).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int):
    """Thousandths of a Gumbel variable that the seed and the id alone decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` highest scores among documents with enough words.

    Scores are whole numbers within a few ten thousand of zero. One row per
    score says how many documents are above it, so no task ranks all of them.
    """
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    counts = stored(scored.where(able).groupBy("score").agg(F.count("*").alias("n")), "scores")
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    above = counts.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"))
    lowest = above.where(F.col("above") < drawn).agg(F.min("score")).first()[0]
    high = F.coalesce(able & (F.col("score") >= F.lit(lowest).cast("long")), F.lit(False))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = scored.where(high).join(F.broadcast(above), "score").withColumn("place", place)
    columns = [F.col(c) for c in scored.columns]
    return (top.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
            .union(scored.where(~high).select(*columns, F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, most: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of ``docs`` (rounded down) towards the texts of ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features`` (n-grams of 1 to ``most``
    words, repeats counted), ``weight``, ``score`` and ``rank`` for every row;
    rank 1 has the highest score, ties go to the smaller id, and rows that
    aren't drawn have none. Rows with fewer than ``least_words`` words are
    never drawn. A null text is empty and weighs 0. A row without an id has no
    score and is never drawn; rows that repeat an id have the same noise and
    are drawn each on its own. Other columns aren't read. With an empty target
    the draw favours rare n-grams.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(target.select(text), most, buckets), bucket_counts(rows.select("text"), most, buckets))
    scored = stored(weights(rows, gains, most).withColumn("score", F.col("weight") + noise(seed)), "scored")
    return ranked(scored, percent, least_words).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
