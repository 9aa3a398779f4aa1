"""Exact deduplication by Grace hashing.

Records are partitioned by a hash of their text, again and again, until the
distinct texts of every bucket fit in memory; one hash table per bucket then
compares complete texts. Before anything is partitioned, each input task
collapses the copies it holds, so a text that makes up a third of the corpus
adds one record per task to its bucket and not one per document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Rows of documents have a digest and no text, rows of distinct texts the reverse.
SPILLED = "local long, row long, doc_id long, copies long, text_sha256 string, text binary"
RESOLVED = "local long, keep_row long, keep_id long, group_size long"
LEAST = -(1 << 63)


def collapser(table_bytes: int):
    """A function over (doc_id, text, row) batches: every document, and every distinct text once."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = TaskContext.get().partitionId() << 36
        table: dict[bytes, list] = {}
        held = 0

        def flushed() -> pa.RecordBatch:
            found = list(table.values())
            best, copies, locals_ = ([x[i] for x in found] for i in range(3))
            return pa.RecordBatch.from_arrays(
                [pa.array(locals_, pa.int64()), pa.array([b[1] for b in best], pa.int64()),
                 pa.array([None if b[0] == LEAST else b[0] for b in best], pa.int64()), pa.array(copies, pa.int64()),
                 pa.nulls(len(found), pa.string()), pa.array(table.keys(), pa.binary())],
                ["local", "row", "doc_id", "copies", "text_sha256", "text"])

        for batch in batches:
            locals_, digests = [], []
            texts = batch.column(1).cast(pa.binary())
            for key, text, row in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()):
                text = text.as_py() or b""
                entry = table.get(text)
                if entry is None:
                    entry = table[text] = [(LEAST, -1), 0, local, hashlib.sha256(text).hexdigest()]
                    local, held = local + 1, held + len(text)
                entry[0] = max(entry[0], (LEAST if key is None else key, row))
                entry[1] += 1
                locals_.append(entry[2])
                digests.append(entry[3])
                if held > table_bytes:
                    yield flushed()
                    table.clear()
                    held = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(locals_, pa.int64()), batch.column(2), batch.column(0), pa.nulls(len(batch), pa.int64()),
                 pa.array(digests, pa.string()), pa.nulls(len(batch), pa.binary())],
                ["local", "row", "doc_id", "copies", "text_sha256", "text"])
        if table:
            yield flushed()
    return collapse


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare complete texts in one hash table per bucket; rows come sorted by bucket."""
    table: dict[bytes, list] = {}
    current = None

    def resolved() -> pa.RecordBatch:
        rows = [(local, *best[::-1], copies) for best, copies, locals_ in table.values() for local in locals_]
        columns = list(zip(*rows)) or [()] * 4
        columns[2] = [None if k == LEAST else k for k in columns[2]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["local", "keep_row", "keep_id", "group_size"])

    for batch in batches:
        bucket, local, row, key, copies = (batch.column(i).to_pylist() for i in range(5))
        for i, text in enumerate(batch.column(5)):
            if bucket[i] != current:
                yield resolved()
                table.clear()
                current = bucket[i]
            entry = table.setdefault(text.as_py(), [(LEAST, -1), 0, []])
            entry[0] = max(entry[0], (LEAST if key[i] is None else key[i], row[i]))
            entry[1] += copies[i]
            entry[2].append(local[i])
    yield resolved()


def bucketed(texts: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add ``bucket``: partition by ``hash`` until the distinct texts of each bucket fit.

    Only hashes and sizes are read to find the buckets, so texts move once. A
    bucket with a single distinct hash is one text and can't get smaller.
    """
    size = F.octet_length("text").cast("long")
    total = texts.agg(F.sum(size)).first()[0] or 0
    texts = texts.withColumn("bucket", F.pmod("hash", F.lit(max(1, math.ceil(2 * total / bucket_bytes)))))
    level = 0
    while True:
        level += 1
        distinct = texts.groupBy("bucket", "hash").agg(F.max(size).alias("bytes"))
        large = (distinct.groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
                 .where((F.col("bytes") > bucket_bytes) & (F.col("n") > 1)).select("bucket", F.lit(True).alias("large")))
        if large.isEmpty():
            return texts
        finer = F.xxhash64("bucket", F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(8)))
        texts = texts.join(large, "bucket", "left").withColumn("bucket", F.when(F.col("large"), finer).otherwise(F.col("bucket"))).drop("large")


def exact_copies(docs: DataFrame, bucket_bytes: int = 32 << 20, key: str = "doc_id", text: str = "text",
                 row: str | None = None) -> DataFrame:
    """For every row of ``docs``: the row that stays of its text's group, and the group's size.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when their bytes are; a null
    text counts as empty. Of rows that repeat the largest id exactly one is
    kept. A null id sorts lowest. Other columns aren't read.

    Ids can't tell such rows apart. ``row`` names a column of integers that can,
    none null or repeated; the result then has it too.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    spilled = stored(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), number.cast("long").alias("row"))
                     .mapInArrow(collapser(bucket_bytes), SPILLED).withColumn("hash", F.xxhash64("text")), "texts")
    texts = bucketed(spilled.where("text is not null"), bucket_bytes)
    groups = (texts.select("bucket", "local", "row", "doc_id", "copies", "text")
              .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(resolve, RESOLVED))
    return (spilled.where("text is null").select("doc_id", "row", "local", "text_sha256").join(groups, "local")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256",
                    *([F.col("row").alias(row)] if row else [])))
