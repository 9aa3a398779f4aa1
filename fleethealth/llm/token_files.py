"""Token ids of a corpus as ORC files, in ascending document order.

The files hold ids as integers under ORC's run-length encoding, in stripes that
readers take in parallel, with row indexes and Bloom filters on the document
id, so that a lookup of a few documents skips nearly all stripes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20)}
#: Distinct words remembered at a time: 100 MB or so.
WORDS_HELD = 600_000
SCHEMA = "block int, doc_id long, place long, n_tokens long, ids array<int>"


PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Little-endian 32-bit ids of each white-space separated word, encoded once.

    The tokenizer folds case, drops white space and never joins across it, so a
    text's ids are those of its words in order. It also cuts between a letter and
    punctuation; the parts before and behind repeat far more often than whole
    words, so they have a memory of their own.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters, self.parts = self.tokenizer.model, byte_letters(), {}

    def part(self, part: bytes) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            text = part.decode()
            if text.isalpha() and max(text) < "\u0250" and "\u0130" not in text:
                # Latin letters are one piece, and normalising only folds their case.
                text = text if part.isascii() else text.lower().encode().decode("latin-1").translate(self.letters)
                found = [t.id for t in self.model.tokenize(text)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = self.parts[part] = array("I", found).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        cut = stem[-1:].isalpha() and len(stem) < len(word)
        ids = self[word] = self.part(stem) + self.part(word[len(stem):]) if cut else self.part(word)
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > WORDS_HELD:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


def encoder(tokenizer_json: str, end_id: int):
    """A function over sorted (doc_id, text) batches that encodes whole texts."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_json), np.array([end_id], "<u4").tobytes()
        block, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                ids = [words.encode(t or b"") + end for t in texts]
                n = np.array([len(i) // 4 for i in ids], np.int64)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), block, np.int32)), part.column(0), pa.array(place + np.cumsum(n) - n), pa.array(n), lists],
                    ["block", "doc_id", "place", "n_tokens", "ids"])
                place += int(n.sum())
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending ``key`` order.

    A null or empty text is the end id alone. A null key sorts first; rows that
    repeat a key follow one another in no stated order. Other columns are not
    read. ``tokenizer_file`` is a ``tokenizers`` JSON file that drops white space.
    """
    (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoder(Path(tokenizer_file).read_text(), end_id), SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    files = spark.read.schema(SCHEMA).orc(path)
    # A block is what one task wrote, so this table has one small row for each task.
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    begins = blocks.selectExpr("block", "sum(n) over (order by block) - n as begins")
    return (files.join(F.broadcast(begins), "block")
            .select("doc_id", (F.col("begins") + F.col("place")).alias("start"), "n_tokens", "ids"))
