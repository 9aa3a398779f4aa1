"""Jobs over a table folder: each ``name(spark, root)`` applies one operator to whole tables."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleethealth.session import scratch_path
from fleethealth.sources.exports import table_path

from .byte_bpe import encoded
from .decontamination import benchmark_matches
from .embedding_dedup import near_duplicate_vectors
from .exact_dedup import exact_copies
from .language_id import identify, learn_languages
from .licenses import license_notices
from .near_dedup import near_duplicates
from .periodic_runs import most_repeated, periodic_runs
from .quality import learn_quality, score_quality
from .repeated_passages import without_repeats
from .resampling import resample
from .sharding import row_bytes, write_shards
from .token_files import read_token_files, write_token_files

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(root, "documents"))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("item_id long, text string").parquet(table_path(root, "benchmark"))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("doc_id long, quality int, toxic int").parquet(table_path(root, "labels"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(modulus: int):
    """Remainder of the checksum of the id as text: a split that no column but the id decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents, shuffled, into 40 shards and list every document's place as written."""
    path = scratch_path(spark, f"shards-{uuid.uuid4().hex}")
    docs = documents(spark, root)
    write_shards(docs, path, shards=40)
    row = f"struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in docs.schema)}>"
    written = spark.read.schema(f"slot long, row {row}, shard int").parquet(path)
    return written.select("row.doc_id", row_bytes("row.text").alias("size"),
                          F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes()))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents as ORC files and summarise them as read back."""
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    write_token_files(documents(spark, root), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with models learned from two thirds of the labels."""
    held_out = id_remainder(3) == 1
    docs = documents(spark, root)
    found = identify(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents with identical texts; of each group the largest id stays."""
    return exact_copies(documents(spark, root))


def document_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and digest both."""
    tokens = encoded(documents(spark, root), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles; the smallest id stays."""
    return near_duplicates(documents(spark, root))


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Drop passages of 35 words that occur twice or more, and digest what each document keeps."""
    return without_repeats(documents(spark, root)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return benchmark_matches(documents(spark, root), benchmark(spark, root))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_notices(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the quality labels."""
    held_out = id_remainder(5) == 0
    docs = documents(spark, root)
    model = learn_quality(docs, quality_labels(spark, root).where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group vectors of one label that point almost the same way; the smallest id stays."""
    vectors = spark.read.schema("vec_id long, embedding array<float>, label int").parquet(table_path(root, "embeddings"))
    return near_duplicate_vectors(vectors)


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark texts first."""
    return resample(documents(spark, root), benchmark(spark, root)).select("doc_id", "n_features", "weight", "score", "rank")


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every document: how many periodic runs it has, the one with the most periods, and digests
    of all runs and of the text with each run cut to its first period."""
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic_runs(docs).withColumn("best", most_repeated())
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
