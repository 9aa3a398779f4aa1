"""From raw documents to token ids: a training corpus in five stages.

Each stage works on what the one before kept. ``run`` applies them all and
writes every stage's result to a table of its own in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm.byte_bpe import encoded
from fleethealth.llm.decontamination import benchmark_matches
from fleethealth.llm.exact_dedup import exact_copies
from fleethealth.llm.jobs import benchmark, documents, tokenizer_path
from fleethealth.llm.language_id import accepts, learn_languages
from fleethealth.llm.near_dedup import near_duplicates
from fleethealth.llm.tables import by_ids, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no learned language accepts, such as those without a letter."""
    return docs.where(accepts(learn_languages(docs))("text"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``. A row without an id stays: nothing can name it."""
    return by_ids(docs, dropped.select("doc_id"), "left_anti").select(docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with the same text, keep one that has the largest id.

    Rows are told apart by a number of their own, written with them, so copies
    that repeat an id or have none go too, and other texts with that id stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    copies = exact_copies(rows.select("row", "doc.doc_id", "doc.text"), row="row")
    return by_ids(rows, copies.where("not kept").select("row"), "left_anti").select("doc.*")


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return without(docs, near_duplicates(docs).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without(docs, benchmark_matches(docs, benchmark(spark, sf_dir)))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return encoded(docs, ranks).selectExpr("doc_id", "ids", "cast(decoded as string) as text")


STAGES = [
    ("language", known_language),
    ("exact_copies", one_of_equal),
    ("near_duplicates", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
