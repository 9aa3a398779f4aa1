"""Random order over a whole table, written as shards of equal row counts.

A two-pass external shuffle. The first pass scatters rows by a seeded hash of
all their columns into buckets that fit in memory; the second shuffles every bucket on
its own (Fisher-Yates) and writes it. Bucket after bucket is then one random
order of the table, which is cut into shards whose counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_OVERHEAD = 16


def row_bytes(text: str = "text"):
    """UTF-8 bytes of the text plus a fixed overhead; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def bucket_of(buckets: int, seed: int):
    """The bucket of a row. All columns count, so rows that share an id, or have none, are spread too."""
    return F.pmod(F.xxhash64(F.lit(seed), F.struct("*")), F.lit(buckets))


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 7, bucket_bytes: int = 32 << 20,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its gapless ``slot`` in it.

    Rows come back as ``row`` (a struct of all input columns, which may have any
    names), so nothing clashes. Each column must be orderable: buckets are
    sorted before they are shuffled, so their order doesn't depend on how rows
    arrived. Null ids and texts are ordinary values, repeated rows each get a
    slot of their own, and an empty table gives no rows. Only rows that are equal
    in every column share a bucket for certain.
    """
    total = docs.agg(F.sum(row_bytes(text)).alias("b"), F.count("*").alias("n")).first()
    bucket = bucket_of(max(1, math.ceil((total.b or 0) / bucket_bytes)), seed)
    # One row per bucket: where it begins in the overall order.
    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
    begins = counts.selectExpr("bucket", "sum(n) over (order by bucket) - n as begins")
    rows = (docs.select(bucket.alias("bucket"), F.struct(F.col(key).alias("id"), F.struct("*").alias("row")).alias("r"))
            .groupBy("bucket").agg(F.sort_array(F.collect_list("r")).alias("rows"))
            .join(F.broadcast(begins), "bucket")
            .select("begins", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "r")))
    n, s = F.lit(total.n).cast("long"), F.lit(shards)
    return (rows.select((F.col("begins") + F.col("place")).alias("place"), "r.row")
            .withColumn("shard", F.expr(f"cast(place * {shards} div {max(total.n, 1)} as int)"))
            .withColumn("slot", F.col("place") - F.ceil(F.col("shard") * n / s).cast("long"))
            .select("shard", "slot", "row"))


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write the shuffled shards as one Parquet folder per shard.

    The rows of a shard carry ``slot``; a reader that wants the exact random
    order sorts one shard by it.
    """
    shuffled_shards(docs, shards, **options).write.partitionBy("shard").parquet(path)
