"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.session import scratch_path


#: Ids that are sent to every task instead of shuffling the texts they select: 16 MB at most.
SENT_IDS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and return it read from there.

    Later steps then neither recompute it nor depend on the executor that did.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with the distinct values of ``ids``, a table of one integer column of ``rows``.

    The ids are counted first. Few enough of them go to every task, so the rows
    stay where they are; more than that, and both sides are shuffled.
    """
    ids = stored(ids.distinct(), "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, ids.columns, how)
