"""A lasting record of archived redo logs, since databases forget their older ones.

Every export holds the logs that a database still knew at that time. They are
merged into the record snapshot by snapshot, each in one step for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators.redo import ledger_entries, merged_entries
from fleethealth.session import scratch_path
from fleethealth.sources.exports import read_table
from fleethealth.sources.versions import publish, published


def _so_far(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return published(spark, path)
    except FileNotFoundError:
        return spark.createDataFrame([], like.schema)


def merge_archived_logs(archived_log: DataFrame, dest: str) -> DataFrame:
    """Merge exports of ``archived_log`` into the record under ``dest`` and return it.

    Only snapshots are merged that weren't yet, or that have more or fewer rows
    than then, and only the databases they name are written again. A snapshot is
    noted as merged after its logs are visible: a run that stops in between
    merges it once more, which changes nothing. Let one run at a time write.
    """
    spark = archived_log.sparkSession
    delivered = archived_log.groupBy("snapshot_id").agg(F.count("*").alias("n_rows"))
    done = {tuple(r) for r in _so_far(spark, f"{dest}/merged", delivered).select("snapshot_id", "n_rows").collect()}
    for snapshot in sorted({tuple(r) for r in delivered.collect()} - done):
        fresh = ledger_entries(archived_log.where(F.col("snapshot_id") == snapshot[0]))
        dbs = [r.db for r in fresh.select("db").distinct().collect()]
        old = _so_far(spark, f"{dest}/logs", fresh).where(F.col("db").isin(dbs))
        publish(merged_entries(old.unionByName(fresh)).hint("rebalance", "db"), f"{dest}/logs", dbs, key="db")
        publish(spark.createDataFrame([snapshot], delivered.schema), f"{dest}/merged", [snapshot[0]])
    return _so_far(spark, f"{dest}/logs", ledger_entries(archived_log)).drop("recid")


def archived_log_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Merge all exports into a new record in the shared scratch area."""
    return merge_archived_logs(read_table(spark, root, "archived_log"), scratch_path(spark, f"archived-log-ledger-{uuid.uuid4().hex}"))
