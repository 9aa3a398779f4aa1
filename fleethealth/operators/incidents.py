"""Alert-log messages beside the failures they may explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.operators.alerts import db_of_path, ora_codes
from fleethealth.operators.recovery import K, collection_times

#: ``/rdbms/<db>/<instance>/trace/alert_<instance>.log``, the end of a log's path.
LOG_OF_INSTANCE = r"(/[^/]+){5}$"


def _during(periods: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Pair each period (``since`` to ``until``, both included) with the events of
    the same ``key`` at a ``block_time`` inside it.

    Both sides meet per calendar day, so the join has an equality key that
    splits a busy database over many tasks.
    """
    days = F.when(F.col("since") <= F.col("until"),
                  F.sequence(F.to_date("since"), F.to_date("until")))
    split = periods.withColumn("day", F.explode(days))
    timed = events.filter(F.col("block_time").isNotNull()).withColumn("day", F.to_date("block_time"))
    return split.join(timed, [key, "day"]).filter(F.col("block_time").between(F.col("since"), F.col("until")))


def _codes(arrays: F.Column) -> F.Column:
    """Aggregate: the sorted distinct codes of all rows' code arrays."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(arrays))))


def instance_restart_context(restarts: DataFrame, events: DataFrame, hours: int = 24) -> DataFrame:
    """Restarts with the notable messages that the instance logged in the ``hours`` before."""
    log = F.concat(F.lit("/rdbms/"), F.lower("db"), F.lit("/"), F.col("instance_name"),
                   F.lit("/trace/alert_"), F.col("instance_name"), F.lit(".log"))
    key = ["snapshot_id", "db", "inst_id"]
    periods = restarts.select(*key, log.alias("log"), F.col("startup_time").alias("until"),
                              (F.col("startup_time") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("since"))
    logged = events.select(F.regexp_extract("log_path", LOG_OF_INSTANCE, 0).alias("log"), "log_path",
                           "block_no", "block_time", "message")
    found = _during(periods, logged, "log").groupBy(*key).agg(
        F.count(F.lit(1)).alias("blocks"), _codes(ora_codes(F.col("message"))).alias("codes"),
        F.max_by("message", F.struct("block_time", "log_path", "block_no")).alias("last_message"))
    return _with_context(restarts, found, key, "last_message")


def backup_failure_context(backup_jobs: DataFrame, databases: DataFrame, events: DataFrame) -> DataFrame:
    """Backup jobs that did not complete, with the error codes their database logged
    while they ran. A job without an end runs until the export's collection time.

    Messages are first counted per database and second, so a burst of them joins as one row.
    """
    key = ["snapshot_id", "db", "session_key"]
    failed = (backup_jobs.filter(~F.col("status").eqNullSafe(F.lit("COMPLETED")))
              .join(collection_times(databases), K))
    periods = failed.select(*key, F.lower("db").alias("log_db"), F.col("start_time").alias("since"),
                            F.coalesce("end_time", "as_of").alias("until"))
    moments = (events.groupBy(db_of_path(F.col("log_path")).alias("log_db"), "block_time")
               .agg(F.count(F.lit(1)).alias("n"), _codes(ora_codes(F.col("message"))).alias("c")))
    found = _during(periods, moments, "log_db").groupBy(*key).agg(
        F.sum("n").alias("blocks"), _codes(F.col("c")).alias("codes"))
    return _with_context(failed.select(*key, "input_type", "status", "start_time", "end_time"), found, key)


def _with_context(rows: DataFrame, found: DataFrame, key: list[str], *more: str) -> DataFrame:
    """``rows`` with their ``blocks`` and ``codes``: 0 and an empty array where nothing was logged."""
    return rows.join(found, key, "left").select(
        *[F.col(c) for c in rows.columns], F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"), *more)
