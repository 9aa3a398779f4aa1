"""All catalog health checks written per snapshot, restartable.

Each check's result is published as the table ``dest/<check>`` by
``snapshot_id``; a snapshot for which a check finds nothing any more loses its
old rows. A manifest records, for every check and
snapshot, a digest of the exports up to that snapshot. A rerun computes what is
missing and whatever read other data then: an export that arrives late or
changes redoes its snapshot and, since some checks compare snapshots, the later
ones. Checks over the whole history are filed under the newest snapshot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from decimal import Decimal
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleethealth.operators import objects as obj
from fleethealth.operators import profiles
from fleethealth.operators import recovery as rec
from fleethealth.operators import sessions as ses
from fleethealth.operators import storage as st
from fleethealth.plans.extract import run_folder
from fleethealth.sources.exports import EXPORT_TABLES, Tables, read_table
from fleethealth.sources.versions import publish

#: Results that are checks of their own and that other checks start from.
SHARED: dict[str, Callable[[Tables], DataFrame]] = {
    "physical_size": lambda t: st.physical_size(t.data_files),
    "logical_size": lambda t: st.logical_size(t.segments),
    "datafile_usage": lambda t: st.datafile_usage(t.data_files, t.free_space),
    "tablespace_capacity": lambda t: st.tablespace_capacity(t.data_files, t.free_space),
    "standby_gap": lambda t: rec.standby_gap(t.databases, t.archived_log),
    "log_switch_matrix": lambda t: rec.log_switch_matrix(t.log_history, t.databases),
}


class SharedTables(Tables):
    """The export tables and, under their names, the shared results, each computed once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._locks = {name: Lock() for name in SHARED}
        self._held: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SHARED:
            return super().__getattr__(name)
        with self._locks[name]:  # checks that run at the same time wait for the first one
            if name not in self._held:
                self._held[name] = SHARED[name](self).persist()
                self._held[name].count()
            return self._held[name]

    def release(self) -> None:
        for df in self._held.values():
            df.unpersist()


CHECKS: dict[str, Callable[[SharedTables], DataFrame]] = {
    "physical_size": lambda t: t.physical_size,
    "logical_size": lambda t: t.logical_size,
    "datafile_usage": lambda t: t.datafile_usage,
    "tablespace_over_allocated": lambda t: st.tablespace_over_allocated(t.data_files, t.free_space),
    "tablespace_capacity": lambda t: t.tablespace_capacity,
    "tablespace_allocation": lambda t: st.tablespace_allocation(t.data_files, t.segments),
    "invalid_objects": lambda t: obj.invalid_objects(t.objects),
    "instance_uptime": lambda t: ses.instance_uptime(t.databases, t.instances),
    "recent_backups": lambda t: rec.recent_backups(t.backup_jobs, t.databases),
    "standby_gap": lambda t: t.standby_gap,
    "archive_volume": lambda t: rec.archive_volume(t.archived_log, t.databases),
    "log_switch_matrix": lambda t: t.log_switch_matrix,
    "blocked_sessions": lambda t: ses.blocked_sessions(t.sessions),
    "inactive_sessions": lambda t: ses.inactive_sessions(t.sessions),
    "session_logon": lambda t: ses.session_logon(t.sessions),
    "datafile_totals": lambda t: st.datafile_totals(t.datafile_usage),
    "tablespace_heat": lambda t: st.tablespace_heat(t.tablespace_capacity),
    "log_switch_heat": lambda t: rec.log_switch_heat(t.log_switch_matrix),
    "log_switch_peak_hours": lambda t: rec.log_switch_peak_hours(t.log_history),
    "backup_duration_stats": lambda t: rec.backup_duration_stats(t.backup_jobs),
    "backup_failure_streaks": lambda t: rec.backup_failure_streaks(t.backup_jobs),
    "backup_recency": lambda t: rec.backup_recency(t.backup_jobs, t.databases),
    "standby_lag_trend": lambda t: rec.standby_lag_trend(t.standby_gap),
    "archive_rate_anomaly": lambda t: rec.archive_rate_anomaly(t.archived_log),
    "invalid_object_changes": lambda t: obj.invalid_object_changes(t.objects),
    "wait_time_quantiles_approx": lambda t: ses.wait_time_quantiles_approx(t.sessions),
    "session_blocking_chains": lambda t: ses.session_blocking_chains(t.sessions),
    "blocked_sql": lambda t: ses.blocked_sql(t.sessions),
    "tablespace_growth_outliers": lambda t: st.tablespace_growth_outliers(t.tablespace_capacity),
    "tablespace_days_to_full": lambda t: st.tablespace_days_to_full(t.tablespace_capacity),
    "segment_top_growers": lambda t: obj.segment_top_growers(t.segments),
    "fleet_storage_rollup": lambda t: st.fleet_storage_rollup(t.physical_size, t.logical_size, t.tablespace_capacity),
    "session_idle_trend": lambda t: ses.session_idle_trend(t.sessions),
    "log_switch_profile_clusters": lambda t: profiles.log_switch_profile_clusters(t.log_switch_matrix),
    "database_role_label": lambda t: rec.database_role_label(t.databases, {}),
}

MANIFEST_SCHEMA = "snapshot_id string, result_rows bigint, inputs string, check string"


def _done(spark: SparkSession, manifest: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def input_digests(spark: SparkSession, root: str) -> dict[str, str]:
    """Per snapshot, a digest of all export rows of it and the snapshots before."""
    parts = []
    for name in EXPORT_TABLES:
        rows = read_table(spark, root, name)
        # The exact sum of the hashes, in halves that fit a long: decimals take several times as long.
        h = F.xxhash64(*rows.columns)
        parts.append(rows.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(h, 32)).alias("high"),
            F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")).withColumn("name", F.lit(name)))
    found, running = {}, hashlib.sha256()
    sums = reduce(DataFrame.union, parts).filter("snapshot_id is not null").collect()
    for r in sorted((r.snapshot_id, r.n, Decimal((r.high << 32) + r.low), r.name) for r in sums):
        running.update(repr(r).encode())
        found[r[0]] = running.hexdigest()
    return found


def _run_check(spark: SparkSession, t: SharedTables, name: str, fn: Callable[[SharedTables], DataFrame],
               pending: dict[str, str], finished: list[tuple], dest: str, manifest: str) -> None:
    result = fn(t)
    if "snapshot_id" not in result.columns:
        result = result.withColumn("snapshot_id", F.lit(max(pending)))
    result = result.filter(F.col("snapshot_id").isin(list(pending))).persist()
    try:
        publish(result, f"{dest}/{name}", pending)
        counts = {r.snapshot_id: r["count"] for r in result.groupBy("snapshot_id").count().collect()}
    finally:
        result.unpersist()
    # Recorded only after the write commits, so a stop in between redoes it.
    rows = finished + [(s, counts.get(s, 0), digest) for s, digest in pending.items()]
    (spark.createDataFrame(rows, "snapshot_id string, result_rows bigint, inputs string").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{manifest}/check={name}"))


def write_health_checks(spark: SparkSession, root: str, dest: str,
                        checks: dict[str, Callable[[SharedTables], DataFrame]] | None = None,
                        parallel: int = 4) -> DataFrame:
    """Write every check's result for the snapshots whose exports it hasn't read yet.

    Returns one manifest row per check and snapshot.
    Checks are independent outputs, so up to ``parallel`` of them are
    submitted at once; Spark runs the jobs of one session concurrently.
    """
    t = SharedTables(spark, root)
    manifest = f"{dest}/_manifest"
    digests = input_digests(spark, root)
    done = [tuple(r) for r in _done(spark, manifest).collect()]
    work = []
    for name, fn in (checks or CHECKS).items():
        finished = [r[:3] for r in done if r[3] == name and digests.get(r[0]) == r[2]]
        pending = {s: d for s, d in digests.items() if s not in {r[0] for r in finished}}
        if pending:
            work.append((name, fn, pending, finished))
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_run_check, spark, t, *item, dest, manifest) for item in work]
        try:
            for f in futures:
                f.result()
        finally:
            wait(futures)
            t.release()
    return _done(spark, manifest)


def catalog_health_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run all checks into the shared scratch area; the manifest of finished work."""
    return write_health_checks(spark, root, run_folder(spark, "catalog_health_checks", root))
