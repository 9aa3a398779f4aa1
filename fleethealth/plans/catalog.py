"""Catalog-check jobs: each reads the export tables under ``root`` and returns
one result DataFrame. ``root`` is any folder (local, HDFS, object store)
holding ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth.operators import changes
from fleethealth.operators import objects as obj
from fleethealth.operators import profiles
from fleethealth.operators import recovery as rec
from fleethealth.operators import redo
from fleethealth.operators import sessions as ses
from fleethealth.operators import storage as st
from fleethealth.operators import views
from fleethealth.sources.exports import Tables


def physical_size(spark: SparkSession, root: str) -> DataFrame:
    return st.physical_size(Tables(spark, root).data_files)


def logical_size(spark: SparkSession, root: str) -> DataFrame:
    return st.logical_size(Tables(spark, root).segments)


def datafile_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.datafile_usage(t.data_files, t.free_space)


def datafile_totals(spark: SparkSession, root: str) -> DataFrame:
    return st.datafile_totals(datafile_usage(spark, root))


def tablespace_over_allocated(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.tablespace_over_allocated(t.data_files, t.free_space)


def tablespace_capacity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.tablespace_capacity(t.data_files, t.free_space)


def tablespace_allocation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.tablespace_allocation(t.data_files, t.segments)


def tablespace_heat(spark: SparkSession, root: str) -> DataFrame:
    return st.tablespace_heat(tablespace_capacity(spark, root))


def fleet_storage_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.fleet_storage_rollup(st.physical_size(t.data_files), st.logical_size(t.segments),
                                   st.tablespace_capacity(t.data_files, t.free_space))


def invalid_objects(spark: SparkSession, root: str) -> DataFrame:
    return obj.invalid_objects(Tables(spark, root).objects)


def invalid_object_changes(spark: SparkSession, root: str) -> DataFrame:
    return obj.invalid_object_changes(Tables(spark, root).objects)


def segment_top_growers(spark: SparkSession, root: str) -> DataFrame:
    return obj.segment_top_growers(Tables(spark, root).segments)


def instance_uptime(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ses.instance_uptime(t.databases, t.instances)


def recent_backups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.recent_backups(t.backup_jobs, t.databases)


def standby_gap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.standby_gap(t.databases, t.archived_log)


def standby_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    return rec.standby_lag_trend(standby_gap(spark, root))


def archive_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.archive_volume(t.archived_log, t.databases)


def archive_rate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return rec.archive_rate_anomaly(Tables(spark, root).archived_log)


def log_switch_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.log_switch_matrix(t.log_history, t.databases)


def log_switch_heat(spark: SparkSession, root: str) -> DataFrame:
    return rec.log_switch_heat(log_switch_matrix(spark, root))


def log_switch_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return rec.log_switch_peak_hours(Tables(spark, root).log_history)


def backup_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return rec.backup_duration_stats(Tables(spark, root).backup_jobs)


def backup_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return rec.backup_failure_streaks(Tables(spark, root).backup_jobs)


def blocked_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ses.blocked_sessions(Tables(spark, root).sessions)


def blocked_sql(spark: SparkSession, root: str) -> DataFrame:
    return ses.blocked_sql(Tables(spark, root).sessions)


def inactive_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ses.inactive_sessions(Tables(spark, root).sessions)


def session_logon(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_logon(Tables(spark, root).sessions)


def session_blocking_chains(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_blocking_chains(Tables(spark, root).sessions)


def wait_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ses.wait_time_quantiles_approx(Tables(spark, root).sessions)


def tablespace_days_to_full(spark: SparkSession, root: str) -> DataFrame:
    return st.tablespace_days_to_full(tablespace_capacity(spark, root))


def log_switch_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return profiles.log_switch_profile_clusters(log_switch_matrix(spark, root))


def database_role_label(spark: SparkSession, root: str,
                        labels: dict[str, str] | None = None) -> DataFrame:
    return rec.database_role_label(Tables(spark, root).databases, labels or {})


def backup_recency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.backup_recency(t.backup_jobs, t.databases)


def tablespace_growth_outliers(spark: SparkSession, root: str) -> DataFrame:
    return st.tablespace_growth_outliers(tablespace_capacity(spark, root))


def session_idle_trend(spark: SparkSession, root: str) -> DataFrame:
    return ses.session_idle_trend(Tables(spark, root).sessions)


def standby_apply_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.standby_apply_backlog(t.archived_log, t.databases)


def redo_log_sizing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rec.redo_log_sizing(t.log_history, t.databases, t.log)


def redo_log_groups(spark: SparkSession, root: str) -> DataFrame:
    return views.redo_log_groups(Tables(spark, root).log)


def locked_objects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.locked_objects(t.locked_object, t.sessions, t.objects, t.instances)


def contended_objects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ses.contended_objects(ses.session_blocking_chains(t.sessions), t.sessions,
                                 t.locked_object, t.objects)


def parameter_listing(spark: SparkSession, root: str) -> DataFrame:
    return views.parameter_listing(Tables(spark, root).parameter)


def parameter_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.parameter_changes(Tables(spark, root).parameter)


def cluster_parameter_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return views.cluster_parameter_mismatch(Tables(spark, root).parameter)


def recovery_redo_chain(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return redo.recovery_redo_chain(t.backup_jobs, t.archived_log, t.databases)
