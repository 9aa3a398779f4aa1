"""Declared schemas and readers for the exported catalog views.

Every table is read with its declared schema, so a file with a drifted column
type fails at scan time instead of producing silently different answers, and
Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

S, L, T, D = StringType(), LongType(), TimestampNTZType(), DoubleType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "data_files": _schema(
        ("snapshot_id", S), ("db", S), ("file_id", L), ("file_name", S), ("tablespace_name", S),
        ("bytes", L), ("blocks", L), ("maxbytes", L), ("maxblocks", L), ("autoextensible", S),
        ("increment_by", L), ("status", S), ("online_status", S)),
    "free_space": _schema(
        ("snapshot_id", S), ("db", S), ("tablespace_name", S), ("file_id", L), ("block_id", L),
        ("bytes", L), ("blocks", L)),
    "segments": _schema(
        ("snapshot_id", S), ("db", S), ("owner", S), ("segment_name", S), ("partition_name", S),
        ("segment_type", S), ("tablespace_name", S), ("bytes", L), ("blocks", L), ("extents", L)),
    "objects": _schema(
        ("snapshot_id", S), ("db", S), ("owner", S), ("object_name", S), ("subobject_name", S),
        ("object_id", L), ("object_type", S), ("status", S), ("created", T), ("last_ddl_time", T)),
    "databases": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("dbid", L), ("name", S),
        ("db_unique_name", S), ("database_role", S), ("log_mode", S), ("open_mode", S),
        ("resetlogs_change_no", L), ("created", T), ("as_of", T)),
    "instances": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("instance_name", S), ("host_name", S),
        ("version", S), ("startup_time", T), ("status", S), ("logins", S),
        ("database_status", S), ("thread_no", L)),
    "archived_log": _schema(
        ("snapshot_id", S), ("db", S), ("recid", L), ("name", S), ("dest_id", L),
        ("thread_no", L), ("sequence_no", L), ("resetlogs_change_no", L), ("first_time", T),
        ("completion_time", T), ("blocks", L), ("block_size", L), ("archived", S),
        ("applied", S), ("deleted", S), ("standby_dest", S)),
    "log_history": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("recid", L), ("thread_no", L),
        ("sequence_no", L), ("first_change_no", L), ("first_time", T)),
    "backup_jobs": _schema(
        ("snapshot_id", S), ("db", S), ("session_key", L), ("start_time", T), ("end_time", T),
        ("input_type", S), ("status", S), ("output_device_type", S), ("time_taken_display", S),
        ("input_bytes_display", S), ("output_bytes_display", S), ("elapsed_seconds", D),
        ("input_bytes", L), ("output_bytes", L)),
    "sessions": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("sid", L), ("serial_no", L),
        ("username", S), ("status", S), ("osuser", S), ("machine", S), ("port", L),
        ("program", S), ("type", S), ("sql_id", S), ("sql_address", S), ("paddr", S),
        ("blocking_session", L), ("wait_class", S), ("event", S), ("seconds_in_wait", L),
        ("last_call_et", L), ("logon_time", T)),
    "log": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("group_no", L), ("thread_no", L),
        ("sequence_no", L), ("bytes", L), ("block_size", L), ("members", L), ("archived", S),
        ("status", S), ("first_change_no", L), ("first_time", T)),
    "locked_object": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("session_id", L), ("object_id", L),
        ("oracle_username", S), ("os_user_name", S), ("locked_mode", L)),
    "parameter": _schema(
        ("snapshot_id", S), ("db", S), ("inst_id", L), ("name", S), ("type", S), ("value", S)),
    "log_checks": _schema(
        ("log_path", S), ("checked_at", T), ("host", S), ("modified_at", T)),
    "alert_lines": _schema(
        ("log_path", S), ("line_no", L), ("line", S), ("host", S), ("shipped_at", T)),
    "bundle_files": _schema(
        ("file_path", S), ("content", S), ("byte_size", L), ("modified_at", T)),
    "conversations": _schema(
        ("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}

#: The ten catalog views that every site exports.
EXPORT_TABLES = ("data_files", "free_space", "segments", "objects", "databases", "instances",
                 "archived_log", "log_history", "backup_jobs", "sessions")

#: Columns each export promises to fill; a null there marks an incomplete row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "data_files": ("autoextensible", "db", "file_id", "file_name", "increment_by", "maxblocks",
                   "maxbytes", "online_status", "snapshot_id", "status", "tablespace_name"),
    "free_space": ("block_id", "blocks", "bytes", "db", "file_id", "snapshot_id",
                   "tablespace_name"),
    "segments": ("blocks", "bytes", "db", "extents", "owner", "segment_name", "segment_type",
                 "snapshot_id", "tablespace_name"),
    "objects": ("created", "db", "object_id", "object_name", "object_type", "owner",
                "snapshot_id", "status"),
    "databases": ("as_of", "created", "database_role", "db", "db_unique_name", "dbid",
                  "inst_id", "log_mode", "name", "open_mode", "resetlogs_change_no",
                  "snapshot_id"),
    "instances": ("database_status", "db", "host_name", "inst_id", "instance_name", "logins",
                  "snapshot_id", "startup_time", "status", "thread_no", "version"),
    "archived_log": ("applied", "archived", "block_size", "blocks", "db", "deleted", "dest_id",
                     "first_time", "name", "recid", "resetlogs_change_no", "sequence_no",
                     "snapshot_id", "standby_dest", "thread_no"),
    "log_history": ("db", "first_change_no", "first_time", "inst_id", "recid", "sequence_no",
                    "snapshot_id", "thread_no"),
    "backup_jobs": ("db", "elapsed_seconds", "input_bytes", "input_bytes_display", "input_type",
                    "output_bytes", "output_bytes_display", "output_device_type", "session_key",
                    "snapshot_id", "start_time", "time_taken_display"),
    "sessions": ("db", "event", "inst_id", "last_call_et", "logon_time", "machine", "osuser",
                 "port", "program", "seconds_in_wait", "serial_no", "sid", "snapshot_id",
                 "sql_address", "status", "type", "wait_class"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def snapshots_in(*tables: DataFrame) -> list[str]:
    """All ``snapshot_id`` values that occur in any of the tables."""
    found = reduce(DataFrame.union, [t.select("snapshot_id").distinct() for t in tables]).distinct()
    return sorted(r.snapshot_id for r in found.collect() if r.snapshot_id is not None)


class Tables:
    """Lazy accessor: ``Tables(spark, root).data_files`` reads one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


__all__ = ["SCHEMAS", "EXPORT_TABLES", "REQUIRED", "read_table", "table_path", "snapshots_in", "Tables"]
