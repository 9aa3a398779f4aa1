"""Checks over catalog views that are exported only at some sites.

Each takes the view as a DataFrame with the documented columns plus
``snapshot_id`` and ``db``; ``VIEW_SCHEMAS`` declares them. Joins always carry
the snapshot, database and instance keys, so many databases run in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = ["snapshot_id", "db"]
KI = ["snapshot_id", "db", "inst_id"]

VIEW_SCHEMAS = {
    "asm_disk": "snapshot_id string, db string, group_number bigint, disk_number bigint, "
                "state string, path string, total_mb bigint, free_mb bigint, name string",
    "indexes": "snapshot_id string, db string, owner string, index_name string, "
               "table_name string, initial_extent bigint, min_extents bigint, max_extents bigint",
    "log": "snapshot_id string, db string, inst_id bigint, group_no bigint, thread_no bigint, "
           "sequence_no bigint, bytes bigint, members bigint, archived string, status string",
    "logfile": "snapshot_id string, db string, inst_id bigint, group_no bigint, status string, "
               "type string, member string",
    "locked_object": "snapshot_id string, db string, inst_id bigint, session_id bigint, "
                     "object_id bigint, oracle_username string, os_user_name string",
    "longops": "snapshot_id string, db string, inst_id bigint, sid bigint, serial_no bigint, "
               "username string, sql_address string, message string, sofar bigint, "
               "totalwork bigint, elapsed_seconds bigint, time_remaining bigint",
    "sqlarea": "snapshot_id string, db string, inst_id bigint, address string, sql_text string",
    "parameter": "snapshot_id string, db string, inst_id bigint, name string, type string, "
                 "value string",
}


def asm_disks(asm_disk: DataFrame) -> DataFrame:
    """Every ASM disk with its group, name, state, path and sizes."""
    return asm_disk.select(*K, "group_number", "disk_number", "name", "state", "path",
                           "total_mb", "free_mb")


def index_extents(indexes: DataFrame) -> DataFrame:
    """Every index with its table and extent settings."""
    return indexes.select(*K, "owner", "index_name", "table_name", "initial_extent",
                          "min_extents", "max_extents")


def redo_log_groups(log: DataFrame) -> DataFrame:
    """Every online redo log group of every instance, all columns."""
    return log.select("*")


def redo_log_members(log: DataFrame, logfile: DataFrame, per_instance: bool = False
                     ) -> DataFrame:
    """Member files per instance and group with thread, sequence, archived flag,
    status, type, member name and size in MB.

    By default the cluster views are joined on the group number only, so on
    a cluster each member repeats per instance (the long-standing report
    layout); ``per_instance=True`` also matches the instance.
    """
    keys = [*K, "group_no"] + (["inst_id"] if per_instance else [])
    lf = logfile.select(*keys, "type", "member")
    return (log.join(lf, keys).select(
        *K, "inst_id", "group_no", "thread_no", "sequence_no", "archived", "status", "type",
        "member", (F.col("bytes") / (1 << 20)).alias("size_mb"))
        .orderBy(*K, "inst_id", "group_no"))


def locked_objects(locked: DataFrame, sessions: DataFrame, objects: DataFrame,
                   instances: DataFrame) -> DataFrame:
    """Objects locked per instance with the holder's sid, serial (padded to 7),
    status, database and OS user, and the object's owner, name and type."""
    inst = instances.select(*KI, "instance_name")
    ses = sessions.select(*KI, F.col("sid").alias("session_id"), "serial_no", "status")
    obj = objects.select(*K, "object_id", "owner", "object_name", "object_type")
    return (locked.join(inst, KI).join(ses, [*KI, "session_id"]).join(obj, [*K, "object_id"])
            .select(*KI, "instance_name",
                    F.rpad(F.col("session_id").cast("string"), 7, " ").alias("sid"),
                    F.rpad(F.col("serial_no").cast("string"), 7, " ").alias("serial_no"),
                    "status", "oracle_username", "os_user_name", "owner", "object_name",
                    "object_type", F.col("session_id").alias("_sid"))
            .orderBy("status", "_sid").drop("_sid"))


def long_operations(longops: DataFrame, sqlarea: DataFrame, sessions: DataFrame) -> DataFrame:
    """Unfinished long operations of live sessions with SQL text, progress and
    elapsed and remaining minutes."""
    live = sessions.select(*KI, "sid", "serial_no")
    text = sqlarea.select(*KI, F.col("address").alias("sql_address"), "sql_text")
    ops = longops.filter(F.col("sofar") != F.col("totalwork"))
    pct = F.round(F.try_divide(F.col("sofar") * 100, F.col("totalwork")), 2)
    return (ops.join(text, [*KI, "sql_address"]).join(live, [*KI, "sid", "serial_no"])
            .select(*KI, "username", "sid", "serial_no", "sql_text", "message",
                    pct.alias("pct_done"),
                    F.round(F.col("elapsed_seconds") / 60, 2).alias("elapsed_min"),
                    F.round(F.col("time_remaining") / 60, 2).alias("remaining_min")))


def parameter_listing(parameter: DataFrame) -> DataFrame:
    """Every instance parameter with name, type and value, ordered by name."""
    return parameter.select(*KI, "name", "type", "value").orderBy(*KI, "name")


#: Parameters that differ between instances by nature.
PER_INSTANCE = ("instance_name", "instance_number", "thread", "undo_tablespace")


def cluster_parameter_mismatch(parameter: DataFrame, ignored: Sequence[str] = PER_INSTANCE) -> DataFrame:
    """Parameters that the instances of one database don't all set to the same value.

    ``settings`` has one ``instance=value`` per instance that has the parameter
    (without ``=`` for a null value), ``absent`` counts those that lack it.
    """
    instances = parameter.groupBy(*K).agg(F.count_distinct("inst_id").alias("instances"))
    rows = (parameter.filter(~F.col("name").isin(list(ignored))).groupBy(*K, "name")
            .agg(F.array_sort(F.collect_set(F.struct("inst_id", "value"))).alias("s"), F.min("value").alias("low"), F.max("value").alias("high"),
                 F.bool_or(F.col("value").isNull()).alias("unset"))
            .join(instances, K).withColumn("absent", F.col("instances") - F.size("s")))
    differ = (F.col("absent") > 0) | (F.col("low") != F.col("high")) | (F.col("unset") & F.col("low").isNotNull())
    text = lambda s: F.concat(s["inst_id"].cast("string"), F.coalesce(F.concat(F.lit("="), s["value"]), F.lit("")))
    return rows.filter(differ).select(*K, "name", F.transform("s", text).alias("settings"), "absent")


def asm_writable_space(asm_disk: DataFrame) -> DataFrame:
    """Per disk group: space that can be written before its fullest disk is full.

    New data spreads over the disks in proportion to their size, so one disk
    with less free space than the others ends it for all. ``stranded_mb`` is the
    free space that can't be used then, until the group is rebalanced.
    """
    usable = F.coalesce((F.col("total_mb") > 0) & F.col("state").isin("NORMAL", "ADDING"), F.lit(False))
    share = F.coalesce("free_mb", F.lit(0)) / F.col("total_mb")
    summed = lambda c: F.coalesce(F.sum(F.when(usable, F.col(c))), F.lit(0)).alias(c)
    groups = asm_disk.filter("group_number > 0").groupBy(*K, "group_number").agg(
        F.count_if(usable).alias("disks"), F.count_if(~usable).alias("unusable"), summed("total_mb"), summed("free_mb"),
        F.min(F.when(usable, F.struct(share.alias("share"), "disk_number", "path"))).alias("first"))
    groups = groups.withColumn("writable_mb", F.coalesce(F.col("total_mb") * F.col("first.share"), F.lit(0.0)))
    return groups.select(*K, "group_number", "disks", "unusable", "total_mb", "free_mb", "writable_mb",
                         F.round(F.col("free_mb") - F.col("writable_mb"), 3).alias("stranded_mb"), F.col("first.path").alias("fullest"))
