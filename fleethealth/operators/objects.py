"""Object and segment checks over ``objects`` and ``segments`` exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

K = ["snapshot_id", "db"]


def invalid_objects(objects: DataFrame) -> DataFrame:
    """Count of objects with status exactly ``INVALID`` per owner and type."""
    return (objects.filter(F.col("status") == "INVALID")
            .groupBy(*K, "owner", "object_type").agg(F.count(F.lit(1)).alias("object_count")))


def previous_snapshots(df: DataFrame) -> DataFrame:
    """``(db, snapshot_id, prev_snapshot)``: each snapshot with the database's
    greatest earlier snapshot in ``df`` (first snapshots are left out)."""
    snaps = df.select("db", "snapshot_id").distinct()
    w = Window.partitionBy("db").orderBy("snapshot_id")
    return (snaps.withColumn("prev_snapshot", F.lag("snapshot_id").over(w))
            .filter(F.col("prev_snapshot").isNotNull()))


def invalid_object_changes(objects: DataFrame) -> DataFrame:
    """Objects that became invalid (``NEW_INVALID``) or stopped being invalid
    (``RESOLVED``) since the database's previous snapshot, matched on object id."""
    pairs = previous_snapshots(objects)
    cols = ["object_id", "owner", "object_name", "object_type", "status"]
    cur = objects.select(*K, *cols).join(pairs, ["db", "snapshot_id"], "inner")
    prev = (objects.select("db", F.col("snapshot_id").alias("prev_snapshot"), *cols)
            .join(pairs, ["db", "prev_snapshot"], "inner"))
    key = ["db", "snapshot_id", "object_id"]
    cur_inv = cur.filter(F.col("status") == "INVALID")
    prev_inv = prev.filter(F.col("status") == "INVALID")
    new_invalid = (cur_inv.join(prev_inv.select(*key), key, "left_anti")
                   .select("snapshot_id", "db", "object_id", "owner", "object_name",
                           "object_type", F.lit("NEW_INVALID").alias("change")))
    now = cur.select(*key, *[F.col(c).alias(f"c_{c}") for c in cols[1:]])
    resolved = (prev_inv.join(now, key, "left")
                .filter(~F.col("c_status").eqNullSafe(F.lit("INVALID")))
                .select("snapshot_id", "db", "object_id",
                        *[F.when(F.col("c_status").isNotNull(), F.col(f"c_{c}"))
                          .otherwise(F.col(c)).alias(c)
                          for c in ("owner", "object_name", "object_type")],
                        F.lit("RESOLVED").alias("change")))
    return new_invalid.unionByName(resolved)


def segment_top_growers(segments: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` segments per database by byte growth between its latest two
    snapshots.

    The rank filter becomes a per-partition group limit before the shuffle, so
    a database with millions of segments ships only its local top rows.
    """
    snaps = segments.select("db", "snapshot_id").distinct()
    w = Window.partitionBy("db").orderBy(F.desc("snapshot_id"))
    latest = (snaps.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= 2))
    two = latest.groupBy("db").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 2)
    latest = latest.join(two.select("db"), "db", "inner")
    key = ["owner", "segment_name", "partition_name", "segment_type"]
    per = segments.join(latest, ["db", "snapshot_id"], "inner").distinct()
    sums = per.groupBy("db", *key).agg(
        F.coalesce(F.sum(F.when(F.col("pos") == 2, F.col("bytes"))), F.lit(0)).alias("prev_bytes"),
        F.coalesce(F.sum(F.when(F.col("pos") == 1, F.col("bytes"))), F.lit(0)).alias("cur_bytes"))
    sums = sums.withColumn("growth_bytes", F.col("cur_bytes") - F.col("prev_bytes"))
    wr = Window.partitionBy("db").orderBy(
        F.desc("growth_bytes"), F.asc("owner"), F.asc("segment_name"),
        F.asc_nulls_first("partition_name"), F.asc("segment_type"))
    return (sums.withColumn("rank", F.row_number().over(wr)).filter(F.col("rank") <= top)
            .select("db", F.col("rank").cast("int"), *key, "prev_bytes", "cur_bytes",
                    "growth_bytes"))
