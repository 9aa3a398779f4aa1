"""Which instance folders each snapshot should have, and which sent nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PLACE = ["site", "server", "instance"]
NO_DATA = "No Data Found."


def missing_instances(catalog: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Every instance folder known so far, for every snapshot from its first one on.

    ``catalog`` has the files that arrived, ``snapshots`` the ids to report on. A folder is expected once an earlier snapshot had it,
    and never retired. ``files`` counts what it sent in a snapshot, and
    ``last_seen`` is the latest snapshot up to this one in which it sent
    anything, so a folder that is missing as a whole still has its row.
    """
    sent = catalog.where("instance is not null").groupBy(*PLACE, "snapshot_id").agg(F.count("*").alias("files"))
    first = sent.groupBy(*PLACE).agg(F.min("snapshot_id").alias("first"))
    every = F.array(*[F.lit(s) for s in snapshots]).cast("array<string>")
    due = first.select(*PLACE, "first", F.explode(F.filter(every, lambda s: s >= F.col("first"))).alias("snapshot_id"))
    so_far = Window.partitionBy(*PLACE).orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.max(F.when(F.col("files").isNotNull(), F.col("snapshot_id"))).over(so_far)
    return due.join(sent, [*PLACE, "snapshot_id"], "left").select(
        "site", "snapshot_id", "server", "instance", (F.col("snapshot_id") > F.col("first")).alias("expected"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"), seen.alias("last_seen"),
        F.when(F.col("files").isNull(), NO_DATA).alias("status"))
