"""What changed between a snapshot and the one before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.functions.expr import fmt_ts

KI = ["db", "inst_id"]
#: Report sections whose verdicts can alert.
ALERTING = ("TABLESPACE", "BACKUP", "DATA GUARD", "ASM", "FS")


def parameter_changes(parameter: DataFrame) -> DataFrame:
    """Instance parameters changed, added or removed since the instance's previous
    snapshot. Values are compared as exact text; null equals null.

    Each parameter row takes part twice, as the current side of its snapshot
    and the previous side of the next one, so one aggregate compares them all.
    """
    order = Window.partitionBy(*KI).orderBy("snapshot_id")
    snaps = parameter.select(*KI, "snapshot_id").distinct().select(
        *KI, "snapshot_id", F.lag("snapshot_id").over(order).alias("before"),
        F.lead("snapshot_id").over(order).alias("after"))
    sides = F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("snapshot_id").alias("at"), F.lit(True).alias("now"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("at"), F.lit(False).alias("now"))))
    rows = (parameter.join(snaps, [*KI, "snapshot_id"])
            .select(*KI, "name", "value", F.explode(F.array_compact(sides)).alias("side"))
            .groupBy(F.col("side.at").alias("snapshot_id"), *KI, "name")
            .agg(F.bool_or("side.now").alias("has"), F.bool_or(~F.col("side.now")).alias("had"),
                 F.max(F.when(~F.col("side.now"), F.col("value"))).alias("prev_value"),
                 F.max(F.when(F.col("side.now"), F.col("value"))).alias("value")))
    change = (F.when(~F.col("had"), "added").when(~F.col("has"), "removed")
              .when(~F.col("value").eqNullSafe(F.col("prev_value")), "changed"))
    return (rows.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("snapshot_id", *KI, "name", "change", "prev_value", "value"))


def instance_restarts(instances: DataFrame) -> DataFrame:
    """Instances that started after the start seen in their previous snapshot."""
    before = F.lag("startup_time").over(Window.partitionBy(*KI).orderBy("snapshot_id"))
    return (instances.withColumn("prev_startup_time", before)
            .filter(F.col("startup_time") > F.col("prev_startup_time"))
            .select("snapshot_id", *KI, "instance_name", "prev_startup_time", "startup_time"))


def verdict_changes(summary: DataFrame, sections: Sequence[str] = ALERTING) -> DataFrame:
    """Verdicts whose status differs from the previous one of their section and
    entity, even if snapshots in between lack it."""
    order = Window.partitionBy("section", "entity").orderBy("snapshot_id")
    rows = summary.filter(F.col("section").isin(list(sections)))
    for name in ("snapshot_id", "status", "offenders"):
        rows = rows.withColumn(f"prev_{name}", F.lag(name).over(order))
    status = F.col("status")
    change = (F.when(status == "ALERT", "worse").when(status == "NO_DATA", "data lost")
              .when(F.col("prev_status") == "ALERT", "better").otherwise("data back"))
    return rows.filter(status != F.col("prev_status")).select(
        "snapshot_id", "section", "entity", "prev_snapshot_id", "prev_status", "status",
        change.alias("change"), "prev_offenders", "offenders")


def weekly_changes(verdicts: DataFrame, restarts: DataFrame, parameters: DataFrame,
                   objects: DataFrame) -> DataFrame:
    """All changes in one list: what changed (``kind``, ``entity``, ``subject``), before and after."""
    def part(df: DataFrame, kind: str, entity: F.Column, subject: F.Column, before: F.Column,
             after: F.Column) -> DataFrame:
        return df.select("snapshot_id", entity.alias("entity"), F.lit(kind).alias("kind"),
                         subject.alias("subject"), before.alias("before"), after.alias("after"))
    db, text_time = F.upper("db"), "yyyy-MM-dd HH:mm:ss"
    parts = [
        part(verdicts, "verdict", F.col("entity"), F.col("section"), F.col("prev_status"), F.col("status")),
        part(restarts, "restart", db, F.col("instance_name"),
             fmt_ts(F.col("prev_startup_time"), text_time), fmt_ts(F.col("startup_time"), text_time)),
        part(parameters, "parameter", db, F.concat_ws(":", F.col("inst_id").cast("string"), "name"),
             F.col("prev_value"), F.col("value")),
        part(objects, "object", db, F.concat_ws(".", "owner", "object_name"),
             F.lit(None).cast("string"), F.col("change")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
