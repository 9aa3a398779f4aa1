"""Stalled log shippers: alert logs that were written to while no line arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.functions.expr import seconds_between


def _neighbours(writes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each write with its host's last arrival before it and first arrival at or after it.

    Arrivals are ordered within one host and minute, and a summary of one row
    per minute carries the nearest arrivals of other minutes, so a host that
    ships a large part of all lines never becomes one task.
    """
    minute = (F.hour("at") * 60 + F.minute("at")).alias("minute")
    rows = (writes.select("host", "at", F.lit(0).alias("arrived"))
            .unionByName(arrivals.select("host", "at", F.lit(1).alias("arrived")))
            .select("*", F.to_date("at").alias("day"), minute))
    slot = ["host", "day", "minute"]
    arrival = F.when(F.col("arrived") == 1, F.col("at"))
    # At equal times a write comes first: that arrival is after it.
    before = Window.partitionBy(*slot).orderBy("at", "arrived").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*slot).orderBy(F.desc("at"), F.desc("arrived")).rowsBetween(Window.unboundedPreceding, 0)
    near = (rows.select("*", F.max(arrival).over(before).alias("last"), F.min(arrival).over(after).alias("next"))
            .filter(F.col("arrived") == 0))
    earlier = Window.partitionBy("host").orderBy("day", "minute").rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy("host").orderBy(F.desc("day"), F.desc("minute"))
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*slot).agg(F.min(arrival).alias("first_in"), F.max(arrival).alias("last_in"))
               .select(*slot, F.max("last_in").over(earlier).alias("last_before"),
                       F.min("first_in").over(later).alias("next_after")))
    return near.join(carried, slot).select(
        "host", "at", F.coalesce("last", "last_before").alias("last"), F.coalesce("next", "next_after").alias("next"))


def alert_shipping_gaps(shipped: DataFrame, log_checks: DataFrame, min_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``min_seconds`` in which a host's alert logs were written
    to but none of its lines arrived.

    A gap runs from its first write to the next arrival or, while nothing has
    arrived since, to the host's latest check. Hosts that never shipped a line
    have one open gap.
    """
    writes = (log_checks.filter(F.col("modified_at").isNotNull())
              .select("host", F.col("modified_at").alias("at")).distinct())
    arrivals = shipped.select("host", F.col("shipped_at").alias("at")).distinct()
    gaps = _neighbours(writes, arrivals).groupBy("host", F.col("next").alias("shipped_again")).agg(
        F.min("at").alias("active_from"), F.min("last").alias("last_shipped"), F.count(F.lit(1)).alias("writes"))
    checked = log_checks.groupBy("host").agg(F.max("checked_at").alias("checked_at"))
    length = seconds_between(F.col("active_from"), F.coalesce("shipped_again", "checked_at"))
    return (gaps.join(checked, "host").withColumn("length", length).filter(F.col("length") > min_seconds)
            .select("host", "active_from", "shipped_again", "last_shipped",
                    F.floor("length").cast("long").alias("gap_s"), "writes"))
