"""Storage checks over ``data_files``, ``free_space`` and ``segments`` exports.

All sums are taken on integer byte counts and divided once at the end, so a
size never depends on the order rows were summed in. Every grouping carries
``(snapshot_id, db)``, so one plan serves any number of databases and
snapshots, and each aggregate is partial (map-side) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.functions.expr import GB, MB, round_div

K = ["snapshot_id", "db"]
BLOCK_SIZE = 8192


def physical_size(data_files: DataFrame) -> DataFrame:
    """Physical size in GB: the sum of data file bytes (offline files skipped)."""
    return (data_files.groupBy(*K)
            .agg((F.sum("bytes") / GB).alias("physical_gb")))


def logical_size(segments: DataFrame) -> DataFrame:
    """Logical size in GB: the sum of segment bytes; repeated deliveries count once."""
    return (segments.distinct().groupBy(*K)
            .agg((F.sum("bytes") / GB).alias("logical_gb")))


def _file_free(free_space: DataFrame) -> DataFrame:
    """Free bytes per data file from distinct free extents."""
    return (free_space.select(*K, "file_id", "block_id", "bytes").distinct()
            .groupBy(*K, "file_id").agg(F.sum("bytes").alias("free_bytes")))


def _tablespace_free(free_space: DataFrame) -> DataFrame:
    """Free bytes per tablespace (exact name) from distinct free extents."""
    return (free_space.distinct()
            .groupBy(*K, "tablespace_name").agg(F.sum("bytes").alias("free_bytes")))


def datafile_usage(data_files: DataFrame, free_space: DataFrame) -> DataFrame:
    """Per data file: size, used space, truncated percent used, max size, autoextend.

    Free space is matched on ``file_id`` only. A file with no free extents is
    fully used. The percentage is truncated toward zero in integer arithmetic.
    """
    df = (data_files.join(_file_free(free_space), [*K, "file_id"], "left")
          .withColumn("used_bytes", F.when(F.col("free_bytes").isNull(), F.col("bytes"))
                      .otherwise(F.col("bytes") - F.col("free_bytes"))))
    pct = F.when(F.col("bytes") != 0, F.expr("(used_bytes * 100) div bytes"))
    return df.select(
        *K, "tablespace_name", "file_name", "file_id",
        (F.col("bytes") / MB).alias("size_mb"),
        (F.col("used_bytes") / MB).alias("used_mb"),
        pct.alias("pct_used"),
        (F.col("maxbytes") / MB).alias("max_mb"),
        "autoextensible")


def datafile_totals(usage: DataFrame) -> DataFrame:
    """Footer of ``datafile_usage``: total size, total used and average percent."""
    return usage.groupBy(*K).agg(
        F.sum("size_mb").alias("total_size_mb"),
        F.sum("used_mb").alias("total_used_mb"),
        F.avg("pct_used").alias("avg_pct_used"))


def tablespace_over_allocated(data_files: DataFrame, free_space: DataFrame,
                              pct: float = 80.0, include_missing: bool = False) -> DataFrame:
    """Tablespaces whose files are at least ``pct`` percent used by current size.

    A tablespace with no free extents or no size has a null percentage and is left out:
    the check reports only tablespaces whose free space was measured. With
    ``include_missing`` one without free extents counts as full.
    """
    total = data_files.groupBy(*K, "tablespace_name").agg(
        (F.sum("bytes") / MB).alias("total_mb"))
    free = _tablespace_free(free_space).select(
        *K, "tablespace_name", (F.col("free_bytes") / MB).alias("free_mb"))
    joined = total.join(free, [*K, "tablespace_name"], "left")
    if include_missing:
        joined = joined.fillna(0.0, ["free_mb"])
    out = joined.select(
        *K, "tablespace_name", "free_mb", "total_mb",
        (F.try_divide(F.col("total_mb") - F.col("free_mb"), F.col("total_mb")) * 100).alias("pct_used"))
    return out.filter(F.col("pct_used") >= pct)


def tablespace_capacity(data_files: DataFrame, free_space: DataFrame,
                        block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per tablespace: current and maximum MB, used and free against the maximum,
    and percent used rounded half away from zero from exact integers."""
    max_bytes = F.when(F.col("autoextensible") == "YES", F.col("maxblocks") * block_size
                       ).otherwise(F.col("bytes"))
    cur = data_files.groupBy(*K, "tablespace_name").agg(
        F.sum("bytes").alias("cur_bytes"), F.sum(max_bytes).alias("max_bytes"))
    df = cur.join(_tablespace_free(free_space), [*K, "tablespace_name"], "left")
    free_mb_rounded = round_div(F.coalesce(F.col("free_bytes"), F.lit(0)), F.lit(MB))
    used_bytes = F.col("cur_bytes") - free_mb_rounded * MB
    return df.select(
        *K, "tablespace_name",
        (F.col("cur_bytes") / MB).alias("cur_mb"),
        (F.col("max_bytes") / MB).alias("max_mb"),
        (used_bytes / MB).alias("total_used"),
        ((F.col("max_bytes") - used_bytes) / MB).alias("total_free"),
        round_div(used_bytes * 100, F.col("max_bytes")).alias("upercent"))


def tablespace_allocation(data_files: DataFrame, segments: DataFrame) -> DataFrame:
    """Per permanent tablespace in GB: segment usage, allocation limit, physical size,
    and rounded percent of the limit used."""
    alloc = F.when(F.col("autoextensible") == "NO", F.col("bytes")).when(
        F.col("autoextensible") == "YES", F.col("maxbytes"))
    files = data_files.groupBy(*K, "tablespace_name").agg(
        F.sum(alloc).alias("alloc_bytes"), F.sum("bytes").alias("phys_bytes"))
    used = (segments.distinct().groupBy(*K, "tablespace_name")
            .agg(F.sum("bytes").alias("used_bytes")))
    df = files.join(used, [*K, "tablespace_name"], "left").withColumn(
        "used_bytes", F.coalesce("used_bytes", F.lit(0)))
    return df.select(
        *K, "tablespace_name",
        (F.col("used_bytes") / GB).alias("used_gb"),
        (F.col("alloc_bytes") / GB).alias("alloc_gb"),
        (F.col("phys_bytes") / GB).alias("physical_gb"),
        round_div(F.col("used_bytes") * 100, F.col("alloc_bytes")).alias("pct_used"))


def tablespace_heat(capacity: DataFrame) -> DataFrame:
    """Scale each database's tablespace percent used to 0..1 for colouring."""
    w = Window.partitionBy(*K)
    lo, hi = F.min("upercent").over(w), F.max("upercent").over(w)
    score = F.when(F.col("upercent").isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)).otherwise((F.col("upercent") - lo) / (hi - lo))
    return capacity.select(*K, "tablespace_name", "upercent", score.alias("score"))


def fleet_storage_rollup(physical: DataFrame, logical: DataFrame, capacity: DataFrame,
                         pct: int = 80) -> DataFrame:
    """Fleet totals per snapshot: databases, physical and logical GB, tablespaces
    and how many of them are above ``pct`` percent of their maximum."""
    phys = physical.groupBy("snapshot_id").agg(
        F.countDistinct("db").alias("databases"), F.sum("physical_gb").alias("physical_gb"))
    logi = logical.groupBy("snapshot_id").agg(F.sum("logical_gb").alias("logical_gb"))
    caps = capacity.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("tablespaces"),
        F.count_if(F.col("upercent") > pct).alias("over_80"))
    return (phys.join(logi, "snapshot_id", "left").join(caps, "snapshot_id", "left")
            .select("snapshot_id", "databases", "physical_gb",
                    F.coalesce("logical_gb", F.lit(0.0)).alias("logical_gb"),
                    F.coalesce("tablespaces", F.lit(0)).cast("long").alias("tablespaces"),
                    F.coalesce("over_80", F.lit(0)).cast("long").alias("over_80")))


def tablespace_days_to_full(capacity: DataFrame, epoch: str = "2026-01-01") -> DataFrame:
    """Days until used space reaches the maximum, from a least-squares line of
    used MB over snapshot dates (at least two snapshots per tablespace)."""
    pts = (capacity.filter(F.col("total_used").isNotNull())
           .withColumn("x", F.datediff(F.to_date("snapshot_id", "yyyyMMdd"), F.to_date(F.lit(epoch))
                                       ).cast("double")))
    last = F.max_by(F.col("total_free"), F.col("snapshot_id"))
    fit = (pts.groupBy("db", "tablespace_name").agg(
        F.countDistinct("snapshot_id").alias("_snaps"), F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("total_used"), F.col("x")).alias("slope_mb_per_day"),
        F.max("snapshot_id").alias("last_snapshot"), last.alias("free_mb"))
        .filter(F.col("_snaps") >= 2))
    days = (F.when(F.col("free_mb") < 0, F.lit(0.0))
            .when((F.col("slope_mb_per_day") > 0) & (F.col("free_mb") >= 0),
                  F.col("free_mb") / F.col("slope_mb_per_day")))
    return fit.select("db", "tablespace_name", F.col("points").cast("int"), "slope_mb_per_day",
                      "last_snapshot", "free_mb", days.alias("days_to_full"))


def tablespace_growth_outliers(capacity: DataFrame, z_min: float = 5.0,
                               accuracy: int = 100000) -> DataFrame:
    """Tablespaces whose used-space growth since their previous snapshot is far
    above the fleet's usual growth in that snapshot.

    Growth is ``total_used`` minus its value at the tablespace's previous
    snapshot. Per snapshot the fleet baseline is the median growth and the
    median absolute deviation (MAD), both from ``percentile_approx`` sketches
    of the lower median, whose rank is off by at most ``1 / accuracy`` of the
    snapshot's tablespaces, so one huge snapshot needs bounded memory. A tablespace is reported when its robust
    z-score ``(growth - median) / (1.4826 * MAD)`` exceeds ``z_min``; a
    snapshot whose MAD is 0 reports nothing.
    """
    w = Window.partitionBy("db", "tablespace_name").orderBy("snapshot_id")
    growth = (capacity.filter(F.col("total_used").isNotNull())
              .withColumn("growth_mb", F.col("total_used") - F.lag("total_used").over(w))
              .filter(F.col("growth_mb").isNotNull()))
    med = growth.groupBy("snapshot_id").agg(
        F.percentile_approx("growth_mb", 0.5, accuracy).alias("fleet_median_mb"))
    dev = growth.join(med, "snapshot_id")
    mad = (dev.groupBy("snapshot_id")
           .agg(F.percentile_approx(F.abs(F.col("growth_mb") - F.col("fleet_median_mb")), 0.5,
                                    accuracy).alias("fleet_mad_mb")))
    z = (F.col("growth_mb") - F.col("fleet_median_mb")) / (F.col("fleet_mad_mb") * 1.4826)
    return (dev.join(mad, "snapshot_id").filter(F.col("fleet_mad_mb") > 0)
            .withColumn("robust_z", z).filter(F.col("robust_z") > z_min)
            .select("snapshot_id", "db", "tablespace_name", "growth_mb", "fleet_median_mb",
                    "fleet_mad_mb", "robust_z"))
