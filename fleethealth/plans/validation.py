"""Validation of the catalog exports on read.

Each export is read with its declared schema and reduced to distinct rows with
their copy count in one aggregate (partial per map task, so repeated
deliveries collapse before the shuffle). Per table, snapshot and database the
job reports rows read, repeated rows, rows missing a required value and rows
kept; the write job also quarantines repeated and incomplete rows to a side
table and writes the kept rows for the checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.plans.extract import run_folder
from fleethealth.sources.exports import EXPORT_TABLES, REQUIRED, read_table


def _distinct_with_copies(df: DataFrame, table: str) -> DataFrame:
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]])
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_incomplete", missing))


def table_stats(df: DataFrame, table: str) -> DataFrame:
    d = _distinct_with_copies(df, table)
    return (d.groupBy("snapshot_id", "db").agg(
        F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("_distinct"),
        F.count_if("_incomplete").alias("missing_required"))
        .select(F.lit(table).alias("table_name"), "snapshot_id", "db",
                F.col("rows_read").cast("long"),
                (F.col("rows_read") - F.col("_distinct")).cast("long").alias("repeated_rows"),
                F.col("missing_required").cast("long"),
                (F.col("_distinct") - F.col("missing_required")).cast("long").alias("rows_kept")))


def export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write kept and quarantined rows of all ten exports and return their counts."""
    return write_validated(spark, root, run_folder(spark, "export_validation", root))


def export_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row, repeat and completeness counts of all ten exports."""
    parts = [table_stats(read_table(spark, root, t), t) for t in EXPORT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def write_validated(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write kept rows per table (``dest/kept/<table>``, by snapshot), the
    quarantined rows (``dest/quarantine/<table>``) and the counts
    (``dest/stats``). A rerun replaces only the snapshots it writes."""
    for t in EXPORT_TABLES:
        d = _distinct_with_copies(read_table(spark, root, t), t).persist()
        (d.filter(~F.col("_incomplete")).drop("_copies", "_incomplete")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_id").parquet(f"{dest}/kept/{t}"))
        quarantine = d.filter(F.col("_incomplete") | (F.col("_copies") > 1)).select(
            *[c for c in d.columns if not c.startswith("_")],
            F.col("_copies").alias("copies"),
            F.when(F.col("_incomplete"), "missing_required").otherwise("repeated").alias("reason"))
        quarantine.write.mode("overwrite").parquet(f"{dest}/quarantine/{t}")
        d.unpersist()
    stats = export_counts(spark, root)
    stats.write.mode("overwrite").parquet(f"{dest}/stats")
    return spark.read.schema(stats.schema).parquet(f"{dest}/stats")
