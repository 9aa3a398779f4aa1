"""Incremental bundle ingest: new collector files catalogued as they land.

Each micro-batch appends the catalog entries of its files to an entry store,
then rebuilds the catalog partitions (one per snapshot) it touched from all
entries of those snapshots: one row per ``file_path`` (a file seen again
yields no second row) and the AWR ``selected`` flag recomputed, since a later
report with a higher end id moves the flag. Dynamic partition overwrite makes
every batch an upsert by ``file_path``; the stream checkpoint makes a restart
resume without reprocessing or losing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from fleethealth.sources.bundle import bundle_catalog
from fleethealth.sources.exports import SCHEMAS

CATALOG_COLS = ["file_path", "site", "snapshot_id", "server", "instance", "kind", "awr_begin",
                "awr_end", "selected"]


def ingest_batch(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = bundle_catalog(batch.select("file_path")).drop("selected").withColumn(
            "batch_id", F.lit(batch_id))
        touched = [r.snapshot_id for r in entries.select("snapshot_id").distinct().collect()]
        if not touched:
            return
        (entries.repartition("snapshot_id").write.mode("append").partitionBy("snapshot_id")
         .parquet(f"{store}/entries"))
        allr = spark.read.schema(entries.schema).parquet(f"{store}/entries").filter(F.col("snapshot_id").isin(touched))
        first = Window.partitionBy("file_path").orderBy("batch_id")
        one = (allr.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1)
               .drop("_r", "batch_id"))
        pick = Window.partitionBy("site", "snapshot_id", "server", "instance", "kind").orderBy(
            F.desc("awr_end"), F.desc("awr_begin"), F.asc("file_path"))
        cat = one.withColumn("selected", F.when(F.col("kind") == "awr",
                                                F.row_number().over(pick) == 1)
                             .otherwise(F.lit(True)))
        (cat.select(*CATALOG_COLS).repartition("snapshot_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(f"{store}/catalog"))
    return run


def start_bundle_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start cataloguing bundle-file Parquet rows arriving in ``source``."""
    stream = (spark.readStream.schema(SCHEMAS["bundle_files"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source)
              .select("file_path"))
    writer = (stream.writeStream.foreachBatch(ingest_batch(store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in zip(CATALOG_COLS, ["string"] * 6 + ["bigint"] * 2 + ["boolean"]))
    try:
        return spark.read.schema(schema).parquet(f"{store}/catalog").select(*CATALOG_COLS)
    except AnalysisException:
        return spark.createDataFrame([], schema)
