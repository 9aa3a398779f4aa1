"""Bundle extraction: every collector file of every snapshot into typed tables,
plus a status row per expected artifact.

Tables are published by ``snapshot_id``: a rerun replaces the snapshots it
processes, also with nothing, and readers never see half of a run.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import alerts as al
from fleethealth.operators import awr, fs, spool
from fleethealth.operators.verdicts import instance_folders, server_folders
from fleethealth.session import scratch_path
from fleethealth.sources import bundle as bd
from fleethealth.sources.alert_lines import chunked_line_order
from fleethealth.sources.exports import read_table, snapshots_in
from fleethealth.sources.versions import publish, published

#: The eight spools every instance folder is expected to hold.
EXPECTED_SPOOLS = ("tablespace_2.txt", "check_backup.txt", "invalid_objects.txt",
                   "check_if_sync.txt", "ASM.txt", "controlfile.txt", "dba_data_files.txt",
                   "dba_segments.txt")
SIZE_SPOOLS = ("dba_data_files.txt", "dba_segments.txt")
NO_DATA = "No Data Found."
FOLDER = ["site", "snapshot_id", "server", "instance"]
STATUS_COLS = ["site", "snapshot_id", "server", "instance", "kind", "row_count", "status"]

TYPED = {
    "tablespace_2": spool.spool_tablespace, "check_backup": spool.spool_backup,
    "invalid_objects": spool.spool_invalid_objects, "check_if_sync": spool.spool_sync,
    "asm": spool.spool_asm, "controlfile": spool.spool_controlfile,
}


def rows_per_file(files: DataFrame) -> DataFrame:
    """Rows each spool yields; a size spool without a ruler holding one number
    counts one row."""
    tokens = F.filter(F.split(F.col("content"), r"\s+"), lambda t: F.length(t) > 0)
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    spools = spool.parsed(files).withColumn("tokens", tokens)
    lone = (bd.file_name(F.col("file_path")).isin(*SIZE_SPOOLS) & (F.size("tokens") == 1)
            & F.regexp_replace(F.get("tokens", F.lit(0)), ",", "").rlike(number))
    n = F.when(F.col("cols").isNotNull(), F.size("row_lines")).when(lone, F.lit(1))
    return spools.select("file_path", n.cast("long").alias("n"))


def artifact_status(files: DataFrame, catalog: DataFrame, fs_rows: DataFrame) -> DataFrame:
    """Row count per expected artifact, or ``No Data Found.`` when the file is
    absent, empty, has no rows selected, has no ruler or yields no rows."""
    name = bd.file_name(F.col("file_path"))
    expected = instance_folders(catalog).withColumn(
        "file", F.explode(F.array(*[F.lit(n) for n in EXPECTED_SPOOLS])))
    located = (catalog.filter(F.col("instance").isNotNull())
               .select("file_path", *FOLDER, name.alias("file")))
    spools = (expected.join(located, [*FOLDER, "file"], "left")
              .join(rows_per_file(files), "file_path", "left")
              .select(*FOLDER, F.lower(F.regexp_replace("file", r"\.txt$", "")).alias("kind"),
                      "n"))
    fs_counts = fs_rows.groupBy("site", "snapshot_id", "server").agg(
        F.count(F.lit(1)).alias("n"))
    fs_status = (server_folders(catalog).join(fs_counts, ["site", "snapshot_id", "server"], "left")
                 .select("site", "snapshot_id", "server",
                         F.lit(None).cast("string").alias("instance"), F.lit("fs").alias("kind"),
                         "n"))
    ok = F.coalesce(F.col("n"), F.lit(0)) > 0
    return spools.unionByName(fs_status).select(
        *FOLDER, "kind", F.when(ok, F.col("n")).cast("long").alias("row_count"),
        F.when(~ok, F.lit(NO_DATA)).alias("status"))


def write_bundle_extract(spark: SparkSession, root: str, dest: str, parallel: int = 4
                         ) -> DataFrame:
    """Extract every bundle under ``root`` into tables under ``dest``.

    Writes one typed table per spool kind, ``db_size``, ``fs_usage`` and
    ``awr_grid`` (each partitioned by ``snapshot_id``), the alert digest and
    the artifact status rows; returns the status rows as written.
    """
    files = read_table(spark, root, "bundle_files")
    cat = bd.bundle_catalog(files).persist()
    rows = spool.spool_rows(files).persist()

    snapshots = snapshots_in(cat)

    def put(df: DataFrame, name: str) -> None:
        publish(df, f"{dest}/{name}", snapshots)

    def digest() -> None:
        lines = chunked_line_order(read_table(spark, root, "alert_lines"), al.CHUNK_LINES)
        d = al.alert_digest(al.alert_notable(al.alert_blocks(lines, period=("2026-01-12", "2026-01-25"))))
        publish(d.orderBy(F.desc("occurrences"), F.asc("message")), f"{dest}/alert_digest", key=None)

    fs_rows = fs.fs_usage(files).persist()
    grid = awr.awr_grid(awr.awr_cells(files, cat)).join(cat.select("file_path", *FOLDER),
                                                        "file_path")
    status = artifact_status(files, cat, fs_rows)
    tasks = [(put, fn(rows), name) for name, fn in TYPED.items()]
    tasks += [(put, spool.spool_db_size(files), "db_size"),
              (put, fs_rows, "fs_usage"), (put, grid, "awr_grid"),
              (put, status, "status")]
    # Independent outputs: up to ``parallel`` write jobs run at once.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(fn, *args) for fn, *args in tasks] + [pool.submit(digest)]
        for f in futures:
            f.result()
    for df in (cat, rows, fs_rows):
        df.unpersist()
    return published(spark, f"{dest}/status").select(*STATUS_COLS)


def run_folder(spark: SparkSession, job: str, root: str) -> str:
    """A stable output folder for ``job`` over ``root`` under the shared scratch area."""
    return scratch_path(spark, f"{job}/{hashlib.sha1(root.encode()).hexdigest()[:12]}")


def bundle_extract(spark: SparkSession, root: str) -> DataFrame:
    """Run the extraction into the shared scratch area and return its status rows."""
    return write_bundle_extract(spark, root, run_folder(spark, "bundle_extract", root))
