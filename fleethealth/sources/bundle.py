"""Collector bundles: one row per file with its whole text.

Paths look like ``<site>/<yyyyMMdd>_healthcheck_19C/<SERVER>/[<instance>/]<name>``.
Routing uses the file name only, never folder names, so a folder that happens
to contain ``fs`` or ``awr`` cannot misroute a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

AWR_NAME = r"^awrrpt_([0-9]+)_([0-9]+)_([0-9]+)\.html$"
FOLDER = ["site", "snapshot_id", "server", "instance"]


def file_name(path: F.Column) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def folder_of(path: F.Column) -> list[F.Column]:
    """Site, snapshot, server and instance that a collector file's path names; null where its folder is further up."""
    parts = F.split(path, "/")
    return [F.element_at(parts, 1).alias("site"), F.substring_index(F.element_at(parts, 2), "_", 1).alias("snapshot_id"),
            F.when(F.size(parts) >= 4, F.element_at(parts, 3)).alias("server"), F.when(F.size(parts) == 5, F.element_at(parts, 4)).alias("instance")]


def bundle_catalog(files: DataFrame) -> DataFrame:
    """Label every bundle file with site, snapshot, server, instance and kind, and
    mark the one AWR report per instance folder to use (highest end snapshot id,
    then highest begin id)."""
    name = file_name(F.col("file_path"))
    lower_txt = F.lower(F.regexp_replace(name, r"\.txt$", ""))
    kind = (F.when(name == "FS.txt", "fs").when(name == "top.txt", "top")
            .when(name == "lstnr.txt", "lstnr").when(name == "crs.txt", "crs")
            .when(name.rlike(AWR_NAME), "awr").when(name == "findings.md", "findings")
            .when(name.endswith(".txt"), lower_txt).otherwise("other"))
    awr_begin = F.when(name.rlike(AWR_NAME), F.regexp_extract(name, AWR_NAME, 2).cast("long"))
    awr_end = F.when(name.rlike(AWR_NAME), F.regexp_extract(name, AWR_NAME, 3).cast("long"))
    df = (files.filter(~F.col("file_path").startswith("templates/"))
          .select("file_path", *folder_of(F.col("file_path")),
                  kind.alias("kind"), awr_begin.alias("awr_begin"), awr_end.alias("awr_end")))
    w = Window.partitionBy(*FOLDER, "kind").orderBy(
        F.desc("awr_end"), F.desc("awr_begin"), F.asc("file_path"))
    pick = F.when(F.col("kind") == "awr", F.row_number().over(w) == 1).otherwise(F.lit(True))
    return df.withColumn("selected", pick)


def latest_snapshots(catalog: DataFrame, n: int = 2) -> DataFrame:
    """Per site, the current and previous snapshot by name."""
    snaps = catalog.select("site", "snapshot_id").distinct()
    w = Window.partitionBy("site").orderBy(F.desc("snapshot_id"))
    labels = F.array(F.lit("current"), F.lit("previous"))
    return (snaps.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
            .select("site", "snapshot_id",
                    F.coalesce(F.try_element_at(labels, F.col("_pos")),
                               F.concat(F.lit("previous-"), (F.col("_pos") - 1).cast("string")))
                    .alias("position")))


def host_capture_texts(files: DataFrame) -> DataFrame:
    """Cluster, listener and top captures, content exactly as stored."""
    path = F.col("file_path")
    site, snapshot, server, _ = folder_of(path)
    own = file_name(path).isin("crs.txt", "lstnr.txt", "top.txt") & ~path.startswith("templates/")
    return files.filter(own).select(site, snapshot, server, F.substring_index(file_name(path), ".", 1).alias("kind"), "content")
