"""Collector-bundle jobs over the ``bundle_files`` table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth.operators import awr, crs, findings, fs, spool
from fleethealth.sources import bundle as bd
from fleethealth.sources.exports import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bundle_files")


def bundle_catalog(spark: SparkSession, root: str) -> DataFrame:
    return bd.bundle_catalog(_files(spark, root))


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return bd.latest_snapshots(bundle_catalog(spark, root))


def host_capture_texts(spark: SparkSession, root: str) -> DataFrame:
    return bd.host_capture_texts(_files(spark, root))


def spool_layout(spark: SparkSession, root: str) -> DataFrame:
    return spool.spool_layout(_files(spark, root))


def spool_rows(spark: SparkSession, root: str) -> DataFrame:
    return spool.spool_rows(_files(spark, root))


def spool_whole_cells(spark: SparkSession, root: str) -> DataFrame:
    return spool.spool_whole_cells(_files(spark, root))


def _typed(spark: SparkSession, root: str, fn) -> DataFrame:
    return fn(spool.spool_rows(_files(spark, root)))


def spool_tablespace(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_tablespace)


def spool_backup(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_backup)


def spool_invalid_objects(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_invalid_objects)


def spool_sync(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_sync)


def spool_asm(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_asm)


def spool_controlfile(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root, spool.spool_controlfile)


def spool_db_size(spark: SparkSession, root: str) -> DataFrame:
    return spool.spool_db_size(_files(spark, root))


def fs_usage(spark: SparkSession, root: str) -> DataFrame:
    return fs.fs_usage(_files(spark, root))


def awr_cells(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return awr.awr_cells(files, bd.bundle_catalog(files))


def awr_grid(spark: SparkSession, root: str) -> DataFrame:
    return awr.awr_grid(awr_cells(spark, root))


def awr_blocks(spark: SparkSession, root: str) -> DataFrame:
    return awr.awr_blocks(awr_grid(spark, root))


def awr_snapshot_range(spark: SparkSession, root: str) -> DataFrame:
    return awr.awr_snapshot_range(bundle_catalog(spark, root))


def finding_sections(spark: SparkSession, root: str) -> DataFrame:
    return findings.finding_sections(_files(spark, root))


def finding_lookup(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return findings.finding_lookup(files, findings.finding_sections(files),
                                   bd.bundle_catalog(files))


def awr_load_profile(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return awr.awr_load_profile(files, bd.bundle_catalog(files))


def awr_top_waits(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return awr.awr_top_waits(files, bd.bundle_catalog(files))


def cluster_resource_status(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root)
    return crs.cluster_resource_status(files, bd.bundle_catalog(files))
