"""Verdict and summary jobs: catalog exports and collector bundles together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.operators import awr, changes, findings, fs, objects, recovery, spool, storage
from fleethealth.operators import verdicts as vd
from fleethealth.plans.extract import run_folder
from fleethealth.sources import bundle as bd
from fleethealth.sources.exports import EXPORT_TABLES, Tables, snapshots_in
from fleethealth.sources.versions import publish, published


def _entities(t: Tables) -> DataFrame:
    return vd.primary_entities(t.databases)


def size_growth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.size_growth(_entities(t), storage.physical_size(t.data_files),
                          storage.logical_size(t.segments))


def size_delta(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.size_delta(storage.physical_size(t.data_files), storage.logical_size(t.segments))


def tablespace_verdict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.tablespace_verdict(_entities(t),
                                 storage.tablespace_capacity(t.data_files, t.free_space))


def backup_verdict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.backup_verdict(_entities(t), recovery.recent_backups(t.backup_jobs, t.databases))


def standby_verdict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.standby_verdict(_entities(t), recovery.standby_gap(t.databases, t.archived_log))


def asm_verdict(spark: SparkSession, root: str) -> DataFrame:
    files = Tables(spark, root).bundle_files
    cat = bd.bundle_catalog(files)
    return vd.asm_verdict(cat, spool.spool_asm(spool.spool_rows(files)))


def fs_verdict(spark: SparkSession, root: str) -> DataFrame:
    files = Tables(spark, root).bundle_files
    cat = bd.bundle_catalog(files)
    return vd.fs_verdict(cat, fs.fs_usage(files))


def unevaluated_verdicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vd.unevaluated_verdicts(_entities(t), bd.bundle_catalog(t.bundle_files))


class _Inputs:
    """Every input of the summary and the report, built once, so the pieces of
    one plan share their scans and shuffles instead of rebuilding them."""

    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        self.t = t
        self.files = t.bundle_files
        self.cat = bd.bundle_catalog(self.files)
        self.rows = spool.spool_rows(self.files)
        self.fs_rows = fs.fs_usage(self.files)
        self.asm = spool.spool_asm(self.rows)
        self.entities = _entities(t)
        self.capacity = storage.tablespace_capacity(t.data_files, t.free_space)
        self.recent = recovery.recent_backups(t.backup_jobs, t.databases)
        self.gaps = recovery.standby_gap(t.databases, t.archived_log)

    def verdicts(self) -> list[DataFrame]:
        t = self.t
        return [vd.size_growth(self.entities, storage.physical_size(t.data_files),
                               storage.logical_size(t.segments)),
                vd.tablespace_verdict(self.entities, self.capacity),
                vd.backup_verdict(self.entities, self.recent),
                vd.standby_verdict(self.entities, self.gaps),
                vd.unevaluated_verdicts(self.entities, self.cat),
                vd.asm_verdict(self.cat, self.asm),
                vd.fs_verdict(self.cat, self.fs_rows)]


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every verdict, in report order within each snapshot."""
    return vd.executive_summary(_Inputs(spark, root).verdicts()).orderBy("snapshot_id", "section_no", "entity")


def fleet_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return vd.fleet_scorecard(vd.executive_summary(_Inputs(spark, root).verdicts()))


def _as_cells(df: DataFrame, part: str, section: str, entity: str, order: list,
              cells: list[str] | F.Column) -> DataFrame:
    """Rows of one report part as ``map<column, text>``; null cells become ''.

    Rows are numbered within their site, snapshot, server and entity, so two
    sites that name a server alike stay apart. Exports carry no site.
    """
    if isinstance(cells, list):
        cells = F.create_map(*[x for c in cells
                               for x in (F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit("")))])
    place = [c for c in ("site", "server") if c in df.columns]
    w = Window.partitionBy(*place, "snapshot_id", entity).orderBy(*order)
    where = [F.col(c) if c in place else F.lit(None).cast("string").alias(c) for c in ("site", "server")]
    return df.select(F.col("snapshot_id"), *where, F.lit(part).alias("part"), F.lit(section).alias("section"),
                     F.upper(F.col(entity).cast("string")).alias("entity"),
                     F.row_number().over(w).alias("row_no"), cells.alias("cells"))


def health_report(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's report data in one long table: ``part`` is ``summary``,
    ``detail`` or ``finding``; ``cells`` maps column names to text, blank for
    null. The report renders straight from it. Cluster and listener captures
    appear as their whole text, workload reports as the cells of their blocks."""
    i = _Inputs(spark, root)
    t = i.t
    summary = vd.executive_summary(i.verdicts())
    sizes = storage.physical_size(t.data_files).join(storage.logical_size(t.segments), ["snapshot_id", "db"], "full")
    texts = bd.host_capture_texts(i.files)
    workload = awr.awr_blocks(awr.awr_grid(awr.awr_cells(i.files, i.cat)))
    parts = [
        _as_cells(summary, "summary", "SUMMARY", "entity", ["section_no", "entity"],
                  ["section_no", "section", "entity", "status", "offenders", "message"]),
        _as_cells(sizes, "detail", "DB SIZE", "db", ["db"], ["physical_gb", "logical_gb"]),
        _as_cells(texts.filter("kind = 'crs'"), "detail", "CRS", "server", ["content"], ["content"]),
        _as_cells(texts.filter("kind = 'lstnr'"), "detail", "LISTENER", "server", ["content"], ["content"]),
        _as_cells(workload.join(i.cat, "file_path"), "detail", "AWR", "instance", ["block_no", "row_no"],
                  F.map_from_entries(F.transform("cells", lambda c, n: F.struct(
                      (n + 1).cast("string"), F.coalesce(c, F.lit("")))))),
        _as_cells(i.capacity, "detail", "TABLESPACE", "db", [F.desc("upercent"), "tablespace_name"],
                  ["tablespace_name", "cur_mb", "max_mb", "total_used", "total_free", "upercent"]),
        _as_cells(i.recent.filter("window_days = 4"), "detail", "BACKUP", "db",
                  ["start_time", "session_key"],
                  ["start_text", "end_text", "output_device_type", "input_type", "status",
                   "time_taken_display", "input_bytes_display", "output_bytes_display"]),
        _as_cells(i.gaps, "detail", "DATA GUARD", "db", ["thread_no"],
                  ["db_name", "thread_no", "last_seq_primary", "last_seq_applied", "gap"]),
        _as_cells(objects.invalid_objects(t.objects), "detail", "INVALID OBJECTS", "db",
                  ["owner", "object_type"], ["owner", "object_type", "object_count"]),
        _as_cells(recovery.log_switch_matrix(t.log_history, t.databases), "detail", "LOG SWITCH",
                  "db", ["day"], ["day", *[f"h{h:02d}" for h in range(24)]]),
        _as_cells(i.asm, "detail", "ASM", "instance", ["row_no"],
                  ["name", "state", "group_type", "total_mb", "free_mb", "req_free_mb",
                   "usable_file_mb", "pct_used"]),
        _as_cells(spool.spool_controlfile(i.rows), "detail", "CONTROL FILE", "instance",
                  ["row_no"], ["inst_id", "status", "name", "is_recovery_dest_file", "block_size",
                               "file_size_blks"]),
        _as_cells(i.fs_rows, "detail", "FS", "server", ["line_no"],
                  ["filesystem", "size", "used", "avail", "use_pct_text", "mounted_on"]),
        _as_cells(findings.finding_lookup(i.files, findings.finding_sections(i.files), i.cat)
                  .filter("shown"), "finding", "FINDINGS", "key", ["key"],
                  ["key", "type", "content"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_health_report(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Publish the report data by snapshot and return it as published. A rerun
    replaces the snapshots that its input has."""
    t = Tables(spark, root)
    snapshots = snapshots_in(bd.bundle_catalog(t.bundle_files), *[getattr(t, name) for name in EXPORT_TABLES])
    publish(health_report(spark, root), dest, snapshots)
    return published(spark, dest)


def fleet_verdict_changes(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts that got better or worse since the previous snapshot."""
    return changes.verdict_changes(vd.executive_summary(_Inputs(spark, root).verdicts()))


def write_weekly_changes(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Publish the weekly list of changes by snapshot and return it as published.
    A rerun replaces the snapshots that its input has, also with nothing."""
    t = Tables(spark, root)
    data = changes.weekly_changes(
        fleet_verdict_changes(spark, root), changes.instance_restarts(t.instances),
        changes.parameter_changes(t.parameter), objects.invalid_object_changes(t.objects))
    publish(data, dest, snapshots_in(bd.bundle_catalog(t.bundle_files), t.databases, t.instances, t.parameter, t.objects))
    return published(spark, dest)


def weekly_change_report(spark: SparkSession, root: str) -> DataFrame:
    return write_weekly_changes(spark, root, run_folder(spark, "weekly_change_report", root))
