"""Writing jobs: restart behaviour and written results."""

from pyspark.sql import functions as F

from fleethealth.plans import checks


def test_health_checks_resume_after_partial_run(spark, sf001, tmp_path):
    dest = str(tmp_path / "checks")
    one = {"physical_size": checks.CHECKS["physical_size"]}
    checks.write_health_checks(spark, sf001, dest, one)
    both = {**one, "logical_size": checks.CHECKS["logical_size"]}
    manifest = checks.write_health_checks(spark, sf001, dest, both).collect()
    per_check = {}
    for r in manifest:
        per_check.setdefault(r.check, []).append(r.snapshot_id)
    assert sorted(per_check["physical_size"]) == sorted(set(per_check["physical_size"]))
    assert set(per_check) == {"physical_size", "logical_size"}


def copied(spark, source, root, **changed):
    """A folder with the tables of ``source``, some of them changed."""
    from fleethealth.sources.exports import SCHEMAS, read_table
    for name in SCHEMAS:
        if name in changed or not (root / f"{name}.parquet").exists():
            change = changed.get(name, lambda rows: rows)
            change(read_table(spark, source, name)).write.mode("overwrite").parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_write_validated(spark, odd, tmp_path):
    import pyarrow.parquet as pq

    from fleethealth.plans import validation
    dest = str(tmp_path / "valid")
    stats = {(r.table_name, r.snapshot_id, r.db): r
             for r in validation.write_validated(spark, odd, dest).collect()}
    rows = pq.read_table(f"{odd}/segments.parquet").to_pylist()
    distinct = {tuple(sorted(r.items())) for r in rows}
    kept = spark.read.parquet(f"{dest}/kept/segments").count()
    assert kept == len(distinct) == sum(r.rows_kept for k, r in stats.items() if k[0] == "segments")
    quarantined = spark.read.parquet(f"{dest}/quarantine/segments")
    repeats = quarantined.filter("reason = 'repeated'").agg(F.sum(F.col("copies") - 1)).first()[0]
    assert (repeats or 0) == sum(r.repeated_rows for k, r in stats.items() if k[0] == "segments")


def test_health_report_summary_and_write(spark, sf001, tmp_path):
    from fleethealth.plans import report
    data = report.health_report(spark, sf001).persist()
    summary = sorted((r.snapshot_id, r.cells["section"], r.cells["entity"], r.cells["status"],
                      r.cells["message"]) for r in data.filter("part = 'summary'").collect())
    want = sorted((r.snapshot_id, r.section, r.entity, r.status, r.message)
                  for r in report.executive_summary(spark, sf001).collect())
    assert summary == want
    nulls = data.filter(F.exists(F.map_values("cells"), lambda v: v.isNull())).count()
    assert nulls == 0
    written = report.write_health_report(spark, sf001, str(tmp_path / "report"))
    assert written.count() == data.count()
    data.unpersist()


def test_report_keeps_sites_apart(spark, sf001, tmp_path):
    """The same collector files from two sites: each site gets the same rows of its own."""
    from fleethealth.plans import report
    from fleethealth.sources.exports import EXPORT_TABLES, read_table
    for name in EXPORT_TABLES:
        read_table(spark, sf001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    files = read_table(spark, sf001, "bundle_files")
    one = files.filter("file_path like 'site00/20260105%'")
    twin = one.withColumn("file_path", F.regexp_replace("file_path", "^site00", "site77"))
    one.union(twin).write.parquet(str(tmp_path / "bundle_files.parquet"))
    rows = report.health_report(spark, str(tmp_path)).filter("site is not null").withColumn(
        "cells", F.to_json("cells")).collect()
    first, second = (sorted((r.section, r.server or "", r.entity, r.row_no, r.cells) for r in rows if r.site == s)
                     for s in ("site00", "site77"))
    assert first == second
    assert {"FS", "ASM", "CRS", "LISTENER", "AWR", "FINDINGS"} <= {r[0] for r in first}
