"""Invariants: results do not depend on partitioning, and one database's rows do
not change when the rest of the fleet is removed from the input."""

import pyarrow.parquet as pq
import pytest

from fleethealth.plans import alerts, catalog, report

BY_DB = ["tablespace_capacity", "recent_backups", "standby_gap", "log_switch_matrix",
         "invalid_object_changes", "inactive_sessions", "datafile_usage"]


@pytest.mark.parametrize("job", [catalog.tablespace_capacity, catalog.log_switch_matrix,
                                 alerts.alert_digest, alerts.alert_incidents,
                                 report.executive_summary])
def test_partition_count_does_not_matter(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.fixture(scope="module")
def one_db(sf001, tmp_path_factory):
    """A copy of the export tables holding a single database."""
    out = tmp_path_factory.mktemp("one_db")
    logs = pq.read_table(f"{sf001}/archived_log.parquet").to_pylist()
    applied = sorted({r["db"] for r in logs if r["applied"] == "YES"})
    keep = applied[0]
    for t in ("data_files", "free_space", "segments", "objects", "databases", "instances",
              "archived_log", "log_history", "backup_jobs", "sessions"):
        tbl = pq.read_table(f"{sf001}/{t}.parquet")
        mask = [d == keep for d in tbl.column("db").to_pylist()]
        pq.write_table(tbl.filter(mask), out / f"{t}.parquet")
    return str(out), keep


@pytest.mark.parametrize("name", BY_DB)
def test_other_databases_do_not_change_rows(spark, sf001, one_db, name):
    root, keep = one_db
    job = getattr(catalog, name)
    full = sorted(r for r in job(spark, sf001).collect() if r.db == keep)
    alone = sorted(job(spark, root).collect())
    assert full == alone and alone


@pytest.mark.parametrize("job", [alerts.alert_shipping_lag, catalog.backup_recency,
                                 catalog.recent_backups, alerts.alert_digest,
                                 catalog.log_switch_matrix])
def test_session_time_zone_does_not_matter(spark, sf001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(job(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
