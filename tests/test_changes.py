"""Changes between snapshots on small rows made up for the tests."""

import datetime as dt

from fleethealth.operators import changes, crs, shipping
from fleethealth.plans import report


def test_verdict_changes(spark):
    rows = [("20260105", "FS", "A", "OK", None), ("20260119", "FS", "A", "ALERT", "/u01"),
            ("20260126", "FS", "A", "ALERT", "/u02"), ("20260105", "ASM", "B", "ALERT", "DATA"),
            ("20260112", "ASM", "B", "OK", None), ("20260119", "ASM", "B", "NO_DATA", None),
            ("20260126", "ASM", "B", "OK", None), ("20260105", "CRS", "C", "NOT_EVALUATED", None)]
    summary = spark.createDataFrame(rows, "snapshot_id string, section string, entity string, "
                                          "status string, offenders string")
    got = {(r.snapshot_id, r.entity): (r.prev_snapshot_id, r.change, r.prev_offenders, r.offenders)
           for r in changes.verdict_changes(summary).collect()}
    assert got == {("20260119", "A"): ("20260105", "worse", None, "/u01"),
                   ("20260112", "B"): ("20260105", "better", "DATA", None),
                   ("20260119", "B"): ("20260112", "data lost", None, None),
                   ("20260126", "B"): ("20260119", "data back", None, None)}


def test_weekly_changes_hold_every_input_row(spark, sf001, tmp_path):
    from fleethealth.plans import catalog
    from fleethealth.sources.exports import read_table
    dest = str(tmp_path / "weekly")
    first = report.write_weekly_changes(spark, sf001, dest)
    kinds = {r.kind: r["count"] for r in first.groupBy("kind").count().collect()}
    want = {"verdict": report.fleet_verdict_changes(spark, sf001).count(),
            "restart": changes.instance_restarts(read_table(spark, sf001, "instances")).count(),
            "parameter": catalog.parameter_changes(spark, sf001).count(),
            "object": catalog.invalid_object_changes(spark, sf001).count()}
    assert kinds == {k: n for k, n in want.items() if n}
    assert report.write_weekly_changes(spark, sf001, dest).count() == sum(want.values())


def test_shipping_gap_of_a_silent_and_a_stalled_host(spark):
    at = lambda h, m=0: dt.datetime(2026, 1, 5, h, m)
    checks = spark.createDataFrame(
        [("a", "h1", at(9), at(8)), ("a", "h1", at(12), at(11, 30)), ("b", "h2", at(12), at(3)),
         ("c", "h3", at(12), None)],
        "log_path string, host string, checked_at timestamp_ntz, modified_at timestamp_ntz")
    shipped = spark.createDataFrame([("h1", at(8)), ("h1", at(13, 1))], "host string, shipped_at timestamp_ntz")
    rows = sorted(shipping.alert_shipping_gaps(shipped, checks).collect())
    # The write at 8:00 arrived at once; the one at 11:30 waited 91 minutes.
    assert [tuple(r) for r in rows] == [("h1", at(11, 30), at(13, 1), at(8), 5460, 1),
                                        ("h2", at(3), None, None, 32400, 1)]


def test_cluster_resources(spark):
    text = ("Name  Target  State\nora.DATA.dg\n\n      ONLINE  OFFLINE  node1  STABLE \r\n"
            "      online ONLINE\nora.scan 1 OFFLINE OFFLINE\n XONLINE ONLINE UNKNOWN")
    path = "site01/20260105_healthcheck_19C/NODE1/crs.txt"
    files = spark.createDataFrame([(path, text)], "file_path string, content string")
    from fleethealth.sources.bundle import bundle_catalog
    rows = crs.cluster_resource_status(files, bundle_catalog(files)).orderBy("line_no").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (4, "ora.DATA.dg", "ONLINE", "OFFLINE", "node1  STABLE", True),
        (6, "ora.scan", "OFFLINE", "OFFLINE", None, False),
        (7, "ora.scan", "ONLINE", "UNKNOWN", None, True)]
