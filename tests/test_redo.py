"""The record of archived logs, and the redo that a recovery needs."""

import datetime as dt

import pytest

from fleethealth.operators.redo import recovery_redo_chain
from fleethealth.plans import ledger, reference_sql
from fleethealth.sources.exports import SCHEMAS, read_table
from helpers import assert_same, duck

AT = dt.datetime(2026, 1, 5)


def log(snapshot, no, recid=1, hour=0, dest=1, applied="NO", deleted="NO", archived="YES", blocks=1 << 20):
    return (snapshot, "D", recid, f"log {no}", dest, 1, no, 1, AT + dt.timedelta(hours=hour), None, blocks, 1024, archived, applied, deleted, "NO")


def test_ledger_of_all_exports(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(ledger.archived_log_ledger(spark, root), duck(root), reference_sql("archived_log_ledger"))


def test_late_and_repeated_snapshots_never_replace_newer_values(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["archived_log"])
    dest, seen = str(tmp_path / "ledger"), lambda df: {r.sequence_no: (r.applied, r.deleted, r.first_snapshot, r.last_snapshot) for r in df.collect()}
    second = [log("2", 1, applied="YES"), log("2", 2), log("2", 2, recid=9, deleted="YES")]
    want = {1: ("YES", "NO", "2", "2"), 2: ("NO", "YES", "2", "2")}
    assert seen(ledger.merge_archived_logs(table(*second), dest)) == want
    first = [log("1", 1), log("1", 0)]
    want = {0: ("NO", "NO", "1", "1"), 1: ("YES", "NO", "1", "2"), 2: ("NO", "YES", "2", "2")}
    assert seen(ledger.merge_archived_logs(table(*first), dest)) == want
    assert seen(ledger.merge_archived_logs(table(*first, *second, *first), dest)) == want
    assert seen(ledger.merge_archived_logs(table(), dest)) == want
    assert ledger.merge_archived_logs(table(), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("stop", [2, 3, 4])
def test_a_stopped_merge_goes_on_where_it_was(spark, sf001, tmp_path, monkeypatch, stop):
    calls, publish, dest = [], ledger.publish, str(tmp_path / "ledger")

    def failing(*args, **options):
        calls.append(1)
        if len(calls) == stop:
            raise RuntimeError("stopped")
        publish(*args, **options)
    monkeypatch.setattr(ledger, "publish", failing)
    logs = read_table(spark, sf001, "archived_log")
    with pytest.raises(RuntimeError):
        ledger.merge_archived_logs(logs, dest)
    found = ledger.merge_archived_logs(logs, dest)
    snapshots = logs.select("snapshot_id").distinct().count()
    assert len(calls) == 2 * snapshots + (2 if stop % 2 == 0 else 1)
    assert_same(found, duck(sf001), reference_sql("archived_log_ledger"))


def test_recovery_finds_gaps_with_and_without_rows(spark):
    logs = [log("s", 3, hour=0), log("s", 4, hour=1), log("s", 5, hour=3), log("s", 5, hour=3, dest=2, blocks=3 << 20),
            log("s", 6, hour=4, deleted="YES"), log("s", 9, hour=5), log("t", 4, hour=9, archived="NO"), log("u", 8)]
    jobs = [(s, "D", 1, AT + dt.timedelta(hours=h), None, kind, status) for s, h, kind, status in [
        ("s", 2, "DB FULL", "COMPLETED"), ("s", 5, "DB FULL", "FAILED"), ("s", 5, "DB INCR", "COMPLETED"), ("t", 2, "DB FULL", "COMPLETED")]]
    found = recovery_redo_chain(
        spark.createDataFrame(jobs, "snapshot_id string, db string, session_key long, start_time timestamp_ntz, end_time timestamp_ntz, input_type string, status string"),
        spark.createDataFrame(logs, SCHEMAS["archived_log"]),
        spark.createDataFrame([(s, "D", 1, 1) for s in "stu"], "snapshot_id string, db string, inst_id long, resetlogs_change_no long"))
    rows = {r.snapshot_id: tuple(r)[4:] for r in found.collect()}
    assert rows == {"s": (4, 9, 3, 6, 5.0), "t": (4, 4, 1, 4, 0.0), "u": (None,) * 5}
