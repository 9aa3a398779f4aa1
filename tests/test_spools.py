"""Typed spools against hand-written rows, wrapped cells, and plans that leave texts where they are."""

import datetime as dt

import pytest

from fleethealth.operators import spool
from fleethealth.plans import bundle
from test_bundle import made_up_files

FOLDER = "site01/20260105_healthcheck_19C/DB01/a1"


def files(spark, name, *lines):
    return made_up_files(spark, {f"{FOLDER}/{name}": "\n".join(lines) + "\n"})


def typed(df):
    return [tuple(r)[4:] for r in df.orderBy("row_no").collect()]


def test_backup_wrapped_status(spark):
    """Made up for the test: a status that is wrapped over three lines."""
    text = files(spark, "check_backup.txt", "SQL> select", "START               STATUS     DEVICE",
                 "------------------- ---------- ------", "05-01-2026 01:02:03 COMPLETED  DISK",
                 "06-01-2026 01:02:03 COMPLETED  SBT_TA", "                    WITH       PE", "                    WARNINGS", "", "2 rows selected.")
    cells = {(r.row_no, r.col_no): (r.name, r.value) for r in spool.spool_whole_cells(text).collect()}
    assert cells == {(1, 1): ("START", "05-01-2026 01:02:03"), (1, 2): ("STATUS", "COMPLETED"), (1, 3): ("DEVICE", "DISK"),
                     (2, 1): ("START", "06-01-2026 01:02:03"), (2, 2): ("STATUS", "COMPLETED WITH      WARNINGS"), (2, 3): ("DEVICE", "SBT_TAPE")}
    assert [r.cells[2] for r in spool.spool_rows(text, unwrap="column").orderBy("row_no").collect()] == ["DISK", "SBT_TAPE"]
    assert [r.cells[2] for r in spool.spool_rows(text).orderBy("row_no").collect()] == ["DISK", "SBT_TA"]
    assert [r[1] for r in typed(spool.spool_backup(spool.spool_rows(text)).select("site", "snapshot_id", "server", "instance", "row_no", "start_time"))] == [
        dt.datetime(2026, 1, 5, 1, 2, 3), dt.datetime(2026, 1, 6, 1, 2, 3)]


def test_typed_spools(spark):
    ruler = lambda *widths: " ".join("-" * w for w in widths)
    row = lambda *cells: " ".join(cells)
    rows = spool.spool_rows(files(spark, "ASM.txt", row("NAME", "STATE", "TYPE  "), ruler(4, 9, 6, 8, 7, 5, 6, 5),
                                  row("DATA", "CONNECTED", "EXTERN", "   1,000", "    250", "    0", "   250", "75.00")))
    assert typed(spool.spool_asm(rows)) == [(1, "DATA", "CONNECTED", "EXTERN", 1000, 250, 0, 250, 75.0, 75.0)]
    rows = spool.spool_rows(files(spark, "controlfile.txt", "x", ruler(2, 6, 9, 3, 5, 5), row(" 1", "      ", "+DATA/c.1", "NO ", "16384", " 1218")))
    assert typed(spool.spool_controlfile(rows)) == [(1, 1, None, "+DATA/c.1", "NO", 16384, 1218)]
    rows = spool.spool_rows(files(spark, "tablespace_2.txt", "x", ruler(5, 6, 6, 5, 5, 5), row("USERS", "   100", " 200.5", "   50", "150.5", "   25")))
    assert typed(spool.spool_tablespace(rows)) == [(1, "USERS", 100.0, 200.5, 50.0, 150.5, 25.0)]
    rows = spool.spool_rows(files(spark, "invalid_objects.txt", "x", ruler(3, 7, 4), row("APP", "VIEW   ", "   3"), row("SYS", "PACKAGE", "1,01")))
    assert typed(spool.spool_invalid_objects(rows)) == [(1, "APP", "VIEW", 3), (2, "SYS", "PACKAGE", 101)]
    rows = spool.spool_rows(files(spark, "check_if_sync.txt", "x", ruler(4, 2, 4, 4, 3), row("PROD", " 1", " 120", " 118", "  2")))
    assert typed(spool.spool_sync(rows)) == [(1, "PROD", 1, 120, 118, 2)]


@pytest.mark.parametrize("job", ["spool_layout", "spool_rows", "spool_whole_cells", "spool_asm", "fs_usage", "host_capture_texts"])
def test_texts_are_not_shuffled(spark, sf001, job):
    plan = getattr(bundle, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
