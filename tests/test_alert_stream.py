"""The running digest under late, resent and restarted input, against one pass over all lines."""

import datetime as dt
import random

import pytest

from fleethealth.sources.alert_lines import alert_line_order
from fleethealth.sources.exports import SCHEMAS
from fleethealth.streaming.alert_digest import read_digest, running_digest, start_alert_digest_stream


def shipped(seed):
    """Made-up logs: blocks of many lengths, blank lines, a log that begins inside a block."""
    rnd, rows = random.Random(seed), []
    for log in ("/rdbms/a/a1/trace/alert_a1.log", "/rdbms/b/b1/trace/alert_b1.log"):
        for line_no in range(1, 400):
            line = rnd.choice(["ORA-1652: unable", "ora-00600", "  ", "done", "WARNING: full", "Thread 1", "Tue Jan  6 14:22:33 2026"])
            if rnd.random() < (0.3 if line_no > 40 else 0):
                line = f"2026-01-{line_no % 28 + 1:02d}T10:00:00+08:00"
            at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=line_no)
            rows.append((log, line_no, line, "h1", at))
            if rnd.random() < 0.1:  # sent again later, or an earlier copy that arrives last
                rows.append((log, line_no, line if rnd.random() < 0.7 else "ORA-1 other copy", "h2", at + dt.timedelta(hours=rnd.choice([-5, 5]))))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival(spark, tmp_path, seed):
    rows = shipped(seed)
    random.Random(seed).shuffle(rows)
    source, store, checkpoint = (str(tmp_path / x) for x in ("source", "store", "checkpoint"))
    for part in range(3):  # every start is a restart on the same checkpoint
        table = spark.createDataFrame(rows[part::3], SCHEMAS["alert_lines"])
        table.coalesce(1).write.mode("append").parquet(source)
        start_alert_digest_stream(spark, source, store, checkpoint, range_lines=16).awaitTermination()
        so_far = spark.createDataFrame([r for p in range(part + 1) for r in rows[p::3]], SCHEMAS["alert_lines"])
        assert sorted(read_digest(spark, store).collect()) == sorted(running_digest(alert_line_order(so_far)).collect())


def test_a_batch_writes_only_the_ranges_it_touches(spark, tmp_path):
    rows = shipped(3)
    source, store, checkpoint = (str(tmp_path / x) for x in ("source", "store", "checkpoint"))
    for part in (rows, [rows[0]]):
        spark.createDataFrame(part, SCHEMAS["alert_lines"]).coalesce(1).write.mode("append").parquet(source)
        start_alert_digest_stream(spark, source, store, checkpoint, range_lines=16).awaitTermination()
    touched = spark.read.parquet(f"{store}/pieces/1").select("log_path", "range_no").distinct().collect()
    assert [tuple(r) for r in touched] == [(rows[0][0], 0)]


def test_state_is_kept_on_disk(spark, tmp_path):
    source, store, checkpoint = (str(tmp_path / x) for x in ("source", "store", "checkpoint"))
    spark.createDataFrame(shipped(4), SCHEMAS["alert_lines"]).coalesce(1).write.parquet(source)
    before = spark.conf.getAll
    start_alert_digest_stream(spark, source, store, checkpoint).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == before
