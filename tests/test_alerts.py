"""Alert-log jobs against a sequential Python reading of the same rules."""

import datetime as dt

import pytest

import alert_reference as ref
from fleethealth.operators import alerts as al
from fleethealth.plans import alerts as plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = str(data_dir / request.param)
    rows = ref.load(root)
    order = ref.line_order(rows)
    blocks, member = ref.stamp_blocks(order)
    return root, rows, order, blocks, member


def test_line_order(spark, case):
    root, rows, order, *_ = case
    got = {(r.log_path, r.line_no): (r.shipped_at, r.line, r.host)
           for r in plan.alert_line_order(spark, root).collect()}
    assert got == order


def test_blocks_and_bad_stamps(spark, case):
    root, _, _, blocks, _ = case
    got = {(r.log_path, r.block_no): (r.stamp_line_no, r.stamp, r.block_time, r.message)
           for r in plan.alert_blocks(spark, root).collect()}
    want = {(b["log_path"], b["block_no"]): (b["stamp_line_no"], b["stamp"], b["block_time"],
                                             b["message"]) for b in blocks if b["body"]}
    assert got == want
    bad = {(r.log_path, r.line_no): (r.stamp, r.body_lines)
           for r in plan.alert_bad_stamps(spark, root).collect()}
    assert bad == {(b["log_path"], b["stamp_line_no"]): (b["stamp"], len(b["body"]))
                   for b in blocks if b["block_time"] is None}


def test_chunking_does_not_change_blocks(spark, case):
    root = case[0]
    lines = plan.alert_line_order(spark, root)
    a = sorted(al.alert_blocks(lines, chunk_lines=7).collect())
    b = sorted(al.alert_blocks(lines, chunk_lines=1 << 20).collect())
    assert a == b


def test_window_is_cut_before_messages_are_built(spark, case):
    lines = plan.alert_line_order(spark, case[0])
    period = ("2026-01-12", "2026-01-18")
    early = al.alert_blocks(lines, chunk_lines=7, period=period)
    late = al.alert_window(al.alert_blocks(lines), *period)
    assert sorted(early.collect()) == sorted(late.collect()) and late.count()
    text = early._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("collect_list") < text.index("2026-01-12")  # the filter lies below


def test_digest(spark, case):
    root, _, _, blocks, _ = case
    got = {(r.log_path, r.message): (r.occurrences, r.timestamps)
           for r in plan.alert_digest(spark, root).collect()}
    assert got == ref.digest(blocks, "2026-01-12", "2026-01-25")


def test_digest_buckets(spark, case):
    root = case[0]
    events = al.alert_notable(plan.alert_blocks(spark, root))
    assert sorted(al.alert_digest(events, bucket_blocks=3).collect()) == sorted(
        al.alert_digest(events).collect())


def test_ora_daily(spark, case):
    root, _, _, blocks, _ = case
    got = {(r.db, r.day, r.code): (r.blocks, r.logs)
           for r in plan.alert_ora_daily(spark, root).collect()}
    assert got == ref.ora_daily(blocks)


def test_incidents(spark, case):
    root, _, _, blocks, _ = case
    got = {(r.log_path, r.incident_no): (r.start_time, r.end_time, r.blocks, tuple(r.codes),
                                         r.first_message)
           for r in plan.alert_incidents(spark, root).collect()}
    assert got == ref.incidents(blocks)


def test_shipping_lag(spark, case):
    root, rows, _, blocks, member = case
    got = {r.host: (r.rows, r.lines, r.resent, r.late_lines, r.max_delay_s, r.p99_delay_s)
           for r in plan.alert_shipping_lag(spark, root).collect()}
    assert got == ref.shipping_lag(rows, blocks, member)


def test_top_templates_exact(spark, case):
    root, _, _, blocks, _ = case
    import collections
    import re
    counts = collections.Counter(re.sub("[0-9]+", "#", b["message"]) for b in ref.notable(blocks))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.template, r.est_blocks) for r in
           plan.alert_top_templates_approx(spark, root).orderBy("rank").collect()]
    assert got == want


def test_stamp_forms(spark):
    # Made-up stamp lines for the test.
    df = spark.createDataFrame([
        ("2026-01-06T14:22:33.123456+08:00",), ("2026-01-06T14:22:33Z",),
        ("Tue Jan  6 14:22:33 2026",), ("Fri Feb 30 01:00:00 2026",), ("Tue Jan 6 14:22:33 2026",),
        ("2026-02-30T10:00:00",), ("xTue Jan  6 14:22:33 2026",), ("0000-01-06T10:00:00",),
        ("Tue Jan  6 14:22:33 0000",), ("2026-01-06T10:00:60",)], "s string")
    got = [r.t for r in df.select(al.stamp_time(df.s).alias("t")).collect()]
    assert got == [dt.datetime(2026, 1, 6, 14, 22, 33), dt.datetime(2026, 1, 6, 14, 22, 33),
                   dt.datetime(2026, 1, 6, 14, 22, 33), None, dt.datetime(2026, 1, 6, 14, 22, 33),
                   None, None, None, None, None]


def test_written_tables(spark, case, tmp_path):
    root = case[0]
    plan.write_alert_tables(spark, root, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "alert_digest"))
    assert sorted(written.collect()) == sorted(plan.alert_digest(spark, root).collect())
    bad = spark.read.parquet(str(tmp_path / "alert_bad_stamps"))
    assert sorted(bad.collect()) == sorted(plan.alert_bad_stamps(spark, root).collect())


def test_incident_crosses_midnight(spark):
    # Made-up notable blocks: 23:55 and 00:03 next day are one incident; 00:20 starts another.
    rows = [("L", 1, dt.datetime(2026, 1, 5, 23, 55), "ORA-1 x"),
            ("L", 2, dt.datetime(2026, 1, 6, 0, 3), "ORA-2 y"),
            ("L", 3, dt.datetime(2026, 1, 6, 0, 20), "WARNING z"),
            ("L", 4, dt.datetime(2026, 1, 8, 0, 21), "WARNING z")]
    df = spark.createDataFrame(rows, "log_path string, block_no bigint, block_time timestamp_ntz, "
                                     "message string")
    got = sorted((r.incident_no, r.blocks, tuple(r.codes), r.first_message)
                 for r in al.alert_incidents(df).collect())
    assert got == [(1, 2, ("ORA-1", "ORA-2"), "ORA-1 x"), (2, 1, (), "WARNING z"),
                   (3, 1, (), "WARNING z")]


def test_error_trend(spark, case):
    root, _, _, blocks, _ = case
    import collections
    weekly = collections.Counter()
    for (db, day, code), (n, _) in ref.ora_daily(blocks).items():
        weekly[(db, day - dt.timedelta(days=day.weekday()), code)] += n
    want = {}
    for (db, week, code), n in weekly.items():
        p = weekly.get((db, week - dt.timedelta(days=7), code), 0)
        t = "new" if p == 0 else "rising" if n > p else "falling" if n < p else "steady"
        want[(db, week, code)] = (n, p, t)
    got = {(r.db, r.week, r.code): (r.blocks, r.prev_blocks, r.trend)
           for r in plan.alert_error_trend(spark, root).collect()}
    assert got == want
