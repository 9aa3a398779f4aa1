"""Options that include what the standard checks leave out, on rows made up for the tests."""

import datetime as dt

from fleethealth.operators import recovery, storage

AS_OF = dt.datetime(2026, 1, 10, 12)
KEY = "snapshot_id string, db string, "


def cluster(spark):
    return spark.createDataFrame([("s", "d", i, "PROD", 1, AS_OF) for i in (1, 2)],
                                 KEY + "inst_id int, name string, resetlogs_change_no long, as_of timestamp_ntz")


def test_standby_that_never_applied_a_log(spark):
    logs = spark.createDataFrame([("s", "d", 1, 1, 7, "YES"), ("s", "d", 1, 1, 9, "NO"), ("s", "d", 1, 2, 4, "NO")],
                                 KEY + "resetlogs_change_no long, thread_no int, sequence_no long, applied string")
    gaps = lambda **options: {(r.thread_no, r.last_seq_applied, r.gap)
                              for r in recovery.standby_gap(cluster(spark), logs, **options).collect()}
    assert gaps() == {(1, 7, 2)}
    assert gaps(include_missing=True) == {(1, 7, 2), (2, None, None)}


def test_full_tablespace_without_free_extents(spark):
    files = spark.createDataFrame([("s", "d", t, i, 100 << 20) for i, t in enumerate(["FULL", "HALF"])],
                                  KEY + "tablespace_name string, file_id int, bytes long")
    free = spark.createDataFrame([("s", "d", "HALF", 1, 1, 50 << 20)],
                                 KEY + "tablespace_name string, file_id int, block_id long, bytes long")
    assert storage.tablespace_over_allocated(files, free).count() == 0
    full = storage.tablespace_over_allocated(files, free, include_missing=True).collect()
    assert [(r.tablespace_name, r.free_mb, r.pct_used) for r in full] == [("FULL", 0.0, 100.0)]


def test_switches_of_a_cluster_count_once_per_instance_option(spark):
    at = dt.datetime(2026, 1, 9, 5)
    history = spark.createDataFrame([("s", "d", inst, 1, seq, at) for inst in (1, 2) for seq in (1, 2, 3)],
                                    KEY + "inst_id int, thread_no int, sequence_no long, first_time timestamp_ntz")
    count = lambda **options: [r.h05 for r in recovery.log_switch_matrix(history, cluster(spark), **options).collect()]
    assert count() == [12] and count(per_instance=True) == [3]
