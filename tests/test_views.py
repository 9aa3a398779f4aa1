"""Checks over optionally exported views, on small made-up rows."""


from fleethealth.operators import views


def frame(spark, view, rows):
    return spark.createDataFrame(rows, views.VIEW_SCHEMAS[view])


def test_redo_log_members_join_multiplies_on_clusters(spark):
    # Made-up redo log views of a two-instance cluster, one group each.
    log = frame(spark, "log", [("s", "D", 1, 1, 1, 10, 1 << 30, 1, "NO", "CURRENT"),
                               ("s", "D", 2, 1, 2, 20, 1 << 30, 1, "YES", "ACTIVE")])
    logfile = frame(spark, "logfile", [("s", "D", 1, 1, None, "ONLINE", "+DATA/a.log"),
                                       ("s", "D", 2, 1, None, "ONLINE", "+DATA/b.log")])
    assert views.redo_log_members(log, logfile).count() == 4
    rows = views.redo_log_members(log, logfile, per_instance=True).collect()
    assert [(r.inst_id, r.member, r.size_mb) for r in rows] == [(1, "+DATA/a.log", 1024.0),
                                                                 (2, "+DATA/b.log", 1024.0)]


def test_locked_objects(spark):
    # Made-up lock, session, object and instance rows.
    locked = frame(spark, "locked_object", [("s", "D", 1, 42, 7, "APP", "oracle"),
                                            ("s", "D", 1, 5, 8, "APP", "oracle")])
    sessions = spark.createDataFrame(
        [("s", "D", 1, 42, 1234, "ACTIVE"), ("s", "D", 1, 5, 99, "ACTIVE")],
        "snapshot_id string, db string, inst_id bigint, sid bigint, serial_no bigint, status string")
    objects = spark.createDataFrame(
        [("s", "D", 7, "APP", "ORDERS", "TABLE"), ("s", "D", 8, "APP", "LINES", "TABLE")],
        "snapshot_id string, db string, object_id bigint, owner string, object_name string, "
        "object_type string")
    instances = spark.createDataFrame([("s", "D", 1, "d1")],
                                      "snapshot_id string, db string, inst_id bigint, instance_name string")
    rows = views.locked_objects(locked, sessions, objects, instances).collect()
    assert [(r.sid, r.object_name) for r in rows] == [("5      ", "LINES"), ("42     ", "ORDERS")]


def test_long_operations_skip_finished_and_dead(spark):
    # Made-up long operations: one running, one finished, one of a gone session.
    ops = frame(spark, "longops", [("s", "D", 1, 10, 1, "U", "A1", "Table Scan", 50, 200, 600, 1800),
                                   ("s", "D", 1, 11, 1, "U", "A1", "Sort", 10, 10, 60, 0),
                                   ("s", "D", 1, 12, 1, "U", "A1", "Index", 1, 3, 60, 60)])
    sql = frame(spark, "sqlarea", [("s", "D", 1, "A1", "select 1 from dual")])
    live = spark.createDataFrame([("s", "D", 1, 10, 1), ("s", "D", 1, 11, 1)],
                                 "snapshot_id string, db string, inst_id bigint, sid bigint, serial_no bigint")
    rows = views.long_operations(ops, sql, live).collect()
    assert [(r.sid, r.pct_done, r.elapsed_min, r.remaining_min) for r in rows] == [(10, 25.0, 10.0, 30.0)]


def test_simple_listings(spark):
    disks = frame(spark, "asm_disk", [("s", "D", 1, 0, "NORMAL", "/dev/a", 100, 40, "DATA_0000")])
    assert views.asm_disks(disks).count() == 1
    idx = frame(spark, "indexes", [("s", "D", "APP", "IX1", "T1", 65536, 1, 2147483645)])
    assert views.index_extents(idx).first().max_extents == 2147483645
    par = frame(spark, "parameter", [("s", "D", 1, "sga_target", "big integer", "8G"),
                                     ("s", "D", 1, "db_name", "string", "D")])
    assert [r.name for r in views.parameter_listing(par).collect()] == ["db_name", "sga_target"]


def test_writable_space_ends_with_the_fullest_disk(spark):
    # Made-up disks: an uneven group, one without usable disks, and a disk in no group.
    disks = [("s", "D", 1, 0, "NORMAL", "/a", 100, 50, "A"), ("s", "D", 1, 1, "ADDING", "/b", 300, 30, "B"), ("s", "D", 1, 2, "NORMAL", "/c", 100, 10, "C"),
             ("s", "D", 1, 3, "HUNG", "/d", 100, 0, "D"), ("s", "D", 2, 0, "NORMAL", "/e", 0, 0, "E"), ("s", "D", 2, 1, None, "/f", 9, 9, "F"),
             ("s", "D", 0, 0, "NORMAL", "/g", 9, 9, "G")]
    rows = views.asm_writable_space(frame(spark, "asm_disk", disks)).orderBy("group_number").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 3, 1, 500, 90, 50.0, 40.0, "/b"), (2, 0, 2, 0, 0, 0.0, 0.0, None)]


def test_cluster_parameters_that_differ(spark):
    # Made-up parameters of a cluster of two instances and of a single one.
    rows = [("s", "D", 1, "same", "8G"), ("s", "D", 2, "same", "8G"), ("s", "D", 1, "null", None), ("s", "D", 2, "null", ""), ("s", "D", 1, "unset", None),
            ("s", "D", 2, "unset", None), ("s", "D", 2, "one", "x"), ("s", "D", 1, "thread", "1"), ("s", "D", 2, "thread", "2"), ("s", "E", 1, "one", "x")]
    table = frame(spark, "parameter", [(*r[:4], "string", r[4]) for r in rows])
    found = {r.name: (r.settings, r.absent) for r in views.cluster_parameter_mismatch(table).collect()}
    assert found == {"null": (["1", "2="], 0), "one": (["2=x"], 1)}


def test_statement_shapes(spark):
    from fleethealth.operators.sessions import statement_shape
    texts = {"select 'it''s', '' from t1 where a=1.5 and b = :2": "SELECT ?, ? FROM T1 WHERE A=? AND B = :2",
             " x\n\t in (1,22, 3.4.5) ": "X IN (?,?, ?.5)", "a = 'open ''end 5": "A = ?", "é 7": "é ?", "": "", None: None,
             "x'" + "''" * 20000 + "'y": "X?Y"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.s for r in rows.select("t", statement_shape(rows.t).alias("s")).collect()} == texts
