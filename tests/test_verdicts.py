"""Verdict rules on small made-up rows, including the odd cases."""

import datetime as dt

T = dt.datetime(2026, 1, 5, 7, 0, 0)


def ents(spark, *dbs):
    return spark.createDataFrame([("s1", d) for d in dbs], "snapshot_id string, db string")


def by_entity(df):
    return {r.entity: (r.status, r.offenders, r.message) for r in df.collect()}


def test_unevaluated_and_scorecard(spark, sf001):
    import pyarrow.parquet as pq

    from fleethealth.plans import report
    dbs = pq.read_table(f"{sf001}/databases.parquet").to_pylist()
    primaries = {(r["snapshot_id"], r["db"]) for r in dbs if r["database_role"] == "PRIMARY"}
    paths = pq.read_table(f"{sf001}/bundle_files.parquet").column("file_path").to_pylist()
    holders = {k: set() for k in ("crs.txt", "lstnr.txt")}
    for p in paths:
        parts = p.split("/")
        if parts[0] != "templates" and parts[-1] in holders and len(parts) >= 4:
            holders[parts[-1]].add((parts[1].split("_")[0], parts[2]))
    got = {(r.snapshot_id, r.section, r.entity) for r in
           report.unevaluated_verdicts(spark, sf001).collect()}
    want = ({(s, "LOG SWITCH", d) for s, d in primaries}
            | {(s, "CRS", srv) for s, srv in holders["crs.txt"]}
            | {(s, "LISTENER", srv) for s, srv in holders["lstnr.txt"]})
    assert got == want
    summary = report.executive_summary(spark, sf001).groupBy("snapshot_id").count().collect()
    card = report.fleet_scorecard(spark, sf001).groupBy("snapshot_id").sum("entities").collect()
    assert sorted((r[0], r[1]) for r in summary) == sorted((r[0], r[1]) for r in card)
