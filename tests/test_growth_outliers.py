"""Growth outliers against a plain Python computation over the capacity rows."""

import math
from collections import defaultdict

from fleethealth.operators.storage import tablespace_growth_outliers
from fleethealth.plans import catalog


def lower_median(values):
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def brute(rows, z_min=5.0):
    series = defaultdict(list)
    for r in rows:
        if r.total_used is not None:
            series[(r.db, r.tablespace_name)].append((r.snapshot_id, r.total_used))
    growth = defaultdict(list)
    for (db, ts), pts in series.items():
        pts.sort()
        for (_, a), (snap, b) in zip(pts, pts[1:]):
            growth[snap].append((db, ts, b - a))
    out = {}
    for snap, gs in growth.items():
        med = lower_median([g for *_, g in gs])
        mad = lower_median([abs(g - med) for *_, g in gs])
        if mad > 0:
            for db, ts, g in gs:
                z = (g - med) / (1.4826 * mad)
                if z > z_min:
                    out[(snap, db, ts)] = (g, med, mad)
    return out


def test_growth_outliers(spark, sf001):
    cap = catalog.tablespace_capacity(spark, sf001)
    got = {(r.snapshot_id, r.db, r.tablespace_name): (r.growth_mb, r.fleet_median_mb, r.fleet_mad_mb)
           for r in tablespace_growth_outliers(cap).collect()}
    assert got == brute(cap.collect())


def test_made_up_runaway_tablespace(spark):
    # Made-up capacity rows: ten tablespaces grow by about 10 MB, one by 5000 MB.
    rows = []
    for i in range(10):
        rows += [("s1", "D", f"T{i}", 100.0), ("s2", "D", f"T{i}", 110.0 + i % 3)]
    rows += [("s1", "D", "RUNAWAY", 100.0), ("s2", "D", "RUNAWAY", 5100.0)]
    cap = spark.createDataFrame(rows, "snapshot_id string, db string, tablespace_name string, "
                                      "total_used double")
    got = [r.tablespace_name for r in tablespace_growth_outliers(cap).collect()]
    assert got == ["RUNAWAY"]
