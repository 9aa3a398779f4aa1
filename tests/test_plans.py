"""Plan checks: no cartesian or nested-loop joins anywhere, and Python only in
the two places meant for it (AWR cell text, profile clustering)."""

import inspect

import pytest

from fleethealth.plans import alerts, bundle, catalog, report, validation

JOBS = {m.__name__.split(".")[-1] + "." + n: getattr(m, n)
        for m in (alerts, bundle, catalog, report, validation)
        for n in dir(m)
        if not n.startswith("_") and callable(getattr(m, n))
        and getattr(getattr(m, n), "__module__", "") == m.__name__
        and list(inspect.signature(getattr(m, n)).parameters)[:2] == ["spark", "root"]
        and not n.startswith("write_")}
PYTHON_OK = {"catalog.log_switch_profile_clusters", "bundle.awr_cells", "bundle.awr_grid",
             "bundle.awr_blocks", "bundle.awr_load_profile", "bundle.awr_top_waits",
             "report.health_report"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_OK:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
