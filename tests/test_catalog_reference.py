"""Catalog jobs against their DuckDB reference SQL over the sf0.01 tables."""

import pytest

from fleethealth.plans import catalog, reference_sql, report
from helpers import assert_same, duck

CHECKED = [
    "physical_size", "logical_size", "datafile_usage", "datafile_totals",
    "tablespace_over_allocated", "tablespace_capacity", "tablespace_allocation",
    "invalid_objects", "instance_uptime", "recent_backups", "standby_gap", "archive_volume",
    "log_switch_matrix", "log_switch_peak_hours", "blocked_sessions", "inactive_sessions",
    "session_logon", "backup_duration_stats", "standby_lag_trend", "segment_top_growers",
    "invalid_object_changes", "fleet_storage_rollup", "backup_failure_streaks",
    "tablespace_days_to_full", "archive_rate_anomaly", "tablespace_heat", "log_switch_heat",
    "backup_recency", "session_idle_trend", "standby_apply_backlog", "redo_log_sizing",
    "parameter_changes", "contended_objects", "cluster_parameter_mismatch", "recovery_redo_chain",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


VERDICTS = ["size_delta", "size_growth", "tablespace_verdict", "backup_verdict", "standby_verdict"]


@pytest.mark.parametrize("name", VERDICTS)
def test_verdict_matches_reference(spark, sf001, con, name):
    assert_same(getattr(report, name)(spark, sf001), con, reference_sql(name))


@pytest.mark.parametrize("name", VERDICTS)
def test_verdict_odd_tables(spark, odd, name):
    assert_same(getattr(report, name)(spark, odd), duck(odd), reference_sql(name))


def test_export_validation(spark, sf001, odd, con):
    from fleethealth.plans import validation
    assert_same(validation.export_validation(spark, sf001), con, reference_sql("export_validation"))
    assert_same(validation.export_validation(spark, odd), duck(odd), reference_sql("export_validation"))


MORE = {"alert_line_order": "alerts", "alert_blocks": "alerts", "alert_notable": "alerts",
        "alert_window": "alerts", "alert_bad_stamps": "alerts", "alert_digest": "alerts",
        "alert_ora_daily": "alerts", "alert_message_templates": "alerts", "alert_incidents": "alerts",
        "alert_error_trend": "alerts", "alert_top_templates_approx": "alerts", "bundle_catalog": "bundle", "latest_snapshots": "bundle",
        "alert_shipping_gaps": "alerts", "instance_restart_context": "alerts",
        "backup_failure_context": "alerts", "cluster_resource_status": "bundle",
        "host_capture_texts": "bundle", "database_role_label": "catalog"}
