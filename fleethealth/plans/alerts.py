"""Alert-log jobs over the shipped ``alert_lines`` table under ``root``.

Each job rebuilds ordered logs (one copy per line), groups lines into blocks
and derives its result; nothing is sampled or truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import alerts as al
from fleethealth.operators import changes, incidents, shipping
from fleethealth.session import written
from fleethealth.sources.alert_lines import alert_line_order as _line_order
from fleethealth.sources.alert_lines import chunked_line_order
from fleethealth.sources.exports import Tables, read_table

#: Default report window of the digest (whole days, inclusive).
WINDOW_START, WINDOW_END = "2026-01-12", "2026-01-25"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Ordered lines with their chunk, partitioned for block assignment."""
    return chunked_line_order(read_table(spark, root, "alert_lines"), al.CHUNK_LINES)


def alert_line_order(spark: SparkSession, root: str) -> DataFrame:
    return _line_order(read_table(spark, root, "alert_lines"))


def alert_blocks(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_blocks(_lines(spark, root))


def alert_bad_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined stamp lines as a side table and return it."""
    return written(al.bad_stamps(_lines(spark, root)), "alert_bad_stamps")


def alert_window(spark: SparkSession, root: str, start: str = WINDOW_START,
                 end: str = WINDOW_END) -> DataFrame:
    return al.alert_blocks(_lines(spark, root), period=(start, end))


def alert_notable(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_notable(alert_blocks(spark, root))


def alert_digest(spark: SparkSession, root: str, start: str = WINDOW_START,
                 end: str = WINDOW_END) -> DataFrame:
    """Write the window's digest table and return it, most frequent messages first."""
    events = al.alert_notable(alert_window(spark, root, start, end))
    order = F.desc("occurrences"), F.asc("message")
    return written(al.alert_digest(events).orderBy(*order), "alert_digest").orderBy(*order)


def alert_ora_daily(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_ora_daily(alert_notable(spark, root))


def alert_message_templates(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return al.alert_message_templates(al.alert_notable(al.alert_blocks(lines)),
                                      al.log_hosts(lines))


def alert_top_templates_approx(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_top_templates(alert_notable(spark, root))


def alert_distinct_codes_approx(spark: SparkSession, root: str) -> DataFrame:
    # Hosts come from the lines as shipped: a log may arrive from several of them.
    return al.alert_distinct_codes_approx(alert_notable(spark, root),
                                          al.log_hosts(read_table(spark, root, "alert_lines")))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_incidents(alert_notable(spark, root))


def alert_shipping_lag(spark: SparkSession, root: str) -> DataFrame:
    shipped = read_table(spark, root, "alert_lines")
    lines = chunked_line_order(shipped, al.CHUNK_LINES)
    blocks = al.stamp_blocks(lines)
    return al.alert_shipping_lag(shipped, blocks, lines)


def write_alert_tables(spark: SparkSession, root: str, dest: str, start: str = WINDOW_START,
                       end: str = WINDOW_END) -> None:
    """Write the window digest (ordered by occurrences, then message) to
    ``dest/alert_digest`` and the quarantined stamp lines to
    ``dest/alert_bad_stamps``, from one parse of the logs."""
    lines = _lines(spark, root)
    blocks = al.stamp_blocks(lines).persist()
    bodies = blocks.filter(F.col("body_lines") > 0).select(*al.BLOCK_COLS)
    digest = al.alert_digest(al.alert_notable(al.alert_window(bodies, start, end)))
    (digest.orderBy(F.desc("occurrences"), F.asc("message"))
     .write.mode("overwrite").parquet(f"{dest}/alert_digest"))
    (blocks.filter(F.col("block_time").isNull())
     .select("log_path", F.col("stamp_line_no").alias("line_no"), "stamp", "body_lines")
     .write.mode("overwrite").parquet(f"{dest}/alert_bad_stamps"))
    blocks.unpersist()


def alert_error_trend(spark: SparkSession, root: str) -> DataFrame:
    return al.alert_error_trend(alert_notable(spark, root))


def alert_shipping_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shipping.alert_shipping_gaps(t.alert_lines, t.log_checks)


def instance_restart_context(spark: SparkSession, root: str) -> DataFrame:
    restarts = changes.instance_restarts(Tables(spark, root).instances)
    return incidents.instance_restart_context(restarts, alert_notable(spark, root))


def backup_failure_context(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return incidents.backup_failure_context(t.backup_jobs, t.databases, alert_notable(spark, root))
