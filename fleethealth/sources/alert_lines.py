"""Shipped alert-log lines rebuilt into ordered logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alert_line_order(shipped: DataFrame) -> DataFrame:
    """One row per ``(log_path, line_no)``: the earliest shipped copy.

    Ties on ``shipped_at`` go to the smallest line text (code-point order),
    then the smallest host. Text is kept byte for byte. Resent copies collapse
    in a partial (map-side) aggregate before the shuffle.
    """
    first = F.min(F.struct("shipped_at", "line", "host")).alias("c")
    return (shipped.groupBy("log_path", "line_no").agg(first)
            .select("log_path", "line_no", "c.line", "c.host", "c.shipped_at"))


def chunk_of(line_no: F.Column, chunk_lines: int) -> F.Column:
    """Chunk number of a line. Never null, so joins on it infer no extra
    null filters, and the plans that read the same lines twice (lines and
    their per-chunk summary) share one scan and one shuffle."""
    return F.coalesce(F.floor(line_no / chunk_lines), F.lit(-1).cast("long"))


def chunked_line_order(shipped: DataFrame, chunk_lines: int) -> DataFrame:
    """``alert_line_order`` plus ``chunk``, hash partitioned by ``(log_path, chunk)``.

    Copies collapse first in an aggregate with map-side combine, so even a
    line resent millions of times leaves each map task as one row; the
    deduplicated lines are then clustered by chunk for the running window that
    assigns lines to blocks, and that one exchange is shared by the window and
    the per-chunk summary.
    """
    first = F.min(F.struct("shipped_at", "line", "host")).alias("c")
    return (shipped.groupBy("log_path", "line_no").agg(first)
            .withColumn("chunk", chunk_of(F.col("line_no"), chunk_lines))
            .repartition("log_path", "chunk")
            .select("log_path", "line_no", "c.line", "c.host", "c.shipped_at", "chunk"))
