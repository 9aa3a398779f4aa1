"""Archived redo: one lasting record of it, and whether a recovery has all it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions.expr import GB
from fleethealth.operators.recovery import K, first_instance

#: What identifies an archived log, whichever exports hold it.
LOG = ["db", "dest_id", "thread_no", "resetlogs_change_no", "sequence_no"]
DETAILS = ["name", "first_time", "completion_time", "blocks", "block_size", "applied", "deleted"]


def ledger_entries(archived_log: DataFrame) -> DataFrame:
    """``archived_log`` rows in the form of the ledger, still one per row."""
    return archived_log.select(*LOG, "recid", *DETAILS, F.col("snapshot_id").alias("first_snapshot"),
                               F.col("snapshot_id").alias("last_snapshot"))


def merged_entries(entries: DataFrame) -> DataFrame:
    """One entry per log: details from its newest snapshot, there from the highest ``recid``.

    The order of merging doesn't matter, nor does merging a snapshot again.
    """
    newest = F.max(F.struct("last_snapshot", "recid", *DETAILS)).alias("newest")
    found = entries.groupBy(*LOG).agg(newest, F.min("first_snapshot").alias("first_snapshot"))
    return found.select(*LOG, *[f"newest.{c}" for c in ("recid", *DETAILS)], "first_snapshot", "newest.last_snapshot")


def recovery_redo_chain(backup_jobs: DataFrame, archived_log: DataFrame, databases: DataFrame) -> DataFrame:
    """Per redo thread of the current incarnation: the sequence numbers that a recovery
    from the last full backup needs, how many of them aren't on disk, and the redo to apply.

    The log that was open when the backup began is the first one needed. A number
    without any row is missing too. Without a full backup only the thread is named.
    """
    thread = [*K, "thread_no"]
    cur = first_instance(databases).select(*K, "resetlogs_change_no")
    full = backup_jobs.filter((F.col("input_type") == "DB FULL") & (F.col("status") == "COMPLETED"))
    base = full.groupBy(*K).agg(F.max("start_time").alias("base_start"))
    on_disk = (F.col("archived") == "YES") & (F.col("deleted") == "NO")
    logs = (archived_log.filter(F.col("standby_dest") == "NO").join(cur, [*K, "resetlogs_change_no"])
            .groupBy(*thread, "sequence_no").agg(F.min("first_time").alias("first_time"),
                                                 F.max(F.when(on_disk, F.col("blocks") * F.col("block_size"))).alias("size"))
            .join(base, K, "left"))
    begun = F.max(F.when(F.col("first_time") <= F.col("base_start"), F.col("sequence_no")))
    needed = logs.groupBy(*thread).agg(F.max("base_start").alias("base_start"), F.coalesce(begun, F.min("sequence_no")).alias("first_needed"),
                                       F.max("sequence_no").alias("last_needed"))
    # Each log on disk also marks the next number: the lowest gap is a marked number, or the first needed.
    mark = lambda no, size, after: F.struct(no.alias("no"), size.cast("long").alias("size"), F.lit(after).alias("next"))
    marks = F.array(mark(F.col("sequence_no"), F.col("size"), False),
                    F.when(F.col("size").isNotNull(), mark(F.col("sequence_no") + 1, F.lit(None), True)))
    numbers = (logs.select(*thread, F.explode(F.array_compact(marks)).alias("m"))
               .groupBy(*thread, "m.no").agg(F.max("m.size").alias("size"), F.bool_or("m.next").alias("next")))
    inside = F.col("no").between(F.col("first_needed"), F.col("last_needed"))
    gap = inside & F.col("size").isNull() & (F.col("next") | (F.col("no") == F.col("first_needed")))
    found = numbers.join(needed, thread).groupBy(*thread, "base_start", "first_needed", "last_needed").agg(
        F.count_if(inside & F.col("size").isNotNull()).alias("held"), F.min(F.when(gap, F.col("no"))).alias("first_missing"),
        F.coalesce(F.sum(F.when(inside, F.col("size"))), F.lit(0)).alias("bytes"))
    results = {"first_needed": F.col("first_needed"), "last_needed": F.col("last_needed"),
               "missing": F.col("last_needed") - F.col("first_needed") + 1 - F.col("held"),
               "first_missing": F.col("first_missing"), "redo_gb": F.col("bytes") / GB}
    return found.select(*thread, "base_start", *[F.when(F.col("base_start").isNotNull(), c).alias(n) for n, c in results.items()])
