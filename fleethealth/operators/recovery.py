"""Backup, replication and redo checks over ``backup_jobs``, ``archived_log``,
``log_history`` and ``databases`` exports.

``as_of`` (the export's collection time) replaces the database clock, so every
window is relative to the snapshot it belongs to and a rerun gives the same
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.functions.expr import GB, MB, seconds_between

K = ["snapshot_id", "db"]
HOURS = [f"{h:02d}" for h in range(24)]
DAY_TIME = "dd-MM-yyyy HH:mm:ss"


def collection_times(databases: DataFrame) -> DataFrame:
    """``as_of`` per snapshot and database: the latest export time of its rows."""
    return databases.groupBy(*K).agg(F.max("as_of").alias("as_of"))


def first_instance(databases: DataFrame) -> DataFrame:
    """One ``databases`` row per snapshot and database: the smallest ``inst_id``."""
    row = F.min_by(F.struct(*[c for c in databases.columns if c not in K]), F.col("inst_id"))
    return databases.groupBy(*K).agg(row.alias("r")).select(*K, "r.*")


def recent_backups(backup_jobs: DataFrame, databases: DataFrame,
                   windows: tuple[int, ...] = (4, 3)) -> DataFrame:
    """Jobs started within each of ``windows`` days before the collection time.

    A job qualifying for several windows gives one row per window. Jobs of a
    database without a ``databases`` row have no collection time and are dropped.
    """
    asof = collection_times(databases)
    jobs = backup_jobs.join(asof, K, "inner").withColumn(
        "window_days", F.explode(F.array(*[F.lit(w) for w in windows])))
    lo = F.col("as_of") - F.make_dt_interval(F.col("window_days"))
    return (jobs.filter(F.col("start_time").between(lo, F.col("as_of")))
            .select(*K, F.col("window_days").cast("int"), "session_key", "start_time",
                    F.date_format("start_time", DAY_TIME).alias("start_text"),
                    F.date_format("end_time", DAY_TIME).alias("end_text"),
                    "output_device_type", "input_type", "status", "time_taken_display",
                    "input_bytes_display", "output_bytes_display"))


def standby_gap(databases: DataFrame, archived_log: DataFrame,
                include_missing: bool = False) -> DataFrame:
    """Per redo thread of the current incarnation: last sequence archived, last
    applied on the standby, and the gap. Threads with nothing applied are left out
    unless ``include_missing``, which gives them without an applied sequence or gap."""
    cur = first_instance(databases).select(*K, F.col("name").alias("db_name"),
                                           "resetlogs_change_no")
    logs = archived_log.join(cur, [*K, "resetlogs_change_no"], "inner")
    agg = logs.groupBy(*K, "db_name", "thread_no").agg(
        F.max("sequence_no").alias("last_seq_primary"),
        F.max(F.when(F.col("applied") == "YES", F.col("sequence_no"))).alias("last_seq_applied"))
    return (agg.filter(F.col("last_seq_applied").isNotNull() | F.lit(include_missing))
            .withColumn("gap", F.col("last_seq_primary") - F.col("last_seq_applied")))


def standby_apply_backlog(archived_log: DataFrame, databases: DataFrame) -> DataFrame:
    """Redo of the current incarnation that was sent to a standby but not applied
    there: logs, GB and hours at risk per destination and thread.

    A standby that has never applied a log has everything pending, which
    ``standby_gap`` leaves out. A log delivered in several rows counts once, by
    its largest row.
    """
    thread = [*K, "dest_id", "thread_no"]
    cur = first_instance(databases).select(*K, "resetlogs_change_no")
    sent = archived_log.filter(F.col("standby_dest") == "YES").join(cur, [*K, "resetlogs_change_no"])
    logs = sent.groupBy(*thread, "sequence_no").agg(
        F.max(F.col("blocks") * F.col("block_size")).alias("size"),
        F.min("first_time").alias("first_time"),
        F.max(F.when(F.col("applied") == "YES", F.col("sequence_no"))).alias("applied_no"))
    logs = logs.withColumn("last", F.max("applied_no").over(Window.partitionBy(*thread)))
    pending = F.col("last").isNull() | (F.col("sequence_no") > F.col("last"))
    found = logs.groupBy(*thread).agg(
        F.max("sequence_no").alias("last_sent"), F.max("last").alias("last_applied"),
        F.count(F.when(pending, 1)).alias("pending_logs"),
        (F.coalesce(F.sum(F.when(pending, F.col("size"))), F.lit(0)) / GB).alias("pending_gb"),
        F.min(F.when(pending, F.col("first_time"))).alias("oldest_pending"))
    hours = seconds_between(F.col("oldest_pending"), F.col("as_of")).cast("double") / 3600
    return found.join(collection_times(databases), K).select(
        *found.columns, hours.alias("exposure_hours"))


def redo_log_sizing(log_history: DataFrame, databases: DataFrame, log: DataFrame,
                    per_hour: int = 4, days: int = 40) -> DataFrame:
    """Per redo thread: switches, the busiest hour, and the log size at which that
    hour would have had ``per_hour`` switches.

    Covers the same days as ``log_switch_matrix``, but counts a switch once
    however many instances of a cluster report it.
    """
    thread = [*K, "thread_no"]
    day = F.to_date("first_time").cast("timestamp_ntz")
    kept = (log_history.join(collection_times(databases), K)
            .filter(day > F.col("as_of") - F.make_dt_interval(F.lit(days))))
    hour = day + F.make_dt_interval(F.lit(0), F.hour("first_time"))
    hourly = (kept.select(*thread, "sequence_no", "first_time").distinct()
              .groupBy(*thread, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    peaks = hourly.groupBy(*thread).agg(
        F.sum("n").alias("switches"), F.max(F.struct("n", "hour")).alias("peak"),
        F.count(F.when(F.col("n") > per_hour, 1)).alias("busy_hours"))
    sizes = log.groupBy(*thread).agg((F.min("bytes") / MB).alias("log_mb"))
    advised = F.greatest("log_mb", F.col("log_mb") * F.col("peak.n") / per_hour)
    return peaks.join(sizes, thread, "left").select(
        *thread, "switches", F.col("peak.n").alias("peak_switches"),
        F.col("peak.hour").alias("peak_hour"), "busy_hours", "log_mb", advised.alias("advised_mb"))


def archive_volume(archived_log: DataFrame, databases: DataFrame, days: int = 7) -> DataFrame:
    """Archived redo GB per completion day within ``days`` before collection.
    All destinations count, so a log shipped to a standby counts twice."""
    logs = archived_log.join(collection_times(databases), K, "inner")
    lo = F.col("as_of") - F.make_dt_interval(F.lit(days))
    return (logs.filter(F.col("completion_time").between(lo, F.col("as_of")))
            .groupBy(*K, F.to_date("completion_time").alias("day"))
            .agg((F.sum(F.col("blocks") * F.col("block_size")) / GB).alias("size_gb")))


def log_switch_matrix(log_history: DataFrame, databases: DataFrame, days: int = 40,
                      per_instance: bool = False) -> DataFrame:
    """Log switches per database and day in 24 hourly counts, over the ``days``
    days before collection.

    Every history row pairs with every ``databases`` row of its snapshot and
    database, as the cluster views are joined without the instance. Instead of
    materialising that product, history is counted per hour first and the
    counts are multiplied by the number of matching ``databases`` rows.

    With ``per_instance`` each switch counts once, however many instances of a
    cluster report it.
    """
    if per_instance:
        log_history = log_history.select(*K, "thread_no", "sequence_no", "first_time").distinct()
    hourly = (log_history
              .groupBy(*K, F.to_date("first_time").alias("day"),
                       F.hour("first_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    named = first_instance(databases) if per_instance else databases
    names = named.groupBy(*K, "name").agg(F.count(F.lit(1)).alias("copies"))
    asof = collection_times(databases)
    df = (hourly.join(asof, K, "inner")
          .filter(F.col("day").cast("timestamp_ntz") > F.col("as_of") - F.make_dt_interval(F.lit(days)))
          .join(names, K, "inner"))
    cells = [F.sum(F.when(F.col("hour") == h, F.col("n") * F.col("copies")).otherwise(0))
             .cast("long").alias(f"h{hh}") for h, hh in enumerate(HOURS)]
    return df.groupBy(*K, "name", "day").agg(*cells)


def log_switch_heat(matrix: DataFrame) -> DataFrame:
    """Scale hourly counts to 0..1 with one min and max per database's whole matrix."""
    hcols = [F.col(f"h{hh}") for hh in HOURS]
    w = Window.partitionBy(*K)
    lo = F.min(F.least(*hcols)).over(w)
    hi = F.max(F.greatest(*hcols)).over(w)
    df = matrix.withColumn("_lo", lo).withColumn("_hi", hi)
    scaled = [F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
              .otherwise((F.col(f"h{hh}") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
              .alias(f"s{hh}") for hh in HOURS]
    return df.select(*K, "day", *scaled)


def log_switch_peak_hours(log_history: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest hours per database and snapshot, each switch counted once
    however many instances report it."""
    switches = log_history.select(*K, "thread_no", "sequence_no", "first_time").distinct()
    per_hour = switches.groupBy(*K, F.hour("first_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("switches"))
    w = Window.partitionBy(*K).orderBy(F.desc("switches"), F.asc("hour"))
    return (per_hour.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select(*K, "rank", F.col("hour").cast("int"), "switches"))


def backup_duration_stats(backup_jobs: DataFrame) -> DataFrame:
    """Finished jobs per database, snapshot and input type: count, exact median and
    95th percentile (linear interpolation) and maximum of elapsed seconds."""
    done = backup_jobs.filter(F.col("end_time").isNotNull())
    return done.groupBy(*K, "input_type").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile("elapsed_seconds", F.lit(0.5)).alias("median_s"),
        F.percentile("elapsed_seconds", F.lit(0.95)).alias("p95_s"),
        F.max("elapsed_seconds").alias("max_s"))


def backup_failure_streaks(backup_jobs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Runs of at least ``min_jobs`` consecutive jobs that did not complete."""
    failed = ~F.col("status").eqNullSafe(F.lit("COMPLETED"))
    order = [F.col("start_time"), F.col("session_key")]
    w_all = Window.partitionBy(*K).orderBy(*order)
    w_flag = Window.partitionBy(*K, "_failed").orderBy(*order)
    df = (backup_jobs.withColumn("_failed", failed)
          .withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_flag))
          .filter("_failed"))
    runs = (df.groupBy(*K, "_island").agg(
        F.min_by("start_time", F.struct(*order)).alias("first_start"),
        F.max_by("start_time", F.struct(*order)).alias("last_start"),
        F.min(F.struct(*order)).alias("_first"),
        F.count(F.lit(1)).alias("jobs"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
        .filter(F.col("jobs") >= min_jobs))
    w_no = Window.partitionBy(*K).orderBy("_first")
    return runs.select(*K, F.row_number().over(w_no).cast("int").alias("streak_no"),
                       "first_start", "last_start", "jobs", "statuses")


def standby_lag_trend(gaps: DataFrame) -> DataFrame:
    """Largest apply gap per database and snapshot, against the previous snapshot."""
    per = gaps.groupBy(*K).agg(F.max("gap").alias("max_gap"))
    w = Window.partitionBy("db").orderBy("snapshot_id")
    prev = F.lag("max_gap").over(w)
    df = per.withColumn("prev_max_gap", prev)
    trend = (F.when(F.col("prev_max_gap").isNull(), F.lit(None).cast("string"))
             .when(F.col("max_gap") > F.col("prev_max_gap"), "worse")
             .when(F.col("max_gap") < F.col("prev_max_gap"), "better").otherwise("same"))
    return df.select(*K, "max_gap", "prev_max_gap", trend.alias("trend"))


def archive_rate_anomaly(archived_log: DataFrame, z_min: float = 3.0, days: int = 7
                         ) -> DataFrame:
    """Days whose archived redo volume is more than ``z_min`` standard deviations
    above the mean of the ``days`` days before it (calendar days, gaps as 0)."""
    logs = archived_log.filter((F.col("dest_id") == 1) & F.col("completion_time").isNotNull())
    daily = logs.groupBy(*K, F.to_date("completion_time").alias("day")).agg(
        (F.sum(F.col("blocks") * F.col("block_size")) / GB).alias("size_gb"))
    span = daily.groupBy(*K).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select(*K, F.explode(F.sequence("d0", "d1")).alias("day"))
    full = (calendar.join(daily, [*K, "day"], "left")
            .withColumn("size_gb", F.coalesce("size_gb", F.lit(0.0))))
    w = Window.partitionBy(*K).orderBy("day").rowsBetween(-days, -1)
    df = (full.withColumn("_n", F.count(F.lit(1)).over(w))
          .withColumn("mean_gb", F.avg("size_gb").over(w))
          .withColumn("sd_gb", F.stddev_pop("size_gb").over(w))
          .filter((F.col("_n") == days) & (F.col("sd_gb") > 0))
          .withColumn("z", (F.col("size_gb") - F.col("mean_gb")) / F.col("sd_gb")))
    return df.filter(F.col("z") > z_min).select(*K, "day", "size_gb", "mean_gb", "sd_gb", "z")


#: Report routes a database can receive its global reports under.
ROLE_LABELS = ("operating", "reporting", "archiving")


def database_role_label(databases: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Label each database by its name for routing global reports.

    ``labels`` maps a database name (exact text) to ``operating``,
    ``reporting`` or ``archiving``; it belongs to the site's topology, not to
    code. Unlisted names are ``unknown``.
    """
    bad = set(labels.values()) - set(ROLE_LABELS)
    if bad:
        raise ValueError(f"unknown labels: {sorted(bad)}")
    names = first_instance(databases).select(*K, "name")
    if labels:
        mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
        label = F.coalesce(F.element_at(mapping, F.col("name")), F.lit("unknown"))
    else:
        label = F.lit("unknown")
    return names.select(*K, "name", label.alias("role_label"),
                        F.concat(label, F.when(label == "unknown", "_db").otherwise("_instance"),
                                 F.lit("_archivelogswitch_19c.csv")).alias(
                            "report_file"))


def backup_recency(backup_jobs: DataFrame, databases: DataFrame) -> DataFrame:
    """Per database, snapshot and input type: the end of the last job that
    completed (status exactly ``COMPLETED``) by collection time, hours since
    then, and how many jobs started after it (retries and failures since the
    last success). Input types with no success in the export have null times
    and count every job."""
    jobs = backup_jobs.join(collection_times(databases), K, "inner").filter(
        F.col("start_time") <= F.col("as_of"))
    ok = (F.col("status") == "COMPLETED") & F.col("end_time").isNotNull() & (
        F.col("end_time") <= F.col("as_of"))
    last = jobs.groupBy(*K, "input_type").agg(
        F.max("as_of").alias("as_of"),
        F.max(F.when(ok, F.col("end_time"))).alias("last_success_end"),
        F.max(F.when(ok, F.col("start_time"))).alias("_last_start"),
        F.count(F.lit(1)).alias("_jobs"))
    after = (jobs.join(last.select(*K, "input_type", "_last_start"), [*K, "input_type"])
             .groupBy(*K, "input_type").agg(F.count_if(
                 F.col("_last_start").isNull() | (F.col("start_time") > F.col("_last_start")))
                 .alias("attempts_since_success")))
    hours = F.timestamp_diff("MICROSECOND", F.col("last_success_end"), F.col("as_of")) / 3.6e9
    return last.join(after, [*K, "input_type"]).select(
        *K, "input_type", "last_success_end", F.round(hours, 2).alias("hours_since_success"),
        F.col("attempts_since_success").cast("long"))
