"""Alert-log mining: blocks, windows, notable events, digests and fleet rollups.

A block opens at a stamp line (ISO ``yyyy-MM-ddTHH:mm:ss`` or legacy
``Tue Jan  6 14:22:33 2026``) and holds the lines up to the next stamp.

Scale: assigning lines to blocks needs the last stamp at or before each line.
A window over a whole log would put one log on one task, so lines are cut into
chunks of ``chunk_lines`` consecutive line numbers. A running window inside
each chunk finds local stamps; a per-chunk summary (one row per chunk)
carries the last stamp and the stamp count of all earlier chunks. Window
partitions stay bounded however long a log grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleethealth.functions.expr import strip_ws
from fleethealth.sources.alert_lines import chunk_of

ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
LEGACY_STAMP = r"^(\p{L}{3}) (\p{L}{3})  ?([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([0-9]{4})"
LEGACY_STRICT = r"^\p{L}{3} \p{L}{3}  ?[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4}"

#: Keywords that make a block notable, tested on the upper-cased message.
NOTABLE_KEYWORDS = ("ORA-", "WARNING", "FATAL NI")
#: Case-sensitive markers that drop a block; ``ORA-0`` hides every zero-padded code.
IGNORE_MARKERS = ("ORA-0", "completed successfully", "LICENSE_SESSIONS_WARNING")

MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

BLOCK_COLS = ["log_path", "block_no", "stamp_line_no", "stamp", "block_time", "message"]


def is_stamp(text: Column) -> Column:
    return text.rlike(ISO_STAMP) | text.rlike(LEGACY_STRICT)


def stamp_time(stamp: Column) -> Column:
    """Wall-clock time of a stamp line; null when it is not a real date-time.

    ISO: the first 19 characters (fraction and offset ignored). Legacy: month,
    day, time and year (the weekday is not checked).
    """
    iso = F.regexp_replace(F.substring(stamp, 1, 19), "T", " ")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                                F.upper(F.regexp_extract(stamp, LEGACY_STAMP, 2)))
    legacy = F.concat(
        F.regexp_extract(stamp, LEGACY_STAMP, 5), F.lit("-"),
        F.lpad(month_no.cast("string"), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(stamp, LEGACY_STAMP, 3), 2, "0"), F.lit(" "),
        F.regexp_extract(stamp, LEGACY_STAMP, 4))
    text = (F.when(stamp.rlike(ISO_STAMP), iso)
            .when(stamp.rlike(LEGACY_STRICT) & (month_no > 0), legacy))
    # Year 0 exists in Spark's proleptic calendar but is not a real date.
    return F.when(~F.substring(text, 1, 4).eqNullSafe(F.lit("0000")),
                  text.try_cast("timestamp_ntz"))


def window_bounds(start: str, end: str) -> tuple[Column, Column]:
    """``start`` 00:00:00 and the midnight after ``end``."""
    return (F.to_date(F.lit(start)).cast("timestamp_ntz"),
            F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp_ntz"))


def _numbered_lines(lines: DataFrame, chunk_lines: int,
                    period: tuple[str, str] | None = None) -> DataFrame:
    """Stripped non-empty lines with ``block_no`` (rank of the governing stamp)
    and ``is_stamp``; lines before a log's first stamp have a null ``block_no``.

    With ``period`` (first and last day) only the lines of blocks timed in it are kept.
    """
    chunk = F.col("chunk") if "chunk" in lines.columns else chunk_of(F.col("line_no"), chunk_lines)
    df = (lines.select("log_path", "line_no", strip_ws(F.col("line")).alias("text"),
                       chunk.alias("chunk"))
          .filter(F.length("text") > 0)
          .withColumn("is_stamp", is_stamp(F.col("text"))))
    w_in = (Window.partitionBy("log_path", "chunk").orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("local_rank", F.count(F.when(F.col("is_stamp"), 1)).over(w_in))
    stamp = F.when(F.col("is_stamp"), F.col("text"))
    chunks = df.groupBy("log_path", "chunk").agg(
        F.count(F.when(F.col("is_stamp"), 1)).alias("n_stamps"),
        F.max_by(stamp, F.when(F.col("is_stamp"), F.col("line_no"))).alias("last_stamp"))
    w_c = (Window.partitionBy("log_path").orderBy("chunk")
           .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("log_path", "chunk",
                           F.coalesce(F.sum("n_stamps").over(w_c), F.lit(0)).alias("carry"),
                           F.last("last_stamp", ignorenulls=True).over(w_c).alias("carried_stamp"))
    if period:
        df = df.withColumn("local_stamp", F.last(stamp, ignorenulls=True).over(w_in))
    df = df.join(chunks, ["log_path", "chunk"], "inner")
    if period:
        lo, hi = window_bounds(*period)
        time = stamp_time(F.coalesce("local_stamp", "carried_stamp"))
        df = df.filter((time >= lo) & (time < hi))
    block_no = F.col("carry") + F.col("local_rank")
    return df.select("log_path", "line_no", "text", "is_stamp",
                     F.when(block_no > 0, block_no).alias("block_no"))


CHUNK_LINES = 1 << 16


def stamp_blocks(lines: DataFrame, chunk_lines: int = CHUNK_LINES,
                 period: tuple[str, str] | None = None) -> DataFrame:
    """Every stamp line with its block: ``block_no, stamp_line_no, stamp,
    block_time, message, body_lines`` (blocks with no body included).

    ``lines`` are ordered lines (one copy per line); when they carry the
    ``chunk`` column of ``chunked_line_order`` that partitioning is reused.
    With ``period`` (first and last day) messages are built for its blocks only.
    """
    df = _numbered_lines(lines, chunk_lines, period).filter(F.col("block_no").isNotNull())
    body = F.when(~F.col("is_stamp"), F.struct("line_no", "text"))
    agg = df.groupBy("log_path", "block_no").agg(
        F.min(F.when(F.col("is_stamp"), F.col("line_no"))).alias("stamp_line_no"),
        F.max(F.when(F.col("is_stamp"), F.col("text"))).alias("stamp"),
        F.array_sort(F.collect_list(body)).alias("_body"))
    return agg.select(
        "log_path", F.col("block_no").cast("long"), "stamp_line_no", "stamp",
        stamp_time(F.col("stamp")).alias("block_time"),
        F.array_join(F.transform("_body", lambda s: s["text"]), "\n").alias("message"),
        F.size("_body").cast("long").alias("body_lines"))


def alert_blocks(lines: DataFrame, chunk_lines: int = CHUNK_LINES,
                 period: tuple[str, str] | None = None) -> DataFrame:
    """Blocks with a non-empty message, from ordered lines (``alert_line_order``);
    with ``period``, those timed from its first through its last day."""
    return stamp_blocks(lines, chunk_lines, period).filter(F.col("body_lines") > 0).select(*BLOCK_COLS)


def bad_stamps(lines: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Stamp lines whose time does not parse, with their block's body line count."""
    return (stamp_blocks(lines, chunk_lines).filter(F.col("block_time").isNull())
            .select("log_path", F.col("stamp_line_no").alias("line_no"), "stamp", "body_lines"))


def alert_window(blocks: DataFrame, start: str, end: str) -> DataFrame:
    """Blocks timed from ``start`` 00:00:00 through ``end`` 23:59:59.999999."""
    lo, hi = window_bounds(start, end)
    return blocks.filter((F.col("block_time") >= lo) & (F.col("block_time") < hi))


def notable(message: Column, keywords: Sequence[str] = NOTABLE_KEYWORDS,
            ignore: Sequence[str] = IGNORE_MARKERS) -> Column:
    up = F.upper(message)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | up.contains(k)
    for m in ignore:
        hit = hit & ~message.contains(m)
    return hit


def alert_notable(blocks: DataFrame, keywords: Sequence[str] = NOTABLE_KEYWORDS,
                  ignore: Sequence[str] = IGNORE_MARKERS) -> DataFrame:
    """Blocks carrying a keyword (upper-cased test) and none of the ignore markers
    (case-sensitive test)."""
    return blocks.filter(notable(F.col("message"), keywords, ignore))


def alert_digest(events: DataFrame, bucket_blocks: int = 4096) -> DataFrame:
    """Per log and exact message: occurrences and stamps joined by ``' | '`` in
    block order.

    Stamps are first joined per bucket of ``bucket_blocks`` consecutive blocks
    (partial aggregation), then the bucket strings are joined in order, so a
    very frequent message never sorts all its stamps in one array.
    """
    part = (events.withColumn("_bucket", F.floor(F.col("block_no") / bucket_blocks))
            .groupBy("log_path", "message", "_bucket")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(
                     F.struct("block_no", "stamp"))), lambda s: s["stamp"]), " | ").alias("t")))
    return (part.groupBy("log_path", "message")
            .agg(F.sum("n").alias("occurrences"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "t"))),
                                          lambda s: s["t"]), " | ").alias("timestamps"))
            .select("log_path", "message", F.col("occurrences").cast("long"), "timestamps"))


def db_of_path(path: Column) -> Column:
    """Database unique name from ``.../diag/rdbms/<db>/...``, lower case."""
    return F.lower(F.regexp_extract(path, r"/rdbms/([^/]+)", 1))


def ora_codes(message: Column) -> Column:
    """Distinct ``ORA-n`` codes of a message, numbers without leading zeros."""
    nums = F.regexp_extract_all(F.upper(message), F.lit(r"ORA-([0-9]+)"), 1)
    return F.array_distinct(F.transform(
        nums, lambda n: F.concat(F.lit("ORA-"), F.regexp_replace(n, r"^0+(?=[0-9])", ""))))


def alert_ora_daily(events: DataFrame) -> DataFrame:
    """Notable blocks per database, day and error code (null code: none)."""
    timed = events.filter(F.col("block_time").isNotNull())
    df = timed.select("log_path", db_of_path(F.col("log_path")).alias("db"),
                      F.to_date("block_time").alias("day"),
                      F.explode_outer(ora_codes(F.col("message"))).alias("code"))
    return df.groupBy("db", "day", "code").agg(
        F.count(F.lit(1)).alias("blocks"), F.countDistinct("log_path").alias("logs"))


def template_of(message: Column) -> Column:
    return F.regexp_replace(message, "[0-9]+", "#")


def log_hosts(lines: DataFrame) -> DataFrame:
    """Distinct ``(log_path, host)`` pairs of alert lines."""
    return lines.select("log_path", "host").distinct()


def alert_message_templates(events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Notable messages with digit runs masked as ``#``, counted across the fleet."""
    t = events.withColumn("template", template_of(F.col("message")))
    per = t.groupBy("template").agg(
        F.count(F.lit(1)).alias("blocks"), F.countDistinct("log_path").alias("logs"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"))
    h = (t.select("template", "log_path").distinct().join(hosts, "log_path")
         .groupBy("template").agg(F.countDistinct("host").alias("hosts")))
    return (per.join(h, "template", "left")
            .select("template", "blocks", "logs",
                    F.coalesce("hosts", F.lit(0)).cast("long").alias("hosts"),
                    "first_time", "last_time"))


def alert_top_templates(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent notable templates with their block counts.

    Counts are exact (a partial aggregate per template, then a distributed
    top-k), which is within any stated error bound.
    """
    counts = (events.groupBy(template_of(F.col("message")).alias("template"))
              .agg(F.count(F.lit(1)).alias("est_blocks")))
    top_rows = counts.orderBy(F.desc("est_blocks"), F.asc("template")).limit(top)
    w = Window.orderBy(F.desc("est_blocks"), F.asc("template"))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "template",
                           "est_blocks")


def alert_distinct_codes_approx(events: DataFrame, hosts: DataFrame, rsd: float = 0.01
                                ) -> DataFrame:
    """Approximate distinct error codes per host (HyperLogLog++, ``rsd`` error)."""
    codes = events.select("log_path", F.explode_outer(ora_codes(F.col("message"))).alias("code"))
    return (codes.distinct().join(hosts, "log_path").groupBy("host")
            .agg(F.approx_count_distinct("code", rsd).alias("est_codes")))


def alert_incidents(events: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Notable blocks of a log grouped into incidents split by quiet gaps longer
    than ``gap_minutes``.

    Windows run per log and hour, so a log with a huge share of notable
    blocks still spreads over many tasks; the previous block time and the
    number of incidents begun in earlier hours are carried in from
    one-row-per-hour summaries.
    """
    timed = (events.filter(F.col("block_time").isNotNull())
             .withColumn("_day", F.date_trunc("hour", F.col("block_time"))))
    w_in = Window.partitionBy("log_path", "_day").orderBy("block_time", "block_no")
    run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("log_path").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    last = (timed.groupBy("log_path", "_day").agg(F.max("block_time").alias("_last"))
            .select("log_path", "_day", F.max("_last").over(before).alias("_carry_time")))
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    prev = F.coalesce(F.lag("block_time").over(w_in), F.col("_carry_time"))
    flagged = (timed.join(last, ["log_path", "_day"])
               .withColumn("_start", F.when(prev.isNull() | (F.col("block_time") > prev + gap), 1)
                           .otherwise(0)))
    starts = (flagged.groupBy("log_path", "_day").agg(F.sum("_start").alias("_n"))
              .select("log_path", "_day",
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry_n")))
    df = (flagged.join(starts, ["log_path", "_day"])
          .withColumn("incident_no", F.col("_carry_n") + F.sum("_start").over(run))
          .withColumn("_codes", ora_codes(F.col("message"))))
    return df.groupBy("log_path", "incident_no").agg(
        F.min("block_time").alias("start_time"), F.max("block_time").alias("end_time"),
        F.count(F.lit(1)).alias("blocks"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_codes")))).alias("codes"),
        F.min_by("message", F.struct("block_time", "block_no")).alias("first_message"),
    ).select("log_path", F.col("incident_no").cast("long"), "start_time", "end_time",
             "blocks", "codes", "first_message")


def alert_shipping_lag(shipped: DataFrame, blocks: DataFrame, lines: DataFrame,
                       late_seconds: int = 3600, chunk_lines: int = 1 << 16) -> DataFrame:
    """Per host: rows shipped, distinct lines, resends, and how late lines arrive
    against their block's time (late count, maximum, exact 99th percentile).

    The percentile is taken from counts per whole-second delay, not from all
    delays of a host, so a host sending a third of the fleet's lines needs no
    more memory than its number of distinct delays.
    """
    per_line = (shipped.groupBy("host", "log_path", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("shipped_at").alias("first_at")))
    member = (_numbered_lines(lines, chunk_lines).filter(F.col("block_no").isNotNull())
              .select("log_path", "line_no", "block_no"))
    times = blocks.select("log_path", "block_no", "block_time").filter(
        F.col("block_time").isNotNull())
    # Wall-clock difference of two zone-less times (no session-zone cast).
    micros = F.timestamp_diff("MICROSECOND", F.col("block_time"), F.col("first_at"))
    # Left joins keep every line of every host, so the counts and the delays
    # below read one shared per-line aggregate (one scan, one shuffle).
    joined = (per_line.join(member, ["log_path", "line_no"], "left")
              .join(times, ["log_path", "block_no"], "left")
              .select("host", "copies", micros.alias("delay_us")))
    # One histogram row per host and whole-second delay (null: no timed
    # block), carrying copies, lines and exact late counts; every per-host
    # figure is a sum or an order statistic over it. Whole seconds are rounded
    # down, so maximum and percentile of the floored values are the floored
    # exact ones; the late test uses the exact microsecond delay.
    hist = (joined.groupBy("host", F.floor(F.col("delay_us") / 1_000_000).alias("delay"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("delay_us") > late_seconds * 1_000_000).alias("late")))
    timed = F.when(F.col("delay").isNotNull(), F.col("lines")).otherwise(0)
    w = Window.partitionBy("host").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy("host")
    hist = (hist.withColumn("cum", F.sum(timed).over(w))
            .withColumn("total", F.sum(timed).over(wt)))
    p99 = F.min(F.when(F.col("delay").isNotNull() & (F.col("cum") * 100 >= F.col("total") * 99),
                       F.col("delay")))
    return hist.groupBy("host").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("lines").cast("long").alias("lines"),
        (F.sum("rows") - F.sum("lines")).cast("long").alias("resent"),
        F.sum("late").cast("long").alias("late_lines"),
        F.max("delay").cast("long").alias("max_delay_s"), p99.cast("long").alias("p99_delay_s"))


def alert_error_trend(events: DataFrame) -> DataFrame:
    """Notable blocks per database, week (Monday) and error code against the
    previous week: ``new`` (none the week before), ``rising``, ``falling`` or
    ``steady``. Blocks without a code count under a null code."""
    daily = alert_ora_daily(events)
    weekly = (daily.groupBy("db", F.date_trunc("week", F.col("day")).cast("date").alias("week"),
                            "code")
              .agg(F.sum("blocks").alias("blocks")))
    prev = weekly.select(F.col("db").alias("p_db"), F.date_add("week", 7).alias("p_week"),
                         F.col("code").alias("p_code"), F.col("blocks").alias("prev_blocks"))
    key = [F.col("db") == F.col("p_db"), F.col("week") == F.col("p_week"),
           F.col("code").eqNullSafe(F.col("p_code"))]
    df = weekly.join(prev, key, "left").select(
        "db", "week", "code", F.col("blocks").cast("long"),
        F.coalesce(F.col("prev_blocks"), F.lit(0)).cast("long").alias("prev_blocks"))
    trend = (F.when(F.col("prev_blocks") == 0, "new")
             .when(F.col("blocks") > F.col("prev_blocks"), "rising")
             .when(F.col("blocks") < F.col("prev_blocks"), "falling").otherwise("steady"))
    return df.withColumn("trend", trend)
