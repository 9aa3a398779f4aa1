"""Instance, session and lock checks over ``databases``, ``instances`` and
``sessions`` exports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.functions.expr import trim_zero_fraction
from fleethealth.operators.recovery import first_instance

K = ["snapshot_id", "db"]
KI = ["snapshot_id", "db", "inst_id"]


def instance_uptime(databases: DataFrame, instances: DataFrame) -> DataFrame:
    """Database name, role, log and open mode beside each instance's host, logins
    and startup time."""
    dbs = first_instance(databases).select(*K, "name", "db_unique_name", "database_role",
                                           "log_mode", "open_mode")
    return instances.join(dbs, K, "inner").select(
        *K, "name", "db_unique_name", "database_role", "log_mode", "open_mode", "inst_id",
        "instance_name", "host_name", "logins",
        F.date_format("startup_time", "dd-MM-yyyy HH:mm:ss").alias("startup_text"))


def blocked_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions blocked by another session, with the blocker and the wait."""
    return sessions.filter(F.col("blocking_session").isNotNull()).select(
        *KI, "blocking_session", "sid", "serial_no", "username", "wait_class",
        "seconds_in_wait")


def blocked_sql(sessions: DataFrame, sqlarea: DataFrame | None = None) -> DataFrame:
    """Blocked sessions with blocker, SQL id, minutes since the last call, logon
    time, wait event and SQL text, longest waiting first.

    ``sqlarea`` (``snapshot_id, db, inst_id, address, sql_text``) supplies the
    text when it was exported; without it ``sql_text`` is null.
    """
    blocked = sessions.filter(F.col("blocking_session").isNotNull())
    if sqlarea is not None:
        blocked = blocked.join(
            sqlarea.withColumnRenamed("address", "sql_address"), [*KI, "sql_address"], "left")
    else:
        blocked = blocked.withColumn("sql_text", F.lit(None).cast("string"))
    return blocked.select(
        *KI, "blocking_session", "sid", "serial_no", "sql_id",
        F.round(F.col("last_call_et") / 60, 2).alias("minutes_since_call"),
        "logon_time", "event", "sql_text").orderBy(F.desc_nulls_first("minutes_since_call"))


def idle_label(seconds: F.Column) -> F.Column:
    """Readable idle time: seconds, minutes, hours or days, rounded half away from
    zero, printed without a trailing ``.0`` or grouping."""
    s = seconds.cast("decimal(20,0)")
    mins = F.round(s / 60, 0).cast("decimal(20,0)").cast("string")
    hours = trim_zero_fraction(F.round(s / 3600, 1).cast("decimal(20,1)").cast("string"))
    days = trim_zero_fraction(F.round(s / 86400, 1).cast("decimal(20,1)").cast("string"))
    return (F.when(seconds < 60, F.concat(seconds.cast("string"), F.lit(" Seconds")))
            .when(seconds < 3600, F.concat(mins, F.lit(" Minutes")))
            .when(seconds < 86400, F.concat(hours, F.lit(" Hour(s)")))
            .otherwise(F.concat(days, F.lit(" Day(s)"))))


def inactive_sessions(sessions: DataFrame) -> DataFrame:
    """Inactive sessions holding a server process, with an idle-time label, longest idle first."""
    idle = sessions.filter((F.col("status") == "INACTIVE") & F.col("paddr").isNotNull())
    # Sorted first: a sort reads its input twice, and the labels are made once this way.
    return idle.orderBy(F.desc("last_call_et")).select(
        *KI, "sid", "serial_no", "username",
        F.upper(F.date_format("logon_time", "dd-MMM-yyyy HH:mm:ss")).alias("logon_text"),
        "status", "machine", "port", "program", "last_call_et",
        idle_label(F.col("last_call_et")).alias("idle"))


def session_logon(sessions: DataFrame, sid: int = 1) -> DataFrame:
    """Logon time of session ``sid`` per instance."""
    return sessions.filter(F.col("sid") == sid).select(
        *KI, F.date_format("logon_time", "dd/MM/yyyy HH:mm:ss").alias("logon_text"))


def wait_time_quantiles_approx(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of wait seconds per wait class.

    ``percentile_approx`` keeps a bounded sketch per group, so a class holding
    a third of all sessions costs no more memory than a small one; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    active = sessions.filter((F.col("status") == "ACTIVE") & (F.col("wait_class") != "Idle"))
    q = F.percentile_approx("seconds_in_wait", [0.5, 0.95], accuracy)
    return (active.groupBy("snapshot_id", "wait_class")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("snapshot_id", "wait_class", "sessions",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95")))


def session_blocking_chains(sessions: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Resolve each blocked session to the root of its blocking chain.

    Pointer doubling: every round each blocked session jumps to where its
    current target points, doubling the links covered, so a chain of length
    n resolves in about log2(n) self-joins on the instance key, with no
    per-instance collection. A session whose link count exceeds the number of
    blocked sessions in its instance must revisit one: it is in a cycle.
    """
    edges = (sessions.filter(F.col("blocking_session").isNotNull())
             .select(*KI, "sid", F.col("blocking_session").alias("anc"))
             .dropDuplicates([*KI, "sid"]))
    sizes = edges.groupBy(*KI).agg(F.count(F.lit(1)).alias("n"))
    state = edges.withColumn("depth", F.lit(1).cast("long")).join(sizes, KI)
    blocked_keys = edges.select(*KI, F.col("sid").alias("anc"))
    rounds, held = 0, []
    while True:
        # Rows whose target is itself blocked and still within reach keep jumping.
        step = state.alias("a").join(
            state.select(*KI, F.col("sid").alias("anc"), F.col("anc").alias("anc2"),
                         F.col("depth").alias("depth2")).alias("b"),
            [*KI, "anc"], "left")
        moving = F.col("anc2").isNotNull() & (F.col("depth") <= F.col("n"))
        nxt = step.select(
            *KI, "sid", F.when(moving, F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("depth") + F.col("depth2")).otherwise(F.col("depth"))
            .alias("depth"), "n",
            moving.alias("_moved"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            from fleethealth.session import checkpoint_dir
            checkpoint_dir(nxt.sparkSession)
            nxt = nxt.checkpoint()
        else:
            nxt = nxt.cache()
        still = nxt.filter("_moved").limit(1).count()
        if still:  # every row of the new round is needed before the old one can go
            nxt.count()
        held.append(nxt)
        if len(held) > 1 and still:
            held.pop(0).unpersist()
        state = nxt.drop("_moved")
        if still == 0:
            break
    resolved = state.join(blocked_keys.withColumn("_blocked", F.lit(True)), [*KI, "anc"], "left")
    in_cycle = F.col("_blocked").isNotNull()
    return resolved.select(
        *KI, "sid",
        F.when(in_cycle, F.lit(None).cast("long")).otherwise(F.col("anc")).alias("root_sid"),
        F.when(in_cycle, F.lit(None).cast("int")).otherwise(F.col("depth").cast("int"))
        .alias("depth"),
        in_cycle.alias("in_cycle"))


def chain_heads(chains: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions at the head of blocking chains, how many wait ``behind`` each, and the ``longest`` wait in seconds."""
    waits = sessions.select(*KI, "sid", "seconds_in_wait")
    return (chains.filter(~F.col("in_cycle")).join(waits, [*KI, "sid"]).groupBy(*KI, "root_sid")
            .agg(F.count(F.lit(1)).alias("behind"), F.max("seconds_in_wait").alias("longest")))


def statement_shape(text: F.Column) -> F.Column:
    """SQL text without its literals: quoted texts and numbers become ``?``, white space
    runs one space, ASCII letters upper case. An unclosed quote runs to the end."""
    # Each quoted part becomes one quote. Parts that touch were one text with a doubled quote in it.
    text = F.regexp_replace(F.regexp_replace(text, r"'[^']*('|\z)", "'"), "'+", "?")
    text = F.regexp_replace(text, r"(?<![A-Za-z0-9_:$#.])[0-9]+(\.[0-9]+)?", "?")
    text = F.btrim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def blocking_statements(chains: DataFrame, sessions: DataFrame, session_sql: DataFrame) -> DataFrame:
    """Statements at the head of blocking chains across the fleet, alike but for their
    literals, with how many sessions wait behind them and how long.

    ``session_sql`` has the ``sql_text`` of sessions by snapshot, database,
    instance and ``sid``. Heads without a text share one row with a null statement.
    """
    texts = session_sql.select(*KI, F.col("sid").alias("root_sid"), statement_shape(F.col("sql_text")).alias("statement"))
    # Per database first, so that a statement which blocks everywhere isn't one large group.
    per_db = chain_heads(chains, sessions).join(texts, [*KI, "root_sid"], "left").groupBy(*K, "statement").agg(
        F.count(F.lit(1)).alias("roots"), F.sum("behind").alias("behind"), F.max("longest").alias("longest"))
    return per_db.groupBy("snapshot_id", "statement").agg(
        F.sum("roots").alias("roots"), F.count(F.lit(1)).alias("databases"), F.sum("behind").alias("waiting"),
        F.max("longest").alias("max_wait_s"))


def contended_objects(chains: DataFrame, sessions: DataFrame, locked: DataFrame,
                      objects: DataFrame) -> DataFrame:
    """Objects locked by the sessions at the head of blocking chains, with how many
    sessions wait behind those and how long.

    ``chains`` are the rows of ``session_blocking_chains``. Which lock a session
    waits for is not exported, so it counts for every object its root locks.
    """
    roots = chain_heads(chains, sessions).withColumnRenamed("root_sid", "session_id")
    held = locked.select(*KI, "session_id", "object_id").distinct().join(roots, [*KI, "session_id"])
    found = held.groupBy(*K, "object_id").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("behind").alias("waiting"),
        F.max("longest").alias("max_wait_s"))
    names = objects.select(*K, "object_id", "owner", "object_name", "object_type")
    return found.join(names, [*K, "object_id"], "left").select(
        *K, "object_id", "owner", "object_name", "object_type", "holders", "waiting", "max_wait_s")


#: Idle bands in the order of the idle label's units.
IDLE_BANDS = ("seconds", "minutes", "hours", "days")


def session_idle_trend(sessions: DataFrame) -> DataFrame:
    """Inactive sessions holding a process per database, snapshot and idle band
    (under a minute, an hour, a day, or longer) against the database's
    previous snapshot; bands absent in one of the two count 0. A growing
    ``days`` band points to leaked connections."""
    from pyspark.sql.window import Window
    idle = sessions.filter((F.col("status") == "INACTIVE") & F.col("paddr").isNotNull())
    s = F.col("last_call_et")
    band = (F.when(s < 60, "seconds").when(s < 3600, "minutes").when(s < 86400, "hours")
            .otherwise("days"))
    counts = idle.groupBy(*K, band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    snaps = sessions.select(*K).distinct()
    w = Window.partitionBy("db").orderBy("snapshot_id")
    pairs = snaps.withColumn("prev_snapshot", F.lag("snapshot_id").over(w))
    grid = pairs.withColumn("band", F.explode(F.array(*[F.lit(b) for b in IDLE_BANDS])))
    cur = counts.select(*K, "band", F.col("n").alias("sessions"))
    prev = counts.select("db", F.col("snapshot_id").alias("prev_snapshot"), "band",
                         F.col("n").alias("prev_sessions"))
    df = (grid.join(cur, [*K, "band"], "left").join(prev, ["db", "prev_snapshot", "band"], "left")
          .select(*K, "band", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                  F.when(F.col("prev_snapshot").isNotNull(),
                         F.coalesce("prev_sessions", F.lit(0))).cast("long").alias("prev_sessions")))
    return df.withColumn("change", F.col("sessions") - F.col("prev_sessions"))
