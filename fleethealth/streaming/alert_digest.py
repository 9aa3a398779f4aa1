"""Running digest of notable alert-log blocks while lines arrive.

Logs are cut into ranges of line numbers, and the stream's state holds the lines
of each range. A micro-batch reads and writes the ranges that its lines fall
into, nothing else. What it learned about them goes to a store of pieces: the
notable blocks inside the range, and the texts at its two ends, whose blocks may
go on in the ranges beside it. The digest is put together from the latest pieces
of every range when it is read.

* A line that arrives twice, or again after a restart, finds itself in the state
  and counts once; the earliest shipped copy stays.
* A late line is put into its place, and its range is read anew, so it joins its
  block or even splits one.
* A batch that runs again after a stop overwrites its own pieces.

Only the state grows with all lines ever seen. It is kept on disk, in Spark's
RocksDB store, unless the session names another store in
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.window import Window

from fleethealth.functions.expr import strip_ws
from fleethealth.operators import alerts as al
from fleethealth.sources.exports import SCHEMAS

RANGE_LINES = 1024
RANGE = ["log_path", "range_no"]
LINES = "log_path string, range_no long, line_no long, line string"
STATE = "line_no array<long>, copy array<struct<shipped_at: string, line: string, host: string>>"
STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
PIECES = ("log_path string, range_no long, piece_no long, stamp_line_no long, stamp string, message string, "
          "last boolean, batch long")


def digest_of(blocks: DataFrame) -> DataFrame:
    """Digest of notable blocks: occurrences, first and last time, and the stamp of the latest block."""
    return al.alert_notable(blocks).groupBy("log_path", "message").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"),
        F.max_by("stamp", F.col("stamp_line_no")).alias("last_stamp"))


def running_digest(lines: DataFrame) -> DataFrame:
    """The same digest over all ordered lines at once, with no date window."""
    return digest_of(al.alert_blocks(lines))


def merged_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put arriving lines into their range and hand on all lines of the range, one copy each."""
    held = dict(zip(state.get[0], map(tuple, state.get[1]))) if state.exists else {}
    for batch in batches:
        for line_no, *copy in zip(batch["line_no"], batch["shipped_at"], batch["line"], batch["host"]):
            held[line_no] = min(held.get(line_no, tuple(copy)), tuple(copy))
    order = sorted(held)
    state.update((order, [held[n] for n in order]))
    yield pd.DataFrame({"log_path": key[0], "range_no": key[1], "line_no": order, "line": [held[n][1] for n in order]})


def range_pieces(lines: DataFrame) -> DataFrame:
    """Cut each range at its stamp lines. Piece 0 is what stands before the first of them.

    Of the pieces inside a range only notable ones are kept; the first and the last always are.
    """
    text = strip_ws(F.col("line"))
    so_far = Window.partitionBy(*RANGE).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (lines.select(*RANGE, "line_no", text.alias("text")).withColumn("is_stamp", al.is_stamp(F.col("text")))
            .withColumn("piece_no", F.count_if("is_stamp").over(so_far)))
    body = F.when(~F.col("is_stamp") & (F.length("text") > 0), F.struct("line_no", "text"))
    pieces = rows.groupBy(*RANGE, "piece_no").agg(
        F.max(F.when(F.col("is_stamp"), F.col("line_no"))).alias("stamp_line_no"),
        F.max(F.when(F.col("is_stamp"), F.col("text"))).alias("stamp"),
        F.array_join(F.transform(F.array_sort(F.collect_list(body)), lambda s: s["text"]), "\n").alias("message"))
    last = F.col("piece_no") == F.max("piece_no").over(Window.partitionBy(*RANGE))
    return pieces.withColumn("last", last).where(F.col("last") | (F.col("piece_no") == 0) | al.notable(F.col("message")))


def write_pieces(store: str):
    """The ``foreachBatch`` function that keeps the pieces of the ranges a batch has touched."""
    def run(lines: DataFrame, batch_id: int) -> None:
        range_pieces(lines).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{store}/pieces/{batch_id}")
    return run


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk. What the session has set itself stays."""
    unset = {k: v for k, v in STORE_CONF.items() if spark.conf.get(k, None) is None}
    for k, v in unset.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in unset:
            spark.conf.unset(k)


def start_alert_digest_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                              range_lines: int = RANGE_LINES, files_per_batch: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Start the digest stream over shipped-line Parquet files in ``source``.

    ``store`` holds the pieces; ``checkpoint`` is the stream's checkpoint folder
    with its state, and both belong to one ``range_lines``. With
    ``available_now`` the stream processes what has arrived and stops, which
    suits scheduled runs.
    """
    stream = (spark.readStream.schema(SCHEMAS["alert_lines"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
              .select("log_path", F.floor(F.col("line_no") / range_lines).alias("range_no"), "line_no", "line", "host",
                      F.coalesce(F.col("shipped_at").cast("string"), F.lit("")).alias("shipped_at")))
    merged = stream.groupBy(*RANGE).applyInPandasWithState(merged_lines, LINES, STATE, "update", "NoTimeout")
    writer = merged.writeStream.outputMode("update").foreachBatch(write_pieces(store)).option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def stored_blocks(pieces: DataFrame) -> DataFrame:
    """Blocks from the latest pieces of every range: texts at the ends of ranges are joined, two rows per range."""
    newest = F.max("batch").over(Window.partitionBy(*RANGE))
    pieces = pieces.withColumn("newest", newest).where("batch = newest")
    ends = F.col("last") | (F.col("piece_no") == 0)
    so_far = Window.partitionBy("log_path").orderBy("range_no", "piece_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (pieces.where(ends).withColumn("block", F.last("stamp_line_no", ignorenulls=True).over(so_far)).where("block is not null")
              .groupBy("log_path", "block").agg(F.max("stamp").alias("stamp"), F.array_sort(F.collect_list(
                  F.when(F.length("message") > 0, F.struct("range_no", "piece_no", "message")))).alias("texts"))
              .select("log_path", F.col("block").alias("stamp_line_no"), "stamp", F.array_join("texts.message", "\n").alias("message")))
    blocks = joined.unionByName(pieces.where(~ends).select(joined.columns))
    return blocks.withColumn("block_time", al.stamp_time(F.col("stamp")))


def read_digest(spark: SparkSession, store: str) -> DataFrame:
    """The current digest of a store."""
    pieces = spark.read.schema(PIECES).option("recursiveFileLookup", "true").parquet(f"{store}/pieces")
    return digest_of(stored_blocks(pieces))
