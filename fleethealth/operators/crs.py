"""Cluster resource status out of ``crsctl`` captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE = "(ONLINE|OFFLINE|INTERMEDIATE|UNKNOWN)"
#: The target and actual state, as two neighbouring whole words, and the rest of the line.
STATE_PAIR = rf"(?s)(?<![^ \t\r]){STATE}[ \t\r]+{STATE}(?![^ \t\r])(.*)"
FIRST_WORD = r"^[^ \t\r]+"


def cluster_resource_status(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Target and actual state of every cluster resource per snapshot and server.

    A resource's name stands at the start of the latest line that isn't
    indented. Each capture is parsed within its row, so only the short status
    rows leave it.
    """
    lines = F.transform(F.split("content", "\n"), lambda text, i: F.struct(
        (i + 1).cast("long").alias("line_no"), text.alias("text"),
        F.regexp_extract(text, FIRST_WORD, 0).alias("word")))
    captures = (files.filter(F.substring_index("file_path", "/", -1) == "crs.txt")
                .select("file_path", lines.alias("lines"))
                .withColumn("heads", F.filter("lines", lambda s: s["word"] != "")))
    status = F.transform(
        F.filter("lines", lambda s: s["text"].rlike(STATE_PAIR)),
        lambda s: F.struct(s["line_no"].alias("line_no"), s["text"].alias("text"), F.try_element_at(
            F.filter("heads", lambda h: h["line_no"] <= s["line_no"]), F.lit(-1))["word"].alias("resource")))
    part = lambda n: F.regexp_extract("text", STATE_PAIR, n)
    rows = captures.select("file_path", F.inline(status)).select(
        "file_path", "line_no", "resource", part(1).alias("target"), part(2).alias("state"),
        F.nullif(F.btrim(part(3), F.lit(" \t\r")), F.lit("")).alias("details"))
    down = (F.col("target") == "ONLINE") & (F.col("state") != "ONLINE")
    return rows.join(catalog.filter(F.col("kind") == "crs"), "file_path").select(
        "site", "snapshot_id", "server", "line_no", "resource", "target", "state", "details",
        down.alias("down"))
