"""Analyst findings documents and alert annotations.

Findings are Markdown split into sections by ``TYPE: key`` delimiters (tip,
note, important, warning, caution). The delimiter is not anchored, so prose
such as ``note: see`` also starts a section; analysts keep that in mind when
writing prose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.functions.expr import strip_ws

DELIMITER = (r"(?i)[>\s]*(?:\*\*)?(tip|note|important|warning|caution):\s*([a-z0-9_\\]+)"
             r"(?:\*\*)?[>\s]*")

#: The fifteen report sections that look up a finding.
REPORT_KEYS = ("readme", "summary", "db_size", "tablespace", "control_file", "rman_backup",
               "data_guard", "invalid_objects", "log_switch", "asm", "fs_util", "crs", "lstnr",
               "awr_1", "awr_2")
NO_FINDING = "*(No findings recorded)*"
NO_DOCUMENT = "*(Document not found)*"
TEMPLATE_PATH = "templates/findings_template.md"


def _unwrap_bold(t: Column) -> Column:
    """Remove one enclosing ``**`` pair, then strip."""
    inner = F.when(F.length(t) >= 4, t.substr(F.lit(3), F.length(t) - 4)).otherwise(F.lit(""))
    return F.when(t.startswith("**") & t.endswith("**"), strip_ws(inner)).otherwise(t)


def clean_section(text: Column) -> Column:
    """Leading ``>`` and spaces off each line, strip, one enclosing ``**`` pair
    off, a leading rule of three or more ``-``, ``*`` or ``_`` off, strip."""
    t = strip_ws(F.regexp_replace(text, r"(?md)^[> ]+", ""))
    t = _unwrap_bold(t)
    t = F.regexp_replace(t, r"^\s*[-*_]{3,}\s*", "")
    return strip_ws(t)


def finding_sections(files: DataFrame) -> DataFrame:
    """Typed sections of every findings document; the last repeat of a key wins."""
    name = F.element_at(F.split("file_path", "/"), -1)
    parts = F.split("file_path", "/")
    is_template = F.col("file_path") == TEMPLATE_PATH
    docs = (files.filter((name == "findings.md") | is_template)
            .select("content",
                    F.when(is_template, "template").otherwise("snapshot").alias("source"),
                    F.when(~is_template, F.element_at(parts, 1)).alias("site"),
                    F.when(~is_template, F.substring_index(F.element_at(parts, 2), "_", 1))
                    .alias("snapshot_id")))
    types = F.regexp_extract_all("content", F.lit(DELIMITER), 1)
    keys = F.regexp_extract_all("content", F.lit(DELIMITER), 2)
    bodies = F.slice(F.split("content", DELIMITER), 2, 1 << 30)
    secs = docs.select("source", "site", "snapshot_id", F.posexplode(F.arrays_zip(
        types.alias("t"), keys.alias("k"), bodies.alias("b"))).alias("pos", "s"))
    secs = secs.select("source", "site", "snapshot_id", "pos",
                       F.lower(F.col("s.t")).alias("type"),
                       F.lower(F.regexp_replace(F.col("s.k"), r"\\", "")).alias("key"),
                       clean_section(F.col("s.b")).alias("content"))
    last = F.max_by(F.struct("type", "content"), F.col("pos"))
    return (secs.groupBy("source", "site", "snapshot_id", "key").agg(last.alias("v"))
            .select("source", "site", "snapshot_id", "key", "v.type", "v.content"))


def finding_lookup(files: DataFrame, sections: DataFrame, snapshots: DataFrame,
                   keys: tuple[str, ...] = REPORT_KEYS) -> DataFrame:
    """A finding for every report key of every ``(site, snapshot_id)``.

    The document is the snapshot's ``findings.md`` when present, else the
    template. A key the document lacks gets a hidden placeholder; with no
    document at all a visible "not found" placeholder is shown.
    """
    name = F.element_at(F.split("file_path", "/"), -1)
    parts = F.split("file_path", "/")
    own_docs = (files.filter(name == "findings.md")
                .select(F.element_at(parts, 1).alias("site"),
                        F.substring_index(F.element_at(parts, 2), "_", 1).alias("snapshot_id"))
                .distinct().withColumn("_own", F.lit(True)))
    key_list = F.array(*[F.lit(k) for k in keys])
    # The template's presence, as one row per report key, joins on the key.
    template_doc = (files.filter(F.col("file_path") == TEMPLATE_PATH)
                    .select(F.explode(key_list).alias("key")).distinct()
                    .withColumn("_tmpl", F.lit(True)))
    key_df = (snapshots.select("site", "snapshot_id").distinct()
              .withColumn("key", F.explode(key_list)))
    own = sections.filter(F.col("source") == "snapshot").select(
        "site", "snapshot_id", "key", F.col("type").alias("o_type"),
        F.col("content").alias("o_content"))
    tmpl = sections.filter(F.col("source") == "template").select(
        "key", F.col("type").alias("t_type"), F.col("content").alias("t_content"))
    df = (key_df.join(own_docs, ["site", "snapshot_id"], "left")
          .join(template_doc, "key", "left")
          .join(own, ["site", "snapshot_id", "key"], "left")
          .join(tmpl, "key", "left"))
    uses_own = F.col("_own").isNotNull()
    has_doc = uses_own | F.col("_tmpl").isNotNull()
    typ = F.when(uses_own, F.col("o_type")).otherwise(F.col("t_type"))
    content = F.when(uses_own, F.col("o_content")).otherwise(F.col("t_content"))
    return df.select(
        "site", "snapshot_id", "key",
        F.when(~has_doc, F.lit("note")).otherwise(F.coalesce(typ, F.lit("note"))).alias("type"),
        F.when(~has_doc, F.lit(NO_DOCUMENT))
        .otherwise(F.coalesce(content, F.lit(NO_FINDING))).alias("content"),
        (~has_doc | typ.isNotNull()).alias("shown"))


def impact_severity(annotations: DataFrame, text_col: str = "impact") -> DataFrame:
    """Severity of a free-text impact note by substring: HIGH, then MEDIUM, then
    LOW, else null (so ``Medium-High`` is HIGH and ``slow`` is LOW)."""
    up = F.upper(F.col(text_col))
    sev = (F.when(up.contains("HIGH"), "HIGH").when(up.contains("MEDIUM"), "MEDIUM")
           .when(up.contains("LOW"), "LOW"))
    return annotations.withColumn("severity", sev)


LINE_BREAK = "<br>"


def clean_annotations(annotations: DataFrame, instances: DataFrame,
                      text_cols: list[str], impact_col: str = "impact") -> DataFrame:
    """Tidy analyst alert annotations per instance.

    ``text_cols`` are the annotation columns; others are passed on as text.

    Blank rows (every annotation column null or empty) are dropped first, then
    a missing impact is filled with ``None``; real and literal ``\\n`` become a
    line-break token; columns with no value anywhere are dropped; an instance
    with no remaining rows gets one ``No issues to report.`` row.
    """
    value_cols = [*text_cols, *(c for c in annotations.columns if c not in ("instance", *text_cols))]
    blank = F.lit(True)
    for c in text_cols:
        blank = blank & (F.col(c).isNull() | (F.length(strip_ws(F.col(c).cast("string"))) == 0))
    kept = annotations.filter(~blank)
    out_cols = []
    for c in value_cols:
        v = F.regexp_replace(F.col(c).cast("string"), r"\\n|\r?\n", LINE_BREAK)
        if c == impact_col:
            v = F.coalesce(v, F.lit("None"))
        out_cols.append(v.alias(c))
    kept = kept.select("instance", *out_cols)
    # Columns with no value in any kept row are dropped (one aggregate row decides).
    filled = kept.agg(*[F.count(F.when(F.length(strip_ws(F.col(c))) > 0, 1)).alias(c)
                        for c in value_cols]).first()
    value_cols = [c for c in value_cols if c == impact_col or filled[c] > 0]
    kept = kept.select("instance", *value_cols)
    present = instances.select(F.col("instance_name").alias("instance")).distinct()
    empty = (present.join(kept.select("instance").distinct(), "instance", "left_anti")
             .select("instance", *[(F.lit("No issues to report.") if i == 0 else F.lit(None))
                                   .cast("string").alias(c) for i, c in enumerate(value_cols)]))
    return kept.unionByName(empty)
