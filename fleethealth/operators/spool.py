"""SQL*Plus spool parsing: layout from the dashed ruler, rows cut by column span,
and typed tables per spool kind.

A spool is fixed-width text: a heading line, a ruler of dash runs (one per
column), data lines, repeated page headings, ``N rows selected.`` footers and
wrapped cells. Columns are addressed by position, never by heading text, so
truncated or repeated headings cannot shift values. A spool is one input row and
is parsed within it, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.functions.expr import is_blank, round_div, strip_ws, to_double, to_long
from fleethealth.sources.bundle import FOLDER, file_name, folder_of

RULER = r"^[ \t-]*-[ \t-]*$"


def spool_files(files: DataFrame) -> DataFrame:
    """Bundle files that are spools: ``.txt`` other than the host captures."""
    name = file_name(F.col("file_path"))
    return files.filter(name.endswith(".txt") &
                        ~name.isin("FS.txt", "top.txt", "lstnr.txt", "crs.txt"))


def _columns(ruler: Column) -> Column:
    """Array of ``struct(start, width)`` for each dash run of the ruler (0-based)."""
    pieces = F.split(ruler, r"(?<=-)(?=[^-])|(?<=[^-])(?=-)")
    lens = F.transform(pieces, lambda p: F.length(p))
    starts = F.transform(pieces, lambda p, i: F.aggregate(
        F.slice(lens, 1, i), F.lit(0), lambda acc, x: acc + x))
    spans = F.arrays_zip(pieces.alias("p"), starts.alias("s"), lens.alias("w"))
    dash = F.filter(spans, lambda z: z["p"].startswith("-"))
    return F.transform(dash, lambda z: F.struct(z["s"].alias("start"), z["w"].alias("width")))


def _cut(text: Column, start: Column, width: Column) -> Column:
    """``text[start:start+width]`` stripped; null when empty or beyond the text."""
    piece = strip_ws(F.substring(text, start + 1, width))
    return F.when(F.length(text) > start, F.when(F.length(piece) > 0, piece))


def _is_data(line: Column) -> Column:
    """False for blank lines, ``SQL>`` echoes and ``... selected.`` footers."""
    text = strip_ws(line)
    return (F.length(text) > 0) & ~text.startswith("SQL>") & ~line.contains("selected.")


def parsed(files: DataFrame) -> DataFrame:
    """Every spool, read within its row: ``file_path, content, header, cols, row_lines``.

    ``cols`` are the columns of the first ruler and ``header`` is the line
    before it; both are null without a ruler. ``row_lines`` has the lines of
    each data row: one with text in the first column, and those that follow it
    up to the next such line. Files containing ``no rows selected`` have none.
    """
    # A column used by several expressions is computed once. One used by a single lambda would be computed for each element.
    lines = F.when(~F.col("content").contains("no rows selected"), F.filter(F.split("content", "\n"), _is_data))
    ruler_no = F.array_position(F.transform("lines", lambda line: line.rlike(RULER)), True)
    ruled = (spool_files(files).select("file_path", "content", lines.alias("lines"))
             .withColumn("ruler_no", F.nullif(ruler_no, F.lit(0)).cast("int"))
             .withColumn("ruler", F.get("lines", F.col("ruler_no") - 1))
             .withColumn("header", F.when(F.col("ruler_no") > 1, F.get("lines", F.col("ruler_no") - 2))))
    data = F.filter(F.slice("lines", F.col("ruler_no") + 1, F.size("lines")), lambda line: ~line.eqNullSafe(F.col("header")) & (line != F.col("ruler")))
    rows = ruled.select("file_path", "content", "header", _columns(F.col("ruler")).alias("cols"), data.alias("data")).withColumn("first", F.col("cols")[0])
    begins = F.filter(F.transform("data", lambda line, i: F.when(~is_blank(F.substring(line, F.col("first.start") + 1, F.col("first.width"))), i + 1)),
                      lambda i: i.isNotNull())
    rows = rows.withColumn("begins", begins)
    groups = F.transform("begins", lambda begin, i: F.slice("data", begin, F.coalesce(F.get("begins", i + 1), F.size("data") + 1) - begin))
    return rows.select("file_path", "content", "header", "cols", groups.alias("row_lines"))


def _name(header: Column, column: Column) -> Column:
    """Heading above a column; null if the heading line ends before it."""
    return F.when(F.length(header) >= column["start"], strip_ws(F.substring(header, column["start"] + 1, column["width"])))


def spool_layout(files: DataFrame) -> DataFrame:
    """Column layout of every spool: ``file_path, col_no, name, start, width``."""
    df = parsed(files).select("file_path", "header", F.posexplode_outer("cols").alias("i", "c")).where("i is not null")
    return df.select("file_path", (F.col("i") + 1).cast("int").alias("col_no"), _name(F.col("header"), F.col("c")).alias("name"),
                     F.col("c.start").cast("int").alias("start"), F.col("c.width").cast("int").alias("width"))


def _row_lines(files: DataFrame) -> DataFrame:
    """One row per data row, with its place ``i`` and its ``lines``.

    The outer form of explode keeps Spark from testing for empty arrays first,
    which would parse every file once more, and line by line.
    """
    return parsed(files).select("file_path", "header", "cols", F.posexplode_outer("row_lines").alias("i", "lines")).where("i is not null")


def _joined(lines: Column) -> Column:
    """A row as one line: its first line as it is, then the others without their outer spaces."""
    return F.array_join(F.transform(lines, lambda line, i: F.when(i == 0, line).otherwise(F.concat(F.lit(" "), strip_ws(line)))), "")


def _whole(lines: Column, column: Column) -> Column:
    """Text of one column in all lines of a row, put together without a gap; null when empty."""
    piece = lambda line: F.rpad(F.substring(line, column["start"] + 1, column["width"]), column["width"], " ")
    return F.nullif(strip_ws(F.array_join(F.transform(lines, piece), "")), F.lit(""))


def spool_rows(files: DataFrame, unwrap: str = "line") -> DataFrame:
    """Data rows of every spool as arrays of text cells.

    A cell that is too long for its column goes on in the lines below. With
    ``unwrap="line"`` those lines are appended to the row's first line, which is
    then cut into columns, so text beyond the last column is lost. With
    ``unwrap="column"`` each piece stays in the column it stands in.
    """
    rows = _row_lines(files)
    if unwrap == "column":
        cells = F.transform("cols", lambda c: _whole(F.col("lines"), c))
    else:
        rows = rows.withColumn("text", _joined(F.col("lines")))
        cells = F.transform("cols", lambda c: _cut(F.col("text"), c["start"], c["width"]))
    return rows.select("file_path", (F.col("i") + 1).cast("long").alias("row_no"), cells.alias("cells"))


def spool_whole_cells(files: DataFrame) -> DataFrame:
    """Every cell of every spool with its whole text: ``file_path, row_no, col_no, name, value``."""
    named = F.transform("cols", lambda c: F.struct(_name(F.col("header"), c).alias("name"), _whole(F.col("lines"), c).alias("value")))
    rows = _row_lines(files)
    return (rows.select("file_path", (F.col("i") + 1).cast("long").alias("row_no"), F.posexplode(named).alias("k", "cell"))
            .select("file_path", "row_no", (F.col("k") + 1).cast("int").alias("col_no"), "cell.name", "cell.value"))


def _typed(rows: DataFrame, name: str, fields: list[Column]) -> DataFrame:
    own = (file_name(F.col("file_path")) == name) & ~F.col("file_path").startswith("templates/")
    return rows.filter(own).select(*folder_of(F.col("file_path")), "row_no", *fields)


def cell(i: int) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(i))


def spool_tablespace(rows: DataFrame) -> DataFrame:
    names = ["cur_mb", "max_mb", "total_used", "total_free", "upercent"]
    return _typed(rows, "tablespace_2.txt", [cell(1).alias("tablespace_name")] +
                  [to_double(cell(i + 2)).alias(n) for i, n in enumerate(names)])


def _ddmmyyyy(text: Column) -> Column:
    m = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
    iso = F.concat(F.regexp_extract(text, m, 3), F.lit("-"), F.regexp_extract(text, m, 2),
                   F.lit("-"), F.regexp_extract(text, m, 1), F.lit(" "),
                   F.regexp_extract(text, m, 4))
    return F.when(text.rlike(m), iso).try_cast("timestamp_ntz")


def spool_backup(rows: DataFrame) -> DataFrame:
    return _typed(rows, "check_backup.txt", [
        cell(1).alias("start_text"), _ddmmyyyy(cell(1)).alias("start_time"),
        cell(2).alias("end_text"), _ddmmyyyy(cell(2)).alias("end_time"),
        cell(3).alias("output_device_type"), cell(4).alias("input_type"),
        cell(5).alias("status"), cell(6).alias("time_taken_display"),
        cell(7).alias("input_bytes_display"), cell(8).alias("output_bytes_display")])


def spool_invalid_objects(rows: DataFrame) -> DataFrame:
    return _typed(rows, "invalid_objects.txt", [
        cell(1).alias("owner"), cell(2).alias("object_type"),
        to_long(cell(3)).alias("object_count")])


def spool_sync(rows: DataFrame) -> DataFrame:
    return _typed(rows, "check_if_sync.txt", [
        cell(1).alias("db_name"), to_long(cell(2)).alias("thread_no"),
        to_long(cell(3)).alias("last_seq_primary"), to_long(cell(4)).alias("last_seq_applied"),
        to_long(cell(5)).alias("gap")])


def spool_asm(rows: DataFrame) -> DataFrame:
    total, free = to_long(cell(4)), to_long(cell(5))
    recomputed = round_div((total - free) * 10000, total) / 100
    return _typed(rows, "ASM.txt", [
        cell(1).alias("name"), cell(2).alias("state"), cell(3).alias("group_type"),
        total.alias("total_mb"), free.alias("free_mb"), to_long(cell(6)).alias("req_free_mb"),
        to_long(cell(7)).alias("usable_file_mb"), to_double(cell(8)).alias("pct_used"),
        recomputed.alias("pct_recomputed")])


def spool_controlfile(rows: DataFrame) -> DataFrame:
    return _typed(rows, "controlfile.txt", [
        to_long(cell(1)).alias("inst_id"), cell(2).alias("status"), cell(3).alias("name"),
        cell(4).alias("is_recovery_dest_file"), to_long(cell(5)).alias("block_size"),
        to_long(cell(6)).alias("file_size_blks")])


def spool_db_size(files: DataFrame) -> DataFrame:
    """Physical and logical GB per instance folder from the two size spools.

    A spool with a ruler gives its first row's first cell. One without a ruler
    (headings suppressed) gives its content when that is a single number.
    """
    names = {"dba_data_files.txt": "physical_gb", "dba_segments.txt": "logical_gb"}
    path = F.col("file_path")
    sized = (parsed(files.filter(file_name(path).isin(*names) & ~path.startswith("templates/")))
             .withColumn("text", _joined(F.col("row_lines")[0])).withColumn("first", F.col("cols")[0])
             .withColumn("tokens", F.filter(F.split(strip_ws(F.col("content")), r"\s+"), lambda t: F.length(t) > 0)))
    lone = F.when(F.size("tokens") == 1, to_double(F.get("tokens", F.lit(0))))
    first_cell = to_double(_cut(F.col("text"), F.col("first.start"), F.col("first.width")))
    df = sized.select(*folder_of(path), file_name(path).alias("name"), F.when(F.col("cols").isNotNull(), first_cell).otherwise(lone).alias("value"))
    return df.groupBy(*FOLDER).agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(c) for n, c in names.items()])
