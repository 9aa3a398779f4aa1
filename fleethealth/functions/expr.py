"""Column helpers: white space, numbers, rounding, formatting and ordered joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MB = 1 << 20
GB = 1 << 30

#: Characters Python's ``str.strip()`` treats as white space, as a Java regex class.
WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000-\u200a"
            r"\u2028\u2029\u202f\u205f\u3000]")


#: The same characters as a plain string, for ``btrim``.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's ``str.strip()``.

    ``btrim`` with an explicit character set is linear in the text; plain
    ``trim`` would only remove spaces.
    """
    return F.btrim(c, F.lit(WS_CHARS))


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only (null stays null)."""
    return F.length(strip_ws(c)) == 0


def to_long(text: Column) -> Column:
    """Integer read of spool text: thousands commas removed, else null."""
    t = F.regexp_replace(strip_ws(text), ",", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Decimal read of spool text: thousands commas removed, else null."""
    t = F.regexp_replace(strip_ws(text), ",", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  t.try_cast("double"))


def round_div(num: Column, den: Column) -> Column:
    """``round(num / den)`` half away from zero, exactly, for integer inputs.

    Null when ``den`` is 0 or null. The rounded magnitude is the integer
    quotient ``(2|num| + |den|) div (2|den|)``, taken as an exact multiple (the
    remainder is subtracted first), so no double or scaled-decimal
    intermediate can push a quotient just below x.5 across it.
    """
    n, d = num.cast("long"), den.cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    top = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * 2).cast("decimal(38,0)")
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when((d == 0) | d.isNull(), F.lit(None).cast("long")).otherwise(quotient * sign)


def fixed(x: Column, places: int) -> Column:
    """Python ``f"{x:.{places}f}"``: half-even on the double value, no grouping."""
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def trim_zero_fraction(dec_text: Column) -> Column:
    """Drop a trailing ``.0`` from decimal text (``1.0`` -> ``1``, ``1.5`` kept)."""
    return F.regexp_replace(dec_text, r"\.0+$", "")


def ordered_join(value: Column, order: Sequence[Column], sep: str, keep: Column | None = None
                 ) -> Column:
    """Aggregate: ``value`` strings joined by ``sep`` in ``order`` (ascending keys).

    Rows where ``keep`` is false are left out. Null when no row is kept.
    """
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [value.alias("v")]
    item = F.struct(*fields)
    if keep is not None:
        item = F.when(keep, item)
    arr = F.array_sort(F.collect_list(item))
    joined = F.array_join(F.transform(arr, lambda s: s["v"]), sep)
    return F.when(F.size(arr) > 0, joined)


def fmt_ts(c: Column, pattern: str) -> Column:
    return F.date_format(c, pattern)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, with microseconds, in any session zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def valid_text(text: Column) -> Column:
    """``text`` without the bytes that aren't UTF-8.

    Replacement characters that the text holds itself are set aside as an
    escape sequence while invalid bytes are replaced and removed.
    """
    odd, escape = F.lit("�"), F.lit("\x01")
    safe = F.replace(F.replace(text, escape, F.lit("\x01a")), odd, F.lit("\x01b"))
    safe = F.replace(F.make_valid_utf8(safe), odd, F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.replace(safe, F.lit("\x01b"), odd), F.lit("\x01a"), escape))
