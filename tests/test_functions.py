"""Shared expressions: exact rounding, Python-style text, white space."""

from fractions import Fraction

from pyspark.sql import functions as F

from fleethealth.functions.expr import fixed, round_div, strip_ws, to_double, to_long


def half_away(n, d):
    q = Fraction(n, d)
    sign = -1 if q < 0 else 1
    return sign * int(abs(q) + Fraction(1, 2))


def test_round_div_exact(spark):
    cases = [(795, 10), (-795, 10), (7949999999999, 100000000000), (79499999999999999, 10 ** 15),
             (1, 3), (2, 3), (5, -2), (0, 7), (10 ** 17, 3), (123456789012345678, 1000000007)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r.q for r in df.select(round_div(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [half_away(n, d) for n, d in cases]
    assert df.select(round_div(F.col("n"), F.lit(0)).alias("q")).first().q is None


def test_fixed_matches_python(spark):
    values = [0.125, 0.135, 2.675, 1.005, -0.04, 12345.678, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(fixed(F.col("v"), 2).alias("t")).collect()]
    assert got == [f"{v:.2f}" for v in values]


def test_strip_and_numbers(spark):
    # Made-up cell texts with Unicode spaces and thousands separators.
    df = spark.createDataFrame([("  1,024　",), ("\t-3 ",), ("12.5",), ("N/A",), ("",)], "t string")
    rows = df.select(strip_ws(F.col("t")).alias("s"), to_long(F.col("t")).alias("l"),
                     to_double(F.col("t")).alias("d")).collect()
    assert [r.s for r in rows] == ["1,024", "-3", "12.5", "N/A", ""]
    assert [r.l for r in rows] == [1024, -3, None, None, None]
    assert [r.d for r in rows] == [1024.0, -3.0, 12.5, None, None]
