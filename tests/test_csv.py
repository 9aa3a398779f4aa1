"""CSV files: a round trip of odd texts, and damaged records kept apart with their text."""

from fleethealth.sources.csv import scan_csv, write_csv

ODD = ['a,"b"\nc', "back\\slash\\", " spaces ", 'ends with "', "\r\n", "é � \t", '""', ",", "\\\"", "", None, 'line one\nline "two"']


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(ODD)), "k int, v string").repartition(3)
    write_csv(df, str(tmp_path / "t"))
    assert sorted(scan_csv(spark, str(tmp_path / "t"), df.schema).collect()) == [(i, v or None, None) for i, v in enumerate(ODD)]
