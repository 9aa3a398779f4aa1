"""Instance folders that sent nothing."""

from fleethealth.operators.coverage import missing_instances


def test_missing_instances(spark):
    """Files made up for the test: one instance skips a week, one site disappears, one instance is new."""
    sent = [("s1", "1", "h1", "a1"), ("s1", "1", "h1", "a1"), ("s1", "3", "h1", "a1"), ("s2", "1", "h2", "b1"), ("s1", "2", "h1", "c1"), ("s1", "1", "h1", None)]
    catalog = spark.createDataFrame(sent, "site string, snapshot_id string, server string, instance string")
    none = "No Data Found."
    assert sorted(map(tuple, missing_instances(catalog, ["1", "2", "3"]).collect())) == [
        ("s1", "1", "h1", "a1", False, 2, "1", None), ("s1", "2", "h1", "a1", True, 0, "1", none), ("s1", "2", "h1", "c1", False, 1, "2", None),
        ("s1", "3", "h1", "a1", True, 1, "3", None), ("s1", "3", "h1", "c1", True, 0, "2", none),
        ("s2", "1", "h2", "b1", False, 1, "1", None), ("s2", "2", "h2", "b1", True, 0, "1", none), ("s2", "3", "h2", "b1", True, 0, "1", none)]
    assert missing_instances(catalog.limit(0), []).count() == 0
