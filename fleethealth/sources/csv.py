"""Result tables as CSV files, and loading such files with damaged records kept apart.

Fields are quoted where needed and quotes inside them doubled, so texts may hold
commas, quotes and line breaks. An empty text is read back as null. A file with line breaks in its fields can't be split:
each is read by one task, and tables are written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleethealth.sources.versions import publish, published

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
RAW = "raw"


def write_csv(df: DataFrame, dest: str) -> None:
    """Write a table without nested columns as CSV files with a header line each."""
    df.write.options(**CSV_OPTIONS).csv(dest)


def scan_csv(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Records of CSV files with a header line, plus ``raw``.

    A record with another number of fields than ``schema``, or with a value that
    isn't of its column's type, is damaged: ``raw`` has its whole text as it
    stands in the file, and all other columns are null. Sound records have no ``raw``.
    """
    names = schema.fieldNames()
    rows = (spark.read.options(**CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW, enforceSchema="true")
            .schema(StructType([*schema.fields, StructField(RAW, StringType())])).csv(paths))
    return rows.select(*[F.when(F.col(RAW).isNull(), F.col(c)).alias(c) for c in names], RAW)


def load_csv(spark: SparkSession, paths: str | list[str], schema: StructType, dest: str) -> DataFrame:
    """Publish sound records as ``dest/rows`` and the text of damaged ones as ``dest/damaged``; return both together."""
    records = scan_csv(spark, paths, schema).persist()
    publish(records.where(F.col(RAW).isNull()).drop(RAW), f"{dest}/rows", key=None)
    publish(records.where(F.col(RAW).isNotNull()).select(RAW), f"{dest}/damaged", key=None)
    records.unpersist()
    return published(spark, f"{dest}/rows").unionByName(published(spark, f"{dest}/damaged"), allowMissingColumns=True)
