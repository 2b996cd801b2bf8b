"""Spreadsheet-compatible CSV export that round-trips without data loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Null is written as an empty field and the empty string as ``""``."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="errorifexists")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # An empty field is always read as null. A random nullValue prevents "" from being read as null too.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST")
