"""CSV readers for participation files and lookups.

Quoting follows RFC 4180: fields may be wrapped in double quotes and a
doubled quote inside stands for one quote, so ``escape`` is set to the quote
character (Spark's default backslash escape would split such fields).
``NA`` may be named as the null marker.  Edge spaces are data: neither the
writer nor the reader trims them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Null marker for files this library writes and reads back: the NA of the
# delivery files cannot be used, because "NA" is also a real outcome value,
# and an empty field would be confused with an empty string.
ROUND_TRIP_NULL = "\\N"


def _reader(spark: SparkSession, sep: str, header: bool, null_value: str | None):
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader


def csv_scan_inferred(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, null_value: str | None = "NA",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read CSV, inferring column types unless a ``schema`` is given."""
    reader = _reader(spark, sep, header, null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def csv_scan_strings(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, null_value: str | None = None
) -> DataFrame:
    """Read CSV with every column a string."""
    return _reader(spark, sep, header, null_value).option("inferSchema", False).csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", null_value: str = "NA") -> None:
    """Write ``df`` as headed CSV with RFC 4180 quoting, replacing ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
