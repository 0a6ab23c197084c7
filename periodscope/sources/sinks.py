"""Stored outputs.

``replace_table`` writes a result so that a rerun replaces it whole: the new rows go to
a second folder and take the place of the old ones once they are complete, so
a failed rerun leaves the earlier result readable.  ``cache_table`` keeps a
reused relation in executor memory (spilling to disk), and
``insert_values`` creates a typed table from literal rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodscope.sources import versions


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet below ``path``, replacing what was stored there; return the stored rows."""
    spark = df.sparkSession
    version = versions.next_version(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    versions.make_current(spark, version)
    return spark.read.parquet(version)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows that ``replace_table`` last stored at ``path``, or None."""
    version = versions.current_version(spark, path)
    return spark.read.parquet(version) if version else None


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table ``name`` with ``df``; return the stored rows."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def cache_table(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) and materialise it with one pass."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def insert_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` stored into a typed table: each column cast to its declared type.

    Numbers truncate toward zero into integer columns; a text longer than a
    ``VarcharType(n)`` column allows is an error, not a silently cut value.
    """
    cols = []
    for f in schema:
        src = F.col(f.name)
        if isinstance(f.dataType, T.VarcharType):
            limit = f.dataType.length
            too_long = F.length(src) > limit
            checked = F.when(
                too_long, F.raise_error(F.concat(F.lit(f"value longer than {limit} characters in {f.name}: "), src))
            ).otherwise(src)
            cols.append(checked.cast("string").alias(f.name))
        else:
            cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_values(spark: SparkSession, schema: T.StructType, rows: Sequence[Sequence]) -> DataFrame:
    """A typed table of literal rows; values are cast to the column types on store.

    Rows are first taken as given (doubles stay doubles), then every column
    is cast to its declared type, so 3.5 stored in an integer column is 3.
    """
    def loose(t: T.DataType) -> T.DataType:
        if isinstance(t, T.IntegralType):
            return T.DoubleType()
        if isinstance(t, (T.VarcharType, T.CharType)):
            return T.StringType()
        return t

    integral = [isinstance(f.dataType, T.IntegralType) for f in schema]
    values = [tuple(float(v) if whole and v is not None else v for v, whole in zip(r, integral)) for r in rows]
    raw = spark.createDataFrame(values, T.StructType([T.StructField(f.name, loose(f.dataType)) for f in schema]))
    return insert_rows(raw, schema)
