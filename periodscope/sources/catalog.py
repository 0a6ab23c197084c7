"""Session views: expose frames to SQL and read them back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL, replacing any earlier view."""
    df.createOrReplaceTempView(name)
    return df


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table or view."""
    return spark.table(name)


def named_view(spark: SparkSession, name: str, query: str, if_not_exists: bool = False) -> DataFrame:
    """Create a lazy view from SQL text and return it.

    By default an existing view is replaced, so a rerun picks up a changed
    definition; ``if_not_exists`` keeps the old one instead.
    """
    if if_not_exists and spark.catalog.tableExists(name):
        return spark.table(name)
    spark.sql(query).createOrReplaceTempView(name)
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop a session view if present."""
    return spark.catalog.dropTempView(name)
