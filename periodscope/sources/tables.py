"""Readers for the study's input tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet``; a
dataset may be a single file or a directory of part files.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENTRY_COLUMNS = (
    "participant_id",
    "name",
    "sex",
    "age",
    "height_cm",
    "weight_kg",
    "team",
    "code",
    "edition",
    "year",
    "season",
    "city",
    "category",
    "event",
    "outcome",
    "received_at",
)

ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("participant_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height_cm", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("team", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("edition", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ENTRY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read the table ``name`` of ``folder``, with the schema its files have now."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class StudyTables:
    """The raw inputs of one study, as lazy DataFrames."""

    entries: DataFrame
    committees: DataFrame
    team_sizes: DataFrame
    study_groups: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StudyTables":
        return cls(
            entries=read_table(spark, folder, "entries"),
            committees=read_table(spark, folder, "committees"),
            team_sizes=read_table(spark, folder, "team_sizes"),
            study_groups=read_table(spark, folder, "study_groups"),
        )
