"""Taking newly delivered entry files into the study.

``refresh_study`` adds the delivered rows to the stored entries, builds the study on
both and reports how each region's growth score moved.  Files that repeat an earlier delivery
add nothing, so delivering a file again changes no score.  The combined entries, the
quarantined lines, the combined facts and the report are stored together and become current
together; a rerun replaces them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodscope.functions.expressions import lookup_join
from periodscope.operators import growth
from periodscope.plans.study import Study
from periodscope.sources import entry_files, versions
from periodscope.sources.tables import StudyTables
from periodscope.spec import DEFAULT_SPEC, StudySpec


def refresh_study(
    spark: SparkSession, tables: StudyTables, lines: DataFrame, out: str, spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """Growth per region before and after the delivered ``lines`` joined the entries.

    Returns ``region``, ``growth_before`` (null for a region that the entries alone do not score), ``growth_after``,
    ``change`` and ``delivered_rows`` (the region's fact rows from delivered files).
    """
    version = versions.next_version(spark, out)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    parsed, quarantined = entry_files.parse_entry_lines(lines)
    store("quarantine", quarantined)
    repeated = store("redelivered_files", entry_files.redelivered_files(lines))
    new = lookup_join(parsed, repeated.select(F.col("file_name").alias("repeated")), "file_name", "repeated", "left_anti")

    columns = tables.entries.columns
    combined = tables.entries.withColumn("delivered", F.lit(False)).unionByName(
        new.select(*columns, F.lit(True).alias("delivered"))
    )
    # each part goes to its own folder as it is read; a write partitioned by column would sort whole rows first
    for flag in (False, True):
        part = combined.where(F.col("delivered") == F.lit(flag)).drop("delivered")
        part.write.mode("overwrite").parquet(f"{version}/entries/delivered={str(flag).lower()}")
    entries = spark.read.schema(combined.schema).parquet(f"{version}/entries")
    after = Study(replace(tables, entries=entries), spec)
    facts = store("facts", after.facts)

    def scores(study: Study, name: str) -> DataFrame:
        return growth.award_growth(study.rates, ("region",), spec).select("region", F.col("growth").alias(name))

    arrived = Study(replace(tables, entries=entries.where("delivered")), spec).facts
    counts = arrived.groupBy("region").agg(F.count(F.lit(1)).alias("delivered_rows"))
    report = (
        scores(Study.from_facts(after.tables, facts, spec), "growth_after")
        .join(scores(Study(tables, spec), "growth_before"), "region", "left")
        .join(counts, "region", "left")
        .select(
            "region",
            "growth_before",
            "growth_after",
            (F.col("growth_after") - F.col("growth_before")).alias("change"),
            F.coalesce("delivered_rows", F.lit(0).cast("bigint")).alias("delivered_rows"),
        )
    )
    report = store("growth_change", report)
    versions.make_current(spark, version)
    return report
