"""A stored summary by region, category and year with all subtotals, kept current as files are delivered.

What is stored is a compact table of parts: the rows and awards of every participant in each region, category and year.
Parts add up, and distinct participants can be counted from them at every level.  New files add their own parts, so
the entries are read once, not after each delivery.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodscope.operators.prepare import awards_col
from periodscope.plans.study import Study
from periodscope.session import files_under
from periodscope.sources import entry_files, versions
from periodscope.sources.tables import StudyTables, table_path
from periodscope.spec import DEFAULT_SPEC, StudySpec

LEVELS = ("region", "category", "year")
INPUTS = ("entries", "committees", "study_groups")


def summary_parts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*LEVELS, "participant_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(awards_col()).cast("bigint").alias("awards")
    )


def summary_cube(parts: DataFrame) -> DataFrame:
    """Entries, distinct participants and awards at all eight levels; flags tell a null value from a subtotal.

    A participant's parts are few.  They are gathered once, and the participant counts one in each
    combination that they reach, so no aggregate holds the participants of every level.
    """
    flags = [f"by_{c}" for c in LEVELS]
    sums = parts.cube(*LEVELS).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in LEVELS],
        F.sum("entries").alias("entries"),
        F.lit(0).cast("bigint").alias("participants"),
        F.sum("awards").alias("awards"),
    )
    own = parts.where("participant_id is not null").groupBy("participant_id").agg(F.collect_list(F.struct(*LEVELS)).alias("cells"))

    def reached(used: tuple[bool, ...]) -> F.Column:
        kinds = [parts.schema[c].dataType for c in LEVELS]
        return F.array_distinct(F.transform("cells", lambda cell: F.struct(
            *[F.lit(u).alias(f) for u, f in zip(used, flags)],
            *[(cell[c] if u else F.lit(None).cast(k)).alias(c) for u, c, k in zip(used, LEVELS, kinds)],
        )))

    combinations = F.concat(*[reached(used) for used in product((True, False), repeat=len(LEVELS))])
    present = own.select(F.explode(combinations).alias("cell")).select("cell.*").groupBy(*flags, *LEVELS).agg(
        F.lit(0).cast("bigint").alias("entries"), F.count(F.lit(1)).alias("participants"), F.lit(0).cast("bigint").alias("awards")
    )
    # no rows have no grand total
    return sums.where("entries is not null").unionByName(present).groupBy(*flags, *LEVELS).agg(
        *[F.sum(c).alias(c) for c in ("entries", "participants", "awards")]
    )


def _undelivered(lines: DataFrame, taken: DataFrame) -> DataFrame:
    """Names of files whose content has not been taken yet, under whatever name."""
    repeats = entry_files.redelivered_files(lines).select("file_name", "original_file")
    known = taken.unionByName(repeats.join(taken, "file_name").select(F.col("original_file").alias("file_name")))
    return (
        lines.select("file_name").distinct()
        .join(repeats.select("file_name"), "file_name", "left_anti")
        .join(known.distinct(), "file_name", "left_anti")
    )


def refresh_cube(spark: SparkSession, folder: str, lines: DataFrame, out: str, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """The summary of all entries and delivered ``lines``; only files that were not taken before are read.

    Parts, taken files and both summaries (``entries_summary`` without the deliveries, ``summary`` with them) become current together.  If the
    entries or a lookup changed since the last run, the summary is built anew.
    """
    tables = StudyTables.load(spark, folder)
    inputs = files_under(spark, [table_path(folder, t) for t in INPUTS])
    last, version = versions.current_version(spark, out), versions.next_version(spark, out)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{last}/{name}")

    if last and stored("inputs").exceptAll(inputs).unionByName(inputs.exceptAll(stored("inputs"))).isEmpty():
        parts, taken, alone = stored("parts"), stored("taken"), stored("entries_summary")
    else:
        parts = store("entries_parts", summary_parts(Study(tables, spec).facts))
        taken, alone = lines.select("file_name").limit(0), summary_cube(parts)
    store("inputs", inputs)
    store("entries_summary", alone)
    new = store("new_files", _undelivered(lines, taken))
    if not new.isEmpty():
        delivered, _ = entry_files.parse_entry_lines(lines.join(new, "file_name", "left_semi"))
        arrived = summary_parts(Study(replace(tables, entries=delivered), spec).facts)
        parts = parts.unionByName(arrived).groupBy(*LEVELS, "participant_id").agg(
            F.sum("entries").alias("entries"), F.sum("awards").alias("awards")
        )
    parts = store("parts", parts)
    store("taken", taken.unionByName(new))
    summary = store("summary", summary_cube(parts))
    versions.make_current(spark, version)
    return summary
