"""Cleaning and enrichment of the raw entries into the study's facts.

``clean_entries`` keeps the studied editions and the seven study columns.
``enrich_entries`` attaches each row's region through the committee lookup,
merges the bloc's member regions into the bloc label and turns the outcome
into 0/1 medal flags.  The result, *facts*, is what every analysis reads.

At scale the lookup is joined onto the facts as a broadcast (it is a fixed
dimension whose size is checked first), so the hot region the bloc becomes
never meets a shuffle join; all later work on it is partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.functions.expressions import indicator_flags, lookup_join
from periodscope.spec import DEFAULT_SPEC, StudySpec

CLEAN_COLUMNS = ("participant_id", "name", "code", "year", "category", "outcome", "event")
FACT_COLUMNS = (
    "participant_id",
    "name",
    "code",
    "year",
    "category",
    "event",
    "gold",
    "silver",
    "bronze",
    "region",
)


def clean_entries(entries: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of the studied editions, seven columns, repeats kept.

    The edition filter is an ``IN`` list that Spark pushes into the Parquet scan.
    """
    return entries.where(F.col("edition").isin(list(spec.editions))).select(
        *CLEAN_COLUMNS
    )


def group_members(study_groups: DataFrame, group: str) -> DataFrame:
    """Distinct ``member_region`` values of one study group."""
    return (
        study_groups.where(F.col("group_name") == F.lit(group))
        .select("member_region")
        .distinct()
    )


def group_label(study_groups: DataFrame, group: str) -> DataFrame:
    """The label(s) of one study group, one column ``label``."""
    return (
        study_groups.where(F.col("group_name") == F.lit(group))
        .select("label")
        .distinct()
    )


def region_lookup(
    committees: DataFrame, study_groups: DataFrame, spec: StudySpec = DEFAULT_SPEC,
    merge_bloc: bool = True,
) -> DataFrame:
    """``code -> region`` with bloc members already relabelled.

    Repeated codes stay repeated, so a code listed twice doubles the facts
    that join it, as a plain lookup join would.  Relabelling the small lookup
    instead of the facts keeps the per-row work to one join.
    """
    lookup = committees.select("code", "region")
    if not merge_bloc:
        return lookup
    bloc = (
        study_groups.where(F.col("group_name") == F.lit(spec.bloc_group))
        .groupBy("member_region")
        .agg(F.min("label").alias("bloc_label"))
    )
    return (
        lookup.join(bloc, lookup.region == bloc.member_region, "left")
        .select("code", F.coalesce("bloc_label", "region").alias("region"))
    )


def attach_regions(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of rows to the region lookup on ``code``; no match gives NULL."""
    return lookup_join(rows, lookup.withColumnRenamed("code", "lookup_code"), "code", "lookup_code").drop("lookup_code")


def medal_flags(spec: StudySpec = DEFAULT_SPEC) -> list:
    names = ("gold", "silver", "bronze")
    return [
        flag.alias(name)
        for flag, name in zip(indicator_flags("outcome", spec.tiers), names)
    ]


def enrich_entries(
    clean: DataFrame,
    committees: DataFrame,
    study_groups: DataFrame,
    spec: StudySpec = DEFAULT_SPEC,
    merge_bloc: bool = True,
) -> DataFrame:
    """Facts: cleaned rows with region, bloc label and medal flags.

    With ``merge_bloc=False`` the committee region is kept as is, which the
    per-member breakdown of the bloc needs.
    """
    joined = attach_regions(clean, region_lookup(committees, study_groups, spec, merge_bloc))
    return joined.select(
        "participant_id",
        "name",
        "code",
        "year",
        "category",
        "event",
        *medal_flags(spec),
        "region",
    )


def awards_col() -> F.Column:
    return F.col("gold") + F.col("silver") + F.col("bronze")


def entry_awards(facts: DataFrame) -> DataFrame:
    """Every fact row with its award count; no grouping."""
    return facts.select("year", "region", "category", "event", awards_col().alias("awards"))
