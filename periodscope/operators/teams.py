"""Team events and their athletes-per-team figures.

A medal of a team event is given to every team member, so counts of rows
overstate teams.  These operators find events that look like team events,
hold the hand-curated team sizes and pair every observed event with a size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodscope.functions.expressions import lookup_join
from periodscope.sources.sinks import insert_rows
from periodscope.spec import DEFAULT_SPEC, StudySpec


def gold_counts(facts: DataFrame) -> DataFrame:
    """Golds per (category, event, year), NULLs being values."""
    return facts.groupBy("category", "event", "year").agg(F.sum("gold").alias("golds"))


def detect_team_events(
    facts: DataFrame, spec: StudySpec = DEFAULT_SPEC, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Events with more than ``team_gold_threshold`` golds in some (category, event, year).

    Shared golds of individual events qualify too; ``exclude`` drops events
    known to be such false positives.
    """
    hits = (
        gold_counts(facts)
        .where(F.col("golds") > spec.team_gold_threshold)
        .select("event")
        .distinct()
    )
    if exclude:
        hits = hits.where(~F.col("event").isin(list(exclude)) | F.col("event").isNull())
    return hits


def team_size_table(team_sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Curated sizes as an integer table: sizes truncate toward zero (4.5 -> 4).

    Event names longer than ``max_event_length`` characters raise an error,
    as storing them into a bounded text column would.
    """
    schema = T.StructType(
        [T.StructField("event", T.VarcharType(spec.max_event_length)), T.StructField("team_size", T.IntegerType())]
    )
    return insert_rows(team_sizes, schema)


def event_denominators(
    facts: DataFrame, sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC, dedupe_sizes: bool = False
) -> DataFrame:
    """Distinct (event, team_size) for every observed event; unlisted events get the default.

    An event listed with two sizes keeps both rows unless ``dedupe_sizes``,
    which keeps the largest.  The distinct events are taken before the join
    so the join never sees fact rows.
    """
    events = facts.select("event").distinct()
    listed = sizes.select(F.col("event").alias("listed_event"), "team_size")
    if dedupe_sizes:
        listed = listed.groupBy("listed_event").agg(F.max("team_size").alias("team_size"))
    joined = events.join(listed, events.event == listed.listed_event, "left")
    return joined.select(
        "event", F.coalesce("team_size", F.lit(spec.default_team_size)).cast("int").alias("team_size")
    ).distinct()


def largest_sizes(sizes: DataFrame) -> DataFrame:
    """One size per listed event: the largest."""
    return sizes.groupBy("event").agg(F.max("team_size").alias("team_size"))


def team_adjusted_counts(panel: DataFrame, sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Balanced panel counts divided by the event's team size, as doubles.

    Each event has one size, the largest listed, or the default when
    unlisted, so no panel row is doubled.
    """
    joined = lookup_join(panel, largest_sizes(sizes).withColumnRenamed("event", "sized_event"), "event", "sized_event")
    size = F.coalesce("team_size", F.lit(spec.default_team_size)).cast("double")
    counts = (
        "awards_pre",
        "entries_pre",
        "awards_pivot",
        "entries_pivot",
        "awards_post",
        "entries_post",
    )
    return joined.select(
        "region",
        "category",
        "event",
        *[F.try_divide(F.col(c).cast("double"), size).alias(c) for c in counts],
    )


def team_event_audit(facts: DataFrame, sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Detected team events against the curated sizes.

    One row per non-NULL event that is detected or listed: whether it was
    detected, its distinct listed sizes ascending (empty when unlisted) and
    whether it occurs in the facts.  Detection and presence both come from
    one (category, event, year) aggregate of the facts, so the facts are read
    once; every input is reduced to one row per event before they meet.
    """
    groups = gold_counts(facts).where(F.col("event").isNotNull())
    per_event = groups.groupBy("event").agg(
        F.max(F.col("golds") > spec.team_gold_threshold).alias("detected"), F.lit(True).alias("in_facts")
    )
    listed = (
        sizes.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(F.array_sort(F.collect_set("team_size")).alias("sizes"))
    )
    return (
        per_event.join(listed, "event", "full")
        .where(F.coalesce("detected", F.lit(False)) | F.col("sizes").isNotNull())
        .select(
            "event",
            F.coalesce("detected", F.lit(False)).alias("detected"),
            F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"),
            F.coalesce("in_facts", F.lit(False)).alias("in_facts"),
        )
    )


def measured_team_sizes(entries: DataFrame, sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Median number of athletes in each event's medal-winning teams, beside the largest listed size."""
    won = entries.where(
        F.col("edition").isin(list(spec.editions)) & F.col("outcome").isin(list(spec.tiers)) & F.expr("event is not null and team is not null")
    )
    teams = won.groupBy("edition", "event", "team", "outcome").agg(F.count_distinct("participant_id").alias("athletes"))
    measured = teams.groupBy("event").agg(
        F.count(F.lit(1)).alias("awarded_teams"), F.percentile("athletes", 0.5).alias("measured_size")
    )
    listed = largest_sizes(sizes).select(F.col("event").alias("sized_event"), F.col("team_size").alias("listed_size"))
    return lookup_join(measured, listed, "event", "sized_event").drop("sized_event")
