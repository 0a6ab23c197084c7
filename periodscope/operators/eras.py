"""Eras of steady award rates in a region's history: the cheapest division of its years.

A region's yearly counts lie in one short row.  Spark's array functions fill in the cost of every stretch of years, then the
cheapest division of the years from each one on into one era, two eras and so on, and read the eras off from the front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.operators.prepare import attach_regions, awards_col, medal_flags, region_lookup
from periodscope.spec import DEFAULT_SPEC, StudySpec

#: Totals this close count as equal; the simpler division wins.
TOLERANCE = 1e-9

#: Array columns of a history, each made from those before it.  ``rows`` and ``won`` are running totals from 0.
STEPS = {
    "n": "size(history)",
    "rows": "transform(sequence(0, n), i -> aggregate(slice(history.entries, 1, i), 0L, (t, x) -> t + x))",
    "won": "transform(sequence(0, n), i -> aggregate(slice(history.awards, 1, i), 0L, (t, x) -> t + x))",
    # an era from year i to the year before j costs what it takes to tell which rows won, and the price of one more era
    "cost": """transform(sequence(0, n - 1), i -> transform(sequence(i + 1, n), j -> ln(rows[n]) - aggregate(
        array(won[j] - won[i], rows[j] - rows[i] - won[j] + won[i]), 0D,
        (t, x) -> t + IF(x > 0, x * ln(x / (rows[j] - rows[i])), 0D))))""",
    # rest[k][i]: the cheapest division of the years from i on into k eras
    "rest": """aggregate(sequence(1, n), array(concat(array_repeat(double('inf'), n), array(0D))), (found, k) -> concat(found, array(concat(
        transform(cost, (own, i) -> array_min(transform(own, (c, d) -> c + found[k - 1][i + 1 + d]))), array(double('inf'))))))""",
    "most": f"array_min(transform(rest, r -> r[0])) + {TOLERANCE}D",
    "eras": "int(array_position(transform(rest, r -> r[0] <= most), true)) - 1",
    # of equally cheap divisions the one whose eras start earliest: each era ends as soon as the rest still fits
    "starts": """aggregate(IF(eras > 1, sequence(eras - 1, 1, -1), array()), named_struct('at', array(0), 'spent', 0D), (s, k) ->
        transform(array(int(array_position(transform(cost[element_at(s.at, -1)], (c, d) ->
            s.spent + c + rest[k][element_at(s.at, -1) + 1 + d] <= most), true)) - 1), d -> named_struct(
                'at', concat(s.at, array(element_at(s.at, -1) + 1 + d)), 'spent', s.spent + cost[element_at(s.at, -1)][d]))[0]).at""",
}


def divide_histories(yearly: DataFrame) -> DataFrame:
    """Eras of every region, from ``region``, ``year``, ``entries`` and ``awards`` with one row for each region and year.

    Among divisions of the smallest total cost the fewest eras win, then the earliest starts.
    """
    found = yearly.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("year", "entries", "awards"))).alias("history"))
    for name, step in STEPS.items():
        # a generator keeps each step a value of its own; merged into the next it would be computed for every element there
        found = found.select("*", F.explode(F.array(F.expr(step))).alias(name))
    eras = found.select("region", "history", "rows", "won", "n", "starts", F.posexplode("starts").alias("era", "first"))
    eras = eras.withColumn("next", F.coalesce(F.get("starts", F.col("era") + 1), "n"))
    return eras.selectExpr(
        "region", "history[first].year AS first_year", "history[next - 1].year AS last_year",
        "rows[next] - rows[first] AS entries", "won[next] - won[first] AS awards",
    ).withColumn("rate", F.col("awards") / F.col("entries"))


def award_eras(
    entries: DataFrame, committees: DataFrame, study_groups: DataFrame, season: str = "Winter", spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """Eras of every region over all editions of a season, with their rows, awards and rate.

    The entries are counted by region and year first, so that a region's history is one item a year.
    """
    rows = entries.where((F.col("season") == season) & F.col("year").isNotNull()).select("year", "code", "outcome")
    return divide_histories(
        attach_regions(rows, region_lookup(committees, study_groups, spec))
        .where("region is not null")
        .select("region", "year", *medal_flags(spec))
        .groupBy("region", "year")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(awards_col()).cast("bigint").alias("awards"))
    )
