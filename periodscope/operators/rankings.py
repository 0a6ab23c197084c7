"""Descriptive rankings over the facts.

Every report is one grouped aggregate with map-side partial aggregation, so
a hot region collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodscope.operators.periods import period_of
from periodscope.operators.prepare import attach_regions, awards_col, medal_flags, region_lookup
from periodscope.spec import DEFAULT_SPEC, StudySpec


def award_leaderboard(facts: DataFrame) -> DataFrame:
    """Total awards per region over awarded rows, highest first; NULL region kept."""
    return (
        facts.where(awards_col() > 0)
        .groupBy("region")
        .agg(F.sum(awards_col()).cast("bigint").alias("total_awards"))
        .orderBy(F.col("total_awards").desc(), F.col("region").asc_nulls_last())
    )


def top_regions_by_year(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Yearly awards of the ``top_n`` leaderboard regions, years without awards included.

    The facts are aggregated once per (region, year).  A region's leaderboard
    total is the window sum of its yearly rows (regions without an award
    take no rank), and regions are ranked by total descending, then region
    ascending with NULL last, so ties are broken deterministically.  The NULL
    region may take a slot but yields no rows.  The ranking window orders the
    (region, year) aggregate, which is bounded by regions x years however
    large the facts are; the facts themselves are read once.
    """
    yearly = facts.groupBy("region", "year").agg(F.sum(awards_col()).cast("bigint").alias("total_awards"))
    with_total = yearly.withColumn("region_total", F.sum("total_awards").over(Window.partitionBy("region")))
    order = Window.orderBy(F.col("region_total").desc(), F.col("region").asc_nulls_last())
    ranked = with_total.withColumn("place", F.dense_rank().over(order))
    return (
        ranked.where((F.col("region_total") > 0) & (F.col("place") <= spec.top_n) & F.col("region").isNotNull())
        .select("region", "year", "total_awards")
        .orderBy(F.col("region").asc(), F.col("year").asc_nulls_first())
    )


def participant_snapshots(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct participants of each region in the three snapshot years.

    Each participant is deduplicated once per (region, year) over the
    snapshot years, then counted with conditional counts; rows of other years
    collapse to one marker row per region, so regions seen only in other
    years keep a row of zeros.  One distinct and one aggregate, no ``Expand``.
    """
    first, mid, last = spec.snapshot_years
    in_snapshot = F.col("year").isin(first, mid, last)
    marks = facts.select(
        "region",
        F.when(in_snapshot, F.col("year")).alias("snap_year"),
        F.when(in_snapshot, F.col("participant_id")).alias("snap_id"),
    ).distinct()
    return (
        marks.groupBy("region")
        .agg(
            F.count_if(F.col("snap_year") == first).alias("count_first"),
            F.count_if(F.col("snap_year") == mid).alias("count_mid"),
            F.count_if(F.col("snap_year") == last).alias("count_last"),
        )
        .withColumn(
            "change",
            F.col("count_last").cast("double") / (F.col("count_first") + 1).cast("double"),
        )
        .orderBy(F.col("change").desc(), F.col("region").asc_nulls_last())
    )


def category_dominance(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Golds per (category, region) in the snapshot years, for pairs with any."""
    first, mid, last = spec.snapshot_years

    def golds_in(year: int):
        return F.sum(F.when(F.col("year") == year, F.col("gold")).otherwise(0)).cast("bigint")

    return (
        facts.groupBy("category", "region")
        .agg(
            golds_in(first).alias("gold_first"),
            golds_in(mid).alias("gold_mid"),
            golds_in(last).alias("gold_last"),
        )
        .where((F.col("gold_first") > 0) | (F.col("gold_mid") > 0) | (F.col("gold_last") > 0))
        .orderBy(F.col("category").asc(), F.col("gold_last").desc(), F.col("region").asc_nulls_last())
    )


def medal_table(
    entries: DataFrame, committees: DataFrame, study_groups: DataFrame, spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """Golds, silvers and bronzes per (edition, region) over every edition.

    Regions and flags follow the facts' rules, but no edition is filtered
    out.  Sorted the customary way: edition, then gold, silver and bronze
    descending, then region.
    """
    rows = entries.where(F.col("edition").isNotNull()).select("edition", "code", "outcome")
    flagged = attach_regions(rows, region_lookup(committees, study_groups, spec)).select(
        "edition", "region", *medal_flags(spec)
    )
    return (
        flagged.where(awards_col() > 0)
        .groupBy("edition", "region")
        .agg(
            F.sum("gold").cast("bigint").alias("gold"),
            F.sum("silver").cast("bigint").alias("silver"),
            F.sum("bronze").cast("bigint").alias("bronze"),
        )
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
        .orderBy(
            F.col("edition").asc(),
            F.col("gold").desc(),
            F.col("silver").desc(),
            F.col("bronze").desc(),
            F.col("region").asc_nulls_last(),
        )
    )


def awards_versus_expectation(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Awards per region and period beside the share of each field's awards that its entries stand for.

    A field is all rows of one event in one year.  Rows are counted per region first, so a large field
    meets its total as one row per region.
    """
    own = (
        facts.where("year is not null and event is not null")
        .groupBy("region", "event", "year")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(awards_col()).alias("awards"))
    )
    fields = own.groupBy("event", "year").agg((F.sum("awards") / F.sum("entries")).alias("each"))
    expected = F.sum(F.col("entries") * F.col("each"))
    return (
        own.join(fields, ["event", "year"])
        .groupBy("region", period_of(F.col("year"), spec.pivot_year).alias("period"))
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("awards").cast("bigint").alias("awards"),
            expected.alias("expected_awards"),
            F.try_divide(F.sum("awards").cast("double"), expected).alias("ratio"),
        )
    )
