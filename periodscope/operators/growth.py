"""Growth scores and summary reports over the balanced panel.

The inputs have one row per region and event.  Events grow with the data, so
nothing here collects or broadcasts a table of events; every report is one grouped aggregate.  Region subsets (the bloc label, the
cohort's members) come from the ``study_groups`` table and are applied as
semi joins against a tiny frame, never as driver-side lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodscope.functions.expressions import blend, lookup_join, safe_div, significant
from periodscope.spec import DEFAULT_SPEC, StudySpec


def keep_regions(df: DataFrame, regions: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``region`` equals a value of ``regions[column]``.

    The region list is broadcast once its size is proven small, so even on
    the facts (where one region may hold a third of the rows) the semi join
    never shuffles rows by region.
    """
    wanted = regions.select(F.col(column).alias("wanted_region")).distinct()
    return lookup_join(df, wanted, "region", "wanted_region", "left_semi")


def award_growth(rates: DataFrame, keys: Sequence[str] = ("region",), spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """``pre_score``, ``post_score`` and weighted ``growth`` of summed rates per group.

    ``pre_score`` is the unweighted sum of the two earlier rates, while
    ``growth`` subtracts the weighted blend, so growth is not
    ``post_score - pre_score``.
    """
    sums = rates.groupBy(*keys).agg(
        F.sum("rate_pre").alias("s_pre"),
        F.sum("rate_pivot").alias("s_pivot"),
        F.sum("rate_post").alias("s_post"),
    )
    return sums.select(
        *keys,
        (F.col("s_pre") + F.col("s_pivot")).alias("pre_score"),
        F.col("s_post").alias("post_score"),
        (F.col("s_post") - blend("s_pre", "s_pivot", spec.w_pre, spec.w_pivot)).alias("growth"),
    ).orderBy(F.col("growth").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def relative_growth_term(spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """``rate_post / (blend + rate_epsilon) - 1`` for one rate row."""
    base = blend("rate_pre", "rate_pivot", spec.w_pre, spec.w_pivot) + F.lit(spec.rate_epsilon)
    return F.col("rate_post") / base - F.lit(1.0)


def relative_growth(rates: DataFrame, keys: Sequence[str] = ("region",), spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Summed relative growth per group; a zero baseline contributes ``rate_post / epsilon - 1``."""
    return (
        rates.groupBy(*keys)
        .agg(F.sum(relative_growth_term(spec)).alias("growth"))
        .orderBy(F.col("growth").desc(), *[F.col(k).asc_nulls_last() for k in keys])
    )


def participation_growth(averages: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Summed ``avg_post / (blend(avg_pre, entries_pivot) + entry_epsilon)`` per region."""
    base = blend("avg_pre", "entries_pivot", spec.w_pre, spec.w_pivot) + F.lit(spec.entry_epsilon)
    return (
        averages.groupBy("region")
        .agg(F.sum(F.col("avg_post") / base).alias("growth"))
        .orderBy(F.col("growth").desc(), F.col("region").asc_nulls_last())
    )


def participation_shift(sized: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Share of later entries not explained by the blended earlier entries, per region."""
    sums = sized.groupBy("region").agg(
        F.sum("entries_pre").cast("bigint").alias("s_pre"),
        F.sum("entries_pivot").cast("bigint").alias("s_pivot"),
        F.sum("entries_post").cast("bigint").alias("s_post"),
    )
    shift = F.lit(1.0) - safe_div(
        blend(F.col("s_pre").cast("double"), F.col("s_pivot").cast("double"), spec.w_pre, spec.w_pivot),
        "s_post",
    )
    return sums.select(
        "region",
        (F.col("s_pre") + F.col("s_pivot")).alias("entries_through_pivot"),
        F.col("s_pivot").alias("entries_pivot"),
        F.col("s_post").alias("entries_post"),
        shift.alias("shift"),
    ).orderBy(F.col("shift").asc(), F.col("region").asc_nulls_last())


def awards_before_after(sized: DataFrame) -> DataFrame:
    """Awards through the pivot year beside awards after it, per (region, category)."""
    return (
        sized.groupBy("region", "category")
        .agg(
            (F.sum("awards_pre") + F.sum("awards_pivot")).cast("bigint").alias("awards_through_pivot"),
            F.sum("awards_post").cast("bigint").alias("awards_post"),
        )
        .orderBy(F.col("category").asc(), F.col("region").asc_nulls_last())
    )


def pooled_rates(sized: DataFrame) -> DataFrame:
    """Ratio of summed awards to summed entries in each period, per (region, category)."""
    return (
        sized.groupBy("region", "category")
        .agg(
            *[
                safe_div(F.sum(f"awards_{p}"), F.sum(f"entries_{p}")).alias(f"rate_{p}")
                for p in ("pre", "pivot", "post")
            ]
        )
        .orderBy(F.col("category").asc(), F.col("region").asc_nulls_last())
    )


def period_totals(panel: DataFrame) -> DataFrame:
    """Six pooled sums in one row; all NULL for empty input."""
    cols = ("awards_pre", "entries_pre", "awards_pivot", "entries_pivot", "awards_post", "entries_post")
    return panel.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def awards_by_category(panel: DataFrame) -> DataFrame:
    """Awards in each period per (region, category)."""
    return (
        panel.groupBy("region", "category")
        .agg(*[F.sum(f"awards_{p}").cast("bigint").alias(f"awards_{p}") for p in ("pre", "pivot", "post")])
        .orderBy(F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def region_scores(sized: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Award growth and participation growth per region from one aggregate of the sized panel.

    Equal to ``award_growth`` over the rates beside ``participation_growth``
    over the averages, but both sums are taken in the same pass.
    """
    rows = sized.select(
        "region",
        safe_div("awards_pre", "entries_pre").alias("rate_pre"),
        safe_div("awards_pivot", "entries_pivot").alias("rate_pivot"),
        safe_div("awards_post", "entries_post").alias("rate_post"),
        (F.col("entries_pre").cast("double") / F.lit(float(spec.n_pre))).alias("avg_pre"),
        F.col("entries_pivot").cast("bigint").alias("entries_pivot"),
        (F.col("entries_post").cast("double") / F.lit(float(spec.n_post))).alias("avg_post"),
    )
    base = blend("avg_pre", "entries_pivot", spec.w_pre, spec.w_pivot) + F.lit(spec.entry_epsilon)
    sums = rows.groupBy("region").agg(
        F.sum("rate_pre").alias("s_pre"),
        F.sum("rate_pivot").alias("s_pivot"),
        F.sum("rate_post").alias("s_post"),
        F.sum(F.col("avg_post") / base).alias("participation_growth"),
    )
    return sums.select(
        "region",
        (F.col("s_post") - blend("s_pre", "s_pivot", spec.w_pre, spec.w_pivot)).alias("award_growth"),
        "participation_growth",
    )


def growth_scorecard(scores: DataFrame) -> DataFrame:
    """Award and participation growth per region with competition ranks.

    ``rank`` gives ``1 + number of strictly larger values``.  The input has
    one row per region, a bounded dimension, so the ordered windows run over
    a table of at most a few hundred rows.
    """
    return scores.select(
        "region",
        "award_growth",
        F.rank().over(Window.orderBy(significant("award_growth").desc_nulls_last())).cast("int").alias("award_rank"),
        "participation_growth",
        F.rank().over(Window.orderBy(significant("participation_growth").desc_nulls_last())).cast("int").alias(
            "participation_rank"
        ),
    ).orderBy("award_rank", F.col("region").asc_nulls_last())


def award_and_relative_growth(rates: DataFrame, keys: Sequence[str] = ("region",), spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """``award_growth`` and ``relative_growth`` per group from one aggregate."""
    sums = rates.groupBy(*keys).agg(
        F.sum("rate_pre").alias("s_pre"),
        F.sum("rate_pivot").alias("s_pivot"),
        F.sum("rate_post").alias("s_post"),
        F.sum(relative_growth_term(spec)).alias("relative_growth"),
    )
    return sums.select(
        *keys,
        (F.col("s_pre") + F.col("s_pivot")).alias("pre_score"),
        F.col("s_post").alias("post_score"),
        (F.col("s_post") - blend("s_pre", "s_pivot", spec.w_pre, spec.w_pivot)).alias("growth"),
        "relative_growth",
    ).orderBy(F.col("growth").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def category_leaders(by_category: DataFrame) -> DataFrame:
    """Per category, the region(s) with the largest growth, ties all kept.

    A window partitioned by category (NULL being its own partition) gives the
    maximum and the number of regions in one shuffle.
    """
    w = Window.partitionBy("category")
    return (
        by_category.select(
            "category",
            "region",
            "growth",
            F.max(significant("growth")).over(w).alias("best"),
            F.count(F.lit(1)).over(w).alias("regions"),
        )
        .where(significant("growth") == F.col("best"))
        .select("category", "region", "growth", F.col("regions").cast("bigint").alias("regions"))
        .orderBy(F.col("category").asc_nulls_last(), F.col("region").asc_nulls_last())
    )


def team_adjusted_growth(adjusted: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Sums of team-adjusted counts per region and the change in awards per edition."""
    cols = ("awards_pre", "entries_pre", "awards_pivot", "entries_pivot", "awards_post", "entries_post")
    sums = adjusted.groupBy("region").agg(*[F.sum(c).alias(c) for c in cols])
    growth = F.col("awards_post") / F.lit(float(spec.n_post)) - (
        F.lit(spec.w_pre) * F.col("awards_pre") / F.lit(float(spec.n_pre))
        + F.lit(spec.w_pivot) * F.col("awards_pivot")
    )
    return sums.select("region", *cols, growth.alias("award_growth")).orderBy(
        F.col("award_growth").desc(), F.col("region").asc_nulls_last()
    )


def growth_confidence(rates: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Each region's award growth with the spread of the changes per event that it sums.

    A change within 1e-9 of zero counts as zero.  ``growth_error`` is the standard error of the sum, and a
    ``largest_share`` near 1 means that a single event carries the score.
    """
    change = F.sum(F.col("rate_post") - blend("rate_pre", "rate_pivot", spec.w_pre, spec.w_pivot))
    events = rates.groupBy("region", "event").agg(change.alias("change")).select(
        "region", F.when(F.abs("change") <= 1e-9, 0.0).otherwise(F.col("change")).alias("change")
    )
    spread = F.when(F.count(F.lit(1)) > 1, F.stddev_samp("change"))
    return events.groupBy("region").agg(
        F.sum("change").alias("growth"),
        F.count(F.lit(1)).alias("events"),
        spread.alias("change_stddev"),
        (spread * F.sqrt(F.count(F.lit(1)).cast("double"))).alias("growth_error"),
        F.try_divide(F.max(F.abs("change")), F.sum(F.abs("change"))).alias("largest_share"),
    )
