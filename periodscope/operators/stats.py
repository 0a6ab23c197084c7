"""Correlations and log-log regressions.

Statistics are single-row aggregates built from Spark's moment functions
(``covar_samp``, ``var_pop`` ...), which merge partial moments across tasks;
no points are gathered in one place.  Degenerate inputs (one point, a
constant series) give NULL instead of an error or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodscope.functions.expressions import guarded_corr, lookup_join, natural_log
from periodscope.operators.growth import keep_regions
from periodscope.operators.prepare import awards_col


#: A series of logarithms that spreads over no more than this is constant.
SPREAD = 1e-9


def award_participation_corr(facts: DataFrame) -> DataFrame:
    """Correlation of awards with distinct participants across (region, year) groups."""
    groups = facts.groupBy("region", "year").agg(
        F.sum(awards_col()).alias("awards"),
        F.count_distinct("participant_id").alias("participants"),
    )
    return groups.agg(guarded_corr("awards", "participants").alias("corr_awards_participants"))


def cohort_trend_corr(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Pooled cohort per year: correlations of year, awards and participants."""
    rows = keep_regions(facts, cohort, "member_region")
    yearly = rows.groupBy("year").agg(
        F.sum(awards_col()).alias("awards"),
        F.count_distinct("participant_id").alias("participants"),
    )
    return yearly.agg(
        guarded_corr("year", "awards").alias("corr_year_awards"),
        guarded_corr("year", "participants").alias("corr_year_participants"),
        guarded_corr("awards", "participants").alias("corr_awards_participants"),
    )


def log_log_points(periods: DataFrame) -> DataFrame:
    """Natural logs of awards and entries of every period aggregate row.

    Zero awards give a NULL ``log_awards`` and the row stays; there is no
    period column.
    """
    return periods.select(
        "region",
        "category",
        "event",
        natural_log("awards").alias("log_awards"),
        natural_log("entries").alias("log_entries"),
    )


def centered_sum_ratio(points: DataFrame) -> DataFrame:
    """Summed deviations from the mean of log awards over those of log entries.

    Deviations from a mean sum to zero, so both sums are rounding noise.
    Each is computed in the same single aggregate as ``sum(v) - count(v) *
    avg(v)``, which equals the summed deviations, so the points are read once.
    The slope is NULL whenever ``|denominator| <= 1e-9 * rows``.
    """
    y, x = F.col("log_awards"), F.col("log_entries")
    sums = points.agg(
        (F.sum(y) - F.count(y) * F.avg(y)).alias("numerator"),
        (F.sum(x) - F.count(x) * F.avg(x)).alias("denominator"),
        F.count(F.lit(1)).alias("n"),
    )
    slope = F.when(
        F.abs(F.col("denominator")) > F.lit(1e-9) * F.col("n"), F.col("numerator") / F.col("denominator")
    )
    return sums.select("numerator", "denominator", slope.alias("slope"))


def ols_columns(x: Column, y: Column) -> list[Column]:
    """Aggregates of an ordinary least-squares fit of ``y`` on ``x``.

    Returns ``n``, ``slope``, ``intercept`` and ``r2``.  Slope and intercept
    are NULL when there are fewer than two points or ``x`` is constant; r2 is
    NULL when ``y`` is constant or the slope is NULL.
    """
    var_x = F.var_pop(x)
    var_y = F.var_pop(y)
    cov = F.covar_pop(x, y)
    n = F.count(x)
    slope = F.when((n >= 2) & (F.max(x) - F.min(x) > SPREAD), cov / var_x)
    intercept = F.avg(y) - slope * F.avg(x)
    r2 = F.when(slope.isNotNull() & (F.max(y) - F.min(y) > SPREAD), (cov * cov) / (var_x * var_y))
    return [n.cast("bigint").alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")]


def log_log_regression(points: DataFrame) -> DataFrame:
    """Least-squares fit of ``log_awards`` on ``log_entries`` over complete points."""
    usable = points.where(F.col("log_awards").isNotNull() & F.col("log_entries").isNotNull())
    return usable.agg(*ols_columns(F.col("log_entries"), F.col("log_awards")))


def team_adjusted_log_log_regression(periods: DataFrame, sizes: DataFrame, default_size: int = 1) -> DataFrame:
    """Least-squares fit of log team awards on log teams over the period aggregates.

    Awards and entries of each period aggregate are divided by the event's
    team size (the largest listed, or ``default_size``), so a team counts
    once; points with awards above 0 are fitted as in ``log_log_regression``.
    """
    one = sizes.groupBy(F.col("event").alias("sized_event")).agg(F.max("team_size").alias("size"))
    joined = lookup_join(periods, one, "event", "sized_event")
    size = F.coalesce(F.col("size"), F.lit(default_size)).cast("double")
    points = joined.where(F.col("awards") > 0).select(
        F.ln(F.col("awards").cast("double") / size).alias("y"), F.ln(F.col("entries").cast("double") / size).alias("x")
    )
    return points.agg(*ols_columns(F.col("x"), F.col("y")))


def log_log_regression_by_year(facts: DataFrame) -> DataFrame:
    """Per studied year, fit log awards on log entries across (region, year) groups."""
    groups = (
        facts.where(F.col("year").isNotNull())
        .groupBy("region", "year")
        .agg(F.sum(awards_col()).alias("awards"), F.count(F.lit(1)).alias("entries"))
        .where(F.col("awards") > 0)
        .select("year", F.ln(F.col("awards").cast("double")).alias("y"), F.ln(F.col("entries").cast("double")).alias("x"))
    )
    return groups.groupBy("year").agg(*ols_columns(F.col("x"), F.col("y"))).orderBy("year")


def team_adjusted_log_log_regression_by_year(facts: DataFrame, sizes: DataFrame, default_size: int = 1) -> DataFrame:
    """Per studied year, fit log team awards on log teams across regions.

    Every fact row counts one part in its event's team size, the largest listed size of at least 1 or
    ``default_size``, so a team counts once.
    """
    one = sizes.where("team_size >= 1").groupBy(F.col("event").alias("sized_event")).agg(F.max("team_size").alias("size"))
    rows = lookup_join(facts.where("year is not null"), one, "event", "sized_event")
    part = F.lit(1.0) / F.coalesce("size", F.lit(default_size))
    groups = rows.groupBy("region", "year").agg(F.sum(awards_col() * part).alias("awards"), F.sum(part).alias("entries"))
    points = groups.where("awards > 0").select("year", F.ln("awards").alias("y"), F.ln("entries").alias("x"))
    return points.groupBy("year").agg(*ols_columns(F.col("x"), F.col("y"))).orderBy("year")
