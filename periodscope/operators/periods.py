"""Before / pivot / after aggregation and the balanced panel.

``period_aggregates`` labels every fact row with its period and aggregates
once, instead of scanning the facts three times.  ``balanced_panel`` keeps
the (region, event) pairs present in all three periods without joining the
aggregate to itself: the few period rows of each pair are grouped together
and the combinations are generated from them, so the facts are read once
and the only shuffles are two small aggregates.  The category is not a
key: it is taken from the pivot row, and an event seen under several
categories in a period yields one row per combination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.functions.expressions import safe_div
from periodscope.operators.prepare import awards_col
from periodscope.spec import DEFAULT_SPEC, StudySpec

PERIODS = ("pre", "pivot", "post")
PANEL_COUNTS = (
    "awards_pre",
    "entries_pre",
    "awards_pivot",
    "entries_pivot",
    "awards_post",
    "entries_post",
)


def period_of(year: F.Column, pivot: F.Column | int) -> F.Column:
    """``pre`` before the pivot year, ``pivot`` at it, ``post`` after; NULL year gives NULL."""
    p = F.lit(pivot) if isinstance(pivot, int) else pivot
    return (
        F.when(year < p, F.lit("pre"))
        .when(year == p, F.lit("pivot"))
        .when(year > p, F.lit("post"))
    )


def period_aggregates(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Awards and entry rows per (region, category, event, period).

    Rows with a NULL year belong to no period.  ``entries`` counts rows, not
    distinct participants.
    """
    labelled = facts.where(F.col("year").isNotNull()).select(
        "region",
        "category",
        "event",
        period_of(F.col("year"), spec.pivot_year).alias("period"),
        awards_col().alias("awards"),
    )
    return labelled.groupBy("region", "category", "event", "period").agg(
        F.sum("awards").cast("bigint").alias("awards"),
        F.count(F.lit(1)).alias("entries"),
    )


def yearly_aggregates(facts: DataFrame) -> DataFrame:
    """Awards and entry rows per (region, category, event, year), NULL years left out.

    A compact input from which period aggregates for any pivot can be derived.
    """
    return (
        facts.where(F.col("year").isNotNull())
        .groupBy("region", "category", "event", "year")
        .agg(
            F.sum(awards_col()).cast("bigint").alias("awards"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def balanced_panel(periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Side-by-side period counts of the (region, event) pairs present in every period.

    One row per combination of a pivot row, a pre row and a post row of the
    same region and event.  The category comes from the pivot row and is
    not matched, so an event seen under several categories yields one row
    per combination.  NULL regions and events match nothing and drop out.
    ``by`` adds further keys, such as ``pivot_year`` for a pivot sweep.

    The period rows of each pair are gathered into one short list (at most
    three per category the event appears under), and the combinations are
    generated from the pivot, pre and post parts of that list.  This gives
    the result of joining the three period slices on (region, event), but
    reads the period aggregate once and needs no join.
    """
    keys = [*by, "region", "event"]
    cells = (
        periods.where(F.col("region").isNotNull() & F.col("event").isNotNull())
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("period", "category", "awards", "entries")).alias("cells"))
    )

    def part(period: str) -> F.Column:
        return F.filter("cells", lambda c: c["period"] == F.lit(period))

    return _combinations(cells.select(*keys, *[part(p).alias(p) for p in PERIODS]), by)


def _combinations(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Panel rows of (region, event) pairs whose cells are listed in ``pre``, ``pivot`` and ``post``."""
    keys = [*by, "region", "event"]
    staged = parts.select(*keys, F.col("pivot").alias("v"), F.col("pre").alias("p"), F.col("post").alias("q"))
    combos = (
        staged.select(*keys, F.explode("v").alias("v"), "p", "q")
        .select(*keys, "v", F.explode("p").alias("p"), "q")
        .select(*keys, "v", "p", F.explode("q").alias("q"))
    )
    return combos.select(
        *by,
        "region",
        F.col("v.category").alias("category"),
        "event",
        F.col("p.awards").alias("awards_pre"),
        F.col("p.entries").alias("entries_pre"),
        F.col("v.awards").alias("awards_pivot"),
        F.col("v.entries").alias("entries_pivot"),
        F.col("q.awards").alias("awards_post"),
        F.col("q.entries").alias("entries_post"),
    )


def sweep_panel(yearly: DataFrame, pivots: Sequence[int]) -> DataFrame:
    """The balanced panel for several pivot years at once, keyed by ``pivot_year``.

    The yearly rows of each (region, event) pair are gathered once.  They are added up per
    period and category for one pivot after another within the pair's own row, so neither a
    shuffle nor an aggregate holds a copy of the yearly rows for every pivot.
    """
    years = (
        yearly.where(F.col("region").isNotNull() & F.col("event").isNotNull())
        .groupBy("region", "event")
        .agg(F.collect_list(F.struct("year", "category", "awards", "entries")).alias("years"))
    )
    repeated = years.select(F.explode(F.array(*[F.lit(int(p)) for p in pivots])).alias("pivot_year"), "*")

    def part(period: str) -> F.Column:
        own = F.filter("years", lambda y: period_of(y["year"], F.col("pivot_year")) == F.lit(period))

        def total(category: F.Column, count: str) -> F.Column:
            of_category = F.filter(own, lambda y: y["category"].eqNullSafe(category))
            return F.aggregate(of_category, F.lit(0).cast("bigint"), lambda t, y: t + y[count]).alias(count)

        categories = F.array_distinct(F.transform(own, lambda y: y["category"]))
        return F.transform(categories, lambda c: F.struct(c.alias("category"), total(c, "awards"), total(c, "entries")))

    return _combinations(
        repeated.select("pivot_year", "region", "event", *[part(p).alias(p) for p in PERIODS]), ("pivot_year",)
    )


def balanced_panel_by_join(periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The balanced panel in the study's original form: three period slices, two joins.

    Gives the same rows as ``balanced_panel``.  Each slice filters the
    period aggregate on its period, which the optimizer pushes below the
    aggregate, so every slice reads the facts again; ``balanced_panel``
    avoids that and is the default.
    """
    keys = [*by, "region", "event"]

    def slice_of(period: str, with_category: bool) -> DataFrame:
        cols = [*keys, "category"] if with_category else [*keys]
        return periods.where(F.col("period") == F.lit(period)).select(
            *cols, F.col("awards").alias(f"awards_{period}"), F.col("entries").alias(f"entries_{period}")
        )

    joined = slice_of("pivot", True).join(slice_of("pre", False), keys, "inner").join(slice_of("post", False), keys, "inner")
    return joined.select(*by, "region", "category", "event", *PANEL_COUNTS)


def panel_gaps(periods: DataFrame) -> DataFrame:
    """The (region, event) pairs the balanced panel drops, with the periods they appear in.

    One row per pair with non-NULL region and event that has rows in some
    period but not in all three: ``in_pre``, ``in_pivot``, ``in_post`` and
    its total entry rows.  New events, discontinued events and newcomers
    show up here instead of silently vanishing from the growth scores.
    """
    present = (
        periods.where(F.col("region").isNotNull() & F.col("event").isNotNull())
        .groupBy("region", "event")
        .agg(
            *[F.max(F.col("period") == F.lit(p)).alias(f"in_{p}") for p in PERIODS],
            F.sum("entries").cast("bigint").alias("entries"),
        )
    )
    return present.where(~(F.col("in_pre") & F.col("in_pivot") & F.col("in_post"))).orderBy(
        F.col("entries").desc(), "region", "event"
    )


def sized_panel(panel: DataFrame, sizes: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Panel rows paired with every distinct listed size of their event, or the default size.

    An event listed with two sizes doubles its rows, as the study does.
    This equals joining the panel to the event denominators, whose rows for
    any observed event are exactly its distinct listed sizes or the default;
    joining the small size table directly avoids deriving the event list
    from a second pass over the data.
    """
    listed = sizes.select(F.col("event").alias("sized_event"), "team_size").distinct()
    joined = panel.join(listed, panel.event == listed.sized_event, "left").drop("sized_event")
    return joined.withColumn(
        "team_size", F.coalesce("team_size", F.lit(spec.default_team_size)).cast("int")
    )


def award_rates(sized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Awards per entry in each period for every sized panel row."""
    return sized.select(
        *by,
        "region",
        "category",
        "event",
        safe_div("awards_pre", "entries_pre").alias("rate_pre"),
        safe_div("awards_pivot", "entries_pivot").alias("rate_pivot"),
        safe_div("awards_post", "entries_post").alias("rate_post"),
    )


def participation_averages(sized: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Entries per edition before and after the pivot, beside pivot-year entries.

    The divisors are fixed (``n_pre``, ``n_post``) however many editions held
    the event.
    """
    return sized.select(
        "region",
        "category",
        "event",
        (F.col("entries_pre").cast("double") / F.lit(float(spec.n_pre))).alias("avg_pre"),
        F.col("entries_pivot").cast("bigint").alias("entries_pivot"),
        (F.col("entries_post").cast("double") / F.lit(float(spec.n_post))).alias("avg_post"),
    )
