"""Jobs that run each relational building block on the study's tables.

Every job takes ``(spark, folder)``, reads the tables in ``folder`` and
applies one building block as the study uses it: a CSV round trip, a view,
a filter, a join shape, an aggregate form, a sort, the positional union or
a scalar function.  They double as runnable examples of the operators in
``periodscope.operators.relational`` and ``periodscope.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodscope.functions import expressions as X
from periodscope.operators import prepare, relational as R, stats
from periodscope.operators import periods as P
from periodscope.plans.study import Study
from periodscope.session import table_home
from periodscope.sources import catalog, csv, sinks
from periodscope.sources.tables import read_table
from periodscope.spec import DEFAULT_SPEC

FACTS_VIEW = "periodscope_facts"
COMMITTEES_VIEW = "periodscope_committees"


def _study(spark: SparkSession, folder: str) -> Study:
    return Study.from_folder(spark, folder, DEFAULT_SPEC)


def _awards() -> F.Column:
    return prepare.awards_col()


# Sources and sinks -----------------------------------------------------------


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Write the entries as CSV, then read them back inferring column types."""
    path = f"{table_home(spark, 'csv', folder)}/entries_csv"
    csv.write_csv(read_table(spark, folder, "entries"), path, null_value=csv.ROUND_TRIP_NULL)
    back = csv.csv_scan_inferred(spark, path, null_value=csv.ROUND_TRIP_NULL)
    return back.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the committee lookup as CSV, then read it back with every column a string."""
    path = f"{table_home(spark, 'csv', folder)}/committees_csv"
    csv.write_csv(read_table(spark, folder, "committees"), path, null_value=csv.ROUND_TRIP_NULL)
    return csv.csv_scan_strings(spark, path, null_value=csv.ROUND_TRIP_NULL)


def temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """Expose the facts to SQL under a session view name and read it back."""
    catalog.temp_view(_study(spark, folder).facts, FACTS_VIEW)
    return spark.sql(f"SELECT * FROM {FACTS_VIEW}")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a registered view."""
    catalog.temp_view(read_table(spark, folder, "committees"), COMMITTEES_VIEW)
    return catalog.table_scan(spark, COMMITTEES_VIEW)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts twice at one place; the second write replaces the first."""
    path = f"{table_home(spark, 'blocks', folder)}/facts"
    first = sinks.replace_table(_study(spark, folder).facts, path)
    return sinks.replace_table(first, path)


def cache_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the facts in executor memory (spilling to disk) for reuse."""
    return sinks.cache_table(_study(spark, folder).facts)


TEAM_SIZE_SCHEMA = T.StructType([T.StructField("event", T.VarcharType(200)), T.StructField("team_size", T.IntegerType())])


def insert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store the curated sizes in a typed table (text of at most 200 characters, integer size); a rerun replaces it."""
    rows = sinks.insert_rows(read_table(spark, folder, "team_sizes"), TEAM_SIZE_SCHEMA)
    return sinks.replace_table(rows, f"{table_home(spark, 'blocks', folder)}/typed_sizes")


def named_view(spark: SparkSession, folder: str) -> DataFrame:
    """A lazy SQL view stacked on the facts view: the award leaderboard."""
    catalog.temp_view(_study(spark, folder).facts, FACTS_VIEW)
    return catalog.named_view(
        spark,
        "periodscope_leaderboard",
        f"SELECT region, CAST(sum(gold + silver + bronze) AS BIGINT) AS total_awards FROM {FACTS_VIEW} "
        "WHERE gold + silver + bronze > 0 GROUP BY region",
    )


# Projections and filters -----------------------------------------------------


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    facts = _study(spark, folder).facts
    return R.project_alias(facts, {"year": "year", "region": "region", "category": "category", "event": "event", "awards": _awards()})


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_in_list(read_table(spark, folder, "entries"), "edition", DEFAULT_SPEC.editions)


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_compare(_study(spark, folder).facts, "year", "<", DEFAULT_SPEC.pivot_year)


def boolean_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Gold or silver rows after 1980 (three-valued: a NULL year drops the row)."""
    facts = _study(spark, folder).facts
    return facts.where(R.all_of(R.any_of(F.col("gold") == 1, F.col("silver") == 1), F.col("year") > 1980))


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct participants per region, counted over a derived table of (participant, region)."""
    pairs = _study(spark, folder).facts.select("participant_id", "region").distinct().alias("pairs")
    return pairs.groupBy("region").agg(F.count(F.lit(1)).alias("participants"))


# Joins -----------------------------------------------------------------------


def left_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with their committee region; unknown codes keep a NULL region."""
    s = _study(spark, folder)
    return R.left_lookup_join(s.clean.select("participant_id", "code", "year"), s.tables.committees.select("code", "region"), "code")


def _stored_periods(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The period aggregates, stored for ``job``, which reads them several times and the facts once."""
    return sinks.replace_table(_study(spark, folder).periods, f"{table_home(spark, 'blocks', folder)}/{job}_periods")


def inner_multikey_join(spark: SparkSession, folder: str) -> DataFrame:
    """The balanced panel built by joining the three period slices on (region, event)."""
    return P.balanced_panel_by_join(_stored_periods(spark, folder, "inner_multikey_join"))


def inner_fanout_join(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows joined to the event denominators; an event with two sizes doubles its rows."""
    s = _study(spark, folder)
    return R.inner_fanout_join(s.panel, s.denominators, "event")


def semi_join_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the ten leading regions (a semi join with a top-k subquery)."""
    facts = _study(spark, folder).facts
    board = R.group_sum(facts.where(_awards() > 0), ["region"], _awards(), "total_awards")
    leaders = R.top_k(board, "total_awards", DEFAULT_SPEC.top_n, ["region"])
    return R.semi_join(facts, leaders, "region")


def cross_join_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Every log-log point with the global means attached."""
    points = stats.log_log_points(_stored_periods(spark, folder, "cross_join_scalar"))
    means = points.agg(F.avg("log_awards").alias("mean_log_awards"), F.avg("log_entries").alias("mean_log_entries"))
    return R.attach_scalars(points, means)


# Aggregates ------------------------------------------------------------------


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    return R.group_sum(_study(spark, folder).facts, ["region", "year"], _awards(), "awards").withColumn(
        "awards", F.col("awards").cast("bigint")
    )


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL codes per region."""
    return R.group_count(_study(spark, folder).facts, ["region"], "code", "codes")


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return R.group_count_distinct(_study(spark, folder).facts, ["region"], "participant_id", _awards()).withColumn(
        "total", F.col("total").cast("bigint")
    )


def conditional_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Entry rows per region in each snapshot year, as one column per year."""
    first, mid, last = DEFAULT_SPEC.snapshot_years
    year = F.col("year")
    out = R.conditional_sum(
        _study(spark, folder).facts, ["region"], {"rows_first": year == first, "rows_mid": year == mid, "rows_last": year == last}
    )
    return out.select("region", *[F.col(c).cast("bigint").alias(c) for c in ("rows_first", "rows_mid", "rows_last")])


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    facts = _study(spark, folder).facts
    return R.global_aggregate(
        facts,
        {
            "rows": F.count(F.lit(1)),
            "awards": F.sum(_awards()).cast("bigint"),
            "mean_year": F.avg("year"),
        },
    )


def pearson_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of awards with entries, and of their logs, over the period aggregates in one pass."""
    periods = _study(spark, folder).periods
    return periods.agg(
        X.guarded_corr("awards", "entries").alias("corr_awards_entries"),
        X.guarded_corr(X.natural_log("awards"), X.natural_log("entries")).alias("corr_log_awards_log_entries"),
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_rows(_study(spark, folder).facts)


def having_filter(spark: SparkSession, folder: str) -> DataFrame:
    """(category, event, year) groups with more than one gold."""
    groups = _study(spark, folder).facts.groupBy("category", "event", "year").agg(F.sum("gold").cast("bigint").alias("golds"))
    return R.having_filter(groups, F.col("golds") > DEFAULT_SPEC.team_gold_threshold)


def ratio_of_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Awards per entry of each category, pooled over all periods."""
    return R.ratio_of_aggregates(_study(spark, folder).periods, ["category"], "awards", "entries", "awards_per_entry")


# Sorts, limits and set operations --------------------------------------------


def order_by(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly awards per region, by region ascending then awards descending."""
    return R.order_by(group_sum(spark, folder), [("region", "asc"), ("awards", "desc")])


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    facts = _study(spark, folder).facts
    board = R.group_sum(facts.where(_awards() > 0), ["region"], _awards(), "total_awards").withColumn(
        "total_awards", F.col("total_awards").cast("bigint")
    )
    return R.top_k(board, "total_awards", DEFAULT_SPEC.top_n, ["region"])


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    return R.limit_preview(_study(spark, folder).facts, 10)


def union_all_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The three period slices stacked by position, as the regression input of the study."""
    periods = _stored_periods(spark, folder, "union_all_positional")
    slices = [
        periods.where(F.col("period") == p).select(
            "region", "category", "event", F.col("awards").alias(f"awards_{p}"), F.col("entries").alias(f"entries_{p}")
        )
        for p in ("pre", "pivot", "post")
    ]
    return R.union_all_positional(slices)


# Scalar functions ------------------------------------------------------------


def indicator_flags(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_table(spark, folder, "entries")
    flags = X.indicator_flags("outcome", DEFAULT_SPEC.tiers)
    return entries.select("participant_id", "outcome", *[f.alias(n) for f, n in zip(flags, ("gold", "silver", "bronze"))])


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Committee regions with the bloc's members replaced by the bloc label."""
    return prepare.region_lookup(read_table(spark, folder, "committees"), read_table(spark, folder, "study_groups"))


def null_default(spark: SparkSession, folder: str) -> DataFrame:
    """Committee regions, with the code standing in where the region is unknown."""
    committees = read_table(spark, folder, "committees")
    return committees.select("code", X.null_default("region", "").alias("region"), F.coalesce("region", "code").alias("label"))


def arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per sized panel row: the blended earlier rate, the smoothed relative growth and the rate change."""
    rates = _study(spark, folder).rates
    base = X.blend("rate_pre", "rate_pivot", DEFAULT_SPEC.w_pre, DEFAULT_SPEC.w_pivot)
    return rates.select(
        "region",
        "category",
        "event",
        base.alias("baseline"),
        (F.col("rate_post") / (base + F.lit(DEFAULT_SPEC.rate_epsilon)) - F.lit(1.0)).alias("relative_growth"),
        (F.col("rate_post") - base).alias("change"),
    )


def natural_log(spark: SparkSession, folder: str) -> DataFrame:
    periods = _study(spark, folder).periods
    return periods.select("region", "category", "event", "period", X.natural_log("awards").alias("log_awards"))


def store_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Curated team sizes cast to integers as an integer column stores them (3.5 becomes 3)."""
    sizes = read_table(spark, folder, "team_sizes")
    return sizes.select("event", "team_size", X.store_cast("team_size", "int").alias("stored_size"))
