"""The whole before / pivot / after study, from raw tables to stored results.

``run_study`` stores every stage and report under one output folder and
returns the region growth ranking.  Later stages read the stored earlier
stages back, so lineage stays short and a lost executor only repeats the
stage it was in.  All outputs of a run become current together when the last one is
written, so readers never see a mixture of two runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodscope.operators import growth, quality, rankings, stats, teams
from periodscope.operators import periods as P
from periodscope.operators.growth import keep_regions
from periodscope.plans.study import Study
from periodscope.sources import versions
from periodscope.sources.tables import StudyTables
from periodscope.spec import DEFAULT_SPEC, StudySpec


def sweep_growth(facts: DataFrame, sizes: DataFrame, spec: StudySpec) -> DataFrame:
    """Region growth with every inner studied year as the pivot, from one pass over the facts."""
    panel = P.sweep_panel(P.yearly_aggregates(facts), spec.sweep_pivots)
    rates = P.award_rates(P.sized_panel(panel, sizes, spec), by=("pivot_year",))
    return growth.award_growth(rates, ("pivot_year", "region"), spec).select(
        F.col("pivot_year").cast("int").alias("pivot_year"), "region", "pre_score", "post_score", "growth"
    )


def member_breakdown(tables: StudyTables, clean: DataFrame, sizes: DataFrame, spec: StudySpec) -> DataFrame:
    """Growth of each bloc member balanced on its own, from the stored cleaned rows."""
    own = Study(tables, spec, merge_bloc=False)
    own.__dict__["clean"] = clean
    own.__dict__["team_sizes"] = sizes
    rates = keep_regions(own.rates, own.bloc_members, "member_region")
    return growth.award_and_relative_growth(rates, ("region",), spec)


def run_study(
    spark: SparkSession, folder: str, out: str, spec: StudySpec = DEFAULT_SPEC, parallel_reports: int = 4
) -> DataFrame:
    """Run the study over the tables in ``folder``; store results in ``out``; return the growth ranking."""
    tables = StudyTables.load(spark, folder)
    base = Study(tables, spec)
    out = out.rstrip("/")

    version = versions.next_version(spark, out)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    clean = store("clean_entries", base.clean)
    facts = store("enrich_entries", base.clean_to_facts(clean))
    sizes = store("load_team_sizes", base.team_sizes)
    stored = Study.from_facts(tables, facts, spec)
    stored.__dict__["team_sizes"] = sizes
    store("event_denominators", teams.event_denominators(facts, sizes, spec))
    periods = store("period_aggregates", P.period_aggregates(facts, spec))
    panel = store("balanced_panel", P.balanced_panel(periods))
    sized = P.sized_panel(panel, sizes, spec)
    rates = store("award_rates", P.award_rates(sized))
    averages = store("participation_averages", P.participation_averages(sized, spec))

    reports = {
        "award_leaderboard": rankings.award_leaderboard(facts),
        "top_regions_by_year": rankings.top_regions_by_year(facts, spec),
        "participant_snapshots": rankings.participant_snapshots(facts, spec),
        "category_dominance": rankings.category_dominance(facts, spec),
        "award_participation_corr": stats.award_participation_corr(facts),
        "cohort_trend_corr": stats.cohort_trend_corr(facts, stored.cohort_members),
        "detect_team_events": teams.detect_team_events(facts, spec),
        "log_log_points": stats.log_log_points(periods),
        "centered_sum_ratio": stats.centered_sum_ratio(stats.log_log_points(periods)),
        "log_log_regression": stats.log_log_regression(stats.log_log_points(periods)),
        "award_growth_by_category": growth.award_growth(rates, ("region", "category"), spec),
        "bloc_relative_growth": growth.relative_growth(keep_regions(rates, stored.bloc_label, "label"), ("region",), spec),
        "bloc_relative_growth_by_category": growth.relative_growth(
            keep_regions(rates, stored.bloc_label, "label"), ("region", "category"), spec
        ),
        "cohort_relative_growth": growth.relative_growth(
            keep_regions(rates, stored.cohort_members, "member_region"), ("region",), spec
        ),
        "cohort_relative_growth_by_category": growth.relative_growth(
            keep_regions(rates, stored.cohort_members, "member_region"), ("region", "category"), spec
        ),
        "participation_growth": growth.participation_growth(averages, spec),
        "participation_shift": growth.participation_shift(sized, spec),
        "bloc_awards_before_after": growth.awards_before_after(keep_regions(sized, stored.bloc_label, "label")),
        "bloc_pooled_rates": growth.pooled_rates(keep_regions(sized, stored.bloc_label, "label")),
        "cohort_period_totals": growth.period_totals(keep_regions(panel, stored.cohort_members, "member_region")),
        "cohort_awards_by_category": growth.awards_by_category(
            keep_regions(panel, stored.cohort_members, "member_region")
        ),
        "team_adjusted_counts": teams.team_adjusted_counts(panel, sizes, spec),
        "team_adjusted_growth_by_region": growth.team_adjusted_growth(teams.team_adjusted_counts(panel, sizes, spec), spec),
        "award_growth_deduped_sizes": growth.award_growth(P.award_rates(panel), ("region",), spec),
        "relative_growth_all_regions": growth.relative_growth(rates, ("region",), spec),
        "growth_scorecard": growth.growth_scorecard(growth.region_scores(sized, spec)),
        "category_growth_leaders": growth.category_leaders(growth.award_growth(rates, ("region", "category"), spec)),
        "log_log_regression_by_year": stats.log_log_regression_by_year(facts),
        "region_year_summary": quality.region_year_summary(facts),
        "edition_summary": quality.edition_summary(tables.entries),
        "medal_table": rankings.medal_table(tables.entries, tables.committees, tables.study_groups, spec),
        "pivot_sweep_growth": sweep_growth(facts, sizes, spec),
        "bloc_member_breakdown": member_breakdown(tables, clean, sizes, spec),
    }
    reports["award_growth_by_region"] = growth.award_growth(rates, ("region",), spec)
    # The reports only read stored stages, so they are independent jobs; submitting them from a
    # few threads lets the scheduler run them side by side instead of one small job at a time.
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        for future in [pool.submit(store, name, df) for name, df in reports.items()]:
            future.result()
    versions.make_current(spark, version)
    ranking = spark.read.parquet(f"{version}/award_growth_by_region")
    return ranking.orderBy(ranking.growth.desc(), ranking.region.asc_nulls_last())
