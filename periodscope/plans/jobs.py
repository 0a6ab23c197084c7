"""Ready-to-run jobs: each takes a session and an input folder and returns a DataFrame.

The folder holds the study's tables (``entries``, ``committees``,
``team_sizes``, ``study_groups``, ``entry_lines``).  Jobs that store a result
write it under the session's shared checkpoint folder, in a place keyed by
the input folder, so a rerun over the same input replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from periodscope.operators import approx, eras, forecast, growth, identity, quality, rankings, repair, squads, stats, strength
from periodscope.operators import successors, synthetic, teams
from periodscope.operators import periods as P
from periodscope.operators.prepare import entry_awards as entry_awards_op
from periodscope.operators.growth import keep_regions
from periodscope.plans import cube, refresh, run
from periodscope.plans.study import Study
from periodscope.session import stream_home, table_home
from periodscope.sources import entry_files
from periodscope.sources import sinks
from periodscope.sources.tables import StudyTables, read_table, table_path
from periodscope.spec import DEFAULT_SPEC
from periodscope.streaming import aggregates, common, dedupe, ingest


def _study(spark: SparkSession, folder: str, merge_bloc: bool = True) -> Study:
    return Study.from_folder(spark, folder, DEFAULT_SPEC, merge_bloc)


# Preparation -----------------------------------------------------------------


def clean_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the studied editions' rows and seven columns; return the stored table."""
    return sinks.replace_table(_study(spark, folder).clean, f"{table_home(spark, 'study', folder)}/clean_entries")


def enrich_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the facts (regions, bloc label, medal flags); return the stored table."""
    return sinks.replace_table(_study(spark, folder).facts, f"{table_home(spark, 'study', folder)}/facts")


def entry_awards(spark: SparkSession, folder: str) -> DataFrame:
    return entry_awards_op(_study(spark, folder).facts)


def load_committee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the committee lookup as an all-string table, rows as they are."""
    lookup = read_table(spark, folder, "committees").select(
        *[F.col(c).cast("string").alias(c) for c in ("code", "region", "notes")]
    )
    return sinks.replace_table(lookup, f"{table_home(spark, 'study', folder)}/committee_lookup")


def load_team_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the curated team sizes as an integer table."""
    return sinks.replace_table(_study(spark, folder).team_sizes, f"{table_home(spark, 'study', folder)}/team_sizes")


# Descriptive reports ---------------------------------------------------------


def award_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.award_leaderboard(_study(spark, folder).facts)


def top_regions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_regions_by_year(_study(spark, folder).facts, DEFAULT_SPEC)


def participant_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.participant_snapshots(_study(spark, folder).facts, DEFAULT_SPEC)


def category_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.category_dominance(_study(spark, folder).facts, DEFAULT_SPEC)


def medal_table(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return rankings.medal_table(s.tables.entries, s.tables.committees, s.tables.study_groups, s.spec)


def edition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.edition_summary(read_table(spark, folder, "entries"))


def region_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_year_summary(_study(spark, folder).facts)


def participant_careers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.participant_careers(read_table(spark, folder, "entries"))


# Correlation and regression --------------------------------------------------


def award_participation_corr(spark: SparkSession, folder: str) -> DataFrame:
    return stats.award_participation_corr(_study(spark, folder).facts)


def cohort_trend_corr(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return stats.cohort_trend_corr(s.facts, s.cohort_members)


def log_log_points(spark: SparkSession, folder: str) -> DataFrame:
    return stats.log_log_points(_study(spark, folder).periods)


def centered_sum_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return stats.centered_sum_ratio(stats.log_log_points(_study(spark, folder).periods))


def log_log_regression(spark: SparkSession, folder: str) -> DataFrame:
    return stats.log_log_regression(stats.log_log_points(_study(spark, folder).periods))


def team_adjusted_log_log_regression(spark: SparkSession, folder: str) -> DataFrame:
    """The log-log fit with teams instead of athletes: counts divided by team size."""
    s = _study(spark, folder)
    return stats.team_adjusted_log_log_regression(s.periods, s.team_sizes, s.spec.default_team_size)


def log_log_regression_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return stats.log_log_regression_by_year(_study(spark, folder).facts)


def team_adjusted_log_log_regression_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each studied year, whether regions that sent more teams won more medals, a team counting once."""
    s = _study(spark, folder)
    return stats.team_adjusted_log_log_regression_by_year(s.facts, s.team_sizes, s.spec.default_team_size)


# Team events -------------------------------------------------------------------


def detect_team_events(spark: SparkSession, folder: str) -> DataFrame:
    return teams.detect_team_events(_study(spark, folder).facts, DEFAULT_SPEC)


def event_denominators(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).denominators


def team_adjusted_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return teams.team_adjusted_counts(s.panel, s.team_sizes, s.spec)


def team_adjusted_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.team_adjusted_growth(teams.team_adjusted_counts(s.panel, s.team_sizes, s.spec), s.spec)


def team_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return teams.team_event_audit(s.facts, s.team_sizes, s.spec)


def measured_team_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes per team of every event, measured from its medal-winning teams, beside the listed size."""
    s = _study(spark, folder)
    return teams.measured_team_sizes(s.tables.entries, s.team_sizes, s.spec)


# Period comparison -------------------------------------------------------------


def period_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).periods


def balanced_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).panel


def region_event_panel_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """(region, event) pairs missing from at least one period, which the balanced panel leaves out."""
    return P.panel_gaps(_study(spark, folder).periods)


def award_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).rates


def panel_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the award rates for a quick look."""
    return _study(spark, folder).rates.limit(10)


def participation_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).averages


def award_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return growth.award_growth(_study(spark, folder).rates, ("region",), DEFAULT_SPEC)


def award_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return growth.award_growth(_study(spark, folder).rates, ("region", "category"), DEFAULT_SPEC)


def award_growth_deduped_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Region growth with each panel row used once (one size per event)."""
    s = _study(spark, folder)
    return growth.award_growth(P.award_rates(s.panel), ("region",), s.spec)


def category_growth_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return growth.category_leaders(award_growth_by_category(spark, folder))


def bloc_relative_growth(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.relative_growth(keep_regions(s.rates, s.bloc_label, "label"), ("region",), s.spec)


def bloc_relative_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.relative_growth(keep_regions(s.rates, s.bloc_label, "label"), ("region", "category"), s.spec)


def cohort_relative_growth(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.relative_growth(keep_regions(s.rates, s.cohort_members, "member_region"), ("region",), s.spec)


def cohort_relative_growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.relative_growth(
        keep_regions(s.rates, s.cohort_members, "member_region"), ("region", "category"), s.spec
    )


def relative_growth_all_regions(spark: SparkSession, folder: str) -> DataFrame:
    return growth.relative_growth(_study(spark, folder).rates, ("region",), DEFAULT_SPEC)


def participation_growth(spark: SparkSession, folder: str) -> DataFrame:
    return growth.participation_growth(_study(spark, folder).averages, DEFAULT_SPEC)


def participation_shift(spark: SparkSession, folder: str) -> DataFrame:
    return growth.participation_shift(_study(spark, folder).sized, DEFAULT_SPEC)


def growth_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.growth_scorecard(growth.region_scores(s.sized, s.spec))


def growth_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of the per-event changes behind each region's growth, to show which scores rest on few events."""
    return growth.growth_confidence(_study(spark, folder).rates, DEFAULT_SPEC)


def awards_versus_expectation(spark: SparkSession, folder: str) -> DataFrame:
    """Awards of each region and period against what the fields it entered give equally strong entrants."""
    return rankings.awards_versus_expectation(_study(spark, folder).facts, DEFAULT_SPEC)


def participant_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Newcomers, returning and departing participants of each region in each studied year."""
    return quality.participant_turnover(_study(spark, folder).facts, read_table(spark, folder, "entries"))


def bloc_awards_before_after(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.awards_before_after(keep_regions(s.sized, s.bloc_label, "label"))


def bloc_pooled_rates(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.pooled_rates(keep_regions(s.sized, s.bloc_label, "label"))


def cohort_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.period_totals(keep_regions(s.panel, s.cohort_members, "member_region"))


def cohort_awards_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _study(spark, folder)
    return growth.awards_by_category(keep_regions(s.panel, s.cohort_members, "member_region"))


def bloc_member_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each bloc member balanced on its own, before the bloc label is applied."""
    s = _study(spark, folder, merge_bloc=False)
    rates = keep_regions(s.rates, s.bloc_members, "member_region")
    return growth.award_and_relative_growth(rates, ("region",), s.spec)


def pivot_sweep_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Region growth with every inner studied year as the pivot.

    The facts are aggregated once per year; each pivot relabels those small
    yearly rows, so the sweep costs one scan of the facts, not one per pivot.
    """
    s = _study(spark, folder)
    return run.sweep_growth(s.facts, s.team_sizes, s.spec)


# Data quality ------------------------------------------------------------------


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_codes(read_table(spark, folder, "entries"), read_table(spark, folder, "committees"))


def repeated_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_lookup_codes(read_table(spark, folder, "committees"))


def entry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.entry_quality_report(read_table(spark, folder, "entries"))


def duplicate_entry_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_entry_rows(read_table(spark, folder, "entries"))


def late_entry_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_entry_report(read_table(spark, folder, "entries"))


# Approximate and graph reports -------------------------------------------------


def approx_participants_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_participants(approx.participant_sketches(_study(spark, folder).facts))


def approx_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_regions(_study(spark, folder).facts, DEFAULT_SPEC.top_n)


def squad_components(spark: SparkSession, folder: str) -> DataFrame:
    return squads.squad_components(_study(spark, folder).facts)


def squad_components_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Squads within each medal tier, to tell relay teams from pairs that share a podium by chance."""
    return squads.squad_components_by_tier(_study(spark, folder).facts)


def award_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Awards of the last studied year as forecast from the earlier ones, beside those won."""
    return forecast.award_forecast(_study(spark, folder).facts, max(DEFAULT_SPEC.snapshot_years))


def duplicate_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Participants who are probably recorded under several ids, to count people instead of records."""
    return identity.duplicate_participants(read_table(spark, folder, "entries"))


# Beyond the study's own reports --------------------------------------------------


def repair_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the entries with missing and misspelt values restored where other values settle them; the raw table stays."""
    repaired = repair.repair_entries(read_table(spark, folder, "entries"))
    return sinks.replace_table(repaired, f"{table_home(spark, 'repair', folder)}/entries")


def entry_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the entries after late disqualifications; return how each edition's medal table changes.

    Until a list of disqualifications is delivered, every fiftieth participant id stands in for it.
    """
    tables = StudyTables.load(spark, folder)
    corrected = sinks.replace_table(
        repair.correct_awards(tables.entries, F.col("participant_id") % 50 == 0), f"{table_home(spark, 'corrections', folder)}/entries"
    )
    return repair.medal_changes(corrected, tables.committees, tables.study_groups)


def renamed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Where the participants of dropped events went, to find events that go on under another name."""
    return successors.renamed_events(read_table(spark, folder, "entries"))


def award_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's winter history divided into eras of steady award rates."""
    tables = StudyTables.load(spark, folder)
    return eras.award_eras(tables.entries, tables.committees, tables.study_groups)


def region_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of each region before, in and after the pivot, judged by whom its entrants beat."""
    return strength.region_strength(_study(spark, folder).facts)


def bloc_synthetic_control(spark: SparkSession, folder: str) -> DataFrame:
    """The bloc's yearly award rate beside a mix of regions that matched it before the pivot; stores the mix."""
    s = _study(spark, folder)
    label = s.bloc_label.agg(F.min("label")).first()[0]
    gaps, weights = synthetic.synthetic_control(s.facts, label, s.spec)
    sinks.replace_table(weights, f"{table_home(spark, 'synthetic_control', folder)}/weights")
    return gaps


# Delivered files ---------------------------------------------------------------


def ingest_entry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delivered line; store parsed rows and quarantined lines; return the parsed rows.

    The lines are checked once and kept (memory, spilling to disk) while both
    outputs are written from them.
    """
    checked = entry_files.check_lines(read_table(spark, folder, "entry_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed, quarantined = entry_files.split_checked(checked)
        home = table_home(spark, "ingest", folder)
        sinks.replace_table(quarantined, f"{home}/quarantine")
        return sinks.replace_table(parsed, f"{home}/entries")
    finally:
        checked.unpersist()


def quarantined_entry_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the delivered data lines that fail validation, with a reason."""
    _, quarantined = entry_files.parse_entry_lines(read_table(spark, folder, "entry_lines"))
    return sinks.replace_table(quarantined, f"{table_home(spark, 'ingest', folder)}/quarantine")


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return entry_files.redelivered_files(read_table(spark, folder, "entry_lines"))


def delivered_study_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take the delivered files into the study; return how each region's growth score moved."""
    return refresh.refresh_study(
        spark,
        StudyTables.load(spark, folder),
        read_table(spark, folder, "entry_lines"),
        table_home(spark, "study_refresh", folder),
        DEFAULT_SPEC,
    )


def study_cube_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored summary by region, category and year up to date with the delivered files; return it."""
    return cube.refresh_cube(spark, folder, read_table(spark, folder, "entry_lines"), table_home(spark, "study_cube", folder))


# Streaming ---------------------------------------------------------------------


def _stored_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Rows stored at ``path``, or no rows with ``like``'s schema when nothing was written yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], like.schema)


def _published_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Totals that a stream last published at ``path``, or no rows when it has published none."""
    stored = sinks.stored_table(spark, path)
    return spark.createDataFrame([], like.schema) if stored is None else stored


def streaming_award_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read entries as a stream and keep the award leaderboard; return the published totals."""
    path = table_path(folder, "entries")
    home = stream_home(spark, "published_awards", path)
    stream = common.parquet_stream(spark, path, spark.read.parquet(path).schema)
    totals = aggregates.award_totals(
        stream, read_table(spark, folder, "committees"), read_table(spark, folder, "study_groups")
    )
    aggregates.publish_totals(totals, f"{home}/totals", f"{home}/checkpoint")
    like = rankings.award_leaderboard(_study(spark, folder).facts)
    return _published_or_empty(spark, f"{home}/totals", like).orderBy(
        F.col("total_awards").desc(), F.col("region").asc_nulls_last()
    )


def streaming_daily_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read entries as a stream and count rows and awards per day of loading."""
    path = table_path(folder, "entries")
    home = stream_home(spark, "published_days", path)
    stream = common.parquet_stream(spark, path, spark.read.parquet(path).schema)
    aggregates.publish_totals(aggregates.daily_counts(stream), f"{home}/totals", f"{home}/checkpoint")
    like = aggregates.daily_counts(read_table(spark, folder, "entries"))
    return _published_or_empty(spark, f"{home}/totals", like).orderBy("day_start")


def streaming_distinct_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read entries as a stream and append each distinct row once."""
    path = table_path(folder, "entries")
    home = stream_home(spark, "distinct_entries", path)
    stream = common.parquet_stream(spark, path, spark.read.parquet(path).schema)
    with common.rocksdb_state(spark):
        dedupe.append_distinct(stream, f"{home}/rows", f"{home}/checkpoint")
    return _stored_or_empty(spark, f"{home}/rows", read_table(spark, folder, "entries"))


def incremental_entry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read delivered lines as a stream, appending parsed rows and quarantining bad lines."""
    path = table_path(folder, "entry_lines")
    home = stream_home(spark, "entry_ingest", path)
    stream = common.parquet_stream(spark, path, spark.read.parquet(path).schema)
    ingest.ingest_lines(stream, f"{home}/entries", f"{home}/quarantine", f"{home}/checkpoint")
    parsed, _ = entry_files.parse_entry_lines(read_table(spark, folder, "entry_lines"))
    try:
        return ingest.read_ingested(spark, f"{home}/entries")
    except AnalysisException:
        return spark.createDataFrame([], parsed.schema)


# Whole study -------------------------------------------------------------------


def pivot_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole study with stored stages and reports; return the region growth ranking."""
    return run.run_study(spark, folder, table_home(spark, "pivot_study_run", folder), DEFAULT_SPEC)
