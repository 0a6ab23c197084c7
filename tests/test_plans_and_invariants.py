"""Plan shape and invariants: no Python in plans, pushdown and pruning, one pass, stable results."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import diff_multisets, rows_of_spark
from conftest import scale_folder
from periodscope.sources.versions import current_version
from periodscope.operators import growth, prepare, stats
from periodscope.operators import periods as P
from periodscope.plans import jobs
from periodscope.plans.run import run_study
from periodscope.plans.study import Study
from periodscope.sources.tables import ENTRIES_SCHEMA, StudyTables, read_table
from periodscope.spec import DEFAULT_SPEC

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = [
    n for n in dir(jobs)
    if callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    and not n.startswith("_") and not n.startswith("streaming") and n not in ("incremental_entry_ingest", "pivot_study_run")
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_folder("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_edition_filter_and_pruning_reach_the_scan(spark):
    clean = prepare.clean_entries(read_table(spark, scale_folder("sf0.001"), "entries"))
    text = clean._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(edition" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" not in read_schema and "city" not in read_schema and "edition" in read_schema


def test_rates_read_the_facts_once(spark):
    rates = Study.from_folder(spark, scale_folder("sf0.001")).rates
    rates.write.format("noop").mode("overwrite").save()
    assert plan_text(rates).split("Initial Plan")[0].count("entries.parquet") == 1


def test_lookup_join_is_a_broadcast(spark):
    facts = Study.from_folder(spark, scale_folder("sf0.001")).facts
    assert "BroadcastHashJoin" in plan_text(facts)


def test_growth_ignores_partitioning(spark):
    folder = scale_folder("sf0.01")
    tables = StudyTables.load(spark, folder)
    shuffled = StudyTables(tables.entries.repartition(7, "participant_id"), tables.committees, tables.team_sizes, tables.study_groups)
    a = growth.award_growth(Study(tables).rates)
    b = growth.award_growth(Study(shuffled).rates)
    assert diff_multisets(rows_of_spark(a), rows_of_spark(b)) is None


def test_growth_with_ansi_off(spark):
    folder = scale_folder("sf0.01")
    before = rows_of_spark(jobs.award_growth_by_region(spark, folder))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = rows_of_spark(jobs.award_growth_by_region(spark, folder))
        corr = jobs.cohort_trend_corr(spark, folder).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert diff_multisets(before, after) is None
    assert all(v is None or -1.0 <= v <= 1.0 for v in corr)


def test_entries_add_up(spark):
    study = Study.from_folder(spark, scale_folder("sf0.01"))
    total = study.periods.agg(F.sum("entries")).first()[0]
    assert total == study.facts.where(F.col("year").isNotNull()).count()


def test_enrichment_keeps_rows_with_unique_codes(spark):
    folder = scale_folder("sf0.01")
    tables = StudyTables.load(spark, folder)
    unique = tables.committees.dropDuplicates(["code"])
    study = Study(StudyTables(tables.entries, unique, tables.team_sizes, tables.study_groups))
    assert study.facts.count() == study.clean.count()


def test_repeated_code_multiplies_rows(spark):
    entries = spark.createDataFrame(
        [(1, "A", "M", None, None, None, None, "XX", "1988 Winter", 1988, "Winter", "C", "S", "S E", "Gold", None)],
        ENTRIES_SCHEMA,
    )
    committees = spark.createDataFrame([("XX", "One", None), ("XX", "Two", None)], "code string, region string, notes string")
    groups = spark.createDataFrame([], "group_name string, label string, member_region string")
    facts = prepare.enrich_entries(prepare.clean_entries(entries), committees, groups)
    assert sorted(r.region for r in facts.collect()) == ["One", "Two"]


def test_event_under_two_categories_gives_each_combination(spark):
    periods = spark.createDataFrame(
        [
            ("R", "Ski", "Ski Dash", "pivot", 1, 2),
            ("R", None, "Ski Dash", "pivot", 0, 1),
            ("R", "Ski", "Ski Dash", "pre", 1, 3),
            ("R", "Ski", "Ski Dash", "post", 2, 4),
            ("R", None, "Ski Dash", "post", 0, 5),
            (None, "Ski", "Ski Dash", "pivot", 1, 1),
        ],
        "region string, category string, event string, period string, awards bigint, entries bigint",
    )
    rows = sorted(
        (r.category or "", r.entries_pivot, r.entries_post) for r in P.balanced_panel(periods).collect()
    )
    assert rows == [("", 1, 4), ("", 1, 5), ("Ski", 2, 4), ("Ski", 2, 5)]


def test_regression_recovers_a_power_law(spark):
    # awards = e^0.5 * entries^2 exactly, so log awards = 0.5 + 2 log entries.
    pts = spark.createDataFrame(
        [(math.log(x), 0.5 + 2 * math.log(x)) for x in (1.0, 2.0, 3.0, 5.0, 8.0)], "log_entries double, log_awards double"
    )
    fit = stats.log_log_regression(pts).first()
    assert fit.n == 5 and math.isclose(fit.slope, 2.0) and math.isclose(fit.intercept, 0.5) and math.isclose(fit.r2, 1.0)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "log_entries double, log_awards double")
    assert stats.log_log_regression(flat).first().slope is None


def test_empty_input(spark):
    empty = StudyTables(
        spark.createDataFrame([], ENTRIES_SCHEMA),
        spark.createDataFrame([], "code string, region string, notes string"),
        spark.createDataFrame([], "event string, team_size double"),
        spark.createDataFrame([], "group_name string, label string, member_region string"),
    )
    study = Study(empty)
    assert growth.award_growth(study.rates).count() == 0
    ratio = stats.centered_sum_ratio(stats.log_log_points(study.periods)).collect()
    assert len(ratio) == 1 and ratio[0].numerator is None and ratio[0].slope is None
    fit = stats.log_log_regression(stats.log_log_points(study.periods)).first()
    assert fit.n == 0 and fit.slope is None
    assert stats.award_participation_corr(study.facts).first()[0] is None


def test_study_rerun_replaces_outputs(spark, scratch):
    folder = scale_folder("sf0.001")
    first = rows_of_spark(run_study(spark, folder, scratch))
    rates_before = spark.read.parquet(f"{current_version(spark, scratch)}/award_rates").count()
    second = rows_of_spark(run_study(spark, folder, scratch))
    assert diff_multisets(first, second) is None
    assert spark.read.parquet(f"{current_version(spark, scratch)}/award_rates").count() == rates_before
    assert spark.read.parquet(f"{current_version(spark, scratch)}/enrich_entries").count() == Study.from_folder(spark, folder).facts.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_previews_are_rows_of_the_full_result(spark, scale):
    from collections import Counter

    from periodscope.plans import blocks

    folder = scale_folder(scale)
    for preview, full in (
        (jobs.panel_preview(spark, folder), jobs.award_rates(spark, folder)),
        (blocks.limit_preview(spark, folder), Study.from_folder(spark, folder).facts),
    ):
        shown, everything = Counter(map(tuple, preview.collect())), Counter(map(tuple, full.collect()))
        assert sum(shown.values()) == min(10, sum(everything.values()))
        assert all(everything[row] >= n for row, n in shown.items())


def test_fact_joins_broadcast_without_automatic_broadcasts(spark):
    folder = scale_folder("sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("award_leaderboard", "cohort_trend_corr"):
            df = getattr(jobs, name)(spark, folder)
            df.write.format("noop").mode("overwrite").save()
            plan = plan_text(df).split("Initial Plan")[0]
            # Every join whose subtree reads the entries must be a broadcast join.
            for segment in plan.split("SortMergeJoin")[1:]:
                branch = segment.split("\n+- ")[0]
                assert "entries.parquet" not in branch
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sweep_panel_equals_one_panel_per_pivot(spark):
    rng = random.Random(4)
    # made-up facts, among them events under several or no categories
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), rng.choice(["e", "f", "g", None]),
         rng.choice([1972, 1976, 1980, 1988, None]), int(rng.random() < 0.3), 0, 0)
        for _ in range(300)
    ]
    facts = spark.createDataFrame(rows, "region string, category string, event string, year int, gold int, silver int, bronze int")
    pivots = (1976, 1980, 1988)
    got = P.sweep_panel(P.yearly_aggregates(facts), pivots)
    want = [
        (pivot, *row)
        for pivot in pivots
        for row in P.balanced_panel(P.period_aggregates(facts, replace(DEFAULT_SPEC, pivot_year=pivot))).collect()
    ]
    assert want and Counter(map(tuple, got.collect())) == Counter(want)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.index("collect_list("), "yearly rows are repeated before they are gathered"
