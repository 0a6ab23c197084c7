"""Operators on a 20-row fixture whose expected values were worked out by hand.

The fixture covers editions outside the study, a merged bloc, an unmatched
code, a NULL outcome, a tie, an event seen in one period only, a zero
baseline and an event listed with two team sizes.  All names are made up.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from periodscope.operators import approx, growth, rankings, stats, teams
from periodscope.operators import periods as P
from periodscope.operators.growth import keep_regions
from periodscope.plans.study import Study
from periodscope.sources.tables import ENTRIES_SCHEMA, StudyTables
from periodscope.spec import DEFAULT_SPEC

ROWS = [
    (1, "P1", "AAA", "1972 Winter", 1972, "Skate", "Sprint", "Gold"),
    (2, "P2", "AAA", "1984 Winter", 1984, "Skate", "Sprint", "NA"),
    (2, "P2", "AAA", "1988 Winter", 1988, "Skate", "Sprint", "Silver"),
    (3, "P3", "AAA", "2002 Winter", 2002, "Skate", "Sprint", "Gold"),
    (4, "P4", "AAA", "2002 Winter", 2002, "Skate", "Sprint", "Bronze"),
    (5, "P5", "BBB", "1972 Winter", 1972, "Skate", "Sprint", "NA"),
    (6, "P6", "BBB", "1988 Winter", 1988, "Skate", "Sprint", "NA"),
    (7, "P7", "BBB", "2002 Winter", 2002, "Skate", "Sprint", "Silver"),
    (7, "P7", "BBB", "2002 Winter", 2002, "Skate", "Pairs", "Gold"),
    (8, "P8", "BBB", "2002 Winter", 2002, "Skate", "Pairs", "Gold"),
    (9, "P9", "CCC", "1972 Winter", 1972, "Ice", "Puck", "Gold"),
    (10, "P10", "CCC", "1972 Winter", 1972, "Ice", "Puck", "Gold"),
    (11, "P11", "CCC", "1988 Winter", 1988, "Ice", "Puck", "Gold"),
    (12, "P12", "DDD", "2002 Winter", 2002, "Ice", "Puck", "Bronze"),
    (13, "P13", "CCC", "2002 Winter", 2002, "Ice", "Puck", None),
    (14, "P14", "ZZZ", "1972 Winter", 1972, "Skate", "Sprint", "Bronze"),
    (14, "P14", "ZZZ", "1988 Winter", 1988, "Skate", "Sprint", "NA"),
    (14, "P14", "ZZZ", "2002 Winter", 2002, "Skate", "Sprint", "NA"),
    (15, "P15", "AAA", "1988 Summer", 1988, "Run", "Dash", "Gold"),
    (16, "P16", "AAA", "2006 Winter", 2006, "Skate", "Sprint", "Gold"),
]


@pytest.fixture(scope="module")
def study(spark):
    full = [
        (pid, name, "M", None, None, None, None, code, edition, year, edition.split()[1], "Town", cat, event, outcome, None)
        for pid, name, code, edition, year, cat, event, outcome in ROWS
    ]
    tables = StudyTables(
        entries=spark.createDataFrame(full, ENTRIES_SCHEMA),
        committees=spark.createDataFrame(
            [("AAA", "Alder", None), ("BBB", "Birch", None), ("CCC", "Cedar", None), ("DDD", "Dogwood", None)],
            "code string, region string, notes string",
        ),
        team_sizes=spark.createDataFrame(
            [("Pairs", 2.0), ("Relay", 3.5), ("Puck", 22.0), ("Puck", 21.0)], "event string, team_size double"
        ),
        study_groups=spark.createDataFrame(
            [("bloc", "Bloc", "Cedar"), ("bloc", "Bloc", "Dogwood"), ("cohort", "Five", "Birch")],
            "group_name string, label string, member_region string",
        ),
    )
    return Study(tables, DEFAULT_SPEC)


def as_dict(df, key, *values):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(tuple(r[v] for v in values))
    return out


def close(a, b, tol=1e-6):
    return a is not None and b is not None and math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_facts(study):
    facts = study.facts.collect()
    assert len(facts) == 18
    assert sum(1 for r in facts if r.region is None) == 3
    assert sum(r.gold + r.silver + r.bronze for r in facts) == 12


def test_leaderboard(study):
    board = {r.region: r.total_awards for r in rankings.award_leaderboard(study.facts).collect()}
    assert board == {"Alder": 4, "Bloc": 4, "Birch": 3, None: 1}


def test_top_regions_tie_break(study):
    spec = DEFAULT_SPEC.__class__(top_n=1)
    rows = rankings.top_regions_by_year(study.facts, spec).collect()
    assert [(r.region, r.year, r.total_awards) for r in rows] == [
        ("Alder", 1972, 1), ("Alder", 1984, 0), ("Alder", 1988, 1), ("Alder", 2002, 2)
    ]
    four = rankings.top_regions_by_year(study.facts, DEFAULT_SPEC.__class__(top_n=4)).collect()
    assert len(four) == 10 and all(r.region is not None for r in four)


def test_snapshots(study):
    snap = as_dict(rankings.participant_snapshots(study.facts), "region", "count_first", "count_mid", "count_last", "change")
    assert snap["Alder"] == [(1, 1, 2, 1.0)]
    assert snap["Birch"] == [(1, 1, 2, 1.0)]
    assert snap["Bloc"][0][:3] == (2, 1, 2) and close(snap["Bloc"][0][3], 2 / 3)
    assert snap[None] == [(1, 1, 1, 0.5)]


def test_category_dominance(study):
    rows = [tuple(r) for r in rankings.category_dominance(study.facts).collect()]
    assert rows == [("Ice", "Bloc", 2, 1, 0), ("Skate", "Birch", 0, 0, 2), ("Skate", "Alder", 1, 0, 1)]


def test_correlations(study):
    assert close(stats.award_participation_corr(study.facts).first()[0], 0.783236)
    a, b, c = stats.cohort_trend_corr(study.facts, study.cohort_members).first()
    assert close(a, 0.846154) and close(b, 0.846154) and close(c, 1.0)


def test_team_events_and_sizes(study):
    assert sorted(r.event for r in teams.detect_team_events(study.facts).collect()) == ["Pairs", "Puck"]
    sizes = {(r.event, r.team_size) for r in study.team_sizes.collect()}
    assert len(study.team_sizes.collect()) == 4 and ("Relay", 3) in sizes
    dens = sorted(tuple(r) for r in study.denominators.collect())
    assert dens == [("Pairs", 2), ("Puck", 21), ("Puck", 22), ("Sprint", 1)]


def test_periods_and_panel(study):
    periods = study.periods.collect()
    assert len(periods) == 13
    assert sorted(r.period for r in periods).count("pre") == 4
    assert [r.period for r in periods].count("pivot") == 4
    assert [r.period for r in periods].count("post") == 5
    panel = as_dict(study.panel, "region", *P.PANEL_COUNTS)
    assert panel == {
        "Alder": [(1, 2, 1, 1, 2, 2)],
        "Birch": [(0, 1, 0, 1, 1, 1)],
        "Bloc": [(2, 2, 1, 1, 1, 2)],
    }


def test_rates_double_listed_event(study):
    rates = as_dict(study.rates, "region", "rate_pre", "rate_pivot", "rate_post")
    assert rates == {"Alder": [(0.5, 1.0, 1.0)], "Birch": [(0.0, 0.0, 1.0)], "Bloc": [(1.0, 1.0, 0.5)] * 2}


def test_award_growth(study):
    g = as_dict(growth.award_growth(study.rates), "region", "pre_score", "post_score", "growth")
    assert g["Birch"] == [(0.0, 1.0, 1.0)]
    assert close(g["Alder"][0][0], 1.5) and close(g["Alder"][0][2], 0.4)
    assert close(g["Bloc"][0][0], 4.0) and close(g["Bloc"][0][1], 1.0) and close(g["Bloc"][0][2], -1.0)
    once = as_dict(growth.award_growth(P.award_rates(study.panel)), "region", "pre_score", "post_score", "growth")
    assert close(once["Bloc"][0][0], 2.0) and close(once["Bloc"][0][1], 0.5) and close(once["Bloc"][0][2], -0.5)


def test_relative_growth(study):
    bloc = growth.relative_growth(keep_regions(study.rates, study.bloc_label, "label")).collect()
    assert [r.region for r in bloc] == ["Bloc"] and close(bloc[0].growth, -1.0001)
    cohort = growth.relative_growth(keep_regions(study.rates, study.cohort_members, "member_region")).collect()
    assert [r.region for r in cohort] == ["Birch"] and close(cohort[0].growth, 9999.0, 1e-6)


def test_participation(study):
    av = as_dict(study.averages, "region", "avg_pre", "entries_pivot", "avg_post")
    assert av == {"Alder": [(0.5, 1, 0.5)], "Birch": [(0.25, 1, 0.25)], "Bloc": [(0.5, 1, 0.5)] * 2}
    pg = {r.region: r.growth for r in growth.participation_growth(study.averages).collect()}
    assert close(pg["Bloc"], 1.428571) and close(pg["Alder"], 0.714286) and close(pg["Birch"], 0.5)
    shift = as_dict(growth.participation_shift(study.sized), "region", "entries_through_pivot", "entries_pivot", "entries_post", "shift")
    assert shift["Birch"][0][:3] == (2, 1, 1) and close(shift["Birch"][0][3], 0.0)
    assert shift["Alder"][0][:3] == (3, 1, 2) and close(shift["Alder"][0][3], 0.1)
    assert shift["Bloc"][0][:3] == (6, 2, 4) and close(shift["Bloc"][0][3], 0.1)


def test_log_log(study):
    points = stats.log_log_points(study.periods).collect()
    assert len(points) == 13 and sum(1 for r in points if r.log_awards is None) == 4
    ratio = stats.centered_sum_ratio(stats.log_log_points(study.periods)).first()
    assert abs(ratio.numerator) < 1e-9 * 13 and abs(ratio.denominator) < 1e-9 * 13 and ratio.slope is None
    fit = stats.log_log_regression(stats.log_log_points(study.periods)).first()
    assert fit.n == 9 and close(fit.slope, 0.6) and close(fit.intercept, 0.0) and close(fit.r2, 0.4)


def test_bloc_and_cohort_reports(study):
    bloc_sized = keep_regions(study.sized, study.bloc_label, "label")
    assert [tuple(r) for r in growth.awards_before_after(bloc_sized).collect()] == [("Bloc", "Ice", 6, 2)]
    assert [tuple(r) for r in growth.pooled_rates(bloc_sized).collect()] == [("Bloc", "Ice", 1.0, 1.0, 0.5)]
    cohort_panel = keep_regions(study.panel, study.cohort_members, "member_region")
    assert tuple(growth.period_totals(cohort_panel).first()) == (0, 1, 0, 1, 1, 1)
    assert [tuple(r) for r in growth.awards_by_category(cohort_panel).collect()] == [("Birch", "Skate", 0, 0, 1)]


def test_team_adjusted(study):
    adjusted = as_dict(teams.team_adjusted_counts(study.panel, study.team_sizes), "region", *P.PANEL_COUNTS)
    assert adjusted["Alder"] == [(1.0, 2.0, 1.0, 1.0, 2.0, 2.0)]
    assert adjusted["Birch"] == [(0.0, 1.0, 0.0, 1.0, 1.0, 1.0)]
    assert len(adjusted["Bloc"]) == 1
    assert all(close(a, b / 22) for a, b in zip(adjusted["Bloc"][0], (2, 2, 1, 1, 1, 2)))


def test_empty_cohort_gives_null_totals(study, spark):
    nobody = spark.createDataFrame([("nobody",)], "member_region string")
    row = growth.period_totals(keep_regions(study.panel, nobody, "member_region")).first()
    assert all(v is None for v in row)
    corr = stats.cohort_trend_corr(study.facts, nobody).first()
    assert all(v is None for v in corr)


def test_approx_top_regions_exact_on_small_data(study):
    top = {r.region: r.awards_approx for r in approx.approx_top_regions(study.facts, 10).collect()}
    assert top == {"Alder": 4, "Bloc": 4, "Birch": 3, None: 1}


def test_constant_series_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    from periodscope.functions.expressions import guarded_corr

    assert df.agg(guarded_corr("x", "y")).first()[0] is None
    assert df.limit(1).agg(guarded_corr("x", "y")).first()[0] is None
    assert df.where(F.lit(False)).agg(guarded_corr("x", "y")).first()[0] is None


def test_denominator_and_detection_options(study):
    deduped = sorted(tuple(r) for r in teams.event_denominators(study.facts, study.team_sizes, dedupe_sizes=True).collect())
    assert deduped == [("Pairs", 2), ("Puck", 22), ("Sprint", 1)]
    kept = sorted(r.event for r in teams.detect_team_events(study.facts, exclude=("Pairs",)).collect())
    assert kept == ["Puck"]


def test_balanced_panel_forms_agree(study):
    from compare import diff_multisets, rows_of_spark

    assert diff_multisets(rows_of_spark(P.balanced_panel(study.periods)), rows_of_spark(P.balanced_panel_by_join(study.periods))) is None


def test_panel_gaps(study):
    gaps = {(r.region, r.event): (r.in_pre, r.in_pivot, r.in_post, r.entries) for r in P.panel_gaps(study.periods).collect()}
    assert gaps == {("Birch", "Pairs"): (False, False, True, 2)}
