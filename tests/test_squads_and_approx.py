"""Squad components against union-find, and the approximate reports against exact counts."""

from __future__ import annotations

import math

import duckdb

import brute
from conftest import scale_folder
from periodscope.operators import approx, rankings, squads
from periodscope.plans.study import Study


def podium_pairs(rows):
    """Plain-Python links: participants sharing (year, event, non-NULL region, tier)."""
    places = {}
    for pid, year, event, region, gold, silver, bronze in rows:
        if region is None or year is None or event is None:
            continue
        for tier, flag in (("g", gold), ("s", silver), ("b", bronze)):
            if flag == 1:
                places.setdefault((year, event, region, tier), set()).add(pid)
    edges = []
    for members in places.values():
        ordered = sorted(members)
        edges.extend((ordered[0], m) for m in ordered[1:])
    return edges


def test_squads_small_graph(spark):
    # A chain 1-2 (year 1), 2-3 (year 2), 3-4 (year 3) plus a separate pair 8-9,
    # a shared place with a NULL region (no link) and a single medallist (no link).
    rows = [
        (1, 2000, "Relay", "R", 1, 0, 0), (2, 2000, "Relay", "R", 1, 0, 0),
        (2, 2004, "Relay", "R", 0, 1, 0), (3, 2004, "Relay", "R", 0, 1, 0),
        (3, 2008, "Relay", "R", 0, 0, 1), (4, 2008, "Relay", "R", 0, 0, 1),
        (4, 2008, "Relay", "R", 0, 0, 1),
        (9, 2000, "Duo", "S", 1, 0, 0), (8, 2000, "Duo", "S", 1, 0, 0),
        (5, 2000, "Duo", None, 1, 0, 0), (6, 2000, "Duo", None, 1, 0, 0),
        (7, 2000, "Solo", "R", 1, 0, 0),
        (1, 2000, "Relay", "R", 0, 0, 0),
    ]
    facts = spark.createDataFrame(
        rows, "participant_id bigint, year int, event string, region string, gold int, silver int, bronze int"
    )
    got = {r.participant_id: (r.squad_id, r.squad_size) for r in squads.squad_components(facts).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 8: (8, 2), 9: (8, 2)}


def test_squads_sample_matches_union_find(spark):
    study = Study.from_folder(spark, scale_folder("sf0.01"))
    facts = study.facts.select("participant_id", "year", "event", "region", "gold", "silver", "bronze")
    expected = brute.components(podium_pairs([tuple(r) for r in facts.collect()]))
    got = {r.participant_id: (r.squad_id, r.squad_size) for r in squads.squad_components(study.facts).collect()}
    assert got == expected


def test_approx_top_regions_bounds(spark):
    study = Study.from_folder(spark, scale_folder("sf0.01"))
    exact = {r.region: r.total_awards for r in rankings.award_leaderboard(study.facts).collect()}
    top = {r.region: r.awards_approx for r in approx.approx_top_regions(study.facts, 10).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    assert len(top) <= 10
    assert all(abs(v - exact[k]) <= n / 1000 for k, v in top.items())
    assert all(exact[k] >= tenth - 2 * n / 1000 for k in top)
    assert all(k in top for k, v in exact.items() if v > tenth + 2 * n / 1000)
