"""The study refresh against the study statement over combined tables, and the forecast against its optimality conditions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from conftest import scale_folder
from periodscope.operators.forecast import award_forecast, field_cells, fit_chances
from periodscope.operators.squads import squad_components_by_tier
from periodscope.plans import jobs
from periodscope.plans.study import Study
from periodscope.session import table_home
from periodscope.sources import versions
from periodscope.sources.tables import ENTRY_COLUMNS

FACTS = "participant_id bigint, year int, event string, region string, gold int, silver int, bronze int"


def test_combined_entries_are_stored_without_a_sort(spark, monkeypatch):
    # a write partitioned by column sorts whole rows in its tasks
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: pytest.fail("partitioned write"))
    folder = scale_folder("sf0.001")
    jobs.delivered_study_refresh(spark, folder)
    stored = spark.read.parquet(f"{versions.current_version(spark, table_home(spark, 'study_refresh', folder))}/entries")
    assert stored.columns == [*ENTRY_COLUMNS, "delivered"]
    given = spark.read.parquet(f"{folder}/entries.parquet")
    assert stored.where("delivered = 'false'").drop("delivered").exceptAll(given).isEmpty()
    assert stored.where("delivered = 'false'").count() == given.count() and not stored.where("delivered = 'true'").isEmpty()


def test_fit_is_at_the_minimum(spark):
    """Every derivative of the penalised loss, written out over single rows, is zero."""
    study = Study.from_folder(spark, scale_folder("sf0.01"))
    (a, b), regions, effects = fit_chances(field_cells(study.facts.where("year < 2002")))
    effect = dict(zip(regions, effects))
    rows = [
        (r.region, r.event, r.year, r.gold + r.silver + r.bronze)
        for r in study.facts.where("year < 2002 and event is not null").collect()
    ]
    field = Counter((event, year) for _, event, year, _ in rows)
    slopes = {"a": a, "b": b, **{("region", r): e for r, e in effect.items()}}
    for region, event, year, award in rows:
        x = math.log(field[event, year])
        miss = 1 / (1 + math.exp(-(a + b * x + effect[region]))) - award
        slopes["a"] += miss
        slopes["b"] += miss * x
        slopes["region", region] += miss
    assert max(map(abs, slopes.values())) < 1e-6


def test_forecast_uses_earlier_years_only(spark):
    # Region R won half of its earlier starts, S is new; rows without an event or year are left out.
    earlier = [(i, 1998, "Sprint", "R", i % 2, 0, 0) for i in range(40)]
    target = [(1, 2002, "Sprint", "R", 1, 0, 0), (2, 2002, "Sprint", "S", 0, 0, 0), (3, 2002, None, "S", 1, 0, 0), (4, None, "Sprint", "S", 1, 0, 0)]
    lost = [(*r[:4], 0, 0, 0) for r in target]
    won, other = ({r.region: r for r in award_forecast(spark.createDataFrame(earlier + t, FACTS), 2002).collect()} for t in (target, lost))
    assert {k: (r.entries, r.awards) for k, r in won.items()} == {"R": (1, 1), "S": (1, 0)}
    assert {k: r.awards_forecast for k, r in won.items()} == {k: r.awards_forecast for k, r in other.items()}
    assert won["R"].awards_forecast == pytest.approx(0.5)
    alone = award_forecast(spark.createDataFrame(target, FACTS), 2002).collect()
    assert all(r.awards_forecast == 0.5 for r in alone)
    assert award_forecast(spark.createDataFrame([], FACTS), 2002).count() == 0


def test_squads_of_a_tier_stay_apart(spark):
    # 1-2 share two golds, 2-3 a silver; 4 has no partner, and a missing participant is none.
    rows = [
        (1, 2000, "Relay", "R", 1, 0, 0), (2, 2000, "Relay", "R", 1, 0, 0),
        (1, 2004, "Relay", "R", 1, 0, 0), (2, 2004, "Relay", "R", 1, 0, 0), (2, 2004, "Relay", "R", 1, 0, 0),
        (2, 2008, "Relay", "R", 0, 1, 0), (3, 2008, "Relay", "R", 0, 1, 0),
        (4, 2008, "Solo", "R", 0, 0, 1), (None, 2008, "Solo", "R", 0, 0, 1),
    ]
    got = {tuple(r) for r in squad_components_by_tier(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {("Gold", 1, 1, 2, 2), ("Gold", 2, 1, 2, 2), ("Silver", 2, 2, 2, 1), ("Silver", 3, 2, 2, 1)}
