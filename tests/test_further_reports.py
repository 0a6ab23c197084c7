"""Reports beyond the study's own, against searches over all possibilities on small data or independent SQL."""

from __future__ import annotations

import math
import os
import random
import shutil
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff_multisets, duck_connection, rows_of_duck, rows_of_spark
from conftest import scale_folder
from periodscope.operators import eras, identity, repair, strength, synthetic
from periodscope.plans import cube, jobs
from periodscope.reference_sql import reference_sql
from periodscope.sources.tables import ENTRIES_SCHEMA


def era_cost(rows: int, awards: int, total: int) -> float:
    return math.log(total) - sum(k * math.log(k / rows) for k in (awards, rows - awards) if k)


def test_eras_equal_trying_every_division(spark):
    rng = random.Random(1)
    yearly, expected = [], set()
    for region in range(300):
        n = rng.randint(1, 8)
        rows = [rng.randint(1, 40) for _ in range(n)]
        awards = [rng.choice([0, r, rng.randint(0, r)]) for r in rows]
        if rng.random() < 0.3:
            rows, awards = [rows[0]] * n, [awards[0]] * n
        yearly += [(str(region), 1900 + 4 * i, r, a) for i, (r, a) in enumerate(zip(rows, awards))]
        divisions = []
        for k in range(n):
            for inner in combinations(range(1, n), k):
                eras_ = list(zip([0, *inner], [*inner, n]))
                cost = sum(era_cost(sum(rows[a:b]), sum(awards[a:b]), sum(rows)) for a, b in eras_)
                divisions.append((cost, len(eras_), eras_))
        least = min(d[0] for d in divisions)
        for a, b in min(d[1:] for d in divisions if d[0] <= least + 1e-9)[1]:
            own, won = sum(rows[a:b]), sum(awards[a:b])
            expected.add((str(region), 1900 + 4 * a, 1900 + 4 * (b - 1), own, won, won / own))
    rng.shuffle(yearly)
    frame = spark.createDataFrame(yearly, "region string, year int, entries long, awards long")
    assert {tuple(r) for r in eras.divide_histories(frame).collect()} == expected


def test_mixing_weights_meet_the_conditions_of_an_optimum():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 150):
        donors, target = rng.random((n, 5)) / 3, rng.random(5) / 3
        w = synthetic.mixing_weights(target, donors)
        assert w.min() >= 0 and math.isclose(w.sum(), 1)
        slope = donors @ (donors.T @ w - target) + 0.001 * w
        # no weight could move to a better place
        assert np.all(slope >= slope[w > 1e-6].max() - 1e-6)


FACTS = "participant_id bigint, region string, event string, year int, gold int, silver int, bronze int"


def test_strengths_are_where_the_likelihood_is_flat(spark):
    rng = random.Random(3)
    skill = {"A": 2.0, "B": 0.5, "C": 0.0, None: -1.0, "D": -1.5}
    rows = []
    for k in range(120):
        year, field = rng.choice([1972, 1984, 1988, 1992]), [r for r in skill for _ in range(rng.randint(0, 3))]
        finish = sorted(field, key=lambda r: -skill[r] - rng.gauss(0, 1))
        for place, region in enumerate(finish):
            tier = min(place // 2, 3) if k % 3 else min(place, 3)
            rows.append((k, region, f"e{k}", year, *(int(tier == t) for t in range(3))))
    facts = spark.createDataFrame(rows + [(1, "A", None, 1988, 1, 0, 0), (1, "A", "x", None, 1, 0, 0)], FACTS)
    out = strength.region_strength(facts).collect()
    assert sum(r.entries for r in out) == len(rows)
    assert sum(r.awards for r in out) == sum(sum(r[4:]) for r in rows)
    for period, years in (("pre", (1972, 1984)), ("pivot", (1988,)), ("post", (1992,))):
        s = {r.region: r.strength for r in out if r.period == period}
        assert abs(sum(s.values())) < 1e-4

        def total(s):
            value = -sum(x * x for x in s.values()) / 2
            for k in range(120):
                field = [r for r in rows if r[0] == k and r[3] in years]
                for tier in range(3):
                    won = [r[1] for r in field if r[4 + tier]]
                    if won:
                        value += sum(s[r] for r in won) / len(won) - math.log(sum(math.exp(s[r[1]]) for r in field))
                    field = [r for r in field if not r[4 + tier]]
            return value

        for region in s:
            slope = (total(s | {region: s[region] + 1e-4}) - total(s | {region: s[region] - 1e-4})) / 2e-4
            assert abs(slope) < 1e-4
    pre = {r.region: r.strength for r in out if r.period == "pre"}
    assert pre["A"] > pre["B"] > pre[None] and pre["C"] > pre["D"]


def entries_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in ENTRIES_SCHEMA) for r in rows], ENTRIES_SCHEMA)


def test_people_under_several_ids(spark):
    # made-up people: spellings of one name, nicknames, and chains of birth years
    people = [
        (1, 'José "Pepe" Ruiz', "M", 1960), (2, "jose  ruiz (ESP)", "M", 1961), (3, "JOSE RUIZ", "M", 1963), (4, "Jose Ruiz", "F", 1960),
        (5, "José Ruiz", "M", 1962), (6, "(x)", "M", 1960), (7, '"y"', "M", 1960), (8, "Ann Lee", "F", 1950), (8, "Ann Lee", "F", 1951),
        (9, "Ann Poe", "F", 1970), (10, "Ann Poe", "F", 1970), (10, "Bo Poe", "F", 1970), (11, "Bo Poe", "F", 1971), (12, None, "F", 1970),
    ]
    rows = [{"participant_id": i, "name": n, "sex": s, "year": 1990, "age": 1990 - b} for i, n, s, b in people] * 2
    out = {tuple(r) for r in identity.duplicate_participants(entries_frame(spark, rows)).collect()}
    assert out == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (5, 1, 4), (9, 9, 3), (10, 9, 3), (11, 9, 3)}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_repairs_and_corrections_settle(spark, scale):
    folder = scale_folder(scale)
    entries = spark.read.parquet(f"{folder}/entries.parquet")
    repaired = jobs.repair_entries(spark, folder)
    assert repaired.count() == entries.count()
    assert repair.repair_entries(repaired.drop("repaired")).where("size(repaired) > 0").isEmpty()
    marked = F.col("participant_id") % 50 == 0
    corrected = repair.correct_awards(entries, marked).checkpoint()
    assert corrected.count() == entries.count()
    assert not corrected.where("outcome_before is not null").isEmpty()
    assert repair.correct_awards(corrected.drop("outcome_before"), marked).where("outcome_before is not null").isEmpty()


CUBE = """
WITH parsed AS ({parsed}), repeats AS ({repeats}),
together AS (
  SELECT participant_id, name, code, edition, year, category, outcome, event FROM entries
  UNION ALL
  SELECT participant_id, name, code, edition, year, category, outcome, event FROM parsed
  WHERE file_name NOT IN (SELECT file_name FROM repeats)
), {facts}
SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category, grouping(year) = 0 AS by_year,
       region, category, year, count(*) AS entries, count(DISTINCT participant_id) AS participants,
       CAST(sum(gold + silver + bronze) AS BIGINT) AS awards
FROM facts GROUP BY CUBE (region, category, year) HAVING count(*) > 0
"""


def cube_sql() -> str:
    facts = reference_sql("study_facts").replace("FROM entries", "FROM together")
    return CUBE.format(parsed=reference_sql("ingest_entry_files"), repeats=reference_sql("redelivered_files"), facts=facts)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_the_cube_equals_one_built_anew(spark, scale):
    folder = scale_folder(scale)
    _, expected = rows_of_duck(duck_connection(folder), cube_sql())
    assert diff_multisets(rows_of_spark(jobs.study_cube_refresh(spark, folder)), expected) is None
    assert diff_multisets(rows_of_spark(jobs.study_cube_refresh(spark, folder)), expected) is None


def test_files_join_the_cube_once(spark, scratch):
    source = scale_folder("sf0.001")
    folder, out = f"{scratch}/tables", f"{scratch}/cube"
    shutil.copytree(source, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    lines = spark.read.parquet(f"{source}/entry_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert len(names) > 1
    half = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    cube.refresh_cube(spark, folder, half, out)
    # the same content under new names, some of them delivered before the files that were taken
    early = half.withColumn("file_name", F.concat(F.lit("again-"), "file_name")).withColumn("received_at", F.expr("received_at - interval 9 years"))
    rows = rows_of_spark(cube.refresh_cube(spark, folder, lines.unionByName(early), out))
    _, expected = rows_of_duck(duck_connection(source), cube_sql())
    assert diff_multisets(rows, expected) is None
    assert spark.read.parquet(f"{cube.versions.current_version(spark, out)}/taken").count() < lines.select("file_name").distinct().count() + 1


def test_a_round_of_the_strength_search_adds_up_in_its_tasks(spark):
    """Each task returns one row of sums, whose total is what the fields say one by one."""
    rng = np.random.default_rng(4)
    pull, races, won, expected, logs = np.exp([0.5, -1.0, 0.0, 2.0]), [], np.zeros(4), np.zeros(4), 0.0
    for _ in range(50):
        i = rng.permutation(4)[: rng.integers(1, 5)]
        own, field = rng.integers(1, 4, len(i)), rng.integers(4, 9, len(i))
        races.append((int(own.sum()), [(int(a), int(b), int(c)) for a, b, c in zip(i, own, field)]))
        won[i] += own / own.sum()
        expected[i] += field * pull[i] / (field * pull[i]).sum()
        logs += np.log((field * pull[i]).sum())
    frame = spark.createDataFrame(races, "medals long, cells array<struct<i: int, won: long, field: long>>").repartition(3)
    schema = "won array<double>, expected array<double>, bend array<double>, logs double"
    out = frame.mapInArrow(strength._chances(np.log(pull)), schema).collect()
    assert len(out) == 3
    assert np.allclose(sum(np.array(r.won) for r in out), won) and np.allclose(sum(np.array(r.expected) for r in out), expected)
    assert np.isclose(sum(r.logs for r in out), logs)


def test_summary_counts_participants_at_every_level(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), rng.choice([1980, 1984, None]), rng.choice([*range(20), None]), i, i % 3)
        for i in range(150)
    ]
    parts = spark.createDataFrame(rows, "region string, category string, year int, participant_id long, entries long, awards long")
    want = {}
    for *levels, person, entries, awards in rows:
        for used in product((True, False), repeat=3):
            key = (*used, *(v if u else None for u, v in zip(used, levels)))
            people, n, won = want.setdefault(key, [set(), 0, 0])
            want[key] = [people | {person} - {None}, n + entries, won + awards]
    cube_ = cube.summary_cube(parts)
    assert sorted(map(str, map(tuple, cube_.collect()))) == sorted(str((*k, n, len(p), w)) for k, (p, n, w) in want.items())
    assert cube.summary_cube(parts.where("false")).isEmpty()
    assert "count(distinct" not in cube_._jdf.queryExecution().analyzed().toString()
