"""Strength of regions judged by whom their entrants beat.

A field (an event in one year) is seen as a race that is decided tier by tier: each medal is won from all rows that have no higher
one, with chances in proportion to exp(strength).  The strengths make the medals most likely, held
back by half their sum of squares.

Fields are stored once as one row each with a short list of regions.  Every round of the search is then one pass over them in
which each field adds up its own chances, so no pairs of entrants are ever listed.  A task returns one row of sums, so that
a round shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.operators.periods import period_of
from periodscope.operators.prepare import awards_col
from periodscope.session import shared_dir
from periodscope.spec import DEFAULT_SPEC, StudySpec

TIERS = ("gold", "silver", "bronze")
MEMORY = 10


def highest_point(climb: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], n: int, slope: float = 1e-6) -> np.ndarray:
    """Where a strictly concave function of ``n`` numbers is largest, by limited-memory BFGS.

    ``climb`` returns the function's value, gradient and curvature (the negated diagonal of second derivatives).
    """
    at = np.zeros(n)
    value, gradient, curvature = climb(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    while np.abs(gradient).max(initial=0) > slope:
        direction, factors = gradient.copy(), []
        for moved, changed in reversed(steps):
            factors.append(moved @ direction / (moved @ changed))
            direction -= factors[-1] * changed
        direction /= curvature
        for (moved, changed), factor in zip(steps, reversed(factors)):
            direction += (factor - changed @ direction / (moved @ changed)) * moved
        size, rise = 1.0, gradient @ direction
        while True:
            there = at + size * direction
            new = climb(there)
            # rounding may hide the last gains
            if new[0] >= value + 1e-4 * size * rise - 1e-10 * abs(value):
                break
            size /= 2
        steps = [*steps, (there - at, gradient - new[1])][-MEMORY:]
        at, (value, gradient, curvature) = there, new
    return at


def _chances(strength: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task's races say about every strength, added up: medals won and expected, curvature, and the log of all chances."""
    pull, n = np.exp(strength), len(strength)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        won, expected, bend, logs = np.zeros(n), np.zeros(n), np.zeros(n), 0.0
        for batch in batches:
            cells, size = batch["cells"].flatten(), batch["cells"].value_lengths().to_numpy()
            if not len(cells):
                continue
            i, own, field = (cells.field(c).to_numpy() for c in ("i", "won", "field"))
            chance = field * pull[i]
            chances = np.add.reduceat(chance, np.cumsum(size) - size)
            share = chance / np.repeat(chances, size)
            won += np.bincount(i, own / np.repeat(batch["medals"].to_numpy(), size), n)
            expected += np.bincount(i, share, n)
            bend += np.bincount(i, share * (1 - share), n)
            logs += np.log(chances).sum()
        sums = [pa.array([x.tolist()], pa.list_(pa.float64())) for x in (won, expected, bend)]
        yield pa.record_batch([*sums, pa.array([logs])], ["won", "expected", "bend", "logs"])

    return run


def region_strength(facts: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, awards and strength of each region before, in and after the pivot; a period's strengths sum to 0.

    A medal counts once however many team members share it.  The null region is one too.  What is collected has one row for each region and period.
    """
    spark = facts.sparkSession
    shared_dir(spark)
    own = (
        facts.where("year is not null and event is not null")
        .groupBy(period_of(F.col("year"), spec.pivot_year).alias("period"), "event", "year", "region")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(awards_col()).alias("awards"), *[F.sum(t).alias(t) for t in TIERS])
        .checkpoint()
    )
    totals = own.groupBy("region", "period").agg(F.sum("entries").alias("entries"), F.sum("awards").cast("bigint").alias("awards"))
    regions = [(i, *r) for i, r in enumerate(totals.orderBy("period", "region").collect())]
    numbered = spark.createDataFrame(regions, "i int, region string, period string, entries bigint, awards bigint")
    numbers = F.broadcast(numbered.select("i", F.col("region").alias("r"), F.col("period").alias("p")))
    # each tier is won from the rows that the higher tiers left
    left, tiers = F.col("entries"), []
    for t in TIERS:
        tiers.append(F.struct(F.lit(t).alias("tier"), F.col(t).alias("won"), left.alias("field")))
        left = left - F.col(t)
    races = (
        own.join(numbers, own.region.eqNullSafe(numbers.r) & (own.period == numbers.p))
        .select("event", "year", "i", F.inline(F.array(*tiers)))
        .groupBy("event", "year", "tier")
        .agg(F.sum("won").alias("medals"), F.collect_list(F.struct("i", "won", "field")).alias("cells"))
        .where("medals > 0")
        .checkpoint()
    )

    n = len(regions)

    def climb(strength: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = "won array<double>, expected array<double>, bend array<double>, logs double"
        found = races.select("medals", "cells").mapInArrow(_chances(strength), sums).toArrow()
        won, expected, bend = (found[c].combine_chunks().flatten().to_numpy().reshape(found.num_rows, n).sum(axis=0) for c in ("won", "expected", "bend"))
        value = won @ strength - found["logs"].to_numpy().sum() - strength @ strength / 2
        return value, won - expected - strength, 1 + bend

    strength = highest_point(climb, n).tolist()
    rows = [(r[1], r[2], r[3], r[4], s) for r, s in zip(regions, strength)]
    return spark.createDataFrame(rows, "region string, period string, entries bigint, awards bigint, strength double")
