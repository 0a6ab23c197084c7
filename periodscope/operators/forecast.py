"""Award forecasts from a logistic model of earlier editions.

The chance that an entry wins an award depends on the size of the field it starts in
and on its region:

    chance = 1 / (1 + exp(-(intercept + slope * ln(field) + effect of the region)))

Intercept, slope and effects minimise the negative log-likelihood of the earlier
entries plus half the sum of their squares, by Newton's method.  Every step is one
Spark aggregate that leaves six sums per region; only those reach the driver, where the
step is solved.  Regions are bounded by the committee lookup, so the entries may grow freely.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodscope.operators.prepare import awards_col
from periodscope.session import shared_dir


def field_cells(facts: DataFrame) -> DataFrame:
    """Entries and awards per region, year and size of the field; rows without year or event are left out."""
    per_event = (
        facts.where(F.col("year").isNotNull() & F.col("event").isNotNull())
        .groupBy("region", "event", "year")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum(awards_col()).cast("bigint").alias("awards"))
    )
    field = F.sum("entries").over(Window.partitionBy("event", "year"))
    return (
        per_event.withColumn("field", field)
        .groupBy("region", "year", "field")
        .agg(F.sum("entries").alias("entries"), F.sum("awards").alias("awards"))
    )


def _with_log_odds(cells: DataFrame, common: np.ndarray, regions: list, effects: np.ndarray) -> DataFrame:
    """Cells with ``x`` (log of the field) and ``odds`` (log-odds of an award); unknown regions have no effect."""
    known = cells.sparkSession.createDataFrame(
        [(r, float(e)) for r, e in zip(regions, effects)], "known_region string, effect double"
    )
    # One row per region, which the driver holds already.
    joined = cells.join(F.broadcast(known), F.col("region").eqNullSafe(F.col("known_region")), "left")
    x = F.ln(F.col("field").cast("double"))
    odds = F.lit(float(common[0])) + F.lit(float(common[1])) * F.col("x") + F.coalesce("effect", F.lit(0.0))
    return joined.withColumn("x", x).withColumn("odds", odds)


def _chance() -> Column:
    return 1 / (1 + F.exp(-F.col("odds")))


def _region_sums(cells: DataFrame, common: np.ndarray, regions: list, effects: np.ndarray) -> dict:
    """Per region: loss, and the sums from which gradient and curvature follow."""
    surprise = F.col("entries") * _chance() - F.col("awards")
    weight = F.col("entries") * _chance() * (1 - _chance())
    softplus = F.greatest("odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("odds")))
    sums = [
        F.col("entries") * softplus - F.col("awards") * F.col("odds"),
        surprise, surprise * F.col("x"),
        weight, weight * F.col("x"), weight * F.col("x") * F.col("x"),
    ]
    rows = _with_log_odds(cells, common, regions, effects).groupBy("region").agg(*map(F.sum, sums)).collect()
    return {r[0]: r[1:] for r in rows}


def fit_chances(cells: DataFrame, tolerance: float = 1e-8, max_steps: int = 100) -> tuple[np.ndarray, list, np.ndarray]:
    """Intercept and slope, the regions, and their effects."""
    regions = [r.region for r in cells.select("region").distinct().collect()]
    common, effects = np.zeros(2), np.zeros(len(regions))
    if not regions:
        return common, regions, effects
    move, last = (np.zeros(2), np.zeros(len(regions))), np.inf
    for _ in range(max_steps):
        sums = _region_sums(cells, common, regions, effects)
        loss, g0, g1, h0, h1, h2 = np.array([sums[r] for r in regions], float).T
        total = loss.sum() + (common @ common + effects @ effects) / 2
        if total > last + 1e-9 * abs(last):
            # The step went too far: take half of it back.
            move = move[0] / 2, move[1] / 2
            common, effects = common - move[0], effects - move[1]
            continue
        last = total
        # Each region's effect is eliminated first, which leaves two equations for intercept and slope.
        own, shared = h0 + 1, np.stack([h0, h1])
        pull = g0 + effects
        curvature = np.array([[h0.sum(), h1.sum()], [h1.sum(), h2.sum()]]) + np.eye(2) - (shared / own) @ shared.T
        gradient = np.array([g0.sum(), g1.sum()]) + common - (shared / own) @ pull
        step = -np.linalg.solve(curvature, gradient)
        move = step, -(pull + step @ shared) / own
        common, effects = common + move[0], effects + move[1]
        if max(np.abs(move[0]).max(), np.abs(move[1]).max()) < tolerance:
            return common, regions, effects
    raise RuntimeError(f"the award model did not settle within {max_steps} steps")


def award_forecast(facts: DataFrame, target_year: int) -> DataFrame:
    """Awards forecast for each region's entries of ``target_year``, beside the awards it won.

    The model learns from earlier years only.  Repeated rows count each time.
    """
    shared_dir(facts.sparkSession)
    cells = field_cells(facts.where(F.col("year") <= target_year)).checkpoint()
    model = fit_chances(cells.where(F.col("year") < target_year))
    return (
        _with_log_odds(cells.where(F.col("year") == target_year), *model)
        .groupBy("region")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("awards").alias("awards"),
            F.sum(F.col("entries") * _chance()).alias("awards_forecast"),
        )
    )
