"""A synthetic bloc: other regions mixed so that they match the bloc before the pivot."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.operators.prepare import awards_col
from periodscope.spec import DEFAULT_SPEC, StudySpec


def onto_simplex(v: np.ndarray) -> np.ndarray:
    """The nearest weights that are at least 0 and sum to 1."""
    falling = np.sort(v)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(v) + 1)
    return np.maximum(v - excess[np.flatnonzero(falling > excess)[-1]], 0)


def mixing_weights(target: np.ndarray, donors: np.ndarray, ridge: float = 0.001, gap: float = 1e-13) -> np.ndarray:
    """Weights of the ``donors`` (one row each) that come closest to ``target``, by accelerated projected gradients.

    The squared weights times ``ridge`` are added to the squared error, so the answer is unique.  The search ends when
    the error is proven to be within ``gap`` of the smallest.
    """
    gram = donors @ donors.T + ridge * np.eye(len(donors))
    pull = donors @ target
    steepest = np.linalg.eigvalsh(gram)[-1]
    momentum = (np.sqrt(steepest) - np.sqrt(ridge)) / (np.sqrt(steepest) + np.sqrt(ridge))
    weights = ahead = np.full(len(donors), 1 / len(donors))
    while True:
        slope = gram @ weights - pull
        if weights @ slope - slope.min() <= gap:
            return weights
        new = onto_simplex(ahead - (gram @ ahead - pull) / steepest)
        ahead = new + momentum * (new - weights)
        weights = new


def synthetic_control(facts: DataFrame, label: str, spec: StudySpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Yearly award rate of the region ``label`` beside a weighted mix of other regions, and every donor's weight.

    The weights fit the years up to the pivot alone.  Donors have rows in all years of the region.  Without donors the mix
    is null.  The facts are reduced to one rate for each region and year before anything leaves Spark.
    """
    spark = facts.sparkSession
    yearly = (
        facts.where("region is not null and year is not null")
        .groupBy("region", "year")
        .agg((F.sum(awards_col()) / F.count(F.lit(1))).alias("rate"))
        .toPandas()
        .pivot(index="region", columns="year", values="rate")
    )
    own = yearly.loc[label].dropna() if label in yearly.index else yearly.iloc[0:0].mean().dropna()
    donors = yearly.drop(index=label, errors="ignore")[own.index].dropna()
    mix = [None] * len(own)
    weights = np.zeros(0)
    if len(donors) and len(own):
        before = own.index <= spec.pivot_year
        weights = mixing_weights(own.to_numpy()[before], donors.to_numpy()[:, before])
        mix = (weights @ donors.to_numpy()).tolist()
    rows = [(int(y), r, m, None if m is None else r - m) for y, r, m in zip(own.index, own.tolist(), mix)]
    gaps = spark.createDataFrame(rows, "year int, bloc_rate double, synthetic_rate double, gap double")
    shares = spark.createDataFrame(list(zip(donors.index.tolist(), weights.tolist())), "region string, weight double")
    return gaps, shares
