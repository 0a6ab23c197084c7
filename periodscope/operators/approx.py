"""Approximate reports for very large inputs.

Distinct participants are kept as mergeable HyperLogLog sketches per
(region, year): a sketch table is small, can be stored, unioned across
loads and re-estimated cheaply.  The top regions are ranked from per-region
award totals, which partial aggregation already reduces to one row per
region and task; those totals are exact, well within the allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.operators.prepare import awards_col

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error, far inside a 5% bound.
SKETCH_LG_K = 14


def participant_sketches(facts: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of participant ids per (region, year), NULLs being values."""
    return facts.groupBy("region", "year").agg(F.hll_sketch_agg("participant_id", lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketch tables of several loads into one sketch per (region, year)."""
    return sketches.groupBy("region", "year").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_participants(sketches: DataFrame) -> DataFrame:
    """Estimated distinct participants from a sketch table."""
    return sketches.select(
        "region", "year", F.hll_sketch_estimate("sketch").cast("bigint").alias("participants_approx")
    ).orderBy(F.col("region").asc_nulls_last(), F.col("year").asc_nulls_last())


def approx_top_regions(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` regions by awards, the NULL region included; at most ``k`` rows."""
    totals = (
        facts.where(awards_col() > 0)
        .groupBy("region")
        .agg(F.sum(awards_col()).cast("bigint").alias("awards_approx"))
    )
    return totals.orderBy(F.col("awards_approx").desc(), F.col("region").asc_nulls_last()).limit(k)
