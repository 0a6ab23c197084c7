"""Connected components of a link table, as Spark jobs.

Links are rewritten round by round until every node points straight at the
smallest node of its component (alternating large-star and small-star
steps).  A round keeps at most one row per node and neighbour and never lists the
pairs inside a component.  Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them; all links point down."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two bigint columns ``a`` and ``b``.  Links with a null end
    or from a node to itself are ignored.  Returns ``node`` and ``root``;
    a root is not listed as a node, and an empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    current = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _state(current)
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
