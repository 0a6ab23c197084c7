"""Medal-winning squads as connected components.

Two participants are linked when they share a podium place: the same year,
event and non-NULL region, and the same medal tier.  Squads are the
connected groups of that relation across all years, over all tiers together or
within each tier.

The graph is kept bipartite (participant - place) so no pairs inside a
place are ever emitted: a place of n members has n edges, not n^2.  Labels
are propagated as minima: each place takes the smallest label of its
members, each participant the smallest label of its places, followed by a
pointer-jumping step (a label is itself a participant of the same squad, so
taking that participant's label is also valid), which shortens the number
of rounds on long chains.  Every round is a few grouped aggregates and
joins; the label table is checkpointed to the shared checkpoint folder so
lineage stays short and a lost executor only repeats one round.

Tables that are joined on a squad's label are dealt anew first.  Both sides of the
join are then plain shuffles, of which Spark splits the part that one giant squad fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.session import shared_dir

PLACE = ("year", "event", "region", "tier")


def podium_edges(facts: DataFrame) -> DataFrame:
    """Distinct (participant_id, place) of medal rows in places shared by two or more people."""
    tier = (
        F.when(F.col("gold") == 1, F.lit("Gold"))
        .when(F.col("silver") == 1, F.lit("Silver"))
        .when(F.col("bronze") == 1, F.lit("Bronze"))
    )
    medals = (
        facts.dropna(subset=["participant_id", "region", "year", "event"])
        .select("participant_id", "year", "event", "region", tier.alias("tier"))
        .where(F.col("tier").isNotNull())
        .distinct()
    )
    shared = medals.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= 2)
    return medals.join(shared.select(*PLACE), list(PLACE), "left_semi")


def propagate_min_labels(
    edges: DataFrame, labels: DataFrame, within: Sequence[str] = (), place: Sequence[str] = PLACE
) -> DataFrame:
    """One round: place minima, then participant minima, then one pointer jump."""
    node = [*within, "participant_id"]
    place_min = edges.join(labels, node).groupBy(*place).agg(F.min("label").alias("place_label"))
    stepped = edges.join(place_min, list(place)).groupBy(*node).agg(F.min("place_label").alias("label"))
    hop = stepped.select(*within, F.col("participant_id").alias("label"), F.col("label").alias("via_label"))
    hop = hop.repartition(F.hash(*within, "label"))
    return stepped.join(hop, [*within, "label"], "left").select(
        *node, F.least("label", F.coalesce("via_label", "label")).alias("label")
    )


def squad_labels(
    edges: DataFrame, within: Sequence[str] = (), max_rounds: int | None = None, place: Sequence[str] = PLACE
) -> DataFrame:
    """Smallest participant id (``label``) of every participant's squad; squads never join across ``within``.

    ``place`` names the columns by which the edges link participants.

    Rounds run until no label changes; ``max_rounds`` is only a guard against
    a misbehaving input and raises rather than returning a partial answer.
    """
    node = [*within, "participant_id"]
    labels = edges.select(*node).distinct().withColumn("label", F.col("participant_id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        updated = propagate_min_labels(edges, labels, within, place).checkpoint()
        changed = (
            updated.join(labels.withColumnRenamed("label", "old_label"), node)
            .where(F.col("label") != F.col("old_label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {rounds} rounds")


def squad_components(facts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Participant, squad id (smallest participant id of the squad) and squad size."""
    shared_dir(facts.sparkSession)
    labels = squad_labels(podium_edges(facts).checkpoint(), max_rounds=max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("squad_size")).repartition(F.hash("label"))
    return labels.join(sizes, "label").select(
        "participant_id",
        F.col("label").cast("bigint").alias("squad_id"),
        F.col("squad_size").cast("bigint").alias("squad_size"),
    )


def squad_components_by_tier(facts: DataFrame) -> DataFrame:
    """Squads of each medal tier on its own, with their size and the number of podiums they shared.

    Relay teams share many podiums; pairs that met by chance share one.  A podium is a (year, event).
    """
    shared_dir(facts.sparkSession)
    edges = podium_edges(facts).checkpoint()
    labels = squad_labels(edges, ("tier",))
    squad = ["tier", "label"]
    sizes = labels.groupBy(*squad).agg(F.count(F.lit(1)).alias("squad_size"))
    podiums = (
        edges.join(labels, ["tier", "participant_id"])
        .select(*squad, "year", "event")
        .distinct()
        .groupBy(*squad)
        .agg(F.count(F.lit(1)).alias("podiums"))
    )
    squads = sizes.join(podiums, squad).repartition(F.hash(*squad))
    return labels.join(squads, squad).select(
        "tier", "participant_id", F.col("label").cast("bigint").alias("squad_id"), "squad_size", "podiums"
    )
