"""Events that go on under another name, seen by where their participants went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodscope.functions.expressions import lookup_join


def renamed_events(entries: DataFrame) -> DataFrame:
    """Pairs of an event and one that its participants entered after its last year, with the share of those who came back.

    Each participant's events are put side by side once; a career has at most one item for each event.
    ``returning`` counts participants who entered any other event later, ``moved`` those who entered the new one.
    """
    own = (
        entries.where("event is not null and year is not null")
        .groupBy("participant_id", "event")
        .agg(F.max("year").alias("latest"), F.min("year").alias("earliest"))
    )
    events = own.groupBy("event").agg(F.max("latest").alias("last_year"), F.min("earliest").alias("first_year"))
    careers = (
        lookup_join(own, events.select(F.col("event").alias("known"), "last_year"), "event", "known", "inner")
        .groupBy("participant_id")
        .agg(F.collect_list(F.struct("event", "latest", "last_year")).alias("career"))
        # nobody with one event can move
        .where(F.size("career") > 1)
    )
    later = "filter(career, n -> n.event <> old.event and n.latest > old.last_year).event"
    moves = (
        careers.select(F.explode("career").alias("old"), "career")
        .select(F.col("old.event").alias("old_event"), F.expr(later).alias("later"))
        .where(F.size("later") > 0)
        # the null stands for the participant's return to whatever event
        .select("old_event", F.explode(F.concat("later", F.array(F.lit(None).cast("string")))).alias("new_event"))
        .groupBy("old_event", "new_event")
        .agg(F.count(F.lit(1)).alias("moved"))
    )
    returning = F.max(F.when(F.col("new_event").isNull(), F.col("moved"))).over(Window.partitionBy("old_event")).alias("returning")
    first = events.select(F.col("event").alias("new_event"), F.col("first_year").alias("new_first_year"))
    last = events.select(F.col("event").alias("old_event"), "last_year")
    return (
        moves.select("*", returning)
        .where("new_event is not null")
        .join(first, "new_event")
        .join(last, "old_event")
        .select(
            "old_event", "new_event", "last_year", "new_first_year", "returning", "moved",
            (F.col("moved") / F.col("returning")).alias("share"),
        )
    )

