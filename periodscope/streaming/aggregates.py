"""Running aggregates over entries that arrive as a stream.

``award_totals`` keeps the region award leaderboard current; ``daily_counts``
counts loaded rows and awards per calendar day of loading.  Both are keyed
aggregations whose keys are bounded (regions, days), with no watermark:
a row counts whenever it arrives, however late.  Running totals live in the
state store and are checkpointed, and after each batch the whole (small)
result table is rewritten, so a replayed batch republishes the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodscope.operators.prepare import awards_col, clean_entries, enrich_entries
from periodscope.operators.quality import is_award
from periodscope.sources.sinks import replace_table
from periodscope.spec import DEFAULT_SPEC, StudySpec
from periodscope.streaming.common import run_until_caught_up


def award_totals(
    entries: DataFrame, committees: DataFrame, study_groups: DataFrame, spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """Streaming leaderboard: awards per region over the studied editions.

    The static lookup is joined to each micro-batch (stream-static join), so
    regions, the bloc label and the medal flags follow the batch facts.
    """
    facts = enrich_entries(clean_entries(entries, spec), committees, study_groups, spec)
    return (
        facts.where(awards_col() > 0)
        .groupBy("region")
        .agg(F.sum(awards_col()).cast("bigint").alias("total_awards"))
    )


def daily_counts(entries: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Streaming rows and awards per calendar day of ``received_at``.

    The day is taken from the stored wall-clock time (no time zone), so the
    result does not depend on the session's time zone.
    """
    return (
        entries.groupBy(F.col("received_at").cast("date").cast("timestamp_ntz").alias("day_start"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_award(spec)).alias("awards"))
    )


def publish_totals(aggregate: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None):
    """Run a streaming aggregate, replacing the full result at ``output`` after every batch.

    ``sinks.stored_table`` reads the last complete result, also while or after a later write fails.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query
