"""Distinct entry rows from a stream, kept once however late a repeat arrives.

Streaming ``dropDuplicates`` over all sixteen columns (NULLs equal) keeps
every row seen so far in the state store; there is no watermark because a
repeat may arrive at any time.  New distinct rows are appended through
Spark's file sink, whose commit log makes the output exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from periodscope.sources.tables import ENTRY_COLUMNS
from periodscope.streaming.common import run_until_caught_up


def distinct_rows(entries: DataFrame) -> DataFrame:
    return entries.dropDuplicates(list(ENTRY_COLUMNS))


def append_distinct(entries: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    writer = (
        distinct_rows(entries)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query
