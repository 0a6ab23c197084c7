"""Incremental ingestion of delivered entry files.

Delivered lines are read as a stream; every micro-batch is parsed once with
the batch parser's rules and written to two tables, parsed entries and
quarantined lines.  Each batch goes to its own ``batch_id=<n>`` folder and
overwrites it, so a batch replayed after a stop rewrites the same rows
instead of adding them again; the checkpoint records which batches are
done.  Lines are parsed independently, so a file whose lines span several
batches is handled line by line as they arrive.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from periodscope.sources.entry_files import check_lines, split_checked
from periodscope.streaming.common import overwrite_batch, run_until_caught_up


def ingest_lines(lines: DataFrame, entries_out: str, quarantine_out: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the ingestion stream; with ``available_now`` wait until all present lines are done."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed, quarantined = split_checked(checked)
            overwrite_batch(parsed, entries_out, batch_id)
            overwrite_batch(quarantined, quarantine_out, batch_id)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        run_until_caught_up(query)
    return query


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written so far by the ingestion stream, without the batch folder column."""
    return spark.read.parquet(folder).drop("batch_id")
