"""Shared pieces of the streaming jobs: sources, runs and idempotent batch writes.

Progress lives in each query's checkpoint folder, so a stopped query
resumes from its last committed batch.  Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writes that are
idempotent per batch id: a batch that is replayed after a failure rewrites
the same folder instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from periodscope.sources.versions import is_file

DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet dataset at ``path``: a folder of part files or a single file.

    New files added to a folder are picked up by later batches.  A single
    file is streamed through its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = path.rstrip("/")
    name = base.rsplit("/", 1)[-1]
    if is_file(spark, base):
        parent = base.rsplit("/", 1)[0] if "/" in base else "."
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(base)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store unless the session already chose one.

    Large keyed state (every distinct row, every running total) then lives
    on local disk with checkpointed snapshots instead of executor heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, DEFAULT_STATE_STORE)
    if before == DEFAULT_STATE_STORE:
        spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def overwrite_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
