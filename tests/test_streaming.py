"""Streaming jobs survive stops, restarts and replayed batches without loss or double counting.

Each test feeds a source folder in several Parquet files (one file per
batch), stops after part of them, adds the rest later, and also forces a
replay of the last committed batch by removing its commit marker.  The final
result must equal the batch job over everything.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff_multisets, rows_of_spark
from conftest import scale_folder
from periodscope.operators import rankings
from periodscope.plans.study import Study
from periodscope.sources.entry_files import parse_entry_lines
from periodscope.sources.sinks import stored_table
from periodscope.sources.tables import read_table
from periodscope.streaming import aggregates, ingest
from periodscope.streaming.common import parquet_stream


def write_parts(df, folder: str, parts: int, salt: str) -> None:
    """Append ``df`` to ``folder`` as ``parts`` separate files."""
    df.withColumn("_part", F.abs(F.xxhash64(F.lit(salt), *df.columns)) % parts).repartition(parts, "_part").drop(
        "_part"
    ).write.mode("append").parquet(folder)


def replay_last_batch(checkpoint: str) -> None:
    """Forget that the last batch was committed, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def entries_in_two_loads(spark):
    entries = read_table(spark, scale_folder("odd"), "entries")
    first = entries.where(F.col("received_at") < F.lit("2000-01-01").cast("timestamp_ntz"))
    later = entries.where(~(F.col("received_at") < F.lit("2000-01-01").cast("timestamp_ntz")))
    return entries, first, later


def test_award_totals_restart(spark, scratch):
    folder = scale_folder("odd")
    entries, first, later = entries_in_two_loads(spark)
    src, out, ck = f"{scratch}/src", f"{scratch}/totals", f"{scratch}/ck"
    write_parts(first, src, 3, "a")
    committees, groups = read_table(spark, folder, "committees"), read_table(spark, folder, "study_groups")

    def run():
        stream = parquet_stream(spark, src, entries.schema, max_files_per_trigger=1)
        aggregates.publish_totals(aggregates.award_totals(stream, committees, groups), out, ck)

    run()
    write_parts(later, src, 2, "b")
    run()
    replay_last_batch(ck)
    run()
    expected = rankings.award_leaderboard(Study.from_folder(spark, folder).facts)
    assert diff_multisets(rows_of_spark(stored_table(spark, out)), rows_of_spark(expected)) is None


def test_daily_counts_late_rows(spark, scratch):
    entries, first, later = entries_in_two_loads(spark)
    src, out, ck = f"{scratch}/src", f"{scratch}/days", f"{scratch}/ck"
    # The later load also carries old days again, so late rows must join existing days.
    write_parts(later, src, 2, "a")
    write_parts(first, src, 2, "b")

    def run():
        stream = parquet_stream(spark, src, entries.schema, max_files_per_trigger=1)
        aggregates.publish_totals(aggregates.daily_counts(stream), out, ck)

    run()
    replay_last_batch(ck)
    run()
    expected = aggregates.daily_counts(entries)
    assert diff_multisets(rows_of_spark(stored_table(spark, out)), rows_of_spark(expected)) is None


def test_incremental_ingest_restart(spark, scratch):
    folder = scale_folder("sf0.01")
    lines = read_table(spark, folder, "entry_lines")
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    entries_out, quarantine_out = f"{scratch}/entries", f"{scratch}/quarantine"
    # Lines of one file are spread over several source files, so a file arrives in pieces.
    early = lines.where(F.col("line_no") % 3 != 0)
    late = lines.where(F.col("line_no") % 3 == 0)
    write_parts(early, src, 3, "a")

    def run():
        stream = parquet_stream(spark, src, lines.schema, max_files_per_trigger=1)
        ingest.ingest_lines(stream, entries_out, quarantine_out, ck)

    run()
    write_parts(late, src, 2, "b")
    run()
    replay_last_batch(ck)
    run()
    parsed, quarantined = parse_entry_lines(lines)
    assert diff_multisets(rows_of_spark(ingest.read_ingested(spark, entries_out)), rows_of_spark(parsed)) is None
    assert diff_multisets(
        rows_of_spark(ingest.read_ingested(spark, quarantine_out)), rows_of_spark(quarantined)
    ) is None
