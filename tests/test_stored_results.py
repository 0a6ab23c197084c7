"""Stored results, stream progress, lookups that grow and series that are constant."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from periodscope.functions.expressions import guarded_corr, lookup_join, significant, source_bytes
from periodscope.operators.stats import ols_columns
from periodscope.plans import jobs
from periodscope.sources import sinks


def test_failed_rerun_leaves_the_last_result(spark, scratch):
    path = f"{scratch}/t"
    sinks.replace_table(spark.range(5), path)
    sinks.replace_table(spark.range(7), path)
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("bigint").alias("id")), path)
    assert sinks.stored_table(spark, path).count() == 7
    assert sinks.replace_table(spark.range(2), path).count() == sinks.stored_table(spark, path).count() == 2


def test_two_applications_share_a_home(scratch):
    code = (
        "from pyspark.sql import SparkSession; from periodscope.session import table_home;"
        f"s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.checkpoint.dir', '{scratch}').getOrCreate();"
        "print('HOME', table_home(s, 'job', '/in'))"
    )
    run = lambda: subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=Path(__file__).parents[1], timeout=200)
    first, second = (run().stdout.rpartition("HOME")[2] for _ in range(2))
    assert first == second != ""


def test_registered_stream_continues(spark, scratch):
    def add(day, name):
        row = spark.createDataFrame([(day,)], "d string").selectExpr(
            "1L participant_id", "'n' name", "'F' sex", "1 age", "1D height_cm", "1D weight_kg", "'t' team", "'c' code", "'e' edition",
            "1988 year", "'Winter' season", "'x' city", "'k' category", "'v' event", "'Gold' outcome", "to_timestamp_ntz(d) received_at",
        )
        row.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/entries.parquet")

    add("2001-01-01", "in")
    counts = lambda: [(str(r.day_start)[:10], r.entries) for r in jobs.streaming_daily_entry_counts(spark, f"{scratch}/in").collect()]
    assert counts() == counts() == [("2001-01-01", 1)]
    add("2001-01-02", "in")
    assert counts() == [("2001-01-01", 1), ("2001-01-02", 1)]
    spark.read.parquet(f"{scratch}/in/entries.parquet").limit(1).toPandas()
    add("2001-01-03", "other")
    spark.read.parquet(f"{scratch}/other/entries.parquet").write.mode("overwrite").parquet(f"{scratch}/in/entries.parquet")
    assert counts() == [("2001-01-03", 1)]


def test_grown_lookup_is_not_broadcast(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "id % 3 as k")
    write = lambda n: spark.range(n).selectExpr("id as code", "uuid() as label").write.mode("overwrite").parquet(f"{scratch}/l")
    read = lambda: spark.read.parquet(f"{scratch}/l")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    write(5)
    small = lookup_join(rows, read(), "k", "code", max_bytes=20_000)
    assert "strategy=broadcast" in plan(small)
    write(5000)
    assert source_bytes(read()) > 20_000
    grown = lookup_join(rows, read(), "k", "code", max_bytes=20_000)
    assert "strategy=broadcast" not in plan(grown)
    assert grown.count() == 1000 and grown.where("label is null").count() == 0
    assert lookup_join(rows, read(), "k", "code", "left_semi", max_bytes=0).columns == ["id", "k"]


def test_constant_series_have_no_correlation_or_slope(spark):
    rows = spark.range(0, 196, 1, 4).selectExpr("1.1D as c", "cast(id * 0.37 as double) as v")
    one = rows.agg(guarded_corr("c", "v").alias("a"), guarded_corr("v", "c").alias("b")).first()
    assert (one.a, one.b) == (None, None)
    fit = rows.agg(*ols_columns(F.col("c"), F.col("v"))).first()
    assert (fit.n, fit.slope, fit.intercept, fit.r2) == (196, None, None, None)
    flat = rows.agg(*ols_columns(F.col("v"), F.col("c"))).first()
    assert flat.slope == pytest.approx(0, abs=1e-9) and flat.r2 is None


def test_sums_in_another_order_compare_equal(spark):
    row = spark.range(1).select(*(significant(F.lit(v)).alias(f"c{i}") for i, v in enumerate((0.2, 0.19999999999999996, -0.0, 123456.7)))).first()
    assert row.c0 == row.c1 and row.c2 == 0 and row.c3 == pytest.approx(123456.7)
