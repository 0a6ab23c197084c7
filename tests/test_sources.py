"""CSV round trips with awkward values, typed inserts, views and stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from periodscope.sources import catalog, csv, sinks
from periodscope.sources.tables import ENTRIES_SCHEMA

# Made-up rows with doubled quotes and commas in one field, edge spaces, an
# empty string, a literal NA outcome and NULLs.
AWKWARD = [
    (1, 'Bo "Bee" Ray, Jr.', "M", 30, 181.5, None, "Birch", "BBB", "1992 Winter", 1992, "Winter", "Town",
     "Skate", "Skate Men's 1,500 m", "NA", dt.datetime(1992, 2, 1, 10, 0, 0)),
    (2, "  edge spaces  ", "F", None, None, 60.0, "", "AAA", "1988 Winter", 1988, "Winter", "Town",
     "Skate", "Skate Women's Dash", None, dt.datetime(1988, 2, 1, 10, 0, 0)),
    (3, "Zoë 山田", "F", 21, 170.0, 55.5, "Alder", None, None, None, "Winter", "Town",
     None, None, "Gold ", dt.datetime(2001, 1, 1, 0, 0, 0)),
]


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(AWKWARD, ENTRIES_SCHEMA)
    csv.write_csv(df, f"{scratch}/e", null_value=csv.ROUND_TRIP_NULL)
    back = csv.csv_scan_inferred(spark, f"{scratch}/e", null_value=csv.ROUND_TRIP_NULL, schema=ENTRIES_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_inference_reads_numbers(spark, scratch):
    df = spark.createDataFrame(AWKWARD, ENTRIES_SCHEMA)
    csv.write_csv(df, f"{scratch}/e", null_value=csv.ROUND_TRIP_NULL)
    back = csv.csv_scan_inferred(spark, f"{scratch}/e", null_value=csv.ROUND_TRIP_NULL)
    types = dict(back.dtypes)
    assert types["age"] == "int" and types["height_cm"] == "double" and types["name"] == "string"
    names = {r.name for r in back.collect()}
    assert 'Bo "Bee" Ray, Jr.' in names and "  edge spaces  " in names


def test_csv_strings_keep_na_as_text(spark, scratch):
    df = spark.createDataFrame([("AAA", "NA", None), ("BBB", " Birch", "a, b")], "code string, region string, notes string")
    csv.write_csv(df, f"{scratch}/c", null_value=csv.ROUND_TRIP_NULL)
    back = csv.csv_scan_strings(spark, f"{scratch}/c", null_value=csv.ROUND_TRIP_NULL)
    assert dict(back.dtypes) == {"code": "string", "region": "string", "notes": "string"}
    assert sorted(back.collect()) == sorted(df.collect())


def test_insert_values_casts_on_store(spark):
    schema = T.StructType([T.StructField("event", T.VarcharType(10)), T.StructField("team_size", T.IntegerType())])
    rows = sinks.insert_values(spark, schema, [("Relay", 3.5), ("Pairs", 2), ("Minus", -4.5)]).collect()
    assert [(r.event, r.team_size) for r in rows] == [("Relay", 3), ("Pairs", 2), ("Minus", -4)]


def test_insert_rejects_overlong_text(spark):
    schema = T.StructType([T.StructField("event", T.VarcharType(5)), T.StructField("team_size", T.IntegerType())])
    with pytest.raises(Exception):
        sinks.insert_values(spark, schema, [("far too long", 2)]).collect()


def test_replace_table_replaces(spark, scratch):
    first = spark.range(5)
    sinks.replace_table(first, f"{scratch}/t")
    again = sinks.replace_table(spark.range(3), f"{scratch}/t")
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]


def test_named_view_replaces_or_keeps(spark):
    catalog.temp_view(spark.range(4), "periodscope_test_numbers")
    first = catalog.named_view(spark, "periodscope_test_view", "SELECT id FROM periodscope_test_numbers WHERE id < 2")
    assert first.count() == 2
    kept = catalog.named_view(spark, "periodscope_test_view", "SELECT id FROM periodscope_test_numbers", if_not_exists=True)
    assert kept.count() == 2
    replaced = catalog.named_view(spark, "periodscope_test_view", "SELECT id FROM periodscope_test_numbers")
    assert replaced.count() == 4
    assert catalog.drop_view(spark, "periodscope_test_view")


def test_cache_table_keeps_rows(spark):
    cached = sinks.cache_table(spark.range(10))
    try:
        assert cached.is_cached and cached.count() == 10
    finally:
        cached.unpersist()
