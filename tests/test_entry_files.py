"""Parsing of delivered entry lines and detection of redelivered files, against plain Python."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import brute
from conftest import scale_folder
from periodscope.sources.entry_files import ENTRY_FILE_HEADER, parse_entry_lines, redelivered_files
from periodscope.sources.tables import ENTRY_LINES_SCHEMA

T0 = dt.datetime(2001, 5, 1, 12, 0, 0)
T1 = dt.datetime(2003, 1, 1, 8, 30, 0)
GOOD = "7,Ana Lee,F,22,170.0,NA,Alder,AAA,1988 Winter,1988,Winter,Town,Skate,Skate Women's Dash,Gold"

# Made-up delivery lines covering each rule: quoting, carriage returns, blanks,
# a byte-order mark on the header, field counts and numeric fields.
ODD_LINES = [
    ("a.csv", 1, "﻿" + ENTRY_FILE_HEADER, T0),
    ("a.csv", 2, GOOD, T0),
    ("a.csv", 3, GOOD + "\r", T0),
    ("a.csv", 4, "", T0),
    ("a.csv", 5, "\r", T0),
    ("a.csv", 6, '8,"Bo ""Bee"" Ray, Jr.",M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,"Skate Men\'s 1,500 m",NA', T0),
    ("a.csv", 7, '9,"  edge  ",M,NA,NA,NA,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men\'s Dash,"Gold "', T0),
    ("a.csv", 8, '10,"unclosed,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men\'s Dash,NA', T0),
    ("a.csv", 9, '11,mis"placed,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men\'s Dash,NA', T0),
    ("a.csv", 10, '12,"a"b,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men\'s Dash,NA', T0),
    ("a.csv", 11, "13,Cy,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men's Dash", T0),
    ("a.csv", 12, "14,Cy,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men's Dash,NA,NA", T0),
    ("a.csv", 13, "15,Cy,M,2O,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men's Dash,NA", T0),
    ("a.csv", 14, "16,Cy,M,30,tall,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men's Dash,NA", T0),
    ("a.csv", 15, "x17,Cy,M,30,181.5,80.25,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Skate Men's Dash,NA", T0),
    ("a.csv", 16, "18,Cy,M,30,181.5,80.25,Birch,BBB,1992 Winter,19x2,Winter,Town,Skate,Skate Men's Dash,NA", T0),
    ("a.csv", 17, "99999999999999999999,Cy,M,30,1.5,8,Birch,BBB,1992 Winter,1992,Winter,Town,Skate,Dash,NA", T0),
    ("a.csv", 18, ",,,,,,,,,,,,,,", T0),
    ("a.csv", 19, "20,Zoë Łukasz 山田,F,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA", T0),
    ("a.csv", 20, '21,"x",F,"33",1e2,-.5,T,C,E,2000,S,C,Cat,Ev,"NA"', T0),
]


def rows_of(spark, rows):
    return spark.createDataFrame(rows, ENTRY_LINES_SCHEMA)


def test_odd_lines_match_plain_parser(spark):
    parsed, quarantined = parse_entry_lines(rows_of(spark, ODD_LINES))
    expected_rows, expected_bad = brute.ingest(ODD_LINES)
    got = {(r.file_name, r.line_no): r.asDict() for r in parsed.collect()}
    assert set(got) == {(r["file_name"], r["line_no"]) for r in expected_rows}
    for row in expected_rows:
        assert got[(row["file_name"], row["line_no"])] == row
    bad = quarantined.collect()
    assert sorted((r.file_name, r.line_no) for r in bad) == sorted(expected_bad)
    assert all(r.reason for r in bad)
    stored = {r.line_no: r.line for r in bad}
    assert stored[8] == ODD_LINES[7][2]


def test_specific_values(spark):
    parsed, quarantined = parse_entry_lines(rows_of(spark, ODD_LINES))
    got = {r.line_no: r for r in parsed.collect()}
    assert got[6].name == 'Bo "Bee" Ray, Jr.' and got[6].event == "Skate Men's 1,500 m" and got[6].outcome is None
    assert got[7].name == "  edge  " and got[7].outcome == "Gold " and got[7].age is None
    assert got[3].outcome == "Gold"
    assert got[19].name == "Zoë Łukasz 山田"
    assert got[20].age == 33 and got[20].height_cm == 100.0 and got[20].weight_kg == -0.5 and got[20].outcome is None
    reasons = {r.line_no: r.reason for r in quarantined.collect()}
    assert set(reasons) == {8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18}
    assert "quote" in reasons[8] and "quote" in reasons[9]
    assert "fields" in reasons[11] and "fields" in reasons[12]
    assert "age" in reasons[13] and "height" in reasons[14] and "participant_id" in reasons[17]
    assert "participant_id" in reasons[18]


def test_sample_lines_match_plain_parser(spark):
    folder = scale_folder("sf0.01")
    lines = duckdb.sql(f"select file_name, line_no, line, received_at from '{folder}/entry_lines.parquet'").fetchall()
    expected_rows, expected_bad = brute.ingest(lines)
    parsed, quarantined = parse_entry_lines(spark.read.parquet(f"{folder}/entry_lines.parquet"))
    got = {(r.file_name, r.line_no): r.asDict() for r in parsed.collect()}
    assert len(got) == len(expected_rows)
    for row in expected_rows:
        assert got[(row["file_name"], row["line_no"])] == row
    assert sorted((r.file_name, r.line_no) for r in quarantined.collect()) == sorted(expected_bad)


def test_redelivered_files(spark):
    body = [ENTRY_FILE_HEADER, GOOD, "", GOOD + "\r"]
    other = [ENTRY_FILE_HEADER, GOOD, "x", GOOD + "\r"]
    rows = []
    for name, at, content in [
        ("first.csv", T0, body),
        ("again.csv", T1, body),
        ("same_time_b.csv", T0, body),
        ("different.csv", T1, other),
        ("shorter.csv", T1, body[:3]),
        ("bom.csv", T1, ["﻿" + body[0], *body[1:]]),
    ]:
        rows.extend((name, i + 1, line, at) for i, line in enumerate(content))
    found = {r.file_name: (r.original_file, r.lines) for r in redelivered_files(rows_of(spark, rows)).collect()}
    assert found == brute.redeliveries(rows)
    assert found == {"again.csv": ("first.csv", 4), "same_time_b.csv": ("first.csv", 4)}


def test_redelivered_sample(spark):
    folder = scale_folder("sf0.1")
    lines = duckdb.sql(f"select file_name, line_no, line, received_at from '{folder}/entry_lines.parquet'").fetchall()
    found = {r.file_name: (r.original_file, r.lines) for r in redelivered_files(spark.read.parquet(f"{folder}/entry_lines.parquet")).collect()}
    assert found == brute.redeliveries(lines)


def test_fingerprint_collisions_are_resolved_exactly(spark, monkeypatch):
    from pyspark.sql import functions as F

    from periodscope.sources import entry_files

    real = entry_files.file_fingerprints

    def colliding(lines):
        return real(lines).withColumn("fp64", F.lit(0).cast("decimal(38,0)")).withColumn(
            "fp32", F.lit(0).cast("decimal(38,0)")
        )

    monkeypatch.setattr(entry_files, "file_fingerprints", colliding)
    body = [ENTRY_FILE_HEADER, GOOD, "", GOOD + "\r"]
    rows = []
    for name, at, content in [
        ("first.csv", T0, body),
        ("again.csv", T1, body),
        ("different.csv", T1, [ENTRY_FILE_HEADER, GOOD, "x", GOOD]),
        ("bom.csv", T1, ["﻿" + body[0], *body[1:]]),
        ("bom_again.csv", T1, ["﻿" + body[0], *body[1:]]),
    ]:
        rows.extend((name, i + 1, line, at) for i, line in enumerate(content))
    found = {r.file_name: (r.original_file, r.lines) for r in entry_files.redelivered_files(rows_of(spark, rows)).collect()}
    assert found == brute.redeliveries(rows)
    assert found == {"again.csv": ("first.csv", 4), "bom_again.csv": ("bom.csv", 4)}


def _duck_lines(rows):
    import pandas as pd

    con = duckdb.connect()
    con.register("entry_lines", pd.DataFrame(rows, columns=["file_name", "line_no", "line", "received_at"]))
    return con


def test_statements_agree_on_odd_lines(spark):
    from compare import diff_multisets, rows_of_duck, rows_of_spark
    from periodscope.reference_sql import reference_sql

    con = _duck_lines(ODD_LINES)
    parsed, quarantined = parse_entry_lines(rows_of(spark, ODD_LINES))
    for name, df in (("ingest_entry_files", parsed), ("quarantined_entry_lines", quarantined)):
        columns, expected = rows_of_duck(con, reference_sql(name))
        assert list(df.columns) == list(columns)
        assert diff_multisets(rows_of_spark(df), expected) is None


def test_redelivery_statement_agrees(spark):
    from compare import diff_multisets, rows_of_duck, rows_of_spark
    from periodscope.reference_sql import reference_sql

    body = [ENTRY_FILE_HEADER, GOOD, "", GOOD + "\r"]
    rows = []
    for name, at, content in [("first.csv", T0, body), ("again.csv", T1, body), ("b.csv", T0, body), ("x.csv", T1, body[:3])]:
        rows.extend((name, i + 1, line, at) for i, line in enumerate(content))
    columns, expected = rows_of_duck(_duck_lines(rows), reference_sql("redelivered_files"))
    got = redelivered_files(rows_of(spark, rows))
    assert list(got.columns) == list(columns)
    assert diff_multisets(rows_of_spark(got), expected) is None and len(expected) == 2


def test_other_header_stops_the_job(spark):
    moved = ",".join(reversed(ENTRY_FILE_HEADER.split(",")))
    parsed, _ = parse_entry_lines(rows_of(spark, [("moved.csv", 1, moved, T0), ("moved.csv", 2, GOOD, T0)]))
    with pytest.raises(Exception, match="unexpected header in moved.csv"):
        parsed.collect()


def test_header_names_may_be_quoted(spark):
    names = ",".join(f'"{n}"' if i % 2 else n for i, n in enumerate(ENTRY_FILE_HEADER.split(",")))
    parsed, quarantined = parse_entry_lines(rows_of(spark, [("q.csv", 1, f"\ufeff{names}\r", T0), ("q.csv", 2, GOOD, T0)]))
    assert parsed.count() == 1 and quarantined.isEmpty()
