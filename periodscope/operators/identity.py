"""People who are probably recorded under several participant ids."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodscope.operators.squads import squad_labels
from periodscope.session import shared_dir

ASIDES = re.compile(r'"[^"]*"')
BRACKETS = re.compile(r"\([^)]*\)")


def plain_name(name: str) -> str:
    """A name without nicknames, remarks, accents and case, its parts one space apart."""
    name = unicodedata.normalize("NFD", BRACKETS.sub("", ASIDES.sub("", name)))
    return " ".join("".join(c for c in name if not unicodedata.category(c).startswith("M")).lower().split())


def _plain_names(names):
    return pa.array([None if n is None else plain_name(n) for n in names.to_pylist()], pa.string())


_plain_names.__annotations__ = {"names": pa.Array, "return": pa.Array}


def duplicate_participants(entries: DataFrame, years_apart: int = 1) -> DataFrame:
    """Participants that share name, sex and nearly the birth year with another id, and the person they seem to be.

    Returns ``participant_id``, ``person_id`` (the smallest id of the person) and ``records`` (ids of the person).  Rows of one name and sex are put
    in order of birth; a gap of more than ``years_apart`` ends a namesake.  Each participant is then linked to the
    namesakes it appears as, so that no pairs are listed, and people are the connected groups.
    """
    shared_dir(entries.sparkSession)
    names = entries.where("name is not null and year is not null and age is not null").select(
        "participant_id", "name", "sex", (F.col("year") - F.col("age")).alias("born")
    ).distinct()
    rows = names.withColumn("name", F.arrow_udf(_plain_names, "string")("name")).where("name <> ''").distinct()
    births = rows.select("name", "sex", "born").distinct()
    in_order = Window.partitionBy("name", "sex").orderBy("born")
    starts = F.coalesce(F.col("born") - F.lag("born").over(in_order) > years_apart, F.lit(True)).cast("int")
    namesakes = births.withColumn("starts", starts).withColumn("namesake", F.sum("starts").over(in_order)).drop("starts")
    # dealt anew, so that Spark can split the part that a very frequent name fills
    place = ["name", "sex", "namesake"]
    edges = rows.join(namesakes.repartition(F.hash("name", "sex", "born")), ["name", "sex", "born"]).select("participant_id", *place).distinct()
    shared = edges.groupBy(*place).agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").select(*place)
    labels = squad_labels(edges.join(shared, place, "left_semi").checkpoint(), place=place)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("records")).repartition(F.hash("label"))
    return labels.join(sizes, "label").select("participant_id", F.col("label").alias("person_id"), "records")
