"""Repair of raw entries from what other values settle, and medals after disqualifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodscope.operators.prepare import attach_regions, region_lookup
from periodscope.spec import DEFAULT_SPEC, StudySpec

NO_AWARD = "NA"


def _only(column: str) -> Column:
    """The one distinct non-null value of a group, or null."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def _settled(entries: DataFrame, incomplete: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``incomplete`` with ``only_<column>``: the value that all other rows with the same key agree on."""
    known = entries.groupBy(key).agg(*[_only(c).alias(f"only_{c}") for c in columns])
    # dealt anew, so that Spark can split the part that a very frequent key fills
    known = known.withColumnRenamed(key, "known_key").repartition(F.hash("known_key"))
    return incomplete.join(known, incomplete[key] == known.known_key, "left").drop("known_key")


def repair_entries(entries: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Every entry row with missing values restored where others settle them, and ``repaired``, the names of its changed columns.

    Edition and year complete each other; an event's only category and a participant's only name and code
    fill nulls; outcomes that differ from a tier by case or edge spaces take its spelling.
    All rules look at the values as delivered.  Only rows that lack a name, code or category are joined.
    """
    lacking = F.col("name").isNull() | F.col("code").isNull() | F.col("category").isNull()
    incomplete = _settled(entries, entries.where(lacking), "participant_id", ("name", "code"))
    incomplete = _settled(entries, incomplete, "event", ("category",))
    nothing = [F.lit(None).cast("string").alias(f"only_{c}") for c in ("name", "code", "category")]
    rows = entries.where(~lacking).select("*", *nothing).unionByName(incomplete)

    plain = F.lower(F.trim("outcome"))
    spelling = F.coalesce(*[F.when(plain == tier.lower(), F.lit(tier)) for tier in (*spec.tiers, NO_AWARD)], F.col("outcome"))
    leading = F.regexp_extract("edition", "^[0-9]{4}", 0)
    fixed = {
        "name": F.coalesce("name", "only_name"),
        "code": F.coalesce("code", "only_code"),
        "edition": F.coalesce("edition", F.concat(F.col("year").cast("string"), F.lit(" "), "season")),
        "year": F.coalesce("year", F.when(leading != "", leading).cast("int")),
        "category": F.coalesce("category", "only_category"),
        "outcome": spelling,
    }
    changed = [F.when(~fixed[c].eqNullSafe(F.col(c)), F.lit(c)) for c in entries.columns if c in fixed]
    return rows.select(*[fixed.get(c, F.col(c)).alias(c) for c in entries.columns], F.array_compact(F.array(*changed)).alias("repaired"))


TEAM = ("edition", "event", "team", "outcome")


def correct_awards(entries: DataFrame, disqualified: Column, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Entries after late disqualifications, with ``outcome_before`` where a row's outcome changed.

    ``disqualified`` marks rows of disqualified participants.  A team (rows equal in edition, event, team and outcome)
    with such a member loses its award.  Where a tier of an event loses all its teams, the lower tiers
    move up.  Correcting the result again changes nothing.
    """
    awarded = F.coalesce(F.col("edition").isNotNull() & F.col("event").isNotNull() & F.col("outcome").isin(*spec.tiers), F.lit(False))
    teams = entries.where(awarded).groupBy(*TEAM).agg(F.max(disqualified).alias("lost"))
    # vacant: the tier had teams and lost them all
    vacant = [F.coalesce(F.min(F.when(F.col("outcome") == t, F.col("lost"))), F.lit(False)).cast("int") for t in spec.tiers]
    fields = teams.groupBy("edition", "event").agg(F.array(*vacant).alias("vacant"), F.max("lost").alias("touched")).where("touched")
    tier = F.array_position(F.lit(list(spec.tiers)), F.col("outcome")).cast("int")
    moves = F.aggregate(F.slice("vacant", F.lit(1), tier - 1), F.lit(0), lambda total, v: total + v)
    new = F.when(F.col("lost"), F.lit(NO_AWARD)).otherwise(F.element_at(F.lit(list(spec.tiers)), tier - moves))
    changes = (
        teams.join(fields, ["edition", "event"])
        .select(*[F.col(c).alias(f"team_{c}") for c in TEAM], new.alias("new"))
        .where("new <> team_outcome")
    )
    same = [entries[c].eqNullSafe(changes[f"team_{c}"]) if c == "team" else entries[c] == changes[f"team_{c}"] for c in TEAM]
    after = entries.where(awarded).join(changes, same, "left").select(
        *[F.coalesce("new", "outcome").alias(c) if c == "outcome" else F.col(c) for c in entries.columns],
        F.when(F.col("new").isNotNull(), F.col("outcome")).alias("outcome_before"),
    )
    return after.unionByName(entries.where(~awarded).withColumn("outcome_before", F.lit(None).cast("string")))


def medal_changes(
    corrected: DataFrame, committees: DataFrame, study_groups: DataFrame, spec: StudySpec = DEFAULT_SPEC
) -> DataFrame:
    """How the medal table of each edition and region differs after ``correct_awards``; rows without a difference are left out."""
    changed = corrected.where("outcome_before is not null").select("edition", "code", "outcome", "outcome_before")
    rows = attach_regions(changed, region_lookup(committees, study_groups, spec))
    names = [f"{t}_change" for t in ("gold", "silver", "bronze")]
    sums = [
        F.sum((F.col("outcome") == t).cast("bigint") - (F.col("outcome_before") == t).cast("bigint")).alias(n)
        for t, n in zip(spec.tiers, names)
    ]
    return rows.groupBy("edition", "region").agg(*sums).where(" or ".join(f"{n} <> 0" for n in names))
