"""General relational building blocks the study is made of.

Each is a thin, parameterised composition of DataFrame calls, kept here so
that the study's steps read as named operations and can be reused on other
participation tables.  None adds a shuffle that its Spark primitive does
not already need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodscope.functions.expressions import col_of, lookup_join, safe_div


# Projections and filters -----------------------------------------------------


def project_alias(df: DataFrame, exprs: Mapping[str, str | Column]) -> DataFrame:
    """Select, compute and rename columns: ``{output name: column or expression}``."""
    return df.select(*[col_of(e).alias(name) for name, e in exprs.items()])


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; NULL matches nothing."""
    return df.where(F.col(column).isin(list(values)))


COMPARISONS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    ">=": lambda c, v: c >= v,
    ">": lambda c, v: c > v,
    "!=": lambda c, v: c != v,
}


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Rows where ``column op value`` is true (NULL comparisons drop the row)."""
    return df.where(COMPARISONS[op](F.col(column), F.lit(value)))


def all_of(*predicates: Column) -> Column:
    """Three-valued AND of predicates."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def any_of(*predicates: Column) -> Column:
    """Three-valued OR of predicates."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out


# Joins -----------------------------------------------------------------------


def left_lookup_join(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join to a dimension; unmatched facts get NULLs.

    The dimension is broadcast only while its size is within bound (see ``lookup_join``).
    """
    return lookup_join(facts, dim.withColumnRenamed(key, f"__dim_{key}"), key, f"__dim_{key}").drop(f"__dim_{key}")


def inner_multikey_join(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chained inner equi-joins on ``keys``; NULL keys drop out."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, list(keys), "inner")
    return out


def inner_fanout_join(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join to a dimension whose key may repeat (rows multiply)."""
    return df.join(dim, key, "inner")


def semi_join(df: DataFrame, sub: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``sub`` (``IN (subquery)``)."""
    return df.join(sub.select(key), key, "left_semi").select(*df.columns)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach every column of a one-row aggregate to each row of ``df``.

    The aggregate enters as one scalar subquery of a struct, evaluated once
    and inlined, so no join (and no nested-loop plan) is needed.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("scalars")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


# Aggregates ------------------------------------------------------------------


def group_sum(df: DataFrame, keys: Sequence[str], expr: str | Column, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col_of(expr)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], column: str, name: str = "count") -> DataFrame:
    """Non-NULL values of ``column`` per group."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def group_count_distinct(df: DataFrame, keys: Sequence[str], column: str, sum_of: str | Column | None = None) -> DataFrame:
    """Exact distinct count per group, optionally beside a plain sum."""
    aggs = [F.count_distinct(column).alias(f"distinct_{column}")]
    if sum_of is not None:
        aggs.append(F.sum(col_of(sum_of)).alias("total"))
    return df.groupBy(*keys).agg(*aggs)


def conditional_sum(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column], value: str | Column | None = None
) -> DataFrame:
    """One sum per named condition (a hand-written pivot); counts rows when no ``value`` is given."""
    v = F.lit(1) if value is None else col_of(value)
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(cond, v).otherwise(F.lit(0))).alias(name) for name, cond in conditions.items()]
    )


def global_aggregate(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Ungrouped aggregates; always one row."""
    return df.agg(*[e.alias(n) for n, e in exprs.items()])


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def having_filter(aggregated: DataFrame, predicate: Column) -> DataFrame:
    """Filter groups on an aggregate, an output name or a grouping key."""
    return aggregated.where(predicate)


def ratio_of_aggregates(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str = "ratio") -> DataFrame:
    """``sum(num) / sum(den)`` per group, NULL on a zero divisor."""
    return df.groupBy(*keys).agg(safe_div(F.sum(num), F.sum(den)).alias(name))


# Sorts and limits ------------------------------------------------------------


def order_by(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort on ``(column, "asc" | "desc")`` pairs; NULLs first ascending, last descending."""
    cols = [F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc_nulls_last() for c, d in keys]
    return df.orderBy(*cols)


def top_k(df: DataFrame, metric: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """First ``k`` rows by ``metric`` descending with a deterministic tie-break (a top-k, not a full sort)."""
    return df.orderBy(F.col(metric).desc(), *[F.col(t).asc_nulls_last() for t in tiebreak]).limit(k)


def limit_preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


# Set operations --------------------------------------------------------------


def union_all_positional(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column position, keeping duplicates and the first frame's names."""
    out = frames[0]
    for other in frames[1:]:
        out = out.union(other)
    return out
