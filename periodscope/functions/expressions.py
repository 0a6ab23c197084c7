"""Column expressions shared by the operators.

All are built from Spark's own functions, so they compile into whole-stage
code and never start a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indicator_flags(c: str | Column, values: Sequence[str]) -> list[Column]:
    """One 0/1 integer column per value; NULL and any other value give 0."""
    src = col_of(c)
    return [F.when(src == F.lit(v), F.lit(1)).otherwise(F.lit(0)) for v in values]


def recode_values(c: str | Column, members: Iterable[str], label: str) -> Column:
    """Map every value in ``members`` to ``label``; keep the rest, NULL included."""
    src = col_of(c)
    return F.when(src.isin(list(members)), F.lit(label)).otherwise(src)


def null_default(c: str | Column, default) -> Column:
    """Replace NULL by ``default``."""
    return F.coalesce(col_of(c), F.lit(default))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """True division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def blend(a: str | Column, b: str | Column, w_a: float, w_b: float) -> Column:
    """Weighted baseline ``w_b * b + w_a * a`` of two earlier periods."""
    return F.lit(float(w_b)) * col_of(b) + F.lit(float(w_a)) * col_of(a)


def natural_log(c: str | Column) -> Column:
    """Base-e logarithm; NULL for zero, negative or NULL input."""
    src = col_of(c)
    return F.when(src > 0, F.ln(src.cast("double")))


def store_cast(c: str | Column, type_name: str = "int") -> Column:
    """Numeric cast as done when storing into a typed column: 3.5 becomes 3."""
    return col_of(c).cast(type_name)


def complete_pair(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """Mask both series so only rows where both are non-NULL take part."""
    xc, yc = col_of(x), col_of(y)
    both = xc.isNotNull() & yc.isNotNull()
    return F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs.

    NULL for fewer than two pairs or a constant series.  A series is constant if its minimum is its
    maximum; its variance may be off zero by rounding.
    """
    xm, ym = complete_pair(x, y)
    varies = (F.min(xm) < F.max(xm)) & (F.min(ym) < F.max(ym))
    return F.when(varies, F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym)))


def significant(c: str | Column, digits: int = 12) -> Column:
    """A double rounded to ``digits`` significant digits, so that sums taken in another order compare equal."""
    src = col_of(c)
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - F.floor(F.log10(F.abs(src))))
    return F.when(src == 0, src).otherwise(F.round(src * scale, 0) / scale)


def source_bytes(df: DataFrame) -> int:
    """Size of the tables that ``df`` is computed from, as Spark knows it without running a job.

    Sources of unknown size, such as distributed Python rows, count as huge.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    total = 0
    while leaves.hasNext():
        total += int(leaves.next().stats().sizeInBytes())
    return total


def lookup_join(
    rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, how: str = "left",
    max_bytes: int = 8 << 20, salts: int = 16,
) -> DataFrame:
    """Join ``rows`` to a lookup, whatever share of the rows one key holds.

    The lookup is broadcast if its source tables have at most ``max_bytes`` now; nothing is remembered
    from earlier calls.  A larger lookup is repeated ``salts`` times, so that the rows of a frequent key are
    spread over as many tasks.  The join keeps ``lookup_key`` (but for semi joins).
    """
    if source_bytes(lookup) <= max_bytes:
        return rows.join(F.broadcast(lookup), rows[row_key] == lookup[lookup_key], how)
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.lit(salts)))
    copies = lookup.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = (salted[row_key] == copies[lookup_key]) & (salted["__salt"] == copies["__copy"])
    return salted.join(copies, same, how).drop("__salt", "__copy")
