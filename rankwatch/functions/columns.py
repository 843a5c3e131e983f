"""Column expressions shared by the operators. All are built-in Spark expressions (JVM side,
whole-stage code generation); none is a Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def finite(c: Column) -> Column:
    """The value, or NULL when it is NaN, +Infinity or -Infinity."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def is_missing(c: Column, is_double: bool) -> Column:
    """True when the value is NULL, or NaN or infinite for a DOUBLE column."""
    if is_double:
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()


def seeded_bits(seed: int, column: str, key: Column) -> Column:
    """A pseudo-random whole number of 52 bits that depends only on (seed, column, key)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(column), key), F.lit(2 ** 52).cast("long"))


def seeded_uniform(seed: int, column: str, key: Column) -> Column:
    """A pseudo-random number in (0, 1) that depends only on (seed, column, key).

    It never depends on partitioning or row order, so a draw survives re-execution and
    repartitioning. 52 bits of a 64-bit xxHash are used, offset by one half so it is never 0.
    """
    return (seeded_bits(seed, column, key).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def seeded_normal(seed: int, column: str, key: Column) -> Column:
    """A standard normal draw per key (Box-Muller on two independent seeded uniforms)."""
    u1 = seeded_uniform(seed, column + ":u1", key)
    u2 = seeded_uniform(seed, column + ":u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (the metric convention for empty classes)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def decision(probability: Column, threshold: float = 0.5) -> Column:
    """The service's class: 1 when the probability reaches the threshold, else 0."""
    return F.when(probability >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


# The service's confidence bands, lower bound first-match from the top.
CONFIDENCE_BANDS = [(0.70, "Very High"), (0.50, "High"), (0.30, "Medium"), (0.15, "Low")]
LOWEST_BAND = "Very Low"


def confidence_band(probability: Column) -> Column:
    expr = None
    for bound, name in CONFIDENCE_BANDS:
        cond = probability >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_BAND))


def bucket_of(value: Column, bounds: Sequence[float]) -> Column:
    """Index of the bucket holding ``value`` given ascending cut points: the number of cut points
    strictly below the value. Non-decreasing in the value; evaluated as a balanced tree of
    comparisons (log2 of the cut count per row), inside generated code."""
    cuts = sorted(set(float(b) for b in bounds if b is not None))

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(cuts[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(cuts))


def mean_without_missing(c: Column) -> Column:
    return F.avg(finite(c))
