"""General-purpose expressions for dirty data. Throughout the library, "missing" means null or NaN."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"

# Accepted values for a boolean flag (case-insensitive).
TRUE_STRINGS = ("1", "true", "t", "yes", "y")
FALSE_STRINGS = ("0", "false", "f", "no", "n")


def present(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null, so that aggregates skip it."""
    return F.expr(f"nanvl(double(`{name}`), null)")


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range ``[lower, upper]``, preserving nulls."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )


def round_decimal(value: Column, decimals: int, half_even: bool = False) -> Column:
    """Round a value's decimal representation; ties round away from zero, or to even if ``half_even`` is set.

    Spark's built-in rounding does a slow string conversion, so it is used only for values close to a tie.
    """
    scaled = value * 10**decimals
    nearest = F.rint(scaled)
    spark_rounded = F.bround(value, decimals) if half_even else F.round(value, decimals)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(
        F.abs(scaled - nearest) < 0.49, nearest / 10**decimals + 0.0
    ).otherwise(spark_rounded)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, or null if any of them is missing."""
    total = reduce(
        operator.add, (F.col(name) * weight for name, weight in weights.items())
    )
    return F.nanvl(total, F.lit(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 where ``denominator`` is not positive."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null where ``denominator`` is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that predicate pushdown does not inline it into later filters.

    Spark pushes a filter below a projection by inlining the projected expression at every reference, and the
    generated method can be too large for the JVM to compile. A generator expression blocks the pushdown.
    """
    return F.explode(F.array(value))


def parse_boolean_flag(text: Column) -> Column:
    """Parse a boolean string as 1 or 0. Null maps to 0; unrecognized strings map to null."""

    def matches_any(words: tuple[str, ...]) -> Column:
        padding = f"[{WHITESPACE_CHARS}]*+"
        return text.rlike(rf"(?i)\A{padding}(?:{'|'.join(words)}){padding}\z")

    return F.when(text.isNull() | matches_any(FALSE_STRINGS), 0).when(
        matches_any(TRUE_STRINGS), 1
    )


def first_non_null(value: Column, order_column: str) -> Column:
    """Aggregate to the non-null value with the lowest ``order_column``, regardless of input row order."""
    return F.min_by(value, F.when(value.isNotNull(), F.col(order_column)))
