"""Division, clipping, rounding and monetary aggregates that are zero-safe, null-safe and order-independent.

A quotient of two integers can be passed directly to ``round`` (HALF_UP) or ``bround`` (HALF_EVEN), because
a single division preserves exact ties. Longer formulas accumulate floating-point error and need ``round_decimal``.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

THOUSAND = 1_000.0
MILLION = 1_000_000.0

# Floating-point tolerances for rounding ties. The absolute tolerance is in units of the last retained decimal place.
_RELATIVE_TOLERANCE = 2.0**-50
_ABSOLUTE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def as_flag(condition: Column | str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return null_to_false(condition).cast("int")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def divide_if_nonzero(value: Column | str, divisor: Column | str) -> Column:
    """Divide ``value`` by ``divisor``, treating a zero divisor as one."""
    divisor = as_column(divisor)
    return as_column(value) / when(divisor == 0, 1).otherwise(divisor)


def clip_upper(value: Column, upper_bound: Column | float) -> Column:
    """Clip values to an upper bound. Unlike ``least``, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def clip_lower(value: Column, lower_bound: Column | float) -> Column:
    """Clip values to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def min_max_scale(value: Column | str, min_value: Column, max_value: Column) -> Column:
    """Scale values so that ``min_value`` maps to 0 and ``max_value`` to 1. Return null if the two are equal."""
    return try_divide(as_column(value) - min_value, max_value - min_value)


def round_decimal(value: Column, decimals: int) -> Column:
    """Round half away from zero, matching decimal arithmetic.

    Values within floating-point error of a tie are treated as ties: ``3 * 0.145`` rounds to 0.44 although the
    double is just below 0.435. Unlike ``round``, this does not allocate a decimal object per row.
    """
    scale = 10.0**decimals
    adjusted = (
        value * (scale * (1 + _RELATIVE_TOLERANCE))
        + signum(value) * _ABSOLUTE_TOLERANCE
    )
    # Adding 0.0 normalizes the -0.0 produced by rounding a small negative value.
    return rint(adjusted) / scale + 0.0


def round_double(value: Column, decimals: int) -> Column:
    """Round a double exactly as ``round`` does, using its slow decimal path only for near-ties and huge values."""
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 2.0**40)
    return when(use_fast_path, rint(scaled) / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def to_millions(amount: Column | str) -> Column:
    """Convert an amount to millions, rounded to two decimal places."""
    return F.round(as_column(amount) / MILLION, 2)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance is unreliable here, as merging partial aggregates adds error."""
    return F.min(value) < F.max(value)


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts independently of partitioning. Return null if there are no non-null amounts.

    Whole cents sum exactly as doubles, which is much cheaper than using decimals and avoids decimal
    overflow. Sub-cent remainders are summed separately.
    """
    amount = as_column(amount)
    cents = rint(amount * 100)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def money_mean(amount: Column | str) -> Column:
    """Return the mean of the non-null amounts, using ``money_sum``."""
    return try_divide(money_sum(amount), count(amount))
