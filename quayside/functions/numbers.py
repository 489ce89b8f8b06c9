"""Strict number parsing, and arithmetic that is safe on dirty data.

Spark's casts accept strings such as ``2.5f``, ``NaN`` or a tab-padded number. A loader should reject those, so
the parsers here validate against a regex before casting.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, exp, lit, signum, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

MONEY_TYPE = "decimal(30,2)"

# A power of two, so scaling is exact. It leaves headroom for sums and for multiplying by counts or times.
_OVERFLOW_SCALE_FACTOR = 2.0**200


def is_finite(number: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(number), number)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Return null if malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_float(text: Column, data_type: str = "float") -> Column:
    """Parse decimal or scientific notation as ``data_type``. Return null if malformed or not finite."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type)))


def integer_problem(text: Column) -> Column:
    """Return the reason `parse_integer` rejected a value: ``missing``, ``out_of_range`` or ``not_integer``."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )


def rate(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def logistic(margin: Column) -> Column:
    """Apply the sigmoid function to map a margin to the range 0 to 1."""
    return 1 / (1 + exp(-margin))


def overflow_safe_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate finite values, rescaling on overflow. ``agg_func`` must scale linearly with its input."""
    return coalesce(
        finite_or_null(agg_func(value)),
        agg_func(value / _OVERFLOW_SCALE_FACTOR) * _OVERFLOW_SCALE_FACTOR,
    )


def mean(value: Column, avg_func: Callable[[Column], Column] = avg) -> Column:
    """Average finite values with ``avg_func``. The result is finite regardless of their magnitude."""
    result = overflow_safe_aggregate(avg_func, value)
    return coalesce(finite_or_null(result), signum(result) * sys.float_info.max)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, in a type wide enough for any total. Return 0 if there are none."""
    return sum_or_zero(amount).cast(MONEY_TYPE)
