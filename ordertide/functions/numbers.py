"""Arithmetic on amounts that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions import as_column

HALF_CENT = 0.005
# Relative tolerance, so floating-point error does not push a boundary value over a threshold.
ROUNDING_TOLERANCE = 1e-12


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def amounts_match(left: Column | str, right: Column | str) -> Column:
    """Check that two amounts match within half a cent. False if either is null or non-finite."""
    return F.coalesce(
        F.abs(as_column(left) - as_column(right)) <= HALF_CENT, F.lit(False)
    )


def round_for_ranking(value: Column | str) -> Column:
    """Round to 9 decimal places to remove floating-point noise caused by summation order.

    Rankings sort on this value so that the tiebreaker resolves ties regardless of partitioning.
    """
    return F.round(value, 9)
