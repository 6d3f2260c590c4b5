"""Aggregates and arithmetic shared by the reports. Monetary amounts stay decimal until the final step."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(value if where is None else when(where, value)))


def first_non_null(col_name: str, order_col: str = "line_id") -> Column:
    """Return the first non-null value of ``col_name``, ordered by ``order_col``."""
    return min_by(col_name, when(col(col_name).isNotNull(), col(order_col)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    return ratio(numerator * 100, denominator)


def round_currency(amount: Column) -> Column:
    """Round a decimal amount to two places, half away from zero, and cast it to double."""
    return F.round(amount, 2).cast("double")


def rounded_currency_mean(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to two places, half away from zero.

    Decimal division keeps six places, which would double-round 0.0049999 to 0.005 and then to 0.01. Subtracting the
    remainder first makes the quotient exact at three places.
    """
    remainder = try_mod(amount, count * expr("0.001BD"))
    return round_currency(try_divide(amount - remainder, count))


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
