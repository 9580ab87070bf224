"""Validation and arithmetic helpers for prices and volumes that never raise, regardless of ANSI mode."""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)


def any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all the named columns or struct fields are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so two comparisons suffice; both push down to Parquet."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and greater than zero."""
    return (to_column(value) > 0) & (to_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(is_positive(value), to_column(value))


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    value = to_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def square(value: ColumnOrName) -> Column:
    return to_column(value) * to_column(value)


def relative_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the relative change within a window, ``(end - start) / start``, or null if ``start`` is zero."""
    return try_divide(to_column(end) - to_column(start), start)


def close_return(prev_close: ColumnOrName, close: ColumnOrName) -> Column:
    """Compute the close-to-close return, ``close / prev_close - 1``, or null if ``prev_close`` is zero."""
    return try_divide(close, prev_close) - 1


def direction(change: ColumnOrName) -> Column:
    """Return ``UP`` for a non-negative change and ``DOWN`` for a negative or null one."""
    return when(to_column(change) >= 0, "UP").otherwise("DOWN")


def rounded_percent(change: ColumnOrName) -> Column:
    """Convert a relative change to a percentage with three decimal places, rounding half away from zero."""
    return F.round(to_column(change) * 100, 3)
