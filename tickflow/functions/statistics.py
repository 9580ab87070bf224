"""Statistical aggregates that return null for a constant series instead of floating-point noise or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    get,
    shiftright,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tickflow.functions.values import ColumnOrName, clip


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate: check whether there is more than one distinct value."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: compute the Pearson correlation of two columns. Both must be non-null."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variation(x) & has_variation(y), clip(pearson, 1.0))


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: compute the least-squares slope of ``y`` on ``x``, with an intercept. Both must be non-null."""
    covariance = when(has_variation(y), covar_pop(x, y)).otherwise(0.0)
    return when(has_variation(x), try_divide(covariance, var_pop(x)))


def array_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
