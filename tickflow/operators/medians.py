"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, rint, shiftright, signum, when

from tickflow.functions.values import or_zero
from tickflow.operators.blocks import preceding_frame
from tickflow.storage import materialize

_BINS_PER_DOUBLING = 256
# The smallest positive double is 2**-1074, so this offset gives every bin the same sign as its values.
_EXPONENT_OFFSET = 1_100


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based ``rank`` is in the range ``[n_below, n_below + count)``."""
    return (col("n_below") <= rank) & (rank < col("n_below") + col("count"))


def _middle_ranks() -> tuple[Column, Column]:
    return shiftright(col("n_all") - 1, 1), shiftright("n_all", 1)


def find_median_candidates(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the distinct values in the fine-grained log histogram bins that contain each group's middle ranks."""
    magnitude_bin = rint(
        _BINS_PER_DOUBLING * (log2(F.abs(value_col)) + _EXPONENT_OFFSET)
    )
    binned = df.select(
        key_col, value_col, or_zero(signum(value_col) * magnitude_bin).alias("bin")
    )
    key_window = Window.partitionBy(key_col)
    rank_columns = {
        "n_below": or_zero(
            F.sum("count").over(preceding_frame(key_window.orderBy("bin")))
        ),
        "n_all": F.sum("count").over(key_window),
    }
    lower_rank, upper_rank = _middle_ranks()
    median_bins = (
        binned.groupBy(key_col, "bin")
        .count()
        .withColumns(rank_columns)
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .drop("count")
    )
    return (
        binned.join(materialize(median_bins), [key_col, "bin"])
        .groupBy(*median_bins.columns, value_col)
        .count()
    )


def compute_exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per key, averaging the middle two values for an even count."""
    bin_frame = preceding_frame(Window.partitionBy(key_col, "bin").orderBy(value_col))
    n_below = col("n_below") + or_zero(F.sum("count").over(bin_frame))
    lower_median, upper_median = (
        F.max(when(_contains_rank(rank), col(value_col))) for rank in _middle_ranks()
    )
    ranked = find_median_candidates(df, key_col, value_col).withColumn(
        "n_below", n_below
    )
    return ranked.groupBy(key_col).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
