"""Deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Partial aggregation deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest_rows = df.groupBy(*key_cols).agg(
        F.max(struct(*version_cols, *value_cols)).alias("newest")
    )
    return latest_rows.select(*key_cols, "newest.*").select(*df.columns)
