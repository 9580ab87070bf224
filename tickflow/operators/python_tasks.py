"""Helpers for operators that process groups of rows with NumPy."""

import numpy as np
from pyspark.sql import DataFrame, GroupedData

_TASKS_PER_CORE = 4


def repartition_and_group(
    df: DataFrame, *keys: str, n_groups: int | None = None
) -> GroupedData:
    """Repartition and group by ``keys`` so AQE does not coalesce small but compute-heavy partitions."""
    n_tasks = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(n_tasks, 2 * n_groups) if n_groups else n_tasks, *keys
    ).groupBy(*keys)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, excluding ``-inf``. Ties go to the lowest index."""
    scores = np.array(scores, order="C")
    row_indices = np.arange(len(scores))
    rows, columns = [], []
    for _ in range(k):
        best_columns = scores.argmax(axis=1)
        is_valid = scores[row_indices, best_columns] > -np.inf
        rows.append(row_indices[is_valid])
        columns.append(best_columns[is_valid])
        scores[row_indices, best_columns] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)
