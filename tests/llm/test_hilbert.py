from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tickflow.llm import hilbert


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture
def docs(spark, rng):
    """Documents with skewed metadata: a third of the rows share one hot key, and a few contain nulls."""
    rows = [
        ("hot", 50) if n % 3 == 0 else (f"s{rng.randrange(40):02}", rng.randrange(1000))
        for n in range(2_000)
    ]
    rows += [(None, 5), ("s07", None), (None, None)]
    source, size = zip(*rows)
    return corpus.create_docs_df(spark, ["same"] * len(rows), source=source, size=size)


def test_shards_are_balanced_curve_ranges_that_support_data_skipping(
    spark, docs, tmp_path, as_if_large
):
    sharded_df = hilbert.assign_shards(docs, ["source", "size"], 24)
    rows = sharded_df.toPandas().sort_values(["curve_index", "doc_id"])
    assert (
        rows.shard.is_monotonic_increasing
        and (rows.slot == rows.groupby("shard").cumcount()).all()
    )
    assert sorted(set(rows.shard)) == list(range(24)) and set(
        rows.shard.value_counts()
    ) == {83, 84}

    hilbert.write_shards(sharded_df, ["source", "size"], str(tmp_path))
    for column, (low, high) in {"source": ("s10", "s12"), "size": (700, 760)}.items():
        filtered_df = hilbert.read_within_bounds(
            spark, str(tmp_path), **{column: (low, high)}
        )
        assert corpus.collect_by_doc_id(
            filtered_df, "doc_id"
        ) == corpus.collect_by_doc_id(
            docs.where(col(column).between(low, high)), "doc_id"
        )
        assert (
            len(
                hilbert.find_shards_in_bounds(
                    spark, str(tmp_path), **{column: (low, high)}
                )
            )
            <= 10
        )


def test_shards_can_be_balanced_by_size(docs):
    rows = hilbert.assign_shards(docs, ["source", "size"], 7, weight="size").toPandas()
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 7
        and (shard_sizes - shard_sizes.mean()).abs().max() <= rows["size"].max()
    )
