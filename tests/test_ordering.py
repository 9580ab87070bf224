"""Tests for first and last values in event order, at the boundaries of the bit-packed sort key."""

from itertools import combinations

import pytest

from tests.compare import collect_rows
from tickflow.functions.ordering import earliest, latest


@pytest.mark.parametrize("span_ms", [1_000, 16_384, 86_400_000, None])
def test_messages_are_ordered_by_event_time_then_seq(spark, span_ms):
    window_ms = span_ms or 5_000
    packed_seq_limit = 2 ** (63 - window_ms.bit_length())
    seq_values = (-(2**63), -1, 0, 1, packed_seq_limit - 1, packed_seq_limit, 2**63 - 1)
    pairs = [
        pair
        for start_ms in (-window_ms, 1_000 * window_ms)
        for pair in combinations(
            [
                (start_ms + offset_ms, seq)
                for offset_ms in (0, 1, window_ms - 1)
                for seq in seq_values
            ],
            2,
        )
    ]
    rows = [
        (group, *message, rank)
        for group, pair in enumerate(pairs)
        for rank, message in enumerate(pair)
    ]
    messages = spark.createDataFrame(
        rows[::-1], "group int, event_time_ms bigint, seq bigint, place int"
    )
    agg_exprs = earliest("place", span_ms).alias("first"), latest(
        "place", span_ms
    ).alias("last")
    assert collect_rows(messages.groupBy("group").agg(*agg_exprs), "first", "last") == [
        (0, 1)
    ] * len(pairs)
