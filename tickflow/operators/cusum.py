"""CUSUM detection of gradual price shifts: tick-to-tick log returns are summed until they reach a threshold.

Every shift resets the sums, so a tick's result can depend on the market's entire history. High-volume markets are
still split into segments that run in parallel. Each starts from an estimated state and is recomputed whenever
the previous segment's end state differs from the one it assumed. Two runs of a segment agree from their first
common shift onwards, so this usually converges in two passes and always terminates with the exact result. These
passes store only one end state per segment; shifts are emitted once, from the converged states.

A Python worker packs one segment at a time and scans segments in small chunks, one Arrow batch at a time,
so its memory usage does not grow with the size of its task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.values import direction
from tickflow.operators.bars import filter_valid_ticks
from tickflow.storage import materialize, release

_SEGMENT_KEYS = ["market", "segment"]
_TICK_COLUMNS = ["seq", "event_time_ms", "price"]
_SEGMENT_SCHEMA = (
    "market string, segment bigint, last_price double, seq array<bigint>, event_time_ms array<bigint>, "
    "price array<double>"
)
# State carried from one segment to the next. A last_price of 0 means there is no previous price.
_STATE_TYPE = "struct<last_price: double, up: double, down: double>"
_SHIFT_SCHEMA = "market string, seq bigint, event_time_ms bigint, price double, cumulative_move double"
_TICKS_PER_CHUNK = 16


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= batch_size:
            combined = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
            n_buffered = n_buffered - batch_size
    if n_buffered:
        yield pa.concat_batches(buffer)


def _iter_price_changes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Yield each batch's ticks by market, dropping unchanged prices (including duplicates), which affect no sum."""
    for ticks in batches:
        is_new_market, is_new_price = (
            np.append(True, pc.not_equal(ticks[key][1:], ticks[key][:-1]))
            for key in ("market", "price")
        )
        markets = ticks["market"].filter(is_new_market)
        changes = ticks.select(_TICK_COLUMNS).filter(is_new_market | is_new_price)
        for row, (start, end) in enumerate(
            pairwise(
                [
                    *np.flatnonzero(is_new_market[is_new_market | is_new_price]),
                    len(changes),
                ]
            )
        ):
            yield markets.slice(row, 1), changes[start:end]


def _pack_segments(
    batches: Iterator[pa.RecordBatch], segment_ticks: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted ticks into one row per segment, yielding each as soon as it is complete."""
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for market, market_batches in groupby(
        _iter_price_changes(batches), key=itemgetter(0)
    ):
        for ticks in _rebatch(map(itemgetter(1), market_batches), segment_ticks):
            metadata = {
                "market": market,
                "segment": [next(segment_ids)],
                "last_price": ticks["price"][-1:],
            }
            arrays = {
                name: pa.ListArray.from_arrays([0, len(ticks)], ticks[name])
                for name in _TICK_COLUMNS
            }
            yield pa.record_batch({**metadata, **arrays})


def build_price_segments(ticks: DataFrame, segment_ticks: int) -> DataFrame:
    """Pack each market's price changes into rows of at most ``segment_ticks``, with ``segment`` IDs in time order.

    Ticks are range-partitioned by time and sequence number, so even a single millisecond can span several segments.
    """
    sorted_ticks = (
        filter_valid_ticks(ticks)
        .repartitionByRange("market", *EVENT_ORDER)
        .sortWithinPartitions("market", *EVENT_ORDER)
    )
    return sorted_ticks.mapInArrow(
        partial(_pack_segments, segment_ticks=segment_ticks), _SEGMENT_SCHEMA
    )


def _run_cusum(
    prices: np.ndarray, threshold: float, last_price: float, up: float, down: float
) -> tuple[dict, tuple]:
    """Return the cumulative sum at each shift, keyed by index, and the state after the last price."""
    shifts = {}
    for index, log_return in enumerate(
        np.log(prices / np.append(last_price or prices[0], prices[:-1])).tolist()
    ):
        up += log_return
        down += log_return
        if up >= threshold or down <= -threshold:
            shifts[index] = up if up >= threshold else down
            up = down = 0.0
        elif up < 0:
            up = 0.0
        elif down > 0:
            down = 0.0
    return shifts, (prices[-1], up, down)


def _split_into_chunks(segments: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``array_cols`` into small ordered chunks, one per row. ``is_last`` marks a segment's final chunk.

    Arrow batches are sized by row count, so a batch of whole segments would load millions of ticks into Python at once.
    """
    last_index = size("price") - 1

    def build_chunk(start: Column) -> Column:
        end = least(start + _TICKS_PER_CHUNK - 1, last_index)

        def slice_array(name: str) -> Column:
            # Inside ``transform``, ``slice`` would copy the whole array for every chunk.
            return transform(
                sequence(start, end), lambda index: col(name)[index]
            ).alias(name)

        return struct(
            *map(slice_array, array_cols), (end == last_index).alias("is_last")
        )

    starts = sequence(lit(0), last_index, lit(_TICKS_PER_CHUNK))
    return segments.select(
        *_SEGMENT_KEYS, "entry", inline(transform(starts, build_chunk))
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple[pa.RecordBatch, dict, list]]:
    """Yield each batch of chunks with its shifts, keyed by tick index, and the end states of segments it completes."""
    state = None
    for chunks in batches:
        is_last = chunks["is_last"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, is_last[:-1]))
        shifts, end_states, tick_offset = {}, [], 0
        for (start, end), entry_state in zip(
            pairwise([*starts, len(chunks)]), chunks["entry"].take(starts).to_pylist()
        ):
            prices = chunks["price"][start:end].flatten().to_numpy()
            segment_shifts, state = _run_cusum(
                prices, threshold, *(state or entry_state.values())
            )
            shifts.update(
                (tick_offset + index, move) for index, move in segment_shifts.items()
            )
            tick_offset += len(prices)
            if is_last[end - 1]:
                end_states.append(state)
                state = None
        yield chunks, shifts, end_states


def _iter_end_states(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for chunks, _, end_states in _scan_batches(batches, threshold):
        if end_states:
            completed = chunks.select([*_SEGMENT_KEYS, "entry"]).filter(
                chunks["is_last"]
            )
            yield completed.append_column(
                "ending", pa.array(end_states, chunks["entry"].type)
            )


def _iter_shifts(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for chunks, shifts, _ in _scan_batches(batches, threshold):
        if shifts:
            tick_indices, moves = pa.array(shifts.keys()), pa.array(shifts.values())
            chunk_indices = pc.list_parent_indices(chunks["price"]).take(tick_indices)
            ticks = {
                name: chunks[name].flatten().take(tick_indices)
                for name in _TICK_COLUMNS
            }
            yield pa.record_batch(
                {
                    "market": chunks["market"].take(chunk_indices),
                    **ticks,
                    "cumulative_move": moves,
                }
            )


def _resolve_entry_states(segments: DataFrame, threshold: float) -> DataFrame:
    """Compute each segment's exact ``entry`` state by fixed-point iteration."""
    zero = lit(0.0)
    window = Window.partitionBy("market").orderBy("segment")
    initial_guess = struct("last_price", zero, zero).cast(_STATE_TYPE)
    states = segments.select(
        *_SEGMENT_KEYS,
        lit(None).cast(_STATE_TYPE).alias("assumed"),
        initial_guess.alias("ending"),
    )
    entry_state = coalesce(
        lag("ending").over(window), struct(zero, zero, zero).cast(_STATE_TYPE)
    )
    is_stale = lead("segment").over(window).isNotNull() & ~entry_state.eqNullSafe(
        col("assumed")
    )
    previous = states
    while True:
        current = materialize(
            states.withColumns({"entry": entry_state, "is_due": is_stale})
        )
        release(previous)
        stale = current.filter("is_due").select(*_SEGMENT_KEYS, "entry")
        min_id, max_id = stale.agg(F.min("segment"), F.max("segment")).first()
        if min_id is None:
            return current.select(*_SEGMENT_KEYS, "entry")
        to_recompute = (
            segments.filter(col("segment").between(min_id, max_id))
            .select(*_SEGMENT_KEYS, "price")
            .join(stale, _SEGMENT_KEYS)
        )
        schema = (
            f"market string, segment bigint, entry {_STATE_TYPE}, ending {_STATE_TYPE}"
        )
        recomputed = _split_into_chunks(to_recompute, "price").mapInArrow(
            partial(_iter_end_states, threshold=threshold), schema
        )
        previous = current
        states = (
            current.filter(~col("is_due")).select(*states.columns).union(recomputed)
        )


def detect_cusum_shifts(
    ticks: DataFrame, threshold: float = 0.005, segment_ticks: int = 500_000
) -> DataFrame:
    """Return the ticks at which a market's cumulative log return reaches ``threshold`` in either direction."""
    segments = materialize(build_price_segments(ticks, segment_ticks))
    chunks = _split_into_chunks(
        segments.join(_resolve_entry_states(segments, threshold), _SEGMENT_KEYS),
        *_TICK_COLUMNS,
    )
    shifts = chunks.mapInArrow(
        partial(_iter_shifts, threshold=threshold), _SHIFT_SCHEMA
    )
    move = col("cumulative_move")
    return shifts.select(
        "seq",
        "market",
        "event_time_ms",
        "price",
        direction(move).alias("direction"),
        move,
    )
