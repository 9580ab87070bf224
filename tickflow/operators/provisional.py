"""Track changes to each window's provisional spike state, one batch of ticks at a time.

The only tick history a window needs is its first and last tick in event order. These are carried forward between
batches, and between ``seq`` blocks within a batch, so no task has to sort a busy market's entire burst.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    unix_millis,
    when,
)

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.times import BAR_MS, floor_ms
from tickflow.functions.values import relative_change, or_zero
from tickflow.operators.blocks import preceding_frame, cumulative_frame
from tickflow.rules import SPIKE_RETURN_THRESHOLD

_WINDOW_KEYS = ["market", "start_ms"]
_TICK_TYPE = "struct<event_time_ms: bigint, seq: bigint, price: double>"

OPEN_WINDOWS_SCHEMA = f"market string, start_ms bigint, first {_TICK_TYPE}, last {_TICK_TYPE}, clock_ms bigint, revision bigint"


def with_window_start(ticks: DataFrame) -> DataFrame:
    """Add the ``start_ms`` of each tick's window."""
    return ticks.withColumn("start_ms", floor_ms("event_time_ms", BAR_MS))


def _to_endpoints(ticks: DataFrame) -> DataFrame:
    tick = struct(*EVENT_ORDER, "price")
    return ticks.select(
        *_WINDOW_KEYS, "seq", "received_at", tick.alias("first"), tick.alias("last")
    )


def _endpoint_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def state_changes(
    ticks: DataFrame,
    windows: DataFrame,
    threshold: float = SPIKE_RETURN_THRESHOLD,
    block_bits: int = 20,
) -> DataFrame:
    """Return the ticks that change the state of their window's running return when processed in ``seq`` order.

    ``windows`` holds the state from earlier batches. Each block spans ``2**block_bits`` consecutive ``seq`` values.
    """
    blocked_ticks = _to_endpoints(ticks).withColumn(
        "block", shiftright("seq", block_bits)
    )
    # Carried-over state has a null block or seq, so it sorts first.
    block_endpoints = (
        blocked_ticks.groupBy(*_WINDOW_KEYS, "block")
        .agg(*_endpoint_aggregates())
        .unionByName(windows, allowMissingColumns=True)
    )
    preceding_blocks = preceding_frame(
        Window.partitionBy(*_WINDOW_KEYS).orderBy("block")
    )
    carried_state = block_endpoints.select(
        *_WINDOW_KEYS,
        "block",
        F.min("first").over(preceding_blocks).alias("first"),
        F.max("last").over(preceding_blocks).alias("last"),
        F.max("revision").over(preceding_blocks).alias("revision"),
    ).filter(col("block").isNotNull())

    seq_window = Window.partitionBy(*_WINDOW_KEYS, "block").orderBy("seq")
    first_tick = F.min("first").over(cumulative_frame(seq_window))
    last_tick = F.max("last").over(cumulative_frame(seq_window))
    running_return = col("running_return")
    state = (
        when(running_return >= threshold, "UP")
        .when(running_return <= -threshold, "DOWN")
        .otherwise("NONE")
    )
    changes = (
        blocked_ticks.unionByName(carried_state, allowMissingColumns=True)
        .withColumn("revision", F.max("revision").over(cumulative_frame(seq_window)))
        .withColumn(
            "running_return", relative_change(first_tick["price"], last_tick["price"])
        )
        .withColumn("new_state", state)
        .withColumn("old_state", lag("new_state").over(seq_window))
        .filter(col("old_state") != col("new_state"))
    )
    revision = or_zero("revision") + row_number().over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy("seq")
    )
    return changes.select(
        "seq",
        "received_at",
        *_WINDOW_KEYS,
        revision.alias("revision"),
        "old_state",
        "new_state",
        running_return,
    )


def update_windows(
    windows: DataFrame, ticks: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge a batch of ticks and the resulting state changes into the window state.

    ``clock_ms`` is the window's maximum event time, with each tick's event time capped at its arrival time.
    """
    capped_event_ms = least("last.event_time_ms", unix_millis("received_at"))
    combined = windows.unionByName(
        _to_endpoints(ticks).withColumn("clock_ms", capped_event_ms),
        allowMissingColumns=True,
    )
    combined = combined.unionByName(
        changes.select(*_WINDOW_KEYS, "revision"), allowMissingColumns=True
    )
    return combined.groupBy(*_WINDOW_KEYS).agg(
        *_endpoint_aggregates(),
        *(F.max(name).alias(name) for name in ("clock_ms", "revision")),
    )


def is_closed(windows: DataFrame, lateness_ms: int | None) -> Column:
    """Return whether a window ended at least ``lateness_ms`` before the maximum ``clock_ms``; false for ``None``."""
    if (
        lateness_ms is None
        or (max_clock_ms := windows.agg(F.max("clock_ms")).first()[0]) is None
    ):
        return lit(False)
    return col("start_ms") + BAR_MS <= max_clock_ms - lateness_ms
