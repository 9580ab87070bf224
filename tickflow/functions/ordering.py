"""First- and last-value aggregates in event order: by exchange time, with ``seq`` as the tiebreaker.

Ordering by a struct would force a sort-based aggregation instead of a hash aggregation, so both columns are
packed into one numeric sort key. The time offset within a bar needs few bits, so a typical ``seq`` fits in the same
bigint. Only rows that do not fit fall back to a decimal key, which halves aggregation throughput.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, max_by, when

from tickflow.functions.values import ColumnOrName

EVENT_ORDER = ("event_time_ms", "seq")

_ALL_POSITIONS = f"{2**64}BD"


def _max_by_event_order(
    value: ColumnOrName, sign: str, window_ms: int | None, where: Column | None
) -> Column:
    def build_sort_key(condition: str, key_sql: str) -> Column:
        sort_key = expr(f"IF({condition}, {sign}({key_sql}), NULL)")
        return sort_key if where is None else when(where, sort_key)

    time_sql = (
        "event_time_ms" if window_ms is None else f"pmod(event_time_ms, {window_ms})"
    )
    decimal_key_sql = f"CAST({time_sql} AS DECIMAL(16)) * {_ALL_POSITIONS} + seq"
    if window_ms is None:
        return max_by(value, build_sort_key("true", decimal_key_sql))
    seq_bits = 63 - window_ms.bit_length()
    bigint_key = build_sort_key(
        f"shiftright(seq, {seq_bits}) = 0", f"shiftleft({time_sql}, {seq_bits}) + seq"
    )
    decimal_key = build_sort_key(f"shiftright(seq, {seq_bits}) <> 0", decimal_key_sql)
    # Within a millisecond, an in-range seq can be treated as 0 when compared with an out-of-range one.
    bigint_time = call_function("div", F.max(bigint_key), lit(2**seq_bits))
    use_decimal_key = coalesce(
        F.max(decimal_key) > bigint_time * expr(_ALL_POSITIONS), bigint_time.isNull()
    )
    return when(use_decimal_key, max_by(value, decimal_key)).otherwise(
        max_by(value, bigint_key)
    )


def earliest(
    value: ColumnOrName, window_ms: int | None, where: Column | None = None
) -> Column:
    """Aggregate: return the first value in event order, even if null, optionally filtering rows by ``where``.

    Each group must fall within one epoch-aligned window of ``window_ms``; otherwise pass ``None``.
    """
    return _max_by_event_order(value, "-", window_ms, where)


def latest(
    value: ColumnOrName, window_ms: int | None, where: Column | None = None
) -> Column:
    """Aggregate: return the last value in event order. See ``earliest`` for details."""
    return _max_by_event_order(value, "", window_ms, where)
