"""Thresholds and predicates for spike detection, volume confirmation and late-arriving messages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from tickflow.functions.symbols import BINANCE
from tickflow.functions.times import BAR_MS, floor_ms
from tickflow.functions.values import ColumnOrName, to_column

# Detector defaults: absolute 10-second return thresholds for spikes and reportable events, the fraction
# of one-minute volume required to confirm a window, and the maximum number of events per report.
SPIKE_RETURN_THRESHOLD = 0.003
EVENT_RETURN_THRESHOLD = 0.001
CONFIRM_RATIO = 0.3
MAX_REPORTED_EVENTS = 50

# Allowed lateness in streaming jobs for 10-second bars, minute baselines and minute closes.
BAR_LATENESS_MS = 30_000
BASELINE_LATENESS_MS = 120_000
CLOSE_LATENESS_MS = 600_000


def is_spike(
    bar_return: ColumnOrName, threshold: float = SPIKE_RETURN_THRESHOLD
) -> Column:
    """Check whether the absolute return is at least ``threshold``. A null return yields null."""
    return F.abs(bar_return) >= threshold


def is_confirmed(
    volume: ColumnOrName, baseline: ColumnOrName, ratio: float = CONFIRM_RATIO
) -> Column:
    """Check whether a window's volume is at least ``ratio`` times its one-minute baseline, which must be positive."""
    return (to_column(baseline) > 0) & (
        to_column(volume) >= to_column(baseline) * ratio
    )


def is_late(lateness_ms: int = BAR_LATENESS_MS) -> Column:
    """Check whether a message arrived more than ``lateness_ms`` after the end of its 10-second window."""
    return col("received_at") > timestamp_millis(
        floor_ms("event_time_ms", BAR_MS) + BAR_MS + lateness_ms
    )


@dataclass(frozen=True)
class EventRule:
    """Configuration for the spike event detector.

    A window triggers an event if its absolute return reaches ``th_return`` or, when ``use_range`` is set,
    if its high-low range reaches ``th_range`` (defaults to ``th_return``).
    """

    th_return: float = EVENT_RETURN_THRESHOLD
    th_range: float | None = None
    use_range: bool = True
    only_binance: bool = True

    @property
    def range_threshold(self) -> float:
        return self.th_return if self.th_range is None else self.th_range

    def covers(self, exchange: ColumnOrName = "exchange") -> Column:
        """Check whether the rule applies to an exchange."""
        return to_column(exchange) == BINANCE if self.only_binance else lit(True)

    def fires(self, bar_return: ColumnOrName, bar_range: ColumnOrName) -> Column:
        """Check whether a window triggers an event. One true condition is sufficient, even if the other is null."""
        is_return_spike = is_spike(bar_return, self.th_return)
        return (
            is_return_spike | (to_column(bar_range) >= self.range_threshold)
            if self.use_range
            else is_return_spike
        )
