"""Window operations on long time series, partitioned into blocks so no task processes a whole market or feed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tickflow.functions.ordering import EVENT_ORDER
from tickflow.functions.times import DAY_MS, MINUTE_MS, floor_ms, steps
from tickflow.functions.values import ColumnOrName, any_of, to_column, or_zero
from tickflow.storage import materialize

LANE_ROWS = 500_000
_MIN_LANE_ROWS = 1_000
_LANES_PER_CORE = 16


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Window functions with a bounded lookback or lookahead, computed in a single shuffle.

    ``split`` assigns each row to its own block and replicates it to the blocks whose lookback or lookahead
    overlaps it. Windows are partitioned by ``keys`` and block, and the replicated rows are dropped afterwards.
    """

    keys: Sequence[str] = ("market",)
    back_ms: int = 0
    ahead_ms: int = 0
    time: str = "start_ms"
    block_ms: int = DAY_MS

    def split(self, df: DataFrame) -> DataFrame:
        first_block = floor_ms(col(self.time) - self.ahead_ms, self.block_ms)
        last_block = floor_ms(col(self.time) + self.back_ms, self.block_ms)
        return df.withColumn("block_ms", steps(first_block, last_block, self.block_ms))

    @property
    def is_own(self) -> Column:
        """Whether a row is in its own block, rather than replicated from another."""
        return floor_ms(self.time, self.block_ms) == col("block_ms")

    def add(self, df: DataFrame, *stages: dict[str, Column]) -> DataFrame:
        """Add each stage's columns in order. Later stages may reference columns from earlier ones."""
        return self.add_to_split(self.split(df), *stages)

    def add_to_split(self, df: DataFrame, *stages: dict[str, Column]) -> DataFrame:
        """Like ``add``, but for rows that are already split, so callers can filter out unneeded blocks first."""
        for columns in stages:
            df = df.withColumns(columns)
        return df.filter(self.is_own).drop("block_ms")

    @property
    def in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "block_ms").orderBy(self.time)

    def between(self, first_ms: int, last_ms: int) -> WindowSpec:
        """Return a range frame from ``first_ms`` to ``last_ms``, relative to the current row's time."""
        return self.in_order.rangeBetween(first_ms, last_ms)

    def at(self, value: ColumnOrName, offset_ms: int) -> Column:
        """Return the value exactly ``offset_ms`` later, or null if the series has a gap there."""
        return first(value).over(self.between(offset_ms, offset_ms))


class TrailingAggregator(Timeline):
    """Aggregates over the ``span_ms`` before each row, at a per-row cost independent of the frame size.

    Spark recomputes a sliding frame for every row. When blocks are as long as the span, the frame splits into
    a prefix of the current block and a suffix of the previous one, and both are running aggregates.
    """

    def __init__(self, span_ms: int, time: str = "start_ms"):
        super().__init__(back_ms=span_ms, time=time, block_ms=span_ms)

    def parts(
        self, aggregate: Callable[[Column], Column], value: ColumnOrName
    ) -> tuple[Column, Column]:
        """Return the prefix and suffix aggregates. Both exclude rows with the current row's timestamp."""
        block_window = Window.partitionBy(*self.keys, "block_ms")
        prefix_frame = block_window.orderBy("offset_ms").rangeBetween(
            Window.unboundedPreceding, -1
        )
        suffix_frame = block_window.orderBy(desc("offset_ms")).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        current = when(self.is_own, to_column(value))
        previous = when(~self.is_own, to_column(value))
        return aggregate(current).over(prefix_frame), aggregate(previous).over(
            suffix_frame
        )

    def add_to_split(self, df: DataFrame, *stages: dict[str, Column]) -> DataFrame:
        offset_stage = {"offset_ms": pmod(self.time, lit(self.block_ms))}
        return super().add_to_split(df, offset_stage, *stages).drop("offset_ms")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    output_col: str,
    block_ms: int = DAY_MS,
) -> DataFrame:
    """Add ``output_col``, the non-null ``value_col`` of the key's previous row, with no lookback limit.

    The first row of a block gets it from a summary with one row per block. Also adds a ``block_ms`` column.
    """
    blocked = df.withColumn("block_ms", floor_ms(time, block_ms))
    block_keys = [*keys, "block_ms"]
    last_values = blocked.groupBy(*block_keys).agg(
        max_by(value_col, time).alias(value_col)
    )
    carryover = last_values.withColumn(
        value_col, lag(value_col).over(Window.partitionBy(*keys).orderBy("block_ms"))
    )
    # Carryover rows have a null time, so they sort first in their block.
    combined = blocked.unionByName(carryover, allowMissingColumns=True)
    previous_value = lag(value_col).over(Window.partitionBy(*block_keys).orderBy(time))
    return combined.withColumn(output_col, previous_value).filter(col(time).isNotNull())


def is_first_occurrence(window: WindowSpec) -> Column:
    """Flag the first row for each non-null ``seq``. The window must sort nulls first and keep duplicates adjacent."""
    return ~lag("seq").over(window).eqNullSafe(col("seq"))


@dataclass(frozen=True)
class TickBlocks:
    """Partitions each market's raw ticks into time blocks that are sorted independently.

    A block spans ``block_ms``. Blocks with more than ``block_ticks`` ticks are split into shorter ones.
    """

    block_ms: int = 5 * MINUTE_MS
    block_ticks: int = 500_000

    def assign(self, ticks: DataFrame) -> DataFrame:
        """Add ``block_ms``, the start of each tick's block."""
        blocked = ticks.withColumn("block_ms", floor_ms("event_time_ms", self.block_ms))
        skewed = (
            blocked.groupBy("market", "block_ms")
            .count()
            .filter(col("count") > self.block_ticks)
        )
        skewed = materialize(skewed)
        if skewed.isEmpty():
            return blocked
        sub_block_ms = coalesce(
            ceil(self.block_ms * self.block_ticks / col("count")), lit(self.block_ms)
        )
        start = col("block_ms") + floor_ms(
            col("event_time_ms") - col("block_ms"), sub_block_ms
        )
        return blocked.join(skewed, ["market", "block_ms"], "left").select(
            *ticks.columns, start.alias("block_ms")
        )

    def assign_once(self, ticks: DataFrame) -> DataFrame:
        """Assign blocks and deduplicate, reusing the sort that windows over ``in_order`` already require."""
        return (
            self.assign(ticks)
            .withColumn("kept", is_first_occurrence(self.in_order))
            .filter("kept")
            .drop("kept")
        )

    @property
    def in_order(self) -> WindowSpec:
        return Window.partitionBy("market", "block_ms").orderBy(*EVENT_ORDER)


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    block_bits: int = 22,
    seq_bits: int = 64,
) -> DataFrame:
    """Deduplicate on ``seq`` and add ``output_col``, the maximum ``value_col`` of the key's rows with a lower ``seq``.

    Rows share a block if their ``seq`` differs only in the low ``block_bits`` bits, which bounds block size
    regardless of skew. The maximum preceding each block is computed recursively from the per-block maxima.
    """
    block_cols = []
    if seq_bits > block_bits:
        block_cols = ["seq_block"]
        df = df.withColumn("seq_block", shiftright("seq", block_bits))
        block_maxima = df.groupBy(*keys, col("seq_block").alias("seq")).agg(
            F.max(value_col).alias(value_col)
        )
        prefix_maxima = with_prefix_max(
            block_maxima, keys, value_col, output_col, block_bits, seq_bits - block_bits
        )
        carryover = prefix_maxima.select(
            *keys, col("seq").alias("seq_block"), col(output_col).alias(value_col)
        )
        df = df.unionByName(carryover, allowMissingColumns=True)
    # Carryover rows have a null seq, so they sort first in their block.
    window = Window.partitionBy(*keys, *block_cols).orderBy("seq")
    scanned = df.withColumns(
        {
            output_col: F.max(value_col).over(preceding_frame(window)),
            "kept": is_first_occurrence(window),
        }
    )
    return scanned.filter("kept").drop("kept", *block_cols)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_bits: int = 22,
    bits: int = 64,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the key's preceding rows, ordered by the integer ``order_col``.

    Uses the same block partitioning as ``with_prefix_max``, but does not deduplicate on ``order_col``.
    """
    block_cols = []
    if bits > block_bits:
        block_cols = ["position_block"]
        df = df.withColumn("position_block", shiftright(order_col, block_bits))
        block_sums = df.groupBy(*keys, col("position_block").alias(order_col)).agg(
            F.sum(value_col).alias(value_col)
        )
        prefix_sums = with_prefix_sum(
            block_sums,
            keys,
            order_col,
            value_col,
            output_col,
            block_bits,
            bits - block_bits,
        )
        carryover = prefix_sums.select(
            *keys,
            col(order_col).alias("position_block"),
            col(output_col).alias(value_col),
        )
        df = df.unionByName(carryover, allowMissingColumns=True)
    total = or_zero(
        F.sum(value_col).over(
            preceding_frame(Window.partitionBy(*keys, *block_cols).orderBy(order_col))
        )
    )
    return (
        df.withColumn(output_col, total)
        .filter(col(order_col).isNotNull())
        .drop(*block_cols)
    )


def _find_skewed_blocks(probe_rows: DataFrame, lane_rows: int) -> DataFrame:
    """Return ``n_lanes`` for each skewed ``block_ms`` and ``key_hash``. A null hash denotes the whole block."""
    counts = probe_rows.groupBy("block_ms", "key_hash").count()
    n_cores = probe_rows.sparkSession.sparkContext.defaultParallelism
    target_size = counts.agg(F.sum("count")).scalar() / (_LANES_PER_CORE * n_cores)
    lane_size = least(lit(lane_rows), greatest(target_size, lit(_MIN_LANE_ROWS)))
    grouped = counts.groupingSets(
        [("block_ms", "key_hash"), ("block_ms",)], "block_ms", "key_hash"
    )
    sizes = grouped.agg(F.sum("count").alias("size"))
    return materialize(
        sizes.withColumn("n_lanes", ceil(col("size") / lane_size)).filter(
            col("n_lanes") > 1
        )
    )


def partition_by_lane(
    df: DataFrame,
    quote_keys: Mapping[str, Sequence[str]],
    max_age_ms: int,
    block_ms: int,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Partition the input of ``fill_as_of`` by ``block_ms`` and ``lane``, co-locating probe rows with their quotes.

    Skewed blocks are split into lanes (salt buckets). Each key's probe rows are salted across as many lanes as they
    fill. Its quotes, deduplicated to one per millisecond, are replicated to only those. Unkeyed quotes go to all lanes.
    """
    keys = max(quote_keys.values(), key=len)
    time = col("event_time_ms")
    is_quote = any_of(*(col(quote).isNotNull() for quote in quote_keys))
    keyed = df.withColumns({"is_quote": is_quote, "key_hash": F.hash(lit(0), *keys)})
    probe_rows = keyed.filter(~is_quote).withColumn(
        "block_ms", floor_ms(time, block_ms)
    )
    latest_quotes = [
        max_by(quote, when(col(quote).isNotNull(), col("seq"))).alias(quote)
        for quote in quote_keys
    ]
    quote_rows = (
        keyed.filter(is_quote)
        .groupBy(*keys, "key_hash", "is_quote", time)
        .agg(*latest_quotes)
    )
    quote_rows = quote_rows.withColumn(
        "block_ms", steps(floor_ms(time, block_ms), time + max_age_ms, block_ms)
    )

    skewed = _find_skewed_blocks(probe_rows, lane_rows)
    skewed_blocks = skewed.filter(col("key_hash").isNull()).select(
        "block_ms", col("n_lanes").alias("block_lanes")
    )
    skewed_keys = skewed.select(
        "block_ms", "key_hash", col("n_lanes").alias("key_lanes")
    )
    combined = probe_rows.unionByName(quote_rows, allowMissingColumns=True)
    joined = combined.join(skewed_blocks, "block_ms", "left").join(
        skewed_keys, ["block_ms", "key_hash"], "left"
    )
    block_lanes, key_lanes = (
        coalesce(name, lit(1)) for name in ("block_lanes", "key_lanes")
    )
    is_unkeyed = any_of(
        lit(False),
        *(
            col(quote).isNotNull()
            for quote, join_keys in quote_keys.items()
            if not join_keys
        ),
    )
    quote_salts = sequence(
        lit(0), when(is_unkeyed, block_lanes).otherwise(key_lanes) - 1
    )
    salts = when(col("is_quote"), quote_salts).otherwise(
        array(pmod(xxhash64("seq"), key_lanes))
    )
    lane = pmod(col("key_hash") + col("salt"), block_lanes).alias("lane")
    return (
        joined.withColumn("salt", explode(salts))
        .select(*combined.columns, lane)
        .repartition("block_ms", "lane")
    )


def fill_as_of(
    df: DataFrame,
    quote_keys: Mapping[str, Sequence[str]],
    max_age_ms: int,
    block_ms: int,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Run as-of joins within one table, filling probe rows (all quote columns null) from rows that have a quote.

    ``quote_keys`` maps each quote column to its join keys. All non-empty key lists must be the same.
    Returns deduplicated probe rows with the latest quotes at or before each, or null if older than ``max_age_ms``.
    """
    time = col("event_time_ms")
    is_quote = col("is_quote")
    columns = {}
    for quote, keys in quote_keys.items():
        window = Window.partitionBy("block_ms", "lane", *keys).orderBy(
            time, is_quote.desc(), "seq"
        )
        quoted_at = last(when(col(quote).isNotNull(), time), ignorenulls=True).over(
            cumulative_frame(window)
        )
        columns[quote] = when(
            time - quoted_at <= max_age_ms,
            last(quote, ignorenulls=True).over(cumulative_frame(window)),
        )
        columns["kept"] = ~is_quote & is_first_occurrence(window)
    partitioned = partition_by_lane(df, quote_keys, max_age_ms, block_ms, lane_rows)
    return partitioned.withColumns(columns).filter("kept").select(*df.columns)
