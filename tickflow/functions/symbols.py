"""Market symbol parsing. The canonical format is Upbit's ``QUOTE-BASE``; Binance uses ``BASEQUOTE``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from tickflow.functions.values import ColumnOrName, to_column

UPBIT = "upbit"
BINANCE = "binance"

# Quote currencies recognised as Binance symbol suffixes, and the fallback for all others.
BINANCE_QUOTES = ("USDT", "USDC")
UNKNOWN_QUOTE = "UNKNOWN"

# Market prefixes used in cross-exchange comparisons, and the FX market that converts between their quote currencies.
UPBIT_PREFIX = "KRW-"
BINANCE_PREFIX = "USDT-"
FX_RATE_MARKET = "KRW-USDT"


def upbit_market(code: Column) -> Column:
    """Return the Upbit code unchanged, or null if it has no ``-``."""
    return when(code.contains("-"), code)


def upbit_quote(code: Column) -> Column:
    return substring_index(upbit_market(code), "-", 1)


def upbit_base(code: Column) -> Column:
    """Extract the base asset (second segment) of an Upbit code, or null if it has no ``-``."""
    return get(split(code, "-"), 1)


def binance_quote(symbol: Column) -> Column:
    quote_matches = [when(symbol.endswith(quote), quote) for quote in BINANCE_QUOTES]
    return coalesce(*quote_matches, lit(UNKNOWN_QUOTE))


def binance_base(symbol: Column) -> Column:
    """Strip the quote currency suffix. Return the symbol unchanged if the quote is unknown."""
    stripped = [
        when(symbol.endswith(quote), left(symbol, length(symbol) - len(quote)))
        for quote in BINANCE_QUOTES
    ]
    return coalesce(*stripped, symbol)


def binance_market(symbol: Column) -> Column:
    return concat(binance_quote(symbol), lit("-"), binance_base(symbol))


def binance_candle_asset(symbol: Column) -> Column:
    """Return the asset name used by the candle topic. It can differ from the base asset, e.g. for USDC markets."""
    return replace(symbol, lit("USDT"))


def market_base(market: ColumnOrName = "market") -> Column:
    """Extract the base asset (everything after the first ``-``), or null if there is no ``-``."""
    dash_pos = instr(market, "-")
    return when(dash_pos > 0, substr(market, dash_pos + 1))


def comparison_exchange(market: ColumnOrName = "market") -> Column:
    """Map a market to its exchange for cross-exchange comparisons, or null if it is not compared."""
    market = to_column(market)
    return when(market.startswith(UPBIT_PREFIX), UPBIT).when(
        market.startswith(BINANCE_PREFIX), BINANCE
    )


def is_comparison_market(market: ColumnOrName = "market") -> Column:
    return to_column(market).startswith(UPBIT_PREFIX) | to_column(market).startswith(
        BINANCE_PREFIX
    )
