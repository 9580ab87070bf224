"""Builders for small test tables. All markets, prices and corrupted messages are synthetic."""

import json
import math
import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickflow.sources.schemas import (
    CANDLE_PRICE_COLUMNS,
    CANDLE_VALUE_COLUMNS,
    INSTRUMENT_COLUMNS,
    NOTIONAL_COLUMN,
    TABLE_SCHEMAS,
    TICKER_VALUE_COLUMNS,
    VOLUME_COLUMN,
)

MIDNIGHT_MS = 1_740_787_200_000


def to_epoch_ms(seconds: float) -> int:
    """Convert seconds after midnight to epoch milliseconds."""
    return MIDNIGHT_MS + round(seconds * 1000)


def to_utc_datetime(epoch_ms: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=epoch_ms)


def at(seconds: float) -> datetime:
    return to_utc_datetime(to_epoch_ms(seconds))


def _make_common_fields(seq: int, seconds: float, market: str) -> dict:
    return {
        "seq": seq,
        "exchange": "upbit" if market.startswith("KRW") else "binance",
        "market": market,
        "asset": market.partition("-")[2],
        "event_time_ms": to_epoch_ms(seconds),
        "received_at": at(seconds),
    }


def make_tick(
    seq: int, seconds: float, price: float | None, market: str = "USDT-AAA", **overrides
) -> dict:
    return {
        **_make_common_fields(seq, seconds, market),
        "price": price,
        "acc_vol_24h": 5.0,
        "signed_change_rate": 0.25,
        **overrides,
    }


def make_candle(
    seq: int,
    seconds: float,
    volume: float,
    market: str = "USDT-AAA",
    price: float = 2.0,
    **overrides,
) -> dict:
    values = {
        **dict.fromkeys(CANDLE_PRICE_COLUMNS, price),
        VOLUME_COLUMN: volume,
        NOTIONAL_COLUMN: volume * price,
    }
    return {
        **_make_common_fields(seq, seconds, market),
        "candle_type": "kline.1s",
        **values,
        **overrides,
    }


def _json_safe(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def make_message(row: dict) -> dict:
    """Build the canonical message for a tick or candle."""
    time_ms = row["event_time_ms"]
    if "price" not in row:
        fields = {
            name: _json_safe(row[name])
            for name in (*INSTRUMENT_COLUMNS, *CANDLE_VALUE_COLUMNS)
        }
        return {**fields, "type": row["candle_type"], "timestamp": time_ms}
    fields = {
        name: _json_safe(row[name])
        for name in (*INSTRUMENT_COLUMNS, *TICKER_VALUE_COLUMNS, "event_time_ms")
    }
    event_time = to_utc_datetime(time_ms or 0)
    return {
        **fields,
        "event_time": event_time.isoformat(),
        "minute_ts": event_time.replace(second=0, microsecond=0).isoformat(),
    }


def make_log_row(row: dict, **overrides) -> dict:
    """Serialize a tick or candle as a topic log row, applying ``overrides`` to the message."""
    return {
        "seq": row["seq"],
        "msg_key": row["market"] and row["market"].encode(),
        "msg_value": json.dumps({**make_message(row), **overrides}).encode(),
        "received_at": row["received_at"],
    }


def upbit_message(row: dict) -> dict:
    header = {"code": row["market"], "timestamp": row["event_time_ms"]}
    if "price" not in row:
        return {
            "type": "candle.1s",
            **header,
            **{name: _json_safe(row[name]) for name in CANDLE_VALUE_COLUMNS},
        }
    keys = ("trade_price", "acc_trade_volume_24h", "signed_change_rate")
    return {
        "type": "ticker",
        **header,
        **{key: _json_safe(row[name]) for key, name in zip(keys, TICKER_VALUE_COLUMNS)},
    }


def binance_message(row: dict) -> dict:
    quote, _, base = (row["market"] or "").partition("-")
    header = {"E": row["event_time_ms"], "s": base + quote}
    if "price" not in row:
        values = {
            key: str(row[name]) for key, name in zip("ohlcvq", CANDLE_VALUE_COLUMNS)
        }
        return {"e": "kline", **header, "k": {"i": "1s", **values, "V": "7"}}
    values = {key: str(row[name]) for key, name in zip("cvP", TICKER_VALUE_COLUMNS)}
    return {"e": "24hrTicker", **header, **values, "p": "7", "C": 7}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_table_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet file with a later modification time than the existing files and return the table path."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_path.iterdir()))
    staging_path = table_path / "_unfinished"
    pq.write_table(to_arrow_table(table_name, rows), staging_path)
    os.utime(staging_path, (MIDNIGHT_MS / 1000 + part_index,) * 2)
    staging_path.rename(table_path / f"part-{part_index:03d}.parquet")
    return str(table_path)


# Messages per second by market. Includes a hot key, a constant-price pair, a sparse market and unusual names.
_TRADE_RATES = {
    "USDT-AAA": 1.5,
    "KRW-AAA": 0.4,
    "USDC-AAA": 0.1,
    "USDT-BBB": 0.3,
    "KRW-BBB": 0.25,
    "USDT-FLAT": 0.2,
    "KRW-FLAT": 0.2,
    "USDT-A-B": 0.2,
    "KRW-A-B": 0.15,
    "USDT-달": 0.2,
    "KRW-USDT": 0.03,
    "NODASH": 0.15,
    "krw-aaa": 0.004,
}
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)


def _generate_trades(rng: random.Random) -> list[tuple[float, str, float]]:
    """Generate an hour of (time, market, price) trades around midnight, with market-wide jumps and two outages."""
    cum_log_returns = dict.fromkeys(_TRADE_RATES, 0.0)
    trades = []
    for second in range(-1500, 2100):
        jump = rng.choice((-0.006, 0.007)) if rng.random() < 0.012 else 0
        for market, rate in _TRADE_RATES.items():
            if "FLAT" not in market:
                cum_log_returns[market] += rng.gauss(0, 0.0003) + (
                    jump if rng.random() < 0.7 else 0
                )
            in_outage = (
                -40 <= second < 55 if market.startswith("KRW") else 600 <= second < 640
            )
            for _ in range(0 if in_outage else int(rate + rng.random())):
                outlier_factor = (
                    1.04 if rng.random() < 0.004 and "FLAT" not in market else 1
                )
                price = round(
                    100 * outlier_factor * math.exp(cum_log_returns[market]), 2
                )
                trades.append((second + rng.choice((0, 0.25, 0.999)), market, price))
    # Duplicate one market under a new name to force a tie in every ranking.
    return trades + [
        (time, "USDT-TWIN", price)
        for time, market, price in trades
        if market == "USDT-BBB"
    ]


def _simulate_delivery(
    rng: random.Random, rows: list[dict], numeric_columns: tuple[str, ...]
) -> list[dict]:
    """Inject corrupt fields, duplicates and late arrivals, then assign sequence numbers across the 64-bit range."""
    for row in rows:
        if rng.random() < 0.04:
            row[rng.choice(numeric_columns)] = rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.03:
            row[rng.choice((*INSTRUMENT_COLUMNS, "event_time_ms"))] = None
    rows = rows + [dict(row) for row in rng.sample(rows, len(rows) // 50)]
    for row in rows:
        is_late = row["exchange"] != "upbit" and rng.random() < 0.02
        row["received_at"] += timedelta(
            seconds=rng.uniform(20, 900) if is_late else rng.uniform(-0.1, 0.4)
        )
    rows.sort(key=lambda row: row["received_at"])
    seq = -(2**63)
    for row in rows:
        row["seq"] = seq = seq + (
            rng.randrange(2**57) if rng.random() < 0.01 else rng.randrange(1, 2**19)
        )
    return rows


def _maybe_corrupt_text(rng: random.Random, text: str) -> str:
    return (
        rng.choice((text[: len(text) // 2], "", "[]", "42", "null", text + "x"))
        if rng.random() < 0.02
        else text
    )


def _generate_log_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    edge_case_overrides = (
        {"price": "1.5", VOLUME_COLUMN: "n/a"},
        {"event_time_ms": 1.5, "timestamp": "17"},
        {"event_time_ms": 0, "timestamp": 0},
        {"minute_ts": None, "trace": {"price": 1}},
        {"minute_ts": "2025-03-01T09:20:00+09:00"},
        {"minute_ts": "2025-03-01 00:20"},
    )
    log_rows = [
        make_log_row(
            row, **(rng.choice(edge_case_overrides) if rng.random() < 0.03 else {})
        )
        for row in rows
    ]
    for row in log_rows:
        row["msg_value"] = (
            None
            if rng.random() < 0.005
            else _maybe_corrupt_text(rng, row["msg_value"].decode()).encode()
        )
    return log_rows


def _frames(rng: random.Random, rows: list[dict], exchange: str) -> list[dict]:
    frames = []
    for seq, row in enumerate(row for row in rows if row["exchange"] == exchange):
        message = upbit_message(row) if exchange == "upbit" else binance_message(row)
        if rng.random() < 0.03:
            message[rng.choice(list(message))] = rng.choice(
                (None, "12", "1,234.5", 12, True, {}, "orderbook")
            )
        if rng.random() < 0.02:
            del message[rng.choice(list(message))]
        if exchange == "binance" and rng.random() < 0.9:
            message = {"stream": "x", "data": message if rng.random() < 0.99 else None}
        payload = _maybe_corrupt_text(rng, json.dumps(message, ensure_ascii=False))
        frames.append(
            {"seq": seq, "payload": payload.encode(), "received_at": row["received_at"]}
        )
    return frames


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables in random row order, with every data quality issue the jobs must handle."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    ticks = [
        make_tick(0, time, price, market, acc_vol_24h=float(rng.randrange(99)))
        for time, market, price in trades
    ]
    candles = [
        make_candle(0, time, rng.randrange(40) / 4, market, price)
        for time, market, price in trades[::2]
    ]
    ticks = _simulate_delivery(rng, ticks, TICKER_VALUE_COLUMNS)
    candles = _simulate_delivery(rng, candles, CANDLE_VALUE_COLUMNS)
    recent_rows = sorted(
        ticks[-2000:] + candles[-600:], key=lambda row: row["received_at"]
    )
    tables = {
        "upbit_frames": _frames(rng, recent_rows, "upbit"),
        "binance_frames": _frames(rng, recent_rows, "binance"),
        "watchlist": [
            {"exchange": exchange, "symbol": symbol}
            for exchange in ("upbit", "binance", "other")
            for symbol in (
                "KRW-AAA",
                "krw-bbb",
                "aaausdt",
                "AAAUSDT",
                "AAAusdc",
                "usdt",
                "nodash",
            )
        ],
        "detector_settings": [
            {
                "setting_id": setting_id * 2**40,
                "th_return": rng.choice((None, 0.0, 0.003, 5.0)),
                "th_range": rng.choice((None, 0.0005, 0.01)),
                "use_range": rng.choice((None, True, False)),
                "only_binance": rng.choice((None, True, False)),
            }
            for setting_id in range(-2, 28)
        ],
    }
    for archive_table, log_table, rows in (
        ("ticks", "ticker_log", ticks),
        ("candles", "candle_log", candles),
    ):
        split_index = len(rows) * 3 // 4
        tables[archive_table] = rows[:split_index] + rng.sample(
            rows[:split_index], split_index // 30
        )
        tables[log_table] = _generate_log_rows(rng, rows[split_index - 100 :])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
