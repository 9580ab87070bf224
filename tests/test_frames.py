"""Tests for raw frame normalization. All frames, including the corrupted ones, are synthetic."""

import json

import pytest

from tests import samples
from tests.compare import collect_rows
from tickflow.operators import frames

UPBIT_TICKER = samples.upbit_message(samples.make_tick(0, 0.007, 1.5, "KRW-AAA"))
UPBIT_CANDLE = samples.upbit_message(samples.make_candle(0, 1, 3.0, "KRW-AAA"))
BINANCE_TICKER = samples.binance_message(samples.make_tick(0, 61, 2e-05, "USDC-AAA"))
BINANCE_CANDLE = samples.binance_message(samples.make_candle(0, 1, 3.0, "USDC-AAA"))


def text(message: dict, without: str = "", **overrides) -> bytes:
    return json.dumps(
        {
            key: value
            for key, value in {**message, **overrides}.items()
            if key != without
        }
    ).encode()


def normalize_payloads(spark, exchange: str, payloads: list[bytes]):
    rows = [
        {"seq": seq, "payload": payload, "received_at": samples.at(0)}
        for seq, payload in enumerate(payloads)
    ]
    return frames.NORMALIZERS[exchange](
        samples.create_df(spark, f"{exchange}_frames", rows)
    )


UPBIT_CASES = [
    (text(UPBIT_TICKER), "ticker", None),
    (b" " + text(UPBIT_TICKER) + b"\n", "ticker", None),
    (text(UPBIT_TICKER, trade_price="-1.50", timestamp="17"), "ticker", None),
    (text(UPBIT_TICKER, without="trade_price", code="AAA"), "ticker", "missing_field"),
    (text(UPBIT_TICKER, code="AAA"), "ticker", "bad_value"),
    (text(UPBIT_TICKER, code=-5), "ticker", "bad_value"),
    (text(UPBIT_TICKER, timestamp=1.5), "ticker", "bad_value"),
    (text(UPBIT_TICKER, timestamp=2**62), "ticker", "bad_value"),
    *(
        (text(UPBIT_TICKER, trade_price=price), "ticker", "bad_value")
        for price in (None, True, "", "NaN", "1d", "1,2")
    ),
    (text(UPBIT_CANDLE, low_price=None, high_price="2"), "candle", None),
    (text(UPBIT_CANDLE, without="low_price"), "candle", "missing_field"),
    (text(UPBIT_TICKER, type="Ticker"), "ignored", None),
    (b"{}", "ignored", None),
    (text(UPBIT_TICKER).replace(b"AAA", b"A\xffA"), "unreadable", "not_object"),
    *(
        (text(UPBIT_TICKER) + suffix, "unreadable", "not_object")
        for suffix in (b"x", b"]", b",{}", b"{}")
    ),
    *(
        (payload, "unreadable", "not_object")
        for payload in (b"", b"null", b"7", b"[{}]", b"{'type': 1}", b'{"type": "ti')
    ),
]

BINANCE_CASES = [
    (text(BINANCE_TICKER), "ticker", None),
    (text({"data": BINANCE_TICKER}), "ticker", None),
    (text(BINANCE_TICKER, c=3, E="17"), "ticker", None),
    (text(BINANCE_TICKER, without="P"), "ticker", "missing_field"),
    (text(BINANCE_TICKER, s=12), "ticker", "bad_value"),
    (text(BINANCE_CANDLE), "candle", None),
    (text(BINANCE_CANDLE, k=None), "candle", "missing_field"),
    (text(BINANCE_CANDLE, k=[1]), "candle", "missing_field"),
    (text(BINANCE_CANDLE, k={**BINANCE_CANDLE["k"], "i": 1}), "candle", "bad_value"),
    (text(BINANCE_CANDLE, k={**BINANCE_CANDLE["k"], "q": None}), "candle", "bad_value"),
    (text(BINANCE_TICKER, data={}), "ignored", None),
    *(
        (text(BINANCE_TICKER, data=value), "unreadable", "not_object")
        for value in (None, 5, "", [BINANCE_TICKER])
    ),
]


@pytest.mark.parametrize(
    "exchange, cases", [("upbit", UPBIT_CASES), ("binance", BINANCE_CASES)]
)
def test_assigns_route_and_rejection_reason(spark, exchange, cases):
    actual = collect_rows(
        normalize_payloads(spark, exchange, [case[0] for case in cases]),
        "seq",
        "payload",
        "route",
        "reason",
    )
    assert [row[1:] for row in actual] == cases


def test_converts_upbit_frames_to_canonical_messages_and_reports(spark):
    unknown_payload = text({"type": "orderbook"})
    payloads = [
        text(UPBIT_TICKER, code="KRW-A-B"),
        text(UPBIT_CANDLE, high_price="2"),
        b"\xff{",
        unknown_payload,
    ]
    ticker, candle, *reports = collect_rows(
        frames.to_messages(normalize_payloads(spark, "upbit", payloads)),
        "seq",
        "topic",
        "msg_key",
        "msg_value",
    )
    assert ticker[1:3] == ("market-ticker", "KRW-A-B")
    assert json.loads(ticker[3]) == {
        "exchange": "upbit",
        "market": "KRW-A-B",
        "asset": "A",
        "price": 1.5,
        "acc_vol_24h": 5.0,
        "signed_change_rate": 0.25,
        "event_time_ms": samples.to_epoch_ms(0.007),
        "event_time": "2025-03-01T00:00:00.007000+00:00",
        "minute_ts": "2025-03-01T00:00:00+00:00",
    }
    assert candle[1:3] == ("market-candle-1s", "KRW-AAA")
    expected = samples.make_candle(
        0, 1, 3.0, "KRW-AAA", candle_type="candle.1s", high_price=None
    )
    assert json.loads(candle[3]) == samples.make_message(expected)
    assert reports == [
        (2, "frames.rejected", "upbit:not_object", b"\xff{"),
        (3, "frames.unknown", "upbit:orderbook", unknown_payload),
    ]


def test_normalizes_binance_symbols_and_change_rates(spark):
    payloads = [
        text(BINANCE_TICKER),
        text(BINANCE_CANDLE),
        text(BINANCE_CANDLE, s="USDTXUSDT"),
        text(BINANCE_TICKER, s="aaausdt", P="-50"),
    ]
    assert collect_rows(
        normalize_payloads(spark, "binance", payloads),
        "seq",
        "market",
        "asset",
        "signed_change_rate",
    ) == [
        (0, "USDC-AAA", "AAA", 0.0025),
        (1, "USDC-AAA", "AAAUSDC", None),
        (2, "USDT-USDTX", "X", None),
        (3, "UNKNOWN-aaausdt", "aaausdt", -0.5),
    ]


def test_silently_skips_unsupported_binance_messages(spark):
    assert frames.to_messages(
        normalize_payloads(spark, "binance", [text({"e": "depthUpdate"})])
    ).isEmpty()
