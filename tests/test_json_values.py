"""Check strict JSON parsing against Python's parser, using deliberately corrupted messages."""

import json

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import VariantType

from tests.compare import collect_rows
from tickflow.functions.json_values import with_json_object
from tickflow.sources.schemas import INTEGER, NUMBER, TEXT, build_schema

MESSAGE = '{"a": "x\\u00e9달", "skipped": [1, {"a": true}], "inner": {"b": -1.5e3, "c": null}, "n": 120}'.encode()
CORRUPTED_PAYLOADS = sorted(
    {MESSAGE[:length] for length in range(len(MESSAGE) + 1)}
    | {
        MESSAGE[:position] + inserted + MESSAGE[position + n_deleted :]
        for position in range(len(MESSAGE) + 1)
        for n_deleted in (0, 1)
        for inserted in (b"", *(bytes([byte]) for byte in b"\"{}[],:\\0 x'\n\xff"))
    }
    | {
        MESSAGE + suffix
        for suffix in (
            b",null]} junk",
            b',null],"end":0} junk',
            b"]}",
            b',null],"x":[1',
        )
    }
    | {
        b'{"a": "x", "inner": {"b": "text"}, "k": 1, "k": 2, "n": 7}',
        b'{"n": "text", "k": 1, "k": 2}',
    }
)


def parse_with_python(payload: bytes) -> tuple[bool, int | None]:
    """Return whether the payload is a JSON object, and its integer field ``n`` if it has one."""
    try:
        value = json.loads(payload.decode())
    except ValueError:
        return False, None
    return isinstance(value, dict), (
        value["n"] if isinstance(value, dict) and type(value.get("n")) is int else None
    )


@pytest.mark.parametrize(
    "schema",
    [
        build_schema(n=INTEGER),
        build_schema(a=TEXT, inner=build_schema(b=NUMBER, c=TEXT), n=INTEGER),
        build_schema(
            a=VariantType(),
            inner=build_schema(b=VariantType(), c=VariantType()),
            n=INTEGER,
        ),
    ],
    ids=["skipped", "typed", "variant"],
)
def test_json_object_parsing_matches_python(spark, schema):
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in CORRUPTED_PAYLOADS], "payload binary"
    )
    parsed_df = with_json_object(payloads_df, "payload", schema, "message")
    actual_df = parsed_df.select(
        "payload", col("message").isNotNull().alias("accepted"), "message.n"
    )
    actual = collect_rows(actual_df, *actual_df.columns)
    assert len(actual) == len(CORRUPTED_PAYLOADS)
    assert [row for row in actual if row[1:] != parse_with_python(row[0])] == []
