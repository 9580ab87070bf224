"""Profile the field paths and value types in the raw feeds, at any nesting depth.

Spark first masks each frame's strings and numbers, then counts the resulting JSON *shapes*. A feed has few distinct
shapes regardless of its volume, and only those are shuffled and parsed.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, regexp_replace, struct

from tickflow.functions.symbols import BINANCE
from tickflow.storage import materialize

_ROOT_PATH = "$"
_MESSAGE_TYPE_KEYS = ("exchange", "message_type")
_FIELDS_TYPE = (
    "array<struct<field_path: string, value_type: string, per_frame: bigint>>"
)
_ARROW_FIELDS_TYPE = pa.list_(
    pa.struct(
        {"field_path": pa.string(), "value_type": pa.string(), "per_frame": pa.int64()}
    )
)
_VALUE_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def _mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0 in valid JSON, preserving keys."""
    strings_masked = regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )
    next_number_pattern = (
        rf'\G(?<skipped>(?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+)[\d-][\d.eE+-]*+'
    )
    return regexp_replace(strings_masked, next_number_pattern, "${skipped}0")


def _walk_json(message: dict) -> Iterator[tuple[str, str]]:
    """Yield the path and type of the message root and every nested value."""
    stack = [(_ROOT_PATH, message)]
    while stack:
        path, value = stack.pop()
        yield path, _VALUE_TYPES[type(value)]
        if isinstance(value, dict):
            # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
            stack += (
                (f"{path}.{key.encode(errors='replace').decode()}", member)
                for key, member in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)


def _count_fields(exchange: str, shape: str) -> list[tuple[str, str, int]]:
    envelope = json.loads(shape)
    message = envelope.get("data", envelope) if exchange == BINANCE else envelope
    counts = Counter(_walk_json(message) if isinstance(message, dict) else ())
    return [(*field, count) for field, count in counts.items()]


def _count_fields_batch(exchanges: pa.Array, shapes: pa.Array) -> pa.Array:
    return pa.array(
        map(_count_fields, exchanges.to_pylist(), shapes.to_pylist()),
        _ARROW_FIELDS_TYPE,
    )


def profile_fields(frames: DataFrame) -> DataFrame:
    """Count each field path and value type in normalised frames, by exchange and message type.

    Example paths: ``$.k.o``, ``$.units[][]``. Duplicate keys use the last value, and unreadable frames are skipped.
    """
    shape = _mask_json_values(col("payload").cast("string")).alias("shape")
    readable = frames.filter(col("route") != "unreadable")
    shapes = readable.groupBy(*_MESSAGE_TYPE_KEYS, shape).agg(
        F.count("*").alias("n_frames"), F.min("seq").alias("first_seq")
    )
    exploded = shapes.select(
        "*", inline(arrow_udf(_count_fields_batch, _FIELDS_TYPE)("exchange", "shape"))
    )
    fields = materialize(
        exploded.groupBy(
            struct(*_MESSAGE_TYPE_KEYS).alias("kind"), "field_path", "value_type"
        ).agg(
            F.sum(col("n_frames") * col("per_frame")).alias("n_values"),
            F.sum("n_frames").alias("n_frames"),
            F.min("first_seq").alias("first_seq"),
        )
    )
    is_root = col("field_path") == _ROOT_PATH
    totals = fields.filter(is_root).select("kind", col("n_frames").alias("n_messages"))
    share = (col("n_frames") / col("n_messages")).alias("frame_share")
    return (
        fields.filter(~is_root)
        .join(totals, "kind")
        .select("kind.*", *fields.columns[1:], share)
    )
