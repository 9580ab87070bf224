"""Check the schema profile of raw messages against a frame-by-frame count. All frames are synthetic."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests import samples
from tickflow.plans.feeds import frame_schema_profile

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def iter_nested_values(path, value):
    members = (
        [(f"{path}.{key}", member) for key, member in value.items()]
        if isinstance(value, dict)
        else []
    )
    for child_path, child in members + [
        (f"{path}[]", element) for element in (value if isinstance(value, list) else ())
    ]:
        yield child_path, TYPE_NAMES.get(type(child), "null")
        yield from iter_nested_values(child_path, child)


def read_messages(folder, exchange):
    for row in pq.read_table(f"{folder}/{exchange}_frames.parquet").to_pylist():
        try:
            message = json.loads(
                row["payload"].decode() if exchange == "upbit" else row["payload"]
            )
        except ValueError:
            continue
        if exchange == "binance" and isinstance(message, dict):
            message = message.get("data", message)
        if isinstance(message, dict):
            yield row["seq"], message


def compute_expected_profile(folder) -> dict:
    seqs_by_field = defaultdict(list)
    message_counts = Counter()
    for exchange, type_key in (("upbit", "type"), ("binance", "e")):
        for seq, message in read_messages(folder, exchange):
            group_key = exchange, (
                message[type_key] if isinstance(message.get(type_key), str) else None
            )
            message_counts[group_key] += 1
            for field in iter_nested_values("$", message):
                seqs_by_field[group_key + field].append(seq)
    return {
        key: (
            len(seqs),
            len(set(seqs)),
            min(seqs),
            len(set(seqs)) / message_counts[key[:2]],
        )
        for key, seqs in seqs_by_field.items()
    }


def collect_profile(spark, folder) -> dict:
    return {
        row[:4]: row[4:] for row in frame_schema_profile(spark, str(folder)).collect()
    }


def test_profile_counts_every_value(spark, data_dir):
    assert collect_profile(spark, data_dir) == compute_expected_profile(data_dir)


def test_profile_handles_json_syntax_in_keys_and_strings(spark, tmp_path):
    payloads = [
        r'{"type":"t","e":"t","a1":"x\":1,\\","a1" : [-1.5e+3,[true,null,{"k 2":"3"}],"\"k\":"],"A-7":1E400}',
        '{"type":5,"e":[],"a.b":1,"a":{"b":2,"b":3},"":{"":[]},"z9":"1"}',
        '{"data":{"e":"inner","data":{"x":false}},"type":"t"}',
        '{"data":[{"e":"t"}]}',
        '{"long":"' + r"a\n" * 20_000 + '","deep":' + "[" * 200 + "]" * 200 + "}",
        "{}",
        '{"a":1} junk',
        '{"a":01}',
    ]
    rows = [
        {"seq": seq, "payload": text.encode(), "received_at": samples.at(0)}
        for seq, text in enumerate(payloads * 2)
    ]
    for table in ("upbit_frames", "binance_frames"):
        samples.append_table_file(tmp_path, table, rows)
    actual = collect_profile(spark, tmp_path)
    assert actual == compute_expected_profile(tmp_path)
    assert actual["upbit", None, "$.a.b", "number"] == (4, 2, 1, 0.25)
    assert actual["binance", "t", "$.A-7", "number"] == (2, 2, 0, 1.0)
