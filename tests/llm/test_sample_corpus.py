"""Check the report jobs on the full sample corpus, per document, against brute force and reference libraries."""

import hashlib
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm import brute_force, corpus
from tickflow.llm import bpe, reports
from tickflow.llm.line_templates import TemplateRules
from tickflow.llm.pretokens import SPLIT_PATTERN, get_vocabulary_path


@pytest.fixture(scope="module")
def documents(medium_dir):
    return pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents):
    return documents["text"].fill_null("").to_pylist()


@pytest.fixture
def report(spark, medium_dir):
    return lambda job, *columns: corpus.collect_by_doc_id(
        job(spark, medium_dir), *columns
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_near_duplicate_groups(report, documents, texts):
    fingerprints = list(map(brute_force.simhash, texts))
    doc_ids = documents["doc_id"].to_pylist()
    expected = [
        (f"{fingerprint:016x}", doc_ids[root])
        for fingerprint, root in zip(
            fingerprints, brute_force.find_connected_components(fingerprints, 4)
        )
    ]
    assert (
        report(reports.near_duplicate_groups, "fingerprint", "component_id") == expected
    )


def test_hilbert_shards(report, texts):
    actual = report(reports.hilbert_shards, "size", "text_crc32", "shard", "slot")
    slots_by_shard = defaultdict(list)
    assert [row[:2] for row in actual] == [
        (len(text.encode()) + 8, zlib.crc32(text.encode())) for text in texts
    ]
    for *_, shard, slot in actual:
        slots_by_shard[shard].append(slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(reports.N_SHARDS)]
    assert sum(shard_sizes) == len(texts) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_repetition_quality(report, texts):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "dup_line_chars",
    )
    expected = [brute_force.compute_repetition_metrics(text, ()) for text in texts]
    assert report(reports.repetition_quality, *columns) == [
        tuple(map(metrics.get, columns)) for metrics in expected
    ]


def test_bpe_round_trip(report, texts):
    ranks = bpe.read_ranks(get_vocabulary_path(reports.RANK_FILE))
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = map(reference_encoder.encode_ordinary, texts)
    expected = [
        (len(ids), sha256(pack_token_ids(ids)), sha256(text.encode()))
        for ids, text in zip(encoded, texts)
    ]
    assert (
        report(reports.bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_repeated_bytes(report, texts):
    expected = [
        (sum(stop - start for start, stop in spans), len(spans), sha256(kept_bytes))
        for spans, kept_bytes in brute_force.without_repeated_bytes(texts, 200)
    ]
    assert (
        report(reports.repeated_bytes, "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_repeated_windows(report, texts):
    expected = [
        (sum(stop - start for start, stop in spans), sha256(kept_text.encode()))
        for spans, kept_text in brute_force.remove_repeated_windows(texts, 20)
    ]
    assert report(reports.repeated_windows, "n_removed", "kept_sha256") == expected


def test_token_file_round_trip(report, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(reports.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
    ]
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for start, ids in zip(start_offsets, encoded)
    ]
    assert (
        report(reports.token_file_round_trip, "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_boilerplate_lines(report, documents):
    expected = brute_force.remove_template_lines(
        documents["text"].to_pylist(), TemplateRules()
    )
    assert report(reports.boilerplate_lines, "kept_text") == expected
