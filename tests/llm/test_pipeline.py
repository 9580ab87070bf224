import hashlib
import struct
import zlib

import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force, corpus
from tickflow.llm import bpe, reports
from tickflow.llm.pretokens import SPLIT_PATTERN, get_vocabulary_path


def write_corpus(spark, folder, texts, items):
    same = ["x"] * len(texts)
    docs = corpus.create_docs_df(
        spark,
        texts,
        lang=same,
        source=same,
        n_chars=[len(text or "") for text in texts],
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    corpus.create_docs_df(spark, items, id_name="item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def bpe_ids(text):
    ranks = bpe.read_ranks(get_vocabulary_path(reports.RANK_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode(text)


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark, rng, tmp_path):
    clean = [corpus.random_text(rng, 2_000) for _ in range(12)]
    item = corpus.random_text(rng, 25)
    texts = [f"Page {n} of 12\n{body}" for n, body in enumerate(clean)]
    texts += [
        "too short",
        "spam " * 99,
        None,
        clean[3],
        f"{clean[4]} edit",
        f"{corpus.random_text(rng, 50)} {item}",
    ]
    write_corpus(spark, tmp_path, texts, [item])
    found = corpus.collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path)),
        "text",
        "n_chars",
        "round_trips",
        "token_ids",
    )
    assert [row[:3] for row in found] == [
        (text, len(text), True) for text in [texts[0], *clean[1:]]
    ]
    assert found[5][3] == bpe_ids(clean[5])


def test_reports_give_the_checksums_of_the_operators_results(spark, rng, tmp_path):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    def packed(ids):
        return struct.pack(f"<{len(ids)}I", *ids)

    shared = corpus.random_text(rng, 30)
    text, folder = f"é {shared}", str(tmp_path)
    write_corpus(spark, folder, [None, shared, text], [shared])
    tokenizer = Tokenizer.from_file(get_vocabulary_path(reports.TOKENIZER_FILE))
    data = text.encode()
    before, ids = (
        tokenizer.encode(own, add_special_tokens=False).ids + [0]
        for own in (shared, text)
    )
    last_rows = {
        reports.near_duplicate_groups: (f"{brute_force.simhash(text):016x}",),
        reports.hilbert_shards: (len(data) + 8, zlib.crc32(data), "rows"),
        reports.bpe_round_trip: (
            len(bpe_ids(text)),
            sha256(packed(bpe_ids(text))),
            sha256(data),
        ),
        reports.repeated_bytes: (len(data), len(data) - 3, 1, sha256("é ".encode())),
        reports.repeated_windows: (31, 30, sha256("é".encode()), 20),
        reports.benchmark_leaks: (True, 1, 30, 0, 0),
        reports.token_file_round_trip: (
            1 + len(before),
            len(ids),
            zlib.crc32(packed(ids)),
        ),
        reports.boilerplate_lines: (1, 0, text),
    }
    for report, expected in last_rows.items():
        rows = sorted(report(spark, folder).collect())
        assert (
            len(rows) == 3 and rows[2][1 : len(expected) + 1] == expected
        ), report.__name__
