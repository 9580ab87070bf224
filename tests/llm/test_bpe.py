import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from tests.llm import corpus
from tickflow.llm import bpe
from tickflow.llm.arrays import to_lists
from tickflow.llm.pretokens import SPLIT_PATTERN, get_vocabulary_path
from tickflow.llm.reports import RANK_FILE


def build_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, rng, as_if_large):
    long_words = [
        "a" * 70_001,
        "=" * 5_000,
        " " * 999 + "x",
        "abc" * 400,
        "".join(corpus.random_words(rng, 4_000)),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *long_words,
        "I'll say it's <|endoftext|> 12,345.6",
        corpus.random_text(rng, 50_000),
    ]
    rank_file = get_vocabulary_path(RANK_FILE)
    decoded_df = bpe.decode(
        bpe.encode(corpus.create_docs_df(spark, texts), rank_file), rank_file
    )
    encode = build_reference_encoder(bpe.read_ranks(rank_file))
    assert corpus.collect_by_doc_id(decoded_df, "token_ids", "decoded") == [
        (encode(t or ""), (t or "").encode()) for t in texts
    ]


@pytest.mark.parametrize("seed", range(3))
def test_merge_ties_and_chunk_boundaries_match_tiktoken_with_shuffled_ranks(rng, seed):
    rng.seed(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(45)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + merged_tokens
        )
    }
    words = (
        merged_tokens
        + [bytes(rng.choices(b"ab", k=size)) for size in [*range(1, 140), 900]]
        + [b"a" * 333, b"aab" * 99]
    )
    actual = to_lists(*bpe.MergeTable(ranks).encode_words(pa.array(words)))
    encode = build_reference_encoder(ranks, ".+")
    assert actual.to_pylist() == [encode(word.decode()) for word in words]


def test_handles_unknown_token_ids_and_invalid_utf8(spark):
    rank_file = get_vocabulary_path(RANK_FILE)
    ids_df = spark.createDataFrame(
        enumerate([None, [], [64, 10**6], [None]]), "doc_id long, token_ids array<int>"
    )
    assert corpus.collect_by_doc_id(
        bpe.decode(ids_df.coalesce(1), rank_file), "decoded"
    ) == [b"", b"", None, None]
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert corpus.collect_by_doc_id(
        bpe.encode(invalid_df.coalesce(1), rank_file, ["decoded"]), "decoded"
    ) == ["a�b".encode()]
