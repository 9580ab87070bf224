"""Test every operator and stage with null and duplicate ids, null texts, column name conflicts and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tests.llm import corpus
from tickflow import storage
from tickflow.llm import (
    bpe,
    doubling,
    hilbert,
    repetition,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from tickflow.llm.decontamination import find_contamination
from tickflow.llm.line_templates import drop_template_lines
from tickflow.llm.pretokens import get_vocabulary_path
from tickflow.llm.reports import RANK_FILE, TOKENIZER_FILE

COPIED, OTHER, LEAKED = (
    corpus.random_text(random.Random(seed), 30) for seed in range(3)
)
# Input rows, in the same order as the expected results below.
ROWS = [
    (1, COPIED),
    (1, COPIED),
    (1, OTHER),
    (2, None),
    (3, ""),
    (None, COPIED),
    (None, LEAKED),
]
CONFLICTING_COLUMNS = "row doc new score SHARD kept matches token_ids n_words fingerprint kept_text n_bytes other_0 a.b".split()


def create_benchmark_df(docs):
    return corpus.create_docs_df(docs.sparkSession, [LEAKED], id_name="item_id")


def scored(docs):
    labels_df = docs.sparkSession.createDataFrame(
        [(1, 0), (1, 0), (2, 1), (None, 1)], "doc_id long, toxic int"
    )
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels_df))


def written(docs):
    output_dir = storage.create_temp_directory(docs.sparkSession)
    token_files.write_sequences(docs, output_dir, get_vocabulary_path(TOKENIZER_FILE))
    return token_files.read_documents(docs.sparkSession, output_dir)


OPERATORS = {
    "simhash": (
        simhash.find_near_duplicates,
        "if(is_representative, -1, component_id)",
        [-1, 1, -1, -1, 2, 1, -1],
    ),
    "hilbert": (
        lambda docs: hilbert.assign_shards(docs, ["lang"], 3),
        "shard",
        [0, 0, 0, 1, 1, 2, 2],
    ),
    "repetition": (
        repetition.judge_repetition,
        "if(kept, n_words, -1)",
        [30, 30, 30, -1, -1, 30, 30],
    ),
    "toxicity": (
        scored,
        "if(score BETWEEN 0 AND 0.3, n_sentences, -1)",
        [1, 1, 1, 0, 0, 1, 1],
    ),
    "bpe": (
        lambda docs: bpe.encode(docs, get_vocabulary_path(RANK_FILE)),
        "sign(size(token_ids))",
        [1, 1, 1, 0, 0, 1, 1],
    ),
    "suffixes": (
        suffix_dedup.remove_repeated_bytes,
        "try_divide(n_removed, n_bytes)",
        [1, 1, 0, None, None, 1, 0],
    ),
    "doubling": (
        doubling.remove_repeated_windows,
        "n_words - n_removed",
        [0, 30, 30, 0, 0, 0, 30],
    ),
    "leaks": (
        lambda docs: find_contamination(docs, create_benchmark_df(docs)),
        "size(matches)",
        [0, 0, 0, 0, 0, 0, 1],
    ),
    "templates": (drop_template_lines, "kept_text", [text for _, text in ROWS]),
}
# Indexes into ROWS of the rows each stage keeps; duplicate rows share the index of their first occurrence.
KEPT_BY_STAGE = {
    "quality_rules": [0, 0, 2, 5, 6],
    "line_dedup": [0, 0, 2, 3, 4, 5, 6],
    "simhash_near_dedup": [0, 2, 3, 6],
    "decontamination": [0, 0, 2, 3, 4, 5],
    "bpe_encoding": [0, 0, 2, 3, 4, 5, 6],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_corpus")
    ids, texts = zip(*ROWS)
    docs = corpus.create_docs_df(
        spark, texts, ids, place=[ROWS.index(row) for row in ROWS]
    ).coalesce(1)
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs.withColumns(
        null_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    ).write.parquet(f"{folder}/documents.parquet")
    create_benchmark_df(docs).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def run_on_edge_case_and_empty_tables(spark, folder, transform):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with ThreadPoolExecutor() as pool:
        edge_case_result, empty_result = pool.map(
            lambda df: transform(df).toArrow(), (docs, docs.limit(0))
        )
    assert (
        len(empty_result) == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    return edge_case_result


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(spark, folder, name):
    operator, outcome_expr, expected = OPERATORS[name]
    actual = run_on_edge_case_and_empty_tables(
        spark,
        folder,
        lambda docs: operator(docs).withColumn("outcome", expr(outcome_expr)),
    )
    assert (
        actual.sort_by([("place", "ascending"), ("outcome", "ascending")])[
            "outcome"
        ].to_pylist()
        == expected
    )
    assert len({column.lower() for column in actual.column_names}) == actual.num_columns
    assert all(
        actual[column].to_pylist() == ["mine"] * len(ROWS)
        for column in ("row", "doc", "new", "a.b")
    )


def test_token_files_handle_edge_cases(spark, folder):
    actual = run_on_edge_case_and_empty_tables(spark, folder, written).sort_by("start")
    assert actual["doc_id"].to_pylist() == [doc_id for doc_id, _ in ROWS]
    assert actual["token_ids"].to_pylist()[3:5] == [[0], [0]]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=KEPT_BY_STAGE)
def test_stage_handles_edge_cases(spark, folder, name, stage):
    actual = run_on_edge_case_and_empty_tables(
        spark, folder, lambda docs: stage(spark, docs, folder)
    )
    assert sorted(actual["place"].to_pylist()) == KEPT_BY_STAGE[name]
    if name == "bpe_encoding":
        assert all(actual["round_trips"].to_pylist())
    else:
        assert (
            actual.column_names
            == spark.read.parquet(f"{folder}/documents.parquet").columns
        )
        assert all(
            set(actual[column].to_pylist()) == {"mine"}
            for column in CONFLICTING_COLUMNS
        )
