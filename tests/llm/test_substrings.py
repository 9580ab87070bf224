"""Test byte-level and word-level substring deduplication against brute-force implementations."""

from itertools import islice

import pytest

from tests.llm import brute_force, corpus
from tests.work import measure_job_io
from tickflow.llm import doubling
from tickflow.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture
def texts(rng):
    """Exact duplicates, repeats near the length thresholds, periodic texts, and a passage in a third of the texts."""
    common_text = corpus.random_text(rng, 45)
    passage = corpus.random_words(rng, 90)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ab" * 2_000,
        "c" * 200,
        "d" * 201,
        "p q r " * 8,
        " ".join(passage),
    ]
    texts += [
        f"{corpus.random_text(rng, 3)} {' '.join(passage[n : 2 * n])}\t{corpus.random_text(rng, n)}"
        for n in range(15, 45)
    ]
    texts += [
        f"{corpus.random_text(rng, n % 3)} {common_text} {corpus.random_text(rng, n % 4)}"
        for n in range(30)
    ]
    halves = corpus.random_text(rng, 12), corpus.random_text(rng, 12)
    texts += [
        *halves,
        " ".join(halves),
        *rng.sample(texts, 5),
        f"{corpus.random_text(rng, 30_000)} {' '.join(passage)}",
    ]
    return texts


@pytest.mark.parametrize(
    "min_length, group_bytes", [(200, 2**17), (200, 900), (9, 2**17)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, texts, as_if_large, min_length, group_bytes
):
    cleaned_df = remove_repeated_bytes(
        corpus.create_docs_df(spark, texts), min_length, group_bytes
    )
    actual = corpus.collect_by_doc_id(
        cleaned_df, "removed_spans", "kept_bytes", "n_bytes", "n_removed"
    )
    expected = brute_force.without_repeated_bytes(texts, min_length)
    assert [
        (corpus.spans_to_tuples(spans), kept_bytes)
        for spans, kept_bytes, _, _ in actual
    ] == expected
    assert all(
        n_bytes - n_removed == len(kept_bytes)
        for _, kept_bytes, n_bytes, n_removed in actual
    )


@pytest.mark.parametrize("window_words, passes", [(20, 2), (27, 1)])
def test_remove_repeated_windows_matches_brute_force(
    spark, texts, as_if_large, monkeypatch, window_words, passes
):
    monkeypatch.setattr(doubling, "_WINDOWS_PER_BUCKET", 500)
    docs = corpus.create_docs_df(
        spark, texts, ids=[(n - 40) * 2**57 for n in range(len(texts))]
    )
    cleaned_df = doubling.remove_repeated_windows(docs, window_words, passes)
    actual = corpus.collect_by_doc_id(
        cleaned_df,
        "removed_spans",
        "kept_text",
        "n_words",
        "n_removed",
        "longest_repeat",
    )
    expected = brute_force.remove_repeated_windows(texts, window_words)
    assert [
        (corpus.spans_to_tuples(spans), kept_text) for spans, kept_text, *_ in actual
    ] == expected
    assert all(
        n_words - n_removed == len(brute_force.words_of(kept_text))
        for _, kept_text, n_words, n_removed, _ in actual
    )
    assert [
        longest for *_, longest in actual
    ] == brute_force.find_longest_repeat_lengths(texts, window_words)


@pytest.mark.parametrize(
    "window_words, lengths", [(20, [10, 20, 40]), (27, [14, 27, 54]), (1, [1, 2, 4])]
)
def test_at_most_one_doubling_level_precedes_target_window_length(
    window_words, lengths
):
    assert list(islice(doubling._iter_window_lengths(window_words), 3)) == lengths


@pytest.mark.parametrize("window_words", [1, 7])
def test_overlapping_repeated_windows_with_duplicate_and_null_ids(
    spark, rng, as_if_large, window_words
):
    """A two-word vocabulary produces many overlapping repeats, both within and across documents."""
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    texts += [
        " ".join((rng.choices("abc", k=period) * 27)[:27])
        for period in (1, 1, 2, 3, 3, 5)
    ]
    rng.shuffle(texts)
    texts += [None, "", "d e " * 9, "d e " * 9, texts[0]]
    ids = [*range(len(texts) - 3), 900, 900, None]
    cleaned_table = doubling.remove_repeated_windows(
        corpus.create_docs_df(spark, texts, ids), window_words
    ).toArrow()
    actual = cleaned_table.sort_by(
        [("doc_id", "ascending"), ("n_removed", "ascending")]
    ).to_pylist()
    expected = brute_force.remove_repeated_windows(texts, window_words)
    assert [
        (corpus.spans_to_tuples(row["removed_spans"]), row["kept_text"])
        for row in actual
    ] == expected
    assert [
        row["longest_repeat"] for row in actual
    ] == brute_force.find_longest_repeat_lengths(texts, window_words)


def test_duplicate_and_periodic_passages_avoid_per_window_shuffle(spark, rng, tmp_path):
    texts = [corpus.random_text(rng, 600) for _ in range(30)] * 2 + [
        f"{corpus.random_text(rng, 3)} " * 200 for _ in range(30)
    ]
    corpus.create_docs_df(spark, texts).write.parquet(
        docs_path := str(tmp_path / "documents")
    )
    io_metrics = measure_job_io(
        spark,
        tmp_path,
        lambda: doubling.remove_repeated_windows(
            spark.read.parquet(docs_path)
        ).toArrow(),
    )
    n_words = 600 * len(texts)
    assert io_metrics.bytes_shuffled < 30 * n_words
    assert io_metrics.rows_shuffled < n_words / 2
