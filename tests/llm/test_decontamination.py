from tests.llm import brute_force, corpus
from tickflow.llm.decontamination import MatchRules, find_contamination


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["extra", words[position]]]
        )
    return words


def test_fuzzy_matches_at_edit_threshold_meet_recall_target_with_exact_distances(
    spark, rng, as_if_large
):
    items = [
        corpus.random_words(rng, length) for length in (6, 10, 15, 24, 40, 64, 150)
    ]
    cases = [(n % len(items), n % 4 == 0) for n in range(800)]
    docs = [
        corpus.random_words(rng, rng.randrange(9))
        + apply_random_edits(
            rng, items[item_id], len(items[item_id]) // 5 + 2 * over_limit
        )
        + ["end"] * (item_id % 2)
        for item_id, over_limit in cases
    ]
    benchmark_df = corpus.create_docs_df(
        spark, [" ".join(item) for item in items], id_name="item_id"
    )
    result_df = find_contamination(
        corpus.create_docs_df(spark, [" ".join(doc) for doc in docs]),
        benchmark_df,
        block_bytes=1_000,
    )
    n_expected = n_detected = 0
    for doc, (item_id, _), matches in zip(
        docs, cases, corpus.collect_by_doc_id(result_df, "matches")
    ):
        edit_distance = brute_force.min_edit_distance(items[item_id], doc)
        expected = (
            [(item_id, edit_distance)]
            if edit_distance <= len(items[item_id]) // 5
            else []
        )
        assert [(match["item_id"], match["edits"]) for match in matches] in (
            expected,
            [],
        )
        n_expected = n_expected + len(expected)
        n_detected = n_detected + len(matches)
    assert 600 <= n_expected < 800 and n_detected / n_expected >= 0.98


def test_locates_exact_item_and_line_matches_ignoring_case_and_punctuation(spark, rng):
    question = corpus.random_text(rng, 14)
    answers = corpus.random_text(rng, 12)
    item = f"{question}?\n{answers}"
    benchmark_df = corpus.create_docs_df(
        spark,
        [item, item, None, "", "too short"],
        ids=[7, 7, 8, 9, None],
        id_name="item_id",
    )
    cases = {
        f"{corpus.random_text(rng, 40_000)} “{item.upper()}”": [
            (40_000, 40_014, 7, False, 0),
            (40_000, 40_026, 7, True, 0),
        ],
        f"a, b: {question.replace(' ', ' | ')}": [(2, 16, 7, False, 0)],
        f"{answers} too short": [],
        **dict.fromkeys(corpus.EDGE_CASE_TEXTS, []),
    }
    docs = corpus.create_docs_df(spark, list(cases))
    actual = corpus.collect_by_doc_id(find_contamination(docs, benchmark_df), "matches")
    assert [[tuple(match.values()) for match in matches] for matches in actual] == list(
        cases.values()
    )
    whole_item_df = find_contamination(
        docs, benchmark_df, MatchRules(min_line_words=None)
    )
    assert corpus.collect_by_doc_id(whole_item_df.filter("contaminated"), "doc_id") == [
        0
    ]
    for subset_df in (benchmark_df.limit(0), benchmark_df.filter("item_id IS NULL")):
        assert not any(
            corpus.collect_by_doc_id(
                find_contamination(docs, subset_df), "contaminated"
            )
        )
