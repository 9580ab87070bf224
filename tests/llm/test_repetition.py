from pyspark.sql.functions import avg, col

from tests.llm import brute_force, corpus
from tickflow.llm import reports
from tickflow.llm.repetition import RepetitionRules, judge_repetition


def test_metrics_match_brute_force(spark, rng, as_if_large):
    phrases = [corpus.random_text(rng, rng.randint(1, 12)) for _ in range(12)] + [
        "",
        " ",
        "a|b #",
    ]
    texts = [
        "".join(
            rng.choice(phrases) + rng.choice(" \n\n\t")
            for _ in range(rng.randrange(30))
        )
        for _ in range(150)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.random_text(rng, 60_000) + " " + texts[0] * 2,
    ]
    expected = [
        brute_force.compute_repetition_metrics(
            text, RepetitionRules().max_dup_ngram_shares
        )
        for text in texts
    ]
    actual = corpus.collect_by_doc_id(
        judge_repetition(corpus.create_docs_df(spark, texts)), *expected[0]
    )
    assert actual == [tuple(metrics.values()) for metrics in expected]


def test_rules_pass_at_thresholds_and_fail_beyond_them(spark):
    def make_distinct_words(count, prefix):
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    repeated_phrase = make_distinct_words(15, "r")
    line = "l" * 60
    cases = {
        make_distinct_words(20, "w"): (False, True, []),
        make_distinct_words(19, "w"): (True, False, ["too_short"]),
        f"{repeated_phrase} {make_distinct_words(70, 'word')} {repeated_phrase}": (
            False,
            True,
            [],
        ),
        f"{repeated_phrase} {make_distinct_words(69, 'word')} {repeated_phrase}": (
            True,
            False,
            ["repeat_words"],
        ),
        f"{line}\n{make_distinct_words(45, 'w')}\n{line}": (False, True, []),
        f"{line}\n{make_distinct_words(44, 'w')}\n{line}": (
            False,
            False,
            ["dup_lines"],
        ),
        " ".join(f"buy cheap pills {i}" for i in range(30)): (
            False,
            False,
            ["dup_3grams"],
        ),
    }
    result_df = judge_repetition(corpus.create_docs_df(spark, list(cases)))
    assert corpus.collect_by_doc_id(
        result_df, "base_failed", "kept", "failed_rules"
    ) == list(cases.values())


def test_keeps_high_quality_documents_that_pass_base_rule(spark, medium_dir):
    labels_df = reports.read_corpus_table(spark, medium_dir, "labels")
    labelled_df = reports.repetition_quality(spark, medium_dir).join(
        labels_df, "doc_id"
    )
    high_quality_df = labelled_df.filter((col("quality") == 1) & ~col("base_failed"))
    assert high_quality_df.agg(avg(col("kept").cast("int"))).first()[0] > 0.99
