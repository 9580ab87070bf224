import pytest

from tests.llm import brute_force, corpus
from tickflow.llm.line_templates import TemplateRules, drop_template_lines


def test_masks_variable_fields_and_leaves_duplicate_documents_unchanged(spark, rng):
    bodies = [corpus.random_text(rng, 30) for _ in range(10)]
    texts = [
        f"Posted by {corpus.random_text(rng, 1)} on 2031-05-{n} in General\n\n{body}"
        + "\nSee you" * (n < 9)
        for n, body in enumerate(bodies)
    ]
    duplicates = [corpus.random_text(rng, 8)] * 40
    actual = corpus.collect_by_doc_id(
        drop_template_lines(corpus.create_docs_df(spark, texts + duplicates)),
        "dropped_lines",
        "kept_text",
    )
    byline = [{"line": 0, "template": "Posted by <*> on <*> in General"}]
    assert actual == [(byline, text.partition("\n")[2]) for text in texts] + [
        ([], text) for text in duplicates
    ]


@pytest.mark.parametrize(
    "rules",
    [TemplateRules(), TemplateRules(1, 50, 3, keep_first=True)],
    ids=["usual", "loose"],
)
def test_kept_lines_match_brute_force(spark, rng, as_if_large, rules):
    def generate_line():
        choices = [
            ["Go", "Go", "No", "7"],
            ["to", "to", "a@b"],
            ["top", "page", *corpus.random_words(rng, 1)],
        ]
        choices += [["now", "3", "4/5", *corpus.random_words(rng, 1)]] * 3
        return rng.choice([" ", " \t"]).join(
            map(rng.choice, choices[: rng.randrange(7)])
        )

    long_line = corpus.random_text(rng, 3_000)
    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(6))) for _ in range(300)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *texts[:9],
        *(f"{n}\n{long_line}" for n in range(10)),
        "Go to top\nx\n" * 5_000,
    ]
    expected = brute_force.remove_template_lines(texts, rules)
    assert 50 < sum(kept_text != text for kept_text, text in zip(expected, texts)) < 290
    assert (
        corpus.collect_by_doc_id(
            drop_template_lines(corpus.create_docs_df(spark, texts), rules), "kept_text"
        )
        == expected
    )
