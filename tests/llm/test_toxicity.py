import math

import pytest

from tests.llm import corpus
from tickflow.llm import reports, toxicity

# Nonsense words used as placeholders for insults.
INSULTS = ["grumblewort", "snarfle", "blorg"]


def random_sentences(rng, count):
    return [
        corpus.random_text(rng, rng.randint(4, 12)) + rng.choice(".!?")
        for _ in range(count)
    ]


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, rng, as_if_large
):
    texts, toxic_sentences = [], []
    for doc_id in range(400):
        sentences = random_sentences(
            rng, 3_000 if doc_id in (300, 301) else rng.randint(1, 12)
        )
        toxic_sentences.append(
            [f"İİ {rng.choice(INSULTS).upper()}, {corpus.random_text(rng, 5)}!"]
            if doc_id % 5 == 0
            else []
        )
        sentences[len(sentences) // 2 : len(sentences) // 2] = toxic_sentences[-1]
        texts.append(rng.choice(" \n").join(sentences))
    labels = [(doc_id, len(toxic_sentences[doc_id])) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    docs_df = corpus.create_docs_df(spark, texts)
    model = toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored = corpus.collect_by_doc_id(
        toxicity.score_toxicity(docs_df, model), "score", "offending"
    )
    for text, expected, (score, offending) in list(zip(texts, toxic_sentences, scored))[
        300:
    ]:
        assert [span["sentence"] for span in offending] == expected
        assert (score >= 0.3) == bool(expected)
        assert all(
            text.encode()[span["start"] :].startswith(span["sentence"].encode())
            for span in offending
        )

    repeated_df = corpus.create_docs_df(spark, ["", "you blorg", "you blorg. " * 3])
    baseline_score, single_score, triple_score = corpus.collect_by_doc_id(
        toxicity.score_toxicity(repeated_df, model), "score"
    )
    assert 1 - triple_score == pytest.approx(
        (1 - single_score) ** 3 / (1 - baseline_score) ** 2
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    scored = (
        reports.toxicity_scores(spark, medium_dir)
        .toPandas()
        .merge(labels)
        .sort_values("doc_id")
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.6

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped = scored.assign(toxic=scored.toxic ^ scored.held_out)
    flipped[["doc_id", "toxic"]].astype("int64").to_parquet(
        tmp_path / "labels.parquet", index=False
    )
    rescored = (
        reports.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .merge(labels)
        .sort_values("doc_id")
    )
    assert all(map(math.isclose, rescored.score, scored.score))
