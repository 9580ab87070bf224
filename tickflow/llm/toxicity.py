"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Labels exist only at document level. Each sentence gets a logistic score from its cues (selected word and stem
features), the scores are pooled with noisy-or, and the weights are trained end to end (Viola, Platt and Zhang, 2005).
A single toxic sentence therefore flags a document of any length, and the sentence scores locate the toxic content.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    make_valid_utf8,
    xxhash64,
)

from tickflow.llm.arrays import (
    HashSet,
    changes,
    from_lists,
    group_keys,
    mix64,
    offsets_to_parent_indices,
    to_lists,
    to_structs,
)
from tickflow.llm.frames import with_struct_fields, make_batch_udf, split_batches, store
from tickflow.llm.texts import (
    NEWLINE,
    SPACE,
    Spans,
    split_at_breaks,
    split_terms,
    to_newline_terminated_bytes,
)
from tickflow.storage import release

_RESULT_SCHEMA = "score double, n_sentences long, offending array<struct<start: long, sentence: string, score: double>>"
_BAG_SCHEMA = "n_sentences long, sentences array<int>, cues array<int>"
_FEATURE_COUNT_SCHEMA = "feature long, n_texts long, n_toxic long"
# Word prefixes of these lengths are features alongside the full word, so that inflected forms share evidence.
_STEM_BYTES = (4, 6)
_COUNT_BATCH_BYTES = 2**22
# Cue selection thresholds: minimum number of toxic texts, and minimum ratio of toxic to clean document frequency.
_MIN_TOXIC_TEXTS, _MIN_LIFT = 2, 3
# Noisy-or leak term: the hazard of a toxic label that no sentence explains.
_LEAK_HAZARD = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_labelled`` caps the number of labelled documents, sampled by id hash. ``max_cues`` caps the number of
    features. ``penalties`` are L1 regularization strengths in nats per unit of weight: a high penalty selects the cues,
    then a low one refits them with little shrinkage. Each stage runs for ``steps`` steps.
    """

    max_labelled: int = 20_000
    max_cues: int = 4096
    penalties: tuple[float, ...] = (1.0, 0.1)
    steps: int = 300
    step_size: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus the ``weights`` of the ``cues`` (sorted feature hashes) it contains."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def _is_sentence_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of newlines and of spaces that follow a full stop, question mark or exclamation mark."""
    is_boundary = data == NEWLINE
    prev_bytes = data[:-1]
    is_boundary[1:] |= (data[1:] == SPACE) & (
        (prev_bytes == ord(".")) | (prev_bytes == ord("?")) | (prev_bytes == ord("!"))
    )
    return is_boundary


def _hash_features(terms: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the source word index of each hash."""
    hashes = [terms.hashes()]
    word_ids = [np.arange(len(terms.starts))]
    for size in _STEM_BYTES:
        word_ids.append(np.flatnonzero(terms.stops - terms.starts >= size))
        starts = terms.starts[word_ids[-1]]
        hashes.append(
            mix64(replace(terms, starts=starts, stops=starts + size).hashes())
        )
    return np.concatenate(hashes), np.concatenate(word_ids)


def _find_cues(column: pa.Array, cues: HashSet) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the sentences containing a word, and the sorted, distinct (sentence, cue) index pairs of all matches."""
    data, text_offsets = to_newline_terminated_bytes(column)
    sentences = split_at_breaks(data, text_offsets, _is_sentence_boundary(data))
    terms = split_terms(column)
    # Lowercasing can change a text's byte length but not its sentence count, so sentence indices still align.
    first_words = np.searchsorted(
        terms.starts, np.append(0, np.flatnonzero(_is_sentence_boundary(terms.data)))
    )
    has_word = np.diff(first_words) > 0
    hashes, word_ids = _hash_features(terms)
    matches, cue_ids = cues.find(hashes)
    sentence_ids = (
        np.searchsorted(first_words[:-1][has_word], word_ids[matches], side="right") - 1
    )
    stride = max(len(cues.hashes), 1)
    return sentences.select(has_word), *np.divmod(
        np.unique(sentence_ids * stride + cue_ids), stride
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        terms = split_terms(docs["text"])
        hashes, word_ids = _hash_features(terms)
        order, group_offsets = group_keys(hashes)
        text_ids = terms.owners[word_ids[order]]
        is_new = changes(text_ids)
        is_new[group_offsets[:-1]] = True
        n_texts = np.add.reduceat(is_new, group_offsets[:-1], dtype=np.int64)
        n_toxic = np.add.reduceat(
            is_new * docs["label"].to_numpy()[text_ids],
            group_offsets[:-1],
            dtype=np.int64,
        )
        features = hashes[order[group_offsets[:-1]]].view(np.int64)
        yield pa.record_batch(
            {"feature": features, "n_texts": n_texts, "n_toxic": n_toxic}
        )


def _select_cues(sample: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most associated with toxic texts, and their evidence scores."""
    n_texts, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    counts = (
        sample.mapInArrow(_count_features, _FEATURE_COUNT_SCHEMA)
        .groupBy("feature")
        .sum("n_texts", "n_toxic")
    )
    toxic_count = col("sum(n_toxic)")
    clean_count = col("sum(n_texts)") - col("sum(n_toxic)")
    lift = (toxic_count / (n_toxic + 1)) / (
        (clean_count + 0.5) / (n_texts - n_toxic + 1)
    )
    candidates = counts.filter((toxic_count >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
    ranked = candidates.select(
        "feature", (toxic_count * log(lift)).alias("evidence")
    ).orderBy(desc("evidence"), "feature")
    top_features = ranked.limit(max_cues).toArrow()
    cues = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(cues), top_features["evidence"].to_numpy()[np.argsort(cues)]


def _build_bags(column: pa.Array, cues: HashSet) -> list[np.ndarray | pa.Array]:
    sentences, sentence_ids, cue_ids = _find_cues(column, cues)
    match_offsets = np.searchsorted(sentence_ids, sentences.offsets)
    local_sentence_ids = (
        sentence_ids - sentences.offsets[offsets_to_parent_indices(match_offsets)]
    )
    return [
        sentences.counts,
        to_lists(local_sentence_ids, match_offsets),
        to_lists(cue_ids, match_offsets),
    ]


def _hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)`` (softplus). Hazards are additive under noisy-or."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Run Adam, constraining all parameters except the last to be non-negative."""
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, config.steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        params = params - config.step_size * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _fit_noisy_or(
    bags: pa.Table, evidence: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by maximising the L1-penalised likelihood of the labels."""
    labels = bags["label"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    (local_sentence_ids, offsets), (cue_ids, _) = (
        from_lists(bags[name].combine_chunks()) for name in ("sentences", "cues")
    )
    is_new_sentence = changes(local_sentence_ids) | changes(
        offsets_to_parent_indices(offsets)
    )
    sentence_ids = np.cumsum(is_new_sentence) - 1
    text_ids = offsets_to_parent_indices(offsets)[is_new_sentence]
    n_without_cues = n_sentences - np.bincount(text_ids, minlength=len(labels))

    def compute_gradient(
        params: np.ndarray, penalty: float, active_mask: np.ndarray
    ) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        hazards = _hazard(bias + np.bincount(sentence_ids, weights[cue_ids]))
        doc_hazards = (
            _LEAK_HAZARD
            + n_without_cues * _hazard(bias)
            + np.bincount(text_ids, hazards, len(labels))
        )
        hazard_grad = 1 - labels / _hazard_to_probability(doc_hazards)
        logit_grad = hazard_grad[text_ids] * _hazard_to_probability(hazards)
        bias_grad = (
            logit_grad.sum()
            + hazard_grad @ n_without_cues * _hazard_to_probability(_hazard(bias))
        )
        return np.append(
            active_mask
            * (np.bincount(cue_ids, logit_grad[sentence_ids], len(weights)) + penalty),
            bias_grad,
        )

    # Give well-supported cues larger initial weights, so that they explain a label before incidental words can.
    params = np.append(np.log1p(evidence), np.log(_LEAK_HAZARD))
    for penalty in config.penalties:
        params = _optimize_adam(
            partial(compute_gradient, penalty=penalty, active_mask=params[:-1] > 0),
            params,
            config,
        )
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Spark counts the sample's features, selects the cues and reduces each text to per-sentence cue indices, so the texts
    are never collected to the driver. Labels with a null id or value are ignored, and conflicting labels resolve to
    toxic. Rows are deduplicated by id, keeping the maximum text. Without toxic examples, the model has no cues.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labelled
    )
    labelled = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = store(labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
    cues, evidence = _select_cues(sample, config.max_cues)
    bags = with_struct_fields(
        sample,
        _BAG_SCHEMA,
        make_batch_udf(_BAG_SCHEMA, partial(_build_bags, cues=HashSet(cues)))("text"),
    )
    weights, bias = _fit_noisy_or(
        bags.drop("text").toArrow().sort_by("doc_id"), evidence, config
    )
    release(sample)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def _score_texts(
    column: pa.Array, model: ToxicityModel, cues: HashSet, threshold: float
) -> list[np.ndarray | pa.Array]:
    sentences, sentence_ids, cue_ids = _find_cues(column, cues)
    hazards = _hazard(
        model.bias
        + np.bincount(sentence_ids, model.weights[cue_ids], len(sentences.starts))
    )
    scores = _hazard_to_probability(hazards)
    offending = sentences.select(scores >= threshold)
    starts = offending.starts - to_newline_terminated_bytes(column)[1][offending.owners]
    offending_structs = to_structs(
        start=starts, sentence=offending.strings(), score=scores[scores >= threshold]
    )
    doc_hazards = np.bincount(sentences.owners, hazards, len(column))
    return [
        _hazard_to_probability(_LEAK_HAZARD + doc_hazards),
        sentences.counts,
        to_lists(offending_structs, offending.offsets),
    ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add each text's ``score`` (the noisy-or of its sentence scores), ``n_sentences`` and ``offending`` sentences.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with its ``start`` byte offset. Null
    or empty texts have no sentences and score 0.001, and long texts are scored in full. Only ``text`` is read, so null
    ids and duplicate rows are scored normally, and identical texts get the same score. Existing columns with the
    output names are overwritten. Empty input produces an empty result.
    """
    score_fn = partial(
        _score_texts,
        model=model,
        cues=HashSet(model.cues),
        threshold=sentence_threshold,
    )
    return with_struct_fields(
        docs,
        _RESULT_SCHEMA,
        make_batch_udf(_RESULT_SCHEMA, score_fn)(make_valid_utf8("text")),
    )
