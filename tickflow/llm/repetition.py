"""Quality filters based on repetition within a document.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher"
(2021), appendix A. Each document is evaluated independently, so no shuffle is needed.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from tickflow.llm.arrays import (
    group_keys,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from tickflow.llm.frames import with_struct_fields, make_batch_udf
from tickflow.llm.texts import (
    RollingHash,
    Spans,
    is_continuation,
    split_lines,
    split_words,
)

# The characters counted as symbols.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, "
    "n_repeat_words long, dup_ngram_chars map<int, long>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text as too short or too repetitive.

    The base rule requires ``min_words`` words, of which at most ``max_repeat_percent`` may fall in windows of
    ``repeat_window`` words that occur more than once. The other limits are fractions of all word characters: those
    in duplicates of an earlier line and, for each n, those in n-grams that occur more than once. Ordinary prose
    repeats short n-grams, so their limits are higher.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_dup_line_share: float = 0.2
    max_dup_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 4: 0.45, 6: 0.3, 10: 0.25}
    )


def _find_repeated_ngrams(
    words: Spans, text_ids: np.ndarray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the start indices of n-grams repeated within a text. ``lengths`` must be ascending."""
    hasher = RollingHash(words.hashes())
    salts = mix64(np.arange(len(words.counts)))
    starts, _ = words.windows(lengths[0])
    for length in lengths:
        # An n-gram can only repeat if its prefix does, so only check the matches from the previous length.
        starts = starts[starts + length <= words.offsets[text_ids[starts] + 1]]
        order, group_offsets = group_keys(
            hasher.of(starts, length) + salts[text_ids[starts]]
        )
        sizes = np.diff(group_offsets)
        starts = np.sort(
            starts[
                order[concat_ranges(group_offsets[:-1][sizes > 1], sizes[sizes > 1])]
            ]
        )
        yield length, starts


def _find_duplicate_lines(lines: Spans) -> Spans:
    """Return the lines that duplicate an earlier line in the same text."""
    order, group_offsets = group_keys(lines.hashes() + mix64(lines.owners))
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[group_offsets[:-1]]] = False
    return lines.select(is_duplicate)


def _compute_metrics(
    column: pa.Array, repeat_window: int, ngram_lengths: list[int]
) -> list[np.ndarray | pa.Array]:
    words = split_words(column)
    text_ids, n_texts = words.owners, len(column)
    char_cumsum = lengths_to_offsets(
        words.stops - words.starts - words.count_inside(is_continuation(words.data))
    )
    symbol_cumsum = lengths_to_offsets(
        words.count_inside(
            reduce(operator.or_, (words.data == byte for byte in SYMBOLS))
        )
    )

    def sum_by_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, n_texts).astype(np.int64)

    covered_words, covered_chars = {}, {}
    for length, starts in _find_repeated_ngrams(
        words, text_ids, sorted({repeat_window, *ngram_lengths})
    ):
        stops = np.minimum(starts + length, np.append(starts[1:], len(text_ids)))
        covered_words[length] = sum_by_text(text_ids[starts], stops - starts)
        covered_chars[length] = sum_by_text(
            text_ids[starts], char_cumsum[stops] - char_cumsum[starts]
        )

    dup_lines = _find_duplicate_lines(split_lines(column))
    word_starts, word_stops = np.searchsorted(
        words.starts, [dup_lines.starts, dup_lines.stops]
    )
    chars_by_length = np.array(
        [covered_chars[length] for length in ngram_lengths], np.int64
    ).T.ravel()
    entries = to_lists(chars_by_length, np.arange(n_texts + 1) * len(ngram_lengths))
    return [
        words.counts,
        np.diff(char_cumsum[words.offsets]),
        np.diff(symbol_cumsum[words.offsets]),
        sum_by_text(dup_lines.owners, word_stops > word_starts),
        sum_by_text(
            dup_lines.owners, char_cumsum[word_stops] - char_cumsum[word_starts]
        ),
        covered_words[repeat_window],
        pa.MapArray.from_arrays(
            entries.offsets, np.tile(np.int32(ngram_lengths), n_texts), entries.values
        ),
    ]


def _build_failure_conditions(rules: RepetitionRules) -> dict[str, Column]:
    word_chars = col("word_chars")
    failures = {
        "too_short": col("n_words") < rules.min_words,
        "repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
        "dup_lines": col("dup_line_chars") > rules.max_dup_line_share * word_chars,
    }
    for length, max_share in rules.max_dup_ngram_shares.items():
        failures[f"dup_{length}grams"] = (
            col("dup_ngram_chars")[length] > max_share * word_chars
        )
    return failures


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute duplicate n-gram and line metrics for each text, and flag whether it passes the rules.

    Words are split on ASCII whitespace, and characters are the code points in words. The added columns are:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines`` and ``dup_line_chars``, for non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``dup_ngram_chars`` (keyed by n), for repeated n-grams, including the first occurrence;
    - ``base_failed``, ``kept`` and ``failed_rules`` (an array of rule names).

    A null or empty text has all-zero metrics and fails as too short. Long texts are not truncated, and a text exactly
    at a threshold is kept. Only ``text`` is read, so null ids and duplicate rows get no special handling. Existing
    columns with the output names are replaced, and empty input gives an empty result.
    """
    lengths = sorted(rules.max_dup_ngram_shares)
    metrics_udf = make_batch_udf(
        _METRICS_SCHEMA,
        partial(
            _compute_metrics, repeat_window=rules.repeat_window, ngram_lengths=lengths
        ),
    )
    failures = _build_failure_conditions(rules)
    result_columns = {
        "base_failed": failures["too_short"] | failures["repeat_words"],
        "kept": ~reduce(operator.or_, failures.values()),
        "failed_rules": array_compact(
            array(*(when(condition, name) for name, condition in failures.items()))
        ),
    }
    return with_struct_fields(docs, _METRICS_SCHEMA, metrics_udf("text")).withColumns(
        result_columns
    )
