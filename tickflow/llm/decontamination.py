"""Benchmark contamination detection by exact or fuzzy matching on word-level edit distance.

The benchmark is indexed in size-limited blocks, each of which is broadcast for one pass over the documents.
Document text is never shuffled. Each pass runs these steps for every item window length:

1. Filter out windows that share too few q-grams with the items to be within the edit limit. This filter has no
   false negatives.
2. Embed the remaining candidates with CGK walks and look up their sampled signatures in the item index.
3. Verify each collision by computing the exact edit distance between the item and the text around the window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickflow.llm import cgk
from tickflow.llm.arrays import (
    HashSet,
    changes,
    group_keys,
    merge_spans,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from tickflow.llm.frames import (
    BatchCompute,
    field_names,
    broadcast_with_worker_cache,
    store,
    make_task_udf,
    restore_input_columns,
)
from tickflow.llm.texts import RollingHash, Spans, split_terms
from tickflow.storage import release

_MATCHES_TYPE = "array<struct<start: long, stop: long, item_id: long, whole_item: boolean, edits: long>>"
_RESULT_SCHEMA = f"contaminated boolean, matches {_MATCHES_TYPE}"
# Longer items are split into chunks. In any match, at least one chunk is within its share of the edit budget.
_MAX_WINDOW_LENGTH = 64
_WINDOWS_PER_STEP = 512
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that define a contamination match.

    A document span matches an item if at most ``max_edit_percent`` of the item's words must be replaced, inserted or
    deleted. Exact copies are always found; copies at the edit limit are found with a probability of about ``recall``.
    Items shorter than ``min_item_words`` are skipped as too common to indicate contamination. Lines with at least
    ``min_line_words`` words are also matched on their own, since a question may be quoted without its answers;
    ``None`` disables line matching.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    min_item_words: int = 6
    min_line_words: int | None = 13

    def max_edits(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.max_edit_percent // 100

    def shared_grams(self, length: int, gram: int) -> int:
        """Return the minimum q-gram overlap of an item and a match: each edit affects at most q (Ukkonen, 1992)."""
        return length - gram + 1 - gram * self.max_edits(length)


def _extract_padded_windows(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Return one row of ``length`` symbols per start position, zero-padded from its stop position."""
    positions = starts[:, None] + np.arange(length)
    return symbols.take(positions, mode="clip") * (positions < stops[:, None])


class _SignatureTable:
    """Signature lookup table for all item windows of one length."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, length: int, rules: MatchRules
    ):
        self._walks = cgk.calibrate_walks(length, rules.max_edits(length), rules.recall)
        signatures = self._walks.signatures(
            _extract_padded_windows(symbols, starts, starts + length, length)
        ).ravel()
        order, self._offsets = group_keys(signatures)
        self._signatures = HashSet(signatures[order[self._offsets[:-1]]])
        self._starts = starts[order % len(starts)]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``windows`` row index and the item window start for each signature collision."""
        found, entries = self._signatures.find(self._walks.signatures(windows).ravel())
        sizes = self._offsets[entries + 1] - self._offsets[entries]
        return (
            np.repeat(found % len(windows), sizes),
            self._starts[concat_ranges(self._offsets[entries], sizes)],
        )


class ItemIndex:
    """Search index over a block of benchmark items. A *passage* is a whole item or one of its long lines."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rules: MatchRules):
        lines = pc.split_pattern(texts, "\n")
        item_indices = np.append(
            np.arange(len(texts)), lines.value_parent_indices().to_numpy()
        )
        terms = split_terms(pa.concat_arrays([texts, lines.flatten()]))
        is_whole_item = np.arange(len(item_indices)) < len(texts)
        counts = terms.counts
        is_long_line = (counts >= (rules.min_line_words or np.inf)) & (
            counts < counts[item_indices]
        )
        passages = np.flatnonzero(
            (counts >= max(rules.min_item_words, 1)) & (is_whole_item | is_long_line)
        )
        self._matching = rules
        self._item_ids = item_ids.take(item_indices)
        self._whole = is_whole_item
        self._symbols = terms.hashes()
        self._offsets = terms.offsets

        n_chunks = -(-counts[passages] // _MAX_WINDOW_LENGTH)
        parents = np.repeat(passages, n_chunks)
        chunk = concat_ranges(0, n_chunks)
        total = np.repeat(n_chunks, n_chunks)
        starts, stops = (
            terms.offsets[parents] + counts[parents] * bound // total
            for bound in (chunk, chunk + 1)
        )
        by_length = {
            length: starts[stops - starts == length]
            for length in np.unique(stops - starts).tolist()
        }
        self._tables = {
            n: _SignatureTable(self._symbols, offsets, n, rules)
            for n, offsets in by_length.items()
        }
        self._gram = max(
            q for q in (1, 2, 3) if all(rules.shared_grams(n, q) > 0 for n in by_length)
        )
        self._index_grams(starts, stops - starts)

    def _index_grams(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Index each q-gram with a bitmask of the window lengths it occurs in."""
        n_grams = lengths - self._gram + 1
        grams = RollingHash(self._symbols).of(
            concat_ranges(starts, n_grams), self._gram
        )
        length_bits = np.repeat(
            np.uint64(1) << (lengths - 1).astype(np.uint64), n_grams
        )
        order, offsets = group_keys(grams)
        self._grams = HashSet(grams[order[offsets[:-1]]])
        self._gram_lengths = np.bitwise_or.reduceat(length_bits[order], offsets[:-1])

    def _candidates(
        self, terms: Spans, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(length, starts)`` batches of windows that pass the q-gram count filter."""
        positions, _ = terms.windows(self._gram)
        found, entries = self._grams.find(
            RollingHash(symbols).of(positions, self._gram)
        )
        hits = positions[found]
        length_masks = self._gram_lengths[entries]
        text_starts = terms.offsets[
            np.searchsorted(terms.offsets, hits, side="right") - 1
        ]
        for length in self._tables:
            hit_indices = np.flatnonzero(length_masks & np.uint64(1 << length - 1))
            last = hit_indices[self._matching.shared_grams(length, self._gram) - 1 :]
            max_offset = length + self._matching.max_edits(length) - self._gram
            earliest = np.maximum(hits[last] - max_offset, text_starts[last])
            latest = hits[hit_indices[: len(last)]]
            lows, highs = merge_spans(
                earliest[earliest <= latest],
                latest[earliest <= latest] + cgk.NEIGHBOURS + 1,
            )
            starts = concat_ranges(lows, np.minimum(highs, len(symbols)) - lows)
            for offset in range(0, len(starts), _WINDOWS_PER_STEP):
                yield length, starts[offset : offset + _WINDOWS_PER_STEP]

    def _suspects(self, terms: Spans, symbols: np.ndarray) -> np.ndarray:
        """Return signature collisions as sorted, distinct rows of (text index, passage index, estimated start word)."""
        collisions = [np.empty((0, 3), np.int64)]
        for length, starts in self._candidates(terms, symbols):
            text_indices = np.searchsorted(terms.offsets, starts, side="right") - 1
            windows = _extract_padded_windows(
                symbols, starts, terms.offsets[text_indices + 1], length
            )
            hits, item_starts = self._tables[length].collisions(windows)
            item_starts, hits = np.divmod(
                np.unique(item_starts * len(starts) + hits), len(starts)
            )
            passages = np.searchsorted(self._offsets, item_starts, side="right") - 1
            approx_starts = (
                starts[hits]
                - terms.offsets[text_indices[hits]]
                - (item_starts - self._offsets[passages])
            )
            collisions.append(
                np.column_stack([text_indices[hits], passages, approx_starts])
            )
        return np.unique(np.vstack(collisions), axis=0)

    def _verified(
        self, words: np.ndarray, passage: int, approx_starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, edits)`` for the best match in each candidate span, if it is within the edit limit."""
        pattern = self._symbols[self._offsets[passage] : self._offsets[passage + 1]]
        max_edits = self._matching.max_edits(len(pattern))
        slack = max_edits + cgk.NEIGHBOURS
        for low, high in zip(
            *merge_spans(
                np.maximum(approx_starts - slack, 0),
                approx_starts + len(pattern) + slack,
            )
        ):
            edits, start, stop = cgk.find_best_alignment(pattern, words[low:high])
            if edits <= max_edits:
                yield low + start, low + stop, edits

    def search(self, column: pa.Array) -> pa.ListArray:
        """Return the list of matches for each text."""
        terms = split_terms(column)
        symbols, rows = terms.hashes(), []
        text_indices, passages, approx_starts = self._suspects(terms, symbols).T
        pair_offsets = run_offsets(changes(text_indices) | changes(passages))
        for low, high in zip(pair_offsets, pair_offsets[1:]):
            text_index, passage = text_indices[low], passages[low]
            words = symbols[terms.offsets[text_index] : terms.offsets[text_index + 1]]
            rows += [
                (text_index, passage, *match)
                for match in self._verified(words, passage, approx_starts[low:high])
            ]
        text_indices, passages, starts, stops, edits = (
            np.array(rows, np.int64).reshape(-1, 5).T.copy()
        )
        item_ids = self._item_ids.take(passages)
        is_whole_item = self._whole[passages]
        matches = to_structs(
            start=starts,
            stop=stops,
            item_id=item_ids,
            whole_item=is_whole_item,
            edits=edits,
        )
        return to_lists(
            matches, np.searchsorted(text_indices, np.arange(len(column) + 1))
        )


def _make_searcher(pickled_index: bytes) -> BatchCompute:
    index = cloudpickle.loads(pickled_index)
    return lambda texts: [index.search(texts)]


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of about ``block_bytes`` of text."""
    distinct_items = items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    n_blocks = -(
        -(items.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_index in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        yield distinct_items.filter(in_block & (col("text") != "")).toArrow()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Search documents for ``items`` (``item_id``, ``text``) and add ``contaminated`` and ``matches`` columns.

    Text is tokenized into lowercase alphanumeric words. Each match has ``start`` and ``stop`` word offsets, the
    ``item_id``, a ``whole_item`` flag (false for a line match) and the exact number of ``edits``. When overlapping
    spans tie, the first is returned. ``block_bytes`` limits the size of the items broadcast in each pass.

    Null or empty documents are never contaminated, and null or empty items match nothing. Neither is truncated.
    Items are deduplicated. Only the ``text`` column of ``docs`` is read, so rows with null ids and duplicate rows are
    searched normally. Existing columns with the output names are replaced. Empty ``docs`` gives an empty result, and
    empty ``items`` leaves every document uncontaminated.
    """
    if not 0 <= rules.max_edit_percent < 100:
        raise ValueError("max_edit_percent must be between 0 and 99")
    empty_matches = array().cast(_MATCHES_TYPE).alias("matches")
    df = docs.drop(*field_names(_RESULT_SCHEMA)).select(
        struct("*").alias("doc"), empty_matches
    )
    materialized_df = df
    for block_index, block in enumerate(_iter_item_blocks(items, block_bytes)):
        if block_index:
            # Materialize between passes so a task does not hold every block's index in memory at once.
            df = store(df)
            release(materialized_df)
            materialized_df = df
        index = ItemIndex(*(column.combine_chunks() for column in block.columns), rules)
        get_searcher = broadcast_with_worker_cache(
            docs.sparkSession, _make_searcher, cloudpickle.dumps(index)
        )
        search_udf = make_task_udf(
            f"matches {_MATCHES_TYPE}", get_searcher, _SLICE_BYTES
        )
        df = df.withColumn(
            "matches",
            concat("matches", search_udf(make_valid_utf8("doc.text"))["matches"]),
        )
    contaminated = (size("matches") > 0).alias("contaminated")
    return restore_input_columns(
        df, struct(contaminated, sort_array("matches").alias("matches"))
    )
