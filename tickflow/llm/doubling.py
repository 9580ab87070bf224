"""Corpus-wide deduplication of word windows using prefix doubling.

Every short window gets a 64-bit identifier, its *name*. A window can repeat only if both of its halves do, so each
level keeps the windows with duplicate names and derives the names of windows twice as long from those of their halves
(Karp, Miller and Rosenberg, 1972). This continues until no candidates remain. Only the first level reads the text.

The first level shuffles individual windows: by name to compare them, then by document to extend them. They are packed
into arrays, one row per input slice and bucket, because one Spark row per window would triple the shuffle size.

Each level remaps the names of repeated windows to the *place* (global position) of their first occurrence. Names in
a duplicated passage are then consecutive, so later levels shuffle one small row for a whole *run* of windows.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickflow.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    from_binary,
    group_keys,
    list_offsets,
    merge_spans,
    mix64,
    mask_outside_spans,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    sort_keys,
    to_binary,
    to_lists,
    to_structs,
)
from tickflow.llm.frames import (
    make_batch_udf,
    with_row_key,
    split_batches,
    store,
    restore_input_columns,
)
from tickflow.llm.texts import RollingHash, split_words
from tickflow.storage import release

_RESULTS = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_text string, "
    "longest_repeat long"
)
_PACKED = "bucket long, names binary, rows binary, starts binary, marks binary"
# A run is a sequence of windows in one document whose starts, places and names each increase by one. When a document
# repeats a run periodically, one row represents ``n_copies`` of it, starting ``period`` words apart.
_RUNS = "row long, start int, n_windows int, n_copies int, period int, place long, name long, mark byte"
_EXTENT = ("start", "n_windows", "n_copies", "period")
_SLICE_BYTES = 2**21
_WINDOWS_PER_BUCKET = 2**19
# A run's names stay within one block of 128, so all possible runs in a block total fewer windows than one bucket.
_BLOCK_BITS = 7
_LEAST_USUAL_WORD_BYTES = 5
# Duplicate status of a window: no duplicate seen yet, has a later duplicate, duplicates an earlier window, or does so
# within its input slice. The last kind uses the slice's first occurrence as its name until the global first is known.
_UNSEEN, _REPEATED, _LATER, _LATER_IN_SLICE = range(4)


class _Windows(NamedTuple):
    names: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    marks: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> "_Windows":
        return self._make(values[chosen] for values in self)

    def places(self) -> np.ndarray:
        """Return each window's row hash plus its start offset. The hash is halved to avoid bigint overflow."""
        return ((mix64(self.rows).view(np.int64) >> 1) + self.starts).view(np.uint64)


def _unpack_windows(packed: pa.Table) -> _Windows:
    field_types = zip(_Windows._fields, (np.uint64, np.int64, np.int32, np.uint8))
    return _Windows(
        *(
            from_binary(packed[name].combine_chunks(), dtype)[0]
            for name, dtype in field_types
        )
    )


def _pack_windows(
    windows: _Windows, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (keys >> 32) * np.uint64(n_buckets) >> 32
    order, offsets = group_keys(buckets)
    packed = {
        name: to_binary(values, offsets)
        for name, values in windows.take(order)._asdict().items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].view(np.int64), **packed}
    )


def _sort_by_text_position(windows: _Windows) -> _Windows:
    doc_indices = (
        pa.array(windows.rows).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    return windows.take(
        sort_keys(
            (doc_indices * (int(windows.starts.max()) + 1) + windows.starts).view(
                np.uint64
            )
        )[0]
    )


def _any_changes(*columns: np.ndarray) -> np.ndarray:
    return reduce(np.logical_or, map(changes, columns))


def _to_runs(windows: _Windows) -> pa.Table:
    """Run-length encode consecutive windows in array order, then collapse periodic copies of a run into one row."""
    is_run_start = _any_changes(
        windows.rows, windows.marks, windows.names >> _BLOCK_BITS
    )
    is_run_start[1:] |= (np.diff(windows.starts) != 1) | (np.diff(windows.names) != 1)
    offsets = run_offsets(is_run_start)
    sizes = np.int32(np.diff(offsets))
    order = np.lexsort((sizes, windows.names[is_run_start], windows.rows[is_run_start]))
    first_windows = windows.take(offsets[order])
    sizes = sizes[order]
    # A document's first copy of a run gets its own row, since only that copy can be the global first occurrence.
    is_first_copy = _any_changes(
        first_windows.rows, first_windows.marks, first_windows.names, sizes
    )
    periods = np.where(
        is_first_copy, 0, first_windows.starts - np.roll(first_windows.starts, 1)
    )
    group_starts = np.flatnonzero(is_first_copy | changes(periods))
    first_windows = first_windows.take(group_starts)
    runs = {
        "row": first_windows.rows,
        "start": first_windows.starts,
        "n_windows": sizes[group_starts],
        "n_copies": np.int32(np.diff(group_starts, append=len(sizes))),
        "period": periods[group_starts],
        "place": first_windows.places().view(np.int64),
        "name": first_windows.names.view(np.int64),
        "mark": first_windows.marks.view(np.int8),
    }
    return pa.table(runs)


def _expand_window_starts(
    start: np.ndarray, n_windows: np.ndarray, n_copies: np.ndarray, period: np.ndarray
) -> np.ndarray:
    copy_starts = np.repeat(start, n_copies) + concat_ranges(0, n_copies) * np.repeat(
        period, n_copies
    )
    return concat_ranges(copy_starts, np.repeat(n_windows, n_copies))


def _from_runs(runs: pa.Table) -> _Windows:
    start, n_windows, n_copies, period = (runs[column].to_numpy() for column in _EXTENT)
    starts = _expand_window_starts(start, n_windows, n_copies, period).astype(np.int32)
    names = concat_ranges(
        np.repeat(runs["name"].to_numpy(), n_copies), np.repeat(n_windows, n_copies)
    )
    rows, marks = (
        np.repeat(runs[column].to_numpy(), n_windows * n_copies)
        for column in ("row", "mark")
    )
    return _Windows(names.view(np.uint64), rows, starts, marks.view(np.uint8))


def _mark_duplicates(windows: _Windows) -> _Windows:
    """Mark windows with duplicate names: the first occurrence as ``_REPEATED`` and the rest as ``_LATER``.

    Each name is also replaced by the place of its first occurrence, which may be the window itself.
    """
    order, offsets = group_keys(windows.names)
    sizes = np.diff(offsets)
    repeated, sizes = (
        order[concat_ranges(offsets[:-1][sizes > 1], sizes[sizes > 1])],
        sizes[sizes > 1],
    )

    def is_minimum(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(
            np.minimum.reduceat(values, np.cumsum(sizes) - sizes), sizes
        )

    is_first = is_minimum(
        np.where(
            is_minimum(windows.rows[repeated]),
            windows.starts[repeated],
            np.iinfo(np.int32).max,
        )
    )
    names = windows.places()
    marks = windows.marks.copy()
    names[repeated] = np.repeat(names[repeated[is_first]], sizes)
    marks[repeated] = np.maximum(marks[repeated], _LATER - is_first)
    return windows._replace(names=names, marks=marks)


def _partition_candidates(
    names: np.ndarray, rows: np.ndarray, starts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition candidate windows into buckets by name.

    Only a name's first occurrence in each slice is partitioned by name. The rest are known duplicates and are
    partitioned by document instead, which avoids skew even when a third of the corpus shares a window.
    """
    windows = _mark_duplicates(
        _Windows(
            names, rows, starts.astype(np.int32), np.full(len(names), _UNSEEN, np.uint8)
        )
    )
    keys = names.copy()
    is_duplicate = windows.marks == _LATER
    keys[is_duplicate] = mix64(rows[is_duplicate])
    windows.marks[is_duplicate] = _LATER_IN_SLICE
    # First occurrences keep their hashes because they still have to be compared across slices.
    np.copyto(windows.names, names, where=~is_duplicate)
    return _pack_windows(windows, keys, n_buckets)


def _generate_initial_candidates(
    batches: Iterator[pa.RecordBatch],
    length: int,
    share: int,
    n_shares: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text", _SLICE_BYTES):
        words = split_words(docs["text"])
        starts, _ = words.windows(length)
        names = mix64(RollingHash(words.hashes()).of(starts, length))
        selected = np.flatnonzero(names.astype(np.uint16) % n_shares == share)
        starts = starts[selected]
        doc_indices = words.owners[starts]
        yield _partition_candidates(
            names[selected],
            docs["row"].to_numpy()[doc_indices],
            starts - words.offsets[doc_indices],
            n_buckets,
        )


def _extend_windows(windows: _Windows, step: int) -> _Windows:
    """Extend windows by ``step`` words where every sub-window is in the input, which must be in text order."""
    left = windows.take(slice(None, -step))
    right = windows.take(slice(step, None))
    # When both halves have consecutive names, their difference is constant, so the new names are consecutive too.
    names = left.names + mix64((right.names - left.names) * GOLDEN_RATIO_64)
    return left._replace(names=names).take(
        (left.rows == right.rows) & (left.starts + step == right.starts)
    )


def _generate_next_candidates(runs: pa.Table, step: int) -> pa.Table:
    """Generate the next level's candidate runs for one document bucket."""
    return _to_runs(_extend_windows(_sort_by_text_position(_from_runs(runs)), step))


def _filter_repeated_windows(packed: pa.Table, n_buckets: int) -> pa.Table:
    """Keep the repeated windows in one name bucket and rebucket them by document."""
    candidates = _unpack_windows(packed)
    windows = _mark_duplicates(candidates)
    np.copyto(
        windows.names, candidates.names, where=candidates.marks == _LATER_IN_SLICE
    )
    windows = windows.take(np.flatnonzero(windows.marks != _UNSEEN))
    return pa.table(_pack_windows(windows, mix64(windows.rows), n_buckets))


def _packed_to_runs(packed: pa.Table) -> pa.Table:
    """Convert the packed windows of one document bucket into runs."""
    return _to_runs(_sort_by_text_position(_unpack_windows(packed)))


def _find_first_occurrences(runs: pa.Table) -> pa.Table:
    """Return the first occurrence of each repeated name in a bucket of name blocks, with its name unchanged."""
    windows = _from_runs(runs)
    windows = windows._replace(marks=_mark_duplicates(windows).marks)
    return _to_runs(windows.take(np.flatnonzero(windows.marks == _REPEATED)))


def _compute_bucket_count(rows: DataFrame, n_windows: Column) -> int:
    return -(
        -(rows.agg(F.sum(n_windows).cast("long")).first()[0] or 0)
        // _WINDOWS_PER_BUCKET
    )


def _filter_repeated_candidates(candidates: DataFrame, n_buckets: int) -> DataFrame:
    return candidates.groupBy("bucket").applyInArrow(
        lambda packed: _filter_repeated_windows(packed, n_buckets), _PACKED
    )


def _group_into_runs(repeated_windows: DataFrame) -> DataFrame:
    return repeated_windows.groupBy("bucket").applyInArrow(_packed_to_runs, _RUNS)


def _block_id(name: Column) -> Column:
    return shiftright(name, _BLOCK_BITS)


def _group_by_bucket(runs: DataFrame, key: Column, n_buckets: int) -> GroupedData:
    bucket = pmod(xxhash64(key), lit(n_buckets)).alias("bucket")
    return runs.select(bucket, "row", *_EXTENT, "name", "mark").groupBy("bucket")


def _remap_run_names(
    runs: DataFrame, mapping: DataFrame, old: str, new: str
) -> DataFrame:
    """Remap run names from the ``old`` to the ``new`` ranges in ``mapping``, dropping unmatched parts of each run."""
    name = col("name")
    last_offset = col("n_windows") - 1
    last_old = col(old) + last_offset
    blocks = explode(sequence(_block_id(col(old)), _block_id(last_old)))
    ranges = mapping.select(blocks, old, last_old, new).toDF(
        "block", "first_old", "last_old", "first_new"
    )
    first = greatest(name, "first_old")
    last = least(name + last_offset, "last_old")
    # Use a sort-merge join, since both sides grow with the corpus. A block has at most one mapping per name.
    return runs.join(
        ranges.hint("merge"), (_block_id(name) == col("block")) & (first <= last)
    ).select(
        "row",
        (col("start") + (first - name)).cast("int").alias("start"),
        (last - first + 1).cast("int").alias("n_windows"),
        "n_copies",
        "period",
        (col("place") + (first - name)).alias("place"),
        (col("first_new") + (first - col("first_old"))).alias("name"),
    )


def _build_first_level(texts: DataFrame, length: int, passes: int) -> DataFrame:
    """Build the runs of repeated short windows. Every window is a candidate, so each pass handles one hash shard."""
    n_buckets = max(
        _compute_bucket_count(
            texts, octet_length("text") / (_LEAST_USUAL_WORD_BYTES * passes)
        ),
        1,
    )
    generate_candidates = partial(
        _generate_initial_candidates,
        length=length,
        n_shares=passes,
        n_buckets=n_buckets,
    )
    # A window's bucket depends on its input slice, so row order must be deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("row")
    shards = [
        sorted_texts.mapInArrow(partial(generate_candidates, share=shard), _PACKED)
        for shard in range(passes)
    ]
    filtered_shards = [
        store(_filter_repeated_candidates(candidates, n_buckets))
        for candidates in shards
    ]
    marked_runs = store(_group_into_runs(reduce(DataFrame.union, filtered_shards)))
    release(*filtered_shards)
    pending = col("mark") == _LATER_IN_SLICE
    resolved = marked_runs.filter(~pending).drop("mark")
    runs = store(
        resolved.unionByName(
            _remap_run_names(
                marked_runs.filter(pending), resolved, old="place", new="name"
            )
        )
    )
    release(marked_runs)
    return runs


def _build_next_level(runs: DataFrame, step: int, n_buckets: int) -> DataFrame:
    """Build the runs of repeated windows that are ``step`` words longer than those in ``runs``.

    Identical runs are pre-aggregated before comparison, so a passage shared by many documents does not cause skew.
    """
    by_document = _group_by_bucket(
        runs.withColumn("mark", lit(_UNSEEN).cast("byte")), col("row"), n_buckets
    )
    candidates = store(
        by_document.applyInArrow(
            lambda table: _generate_next_candidates(table, step), _RUNS
        )
    )
    mark = (
        when(F.sum("n_copies") > 1, _REPEATED)
        .otherwise(_UNSEEN)
        .cast("byte")
        .alias("mark")
    )
    aggregated = candidates.groupBy("name", "n_windows").agg(
        F.min(struct("row", "start")).alias("earliest"), mark
    )
    distinct_runs = aggregated.select(
        "*", "earliest.*", lit(1).alias("n_copies"), lit(0).alias("period")
    )
    by_block = _group_by_bucket(distinct_runs, _block_id(col("name")), n_buckets)
    next_runs = store(
        _remap_run_names(
            candidates,
            by_block.applyInArrow(_find_first_occurrences, _RUNS),
            old="name",
            new="place",
        )
    )
    release(candidates)
    return next_runs


def _iter_window_lengths(window_words: int) -> Iterator[int]:
    """Yield doubling window lengths, starting at half of ``window_words``. The halves overlap if it is odd.

    The first level shuffles every window regardless of length, so starting with shorter windows would save nothing.
    """
    if window_words > 1:
        yield -(-window_words // 2)
    yield from (window_words << doublings for doublings in count())


def _find_repeated_runs(
    texts: DataFrame, window_words: int, passes: int
) -> dict[int, DataFrame]:
    """Return materialized runs of repeated windows keyed by window length, up to the first length with no repeats."""
    runs = _build_first_level(texts, next(_iter_window_lengths(window_words)), passes)
    levels = {}
    for length, next_length in pairwise(_iter_window_lengths(window_words)):
        levels[length] = runs
        if not (
            n_buckets := _compute_bucket_count(runs, col("n_windows") * col("n_copies"))
        ):
            break
        runs = _build_next_level(runs, next_length - length, n_buckets)
    return levels


def _aggregate_runs_by_row(
    levels: dict[int, DataFrame], window_words: int
) -> DataFrame:
    """Return the ``longest`` repeated window length and the ``runs`` to remove for each document with repeats."""
    by_length = (
        runs.withColumn("length", lit(length).cast("long"))
        for length, runs in levels.items()
    )
    repeated = reduce(DataFrame.union, by_length).filter(col("length") >= window_words)
    longest = repeated.groupBy("row").agg(F.max("length").alias("longest"))
    duplicates = repeated.filter(
        (col("length") == window_words) & (col("name") != col("place"))
    )
    combined = longest.unionByName(
        duplicates.select("row", struct(*_EXTENT).alias("run")),
        allowMissingColumns=True,
    )
    return combined.groupBy("row").agg(
        collect_list("run").alias("runs"), F.max("longest").alias("longest")
    )


def _remove_runs(
    column: pa.Array, runs: pa.ListArray, longest: pa.Array, window_words: int
) -> list[np.ndarray | pa.Array]:
    words = split_words(column)
    run_starts, *extents = (values.to_numpy() for values in runs.flatten().flatten())
    # Leave a gap after each document so spans from adjacent documents are not merged.
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    duplicate_starts = np.sort(
        _expand_window_starts(
            run_starts + doc_offsets[offsets_to_parent_indices(list_offsets(runs))],
            *extents,
        )
    )
    starts, stops = merge_spans(duplicate_starts, duplicate_starts + window_words)
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_indices = offsets_to_parent_indices(span_offsets)
    spans = to_lists(
        to_structs(
            start=starts - doc_offsets[doc_indices],
            stop=stops - doc_offsets[doc_indices],
        ),
        span_offsets,
    )
    kept_words = words.select(
        mask_outside_spans(starts - doc_indices, stops - doc_indices, len(words.starts))
    )
    kept_text = pc.binary_join(to_lists(kept_words.strings(), kept_words.offsets), " ")
    return [
        words.counts,
        words.counts - kept_words.counts,
        spans,
        kept_text,
        longest.fill_null(0),
    ]


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 20, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by word offset, and are compared on the original input. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (word offsets), ``kept_text`` (joined with single spaces) and ``longest_repeat``
    (the largest length ``window_words * 2**k`` at which the document has a repeated window, or 0).
    Increasing ``passes`` reduces the first level's peak shuffle size without changing the result.

    Null text is treated as empty, text shorter than a window keeps all its words, and long text is searched in full.
    Null ids sort last and ties are broken by a hash of the text, so one of each set of duplicate rows keeps its words.
    Existing columns with the output names are replaced. Empty input gives an empty result.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be positive")
    rows = with_row_key(docs, _RESULTS)
    levels = _find_repeated_runs(
        rows.select("row", col("doc.text").alias("text")), window_words, passes
    )
    runs_by_row = store(_aggregate_runs_by_row(levels, window_words))
    release(*levels.values())
    remove_udf = make_batch_udf(
        _RESULTS, partial(_remove_runs, window_words=window_words)
    )
    return restore_input_columns(
        rows.join(runs_by_row, "row", "left"), remove_udf("doc.text", "runs", "longest")
    )
