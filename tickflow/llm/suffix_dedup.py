"""Exact substring deduplication: use suffix arrays to remove long byte strings that repeat in the corpus.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned by content. The *anchor*
of a window is its minimizer (the minimum hash of its n-grams), and a *segment* is a run of windows with the same
anchor. Equal windows have equal anchors, so each anchor's segments can be indexed independently without missing matches:

1. Segments are first shuffled as hashes. Those whose anchor occurs only once cannot contain a repeat and are dropped,
   and the rest are deduplicated and counted.
2. The remaining distinct segments are extracted from their texts, grouped by anchor and packed into blocks. Each
   block's Burrows-Wheeler transform identifies its repeated windows.
3. A skewed anchor, with too many distinct segments for one block, is repartitioned using longer n-grams. At the last
   level the n-grams are whole windows, so every group's size is eventually bounded.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    collect_list,
    concat,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    zip_with,
)

from tickflow.llm import bwt
from tickflow.llm.arrays import (
    changes,
    from_binary,
    list_offsets,
    merge_spans,
    mix64,
    lengths_to_offsets,
    mask_outside_spans,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
    to_structs,
)
from tickflow.llm.frames import (
    make_batch_udf,
    with_row_key,
    store,
    restore_input_columns,
)
from tickflow.llm.texts import sliding_uint64
from tickflow.storage import release

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
_SEGMENTS_SCHEMA = "segments array<struct<anchor: long, digest: long, start: int, n_windows: int, recurs: boolean>>"
_RUNS_SCHEMA = "runs array<struct<digest: long, first: int, count: int>>"
_SLICE_BYTES = 2**17
_MAX_LENGTH = 2**16
_INITIAL_GRAMS_PER_WINDOW = 6
# Each refinement divides (window - gram) by this factor, making segments about that many times finer.
_REFINEMENT = 4


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position."""
    size = min(gram, 8)
    hashes = mix64(
        sliding_uint64(data)[: max(len(data) - size + 1, 0)] << 8 * (8 - size)
    )
    while size < gram:
        step = min(size, gram - size)
        hashes = hashes[:-step] * (mix64(np.array([size])) | 1) + hashes[step:]
        size += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _split_segments(column: pa.Array, window: int, gram: int) -> list[pa.Array]:
    """Split each text into segments. ``recurs`` flags segments that contain their anchor n-gram more than once."""
    data, offsets = from_binary(column)
    grams_per_window = window - gram + 1
    gram_hashes = _hash_ngrams(data, gram)
    anchors = _sliding_minimum(gram_hashes, grams_per_window)
    window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(changes(anchors)), offsets, window_stops])
    )
    in_text = (
        boundaries[:-1]
        < window_stops[np.searchsorted(offsets, boundaries[:-1], side="right") - 1]
    )
    run_starts = boundaries[:-1][in_text]
    run_stops = boundaries[1:][in_text]
    n_segments = -((run_starts - run_stops) // grams_per_window)
    starts = np.repeat(run_starts, n_segments) + grams_per_window * concat_ranges(
        0, n_segments
    )
    n_windows = np.minimum(np.repeat(run_stops, n_segments) - starts, grams_per_window)

    n_grams = n_windows + grams_per_window - 1
    is_anchor = gram_hashes[concat_ranges(starts, n_grams)] == np.repeat(
        anchors[starts], n_grams
    )
    raw = data.tobytes()
    stops = starts + n_windows + window - 1
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    segment_offsets = np.searchsorted(starts, offsets)
    segments = to_structs(
        anchor=anchors[starts].view(np.int64),
        digest=np.array(digests, np.uint64).view(np.int64),
        start=starts - offsets[offsets_to_parent_indices(segment_offsets)],
        n_windows=n_windows,
        recurs=np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(n_grams))
        )
        > 1,
    )
    return [to_lists(segments, segment_offsets)]


def _index_block(
    column: pa.Array, segments: pa.ListArray, window: int
) -> list[pa.Array]:
    """Find the runs of repeated windows per anchor. Each row of ``column`` is one anchor's concatenated segments."""
    data, anchor_offsets = from_binary(column)
    digests, n_windows, copies = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    offsets = lengths_to_offsets(n_windows + window - 1)
    weights = np.zeros(len(data), np.uint8)
    weights[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        np.minimum(copies, 2), n_windows
    )
    repeat_starts = bwt.find_repeat_starts(data, weights, window)
    segment_ids = offsets_to_parent_indices(np.searchsorted(repeat_starts, offsets))
    run_bounds = run_offsets(
        changes(repeat_starts - np.arange(len(repeat_starts))) | changes(segment_ids)
    )
    run_starts = repeat_starts[run_bounds[:-1]]
    segment_ids = segment_ids[run_bounds[:-1]]
    runs = to_structs(
        digest=digests[segment_ids],
        first=run_starts - offsets[segment_ids],
        count=np.diff(run_bounds),
    )
    return [to_lists(runs, np.searchsorted(run_starts, anchor_offsets))]


def _find_candidate_locations(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Locate the segments whose anchor occurs more than once. Only these can contain a repeated window."""
    split_udf = make_batch_udf(
        _SEGMENTS_SCHEMA,
        partial(_split_segments, window=window, gram=gram),
        _SLICE_BYTES,
    )
    segmented = texts.select("source", "copies", split_udf("data").alias("cut"))
    locations = store(segmented.select("source", "copies", inline("cut.segments")))
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences")
    repeated_anchors = store(
        locations.groupBy("anchor")
        .agg(occurrences)
        .filter(col("occurrences") > 1)
        .select("anchor")
    )
    candidates = store(
        locations.drop("recurs").join(repeated_anchors, "anchor", "semi")
    )
    release(locations, repeated_anchors)
    return candidates


def _deduplicate_segments(
    texts: DataFrame, locations: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment's total ``copies`` and its bytes, read from the lowest source key containing it."""
    distinct = locations.groupBy("anchor", "digest", "n_windows").agg(
        F.sum("copies").alias("copies"),
        F.min("source").alias("source"),
        min_by("start", "source").alias("start"),
    )
    data = substring("data", col("start") + 1, col("n_windows") + (window - 1)).alias(
        "data"
    )
    with_text = texts.drop("copies").join(distinct, "source")
    return store(with_text.select("anchor", "digest", "n_windows", "copies", data))


def _find_runs_with_index(segments: DataFrame, window: int) -> DataFrame:
    members = collect_list(
        struct(struct("digest", "n_windows", "copies").alias("about"), "data")
    )
    by_anchor = segments.groupBy("anchor").agg(members.alias("members"))
    data = aggregate("members.data", lit(b""), lambda acc, x: concat(acc, x))
    index_udf = make_batch_udf(
        _RUNS_SCHEMA, partial(_index_block, window=window), 2 * _SLICE_BYTES
    )
    indexed = by_anchor.select(
        "anchor", index_udf(data, "members.about").alias("index")
    )
    return indexed.select("anchor", inline("index.runs"))


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Collect each source's non-overlapping runs into a sorted list, merging adjacent runs."""
    endpoints = runs.groupBy("source").agg(
        collect_list("first").alias("firsts"),
        collect_list(col("first") + col("count")).alias("stops"),
    )
    starts = sort_array(array_except("firsts", "stops"))
    stops = sort_array(array_except("stops", "firsts"))
    merged = zip_with(starts, stops, lambda start, stop: struct(start, stop - start))
    return endpoints.select(
        "source", merged.cast("array<struct<first: int, count: int>>").alias("runs")
    )


def _find_segment_runs(
    segments: DataFrame, window: int, gram: int, group_bytes: int
) -> DataFrame:
    """Find the runs of repeated windows in distinct segments, recursing with longer n-grams for skewed anchors."""
    if gram == window:
        return _find_runs_with_index(segments, window)
    sizes = segments.groupBy("anchor").agg(
        F.sum(col("n_windows") + (window - 1)).alias("size")
    )
    skewed_anchors = store(sizes.filter(col("size") > group_bytes).select("anchor"))
    if skewed_anchors.isEmpty():
        return _find_runs_with_index(segments, window)
    overflow = segments.join(skewed_anchors, "anchor", "semi").withColumn(
        "source", struct("anchor", "digest")
    )
    longer_gram = window - (window - gram) // _REFINEMENT
    overflow_runs = _find_repeated_windows(
        overflow.select("source", "data", "copies"), window, longer_gram, group_bytes
    )
    indexed_runs = _find_runs_with_index(
        segments.join(skewed_anchors, "anchor", "anti"), window
    )
    return indexed_runs.union(overflow_runs.select("source.*", inline("runs")))


def _find_repeated_windows(
    texts: DataFrame, window: int, gram: int, group_bytes: int
) -> DataFrame:
    """Return ``runs`` of repeated windows for each ``source`` that has any, given its ``data`` and ``copies`` count."""
    locations = _find_candidate_locations(texts, window, gram)
    segments = _deduplicate_segments(texts, locations, window)
    runs = store(_find_segment_runs(segments, window, gram, group_bytes))
    release(segments)
    return _merge_adjacent_runs(
        locations.join(runs, ["anchor", "digest"]).withColumn(
            "first", col("start") + col("first")
        )
    )


def _remove_runs(
    column: pa.Array, runs: pa.ListArray, window: int
) -> list[np.ndarray | pa.Array]:
    data, offsets = from_binary(column)
    run_starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
    # Leave a gap after each text so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    run_starts = (
        run_starts + padded_offsets[offsets_to_parent_indices(list_offsets(runs))]
    )
    starts, stops = merge_spans(run_starts, run_starts + counts + (window - 1))
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_ids = offsets_to_parent_indices(span_offsets)
    removed_before = lengths_to_offsets(stops - starts)[span_offsets]
    spans = to_lists(
        to_structs(
            start=starts - padded_offsets[text_ids],
            stop=stops - padded_offsets[text_ids],
        ),
        span_offsets,
    )
    kept_bytes = to_binary(
        data[mask_outside_spans(starts - text_ids, stops - text_ids, len(data))],
        offsets - removed_before,
    )
    return [np.diff(offsets), np.diff(removed_before), spans, kept_bytes]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, group_bytes: int = 2**17
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Matches are found in the original input and may overlap or lie
    within one text, but never cross text boundaries. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and
    the remaining ``kept_bytes``, which may start or end mid-character. ``group_bytes`` limits the bytes indexed per
    anchor and does not affect the result. Segments are considered equal if two independent 64-bit hashes match.

    Null texts are treated as empty, texts shorter than ``min_length`` are unchanged, and long texts are searched in
    full. Duplicate rows count as repeats, and ids, null or not, are ignored. Existing columns with the output names
    are overwritten. Empty input produces an empty result.
    """
    if not 0 < min_length <= _MAX_LENGTH or group_bytes > bwt.MAX_BYTES // 2:
        raise ValueError(
            f"min_length must be 1 to {_MAX_LENGTH}, and group_bytes at most {bwt.MAX_BYTES // 2}"
        )
    rows = with_row_key(docs, _RESULT_SCHEMA)
    data = col("doc.text").cast("binary")
    texts = rows.select(
        col("row").alias("source"), data.alias("data"), lit(1).alias("copies")
    )
    gram = -(-min_length // _INITIAL_GRAMS_PER_WINDOW)
    runs_by_row = _find_repeated_windows(
        texts, min_length, gram, group_bytes
    ).withColumnRenamed("source", "row")
    remove_udf = make_batch_udf(
        _RESULT_SCHEMA, partial(_remove_runs, window=min_length)
    )
    return restore_input_columns(
        rows.join(runs_by_row, "row", "left"), remove_udf(data, "runs")
    )
