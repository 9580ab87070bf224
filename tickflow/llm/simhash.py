"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated, then sharded so that any two within the Hamming radius share at least one shard
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each shard is indexed by one or more BK-trees of
bounded size, which are joined to the shard's probes. Matching pairs are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickflow.llm import bk_trees
from tickflow.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_lists,
)
from tickflow.llm.frames import (
    with_struct_fields,
    make_batch_udf,
    with_row_key,
    get_row_sizes,
    slice_by_size,
    store,
    restore_input_columns,
)
from tickflow.llm.texts import SPACE, is_space, split_words
from tickflow.operators.graphs import connected_components
from tickflow.storage import release

SEED = 42

_RESULT_SCHEMA = "fingerprint long, component_id long, is_representative boolean"
_EDGES_SCHEMA = "parents array<int>, distances array<byte>"
_NODE_BYTES, _TREE_BYTES = 13, 128
_COMPARISONS_PER_STEP = 2**20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _hash_shingles(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle (words joined by a single space) and the shingle count per text."""
    words = split_words(pc.ascii_lower(column))
    keep_mask = ~is_space(words.data)
    keep_mask[words.stops] = True
    normalised = words.data[keep_mask]
    word_offsets = lengths_to_offsets(words.stops - words.starts + 1)
    normalised[word_offsets[1:] - 1] = SPACE
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_offsets[first_words]
    stops = word_offsets[first_words + np.repeat(lengths, n_shingles)] - 1
    text_bytes = normalised.tobytes()
    shingles = (
        text_bytes[start:stop]
        for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(first_words),
        ),
        n_shingles,
    )


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, n_shingles = _hash_shingles(column, shingle_words)
    bin_offsets = np.repeat(256 * np.arange(len(column)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(column)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [
        np.packbits(majority_bits, axis=1, bitorder="little").view(np.int64).ravel()
    ]


def build_shard_masks(n_fingerprints: int, radius: int, tree_size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The bits are split into blocks, and each mask omits ``radius`` blocks. More blocks give more and longer
    masks; this uses the fewest for which uniformly distributed fingerprints fill at most one tree per shard.
    """
    n_blocks = radius + 1
    while n_blocks < 64 and n_fingerprints > tree_size * 2 ** (
        64 * (n_blocks - radius) / n_blocks
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, n_blocks - radius)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_trees(members: pa.ListArray) -> list[pa.Array]:
    nodes, offsets = from_lists(members)
    return [
        to_lists(values, offsets) for values in bk_trees.build_trees(nodes, offsets)
    ]


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build each shard's BK-trees, one per row. Oversized shards are hash-partitioned in proportion to their size."""
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_shard_masks(fingerprints.count(), radius, tree_size)
        )
    )
    fingerprint = col("fingerprint")
    sharded = fingerprints.select(fingerprint, explode(masks).alias("mask")).select(
        fingerprint,
        xxhash64("mask", fingerprint.bitwiseAND(col("mask"))).alias("shard"),
    )
    n_parts = ceil(count("*") / tree_size).alias("n_parts")
    oversized_shards = store(
        sharded.groupBy("shard").agg(n_parts).filter(col("n_parts") > 1)
    )
    part = pmod(xxhash64(fingerprint), coalesce("n_parts", lit(1))).alias("part")
    parts = sharded.join(oversized_shards, "shard", "left").groupBy(
        "shard", "n_parts", part
    )
    members = parts.agg(sort_array(collect_list(fingerprint)).alias("nodes"))
    candidates = members.filter((size("nodes") > 1) | col("n_parts").isNotNull()).drop(
        "n_parts"
    )
    trees = store(
        with_struct_fields(
            candidates,
            _EDGES_SCHEMA,
            make_batch_udf(_EDGES_SCHEMA, _build_trees)("nodes"),
        )
    )
    release(oversized_shards)
    return trees


def _compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to at most one edge per fingerprint, pointing to the minimum of its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            get_row_sizes(batch["nodes"]) * get_row_sizes(batch["probes"]),
            _COMPARISONS_PER_STEP,
        ):
            parents, distances = (
                from_lists(batch[name][rows])[0] for name in ("parents", "distances")
            )
            forest = bk_trees.BKForest(
                *from_lists(batch["nodes"][rows]), parents, distances
            )
            probes, offsets = from_lists(batch["probes"][rows])
            matches = forest.search(probes, offsets_to_parent_indices(offsets), radius)
            yield _compute_spanning_edges(*map(np.concatenate, zip(*matches)))


def _fits_broadcast(trees: DataFrame) -> bool:
    """Whether the trees, unpacked, stay below ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        trees.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        trees.agg(F.sum(_TREE_BYTES + _NODE_BYTES * size("distances"))).first()[0] or 0
    ) <= threshold


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 4, tree_size: int = 512
) -> DataFrame:
    """Map each distinct ``fingerprint`` (``node``) to the minimum fingerprint (``root``) of its connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. Roots have no row of their own. Trees
    are joined to the probes with a broadcast join if their measured size allows it, and with a sort-merge join
    otherwise. ``tree_size`` never changes the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    trees = _build_shard_trees(fingerprints, radius, tree_size)
    target_parts = explode(sequence(lit(0), "part")).alias("part")
    probes = trees.select(
        "shard", target_parts, col("nodes").alias("probes")
    ).repartition("shard", "part")
    joined = probes.join(
        broadcast(trees) if _fits_broadcast(trees) else trees.hint("merge"),
        ["shard", "part"],
    )
    roots = connected_components(
        joined.mapInArrow(partial(_search_trees, radius=radius), "node long, root long")
    )
    release(trees)
    return roots


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 512
) -> DataFrame:
    """Group documents whose fingerprints are transitively linked by a Hamming distance of at most ``radius``.

    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text is one shingle,
    and long texts are not truncated. A ``fingerprint`` bit is set if it is set in over half of the shingle hashes,
    so a tie leaves it clear. ``component_id`` is the group's minimum ``doc_id``, and ``is_representative``
    marks exactly one row per group, which has that id.

    Null and empty texts have fingerprint zero and are linked like any others. Duplicate rows are all returned, in
    the same group. Null ids sort last, so ``component_id`` is null only if every id in the group is null. Existing
    columns with the output names are replaced, and empty input gives an empty result.
    """
    keyed_docs = with_row_key(docs, _RESULT_SCHEMA)
    fingerprint = make_batch_udf(
        "fingerprint long", partial(_compute_fingerprints, shingle_words=shingle_words)
    )("doc.text")
    fingerprints = store(
        keyed_docs.select(
            "row", "doc.doc_id", fingerprint["fingerprint"].alias("fingerprint")
        )
    )
    min_id_aggs = F.min("row").alias("row"), F.min("doc_id").alias("doc_id")
    distinct_fingerprints = store(fingerprints.groupBy("fingerprint").agg(*min_id_aggs))
    roots = link_fingerprints(distinct_fingerprints, radius, tree_size)

    with_root = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", coalesce("root", "fingerprint"))
    components = store(
        with_root.groupBy("root")
        .agg(*min_id_aggs)
        .toDF("root", "leader", "component_id")
    )
    lookup = with_root.select("fingerprint", "root").join(components, "root")
    members = store(
        fingerprints.join(lookup, "fingerprint").select(
            "row", "fingerprint", "component_id", "leader"
        )
    )
    release(fingerprints, distinct_fingerprints, components)
    results = struct(
        "fingerprint",
        "component_id",
        (col("row") == col("leader")).alias("is_representative"),
    )
    return restore_input_columns(keyed_docs.join(members, "row"), results)
