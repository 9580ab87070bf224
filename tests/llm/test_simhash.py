import numpy as np
import pytest

from tests.llm import brute_force, corpus
from tickflow.llm import bk_trees, simhash


def generate_nearby_fingerprints(rng, count):
    """Generate chains of fingerprints a few bits apart, with about a third clustered around one value."""
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        base = rng.choice([fingerprints[0], fingerprints[-1], rng.getrandbits(64)])
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_bk_tree_finds_exact_neighbours_without_full_scan(rng, monkeypatch):
    nodes = generate_nearby_fingerprints(rng, 600)
    offsets = np.array([0, len(nodes)])
    parents, distances = bk_trees.build_trees(nodes, offsets)
    assert len(set(zip(parents, distances))) == len(nodes)
    assert (distances[1:] == bk_trees.hamming(nodes[1:], nodes[parents[1:]])).all()

    within_radius = bk_trees.hamming(nodes[:, None], nodes[None, :]) <= 4
    visit_counts = []
    original_hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: visit_counts.append(len(left))
        or original_hamming(left, right),
    )
    matches = bk_trees.BKForest(nodes, offsets, parents, distances).search(
        nodes, np.zeros(len(nodes), int), 4
    )
    assert sorted(pair for level in matches for pair in zip(*level)) == [
        tuple(nodes[indexes]) for indexes in np.argwhere(within_radius)
    ]
    assert sum(visit_counts) < within_radius.size / 2


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**5, 5), (10**8, 15), (10**10, 35)]
)
def test_fingerprints_within_radius_share_a_shard_at_any_scale(
    rng, n_fingerprints, n_masks
):
    masks = simhash.build_shard_masks(n_fingerprints, 4, 512)
    assert len(masks) == n_masks
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_splitting_oversized_shards_preserves_connected_components(
    spark, rng, as_if_large
):
    fingerprints = generate_nearby_fingerprints(rng, 400).tolist()
    roots_df = simhash.link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), tree_size=8
    )
    expected = [
        (fingerprint, fingerprints[root_index])
        for fingerprint, root_index in zip(
            fingerprints, brute_force.find_connected_components(fingerprints, 4)
        )
    ]
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, root) for node, root in expected if node != root
    ]


def test_fingerprints_and_components_match_brute_force(spark, rng):
    texts = list(corpus.EDGE_CASE_TEXTS)
    words = corpus.random_words(rng, 400)
    for _ in range(25):
        words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), corpus.random_text(rng, rng.choice((3, 4, 5, 50)))]
    texts += [texts[-2].replace("ka", "KA"), corpus.random_text(rng, 20_000)]
    fingerprints = list(map(brute_force.simhash, texts))
    components = brute_force.find_connected_components(fingerprints, 4)
    assert len(set(fingerprints)) > len(set(components)) + 5
    result_df = simhash.find_near_duplicates(corpus.create_docs_df(spark, texts))
    rows = corpus.collect_by_doc_id(
        result_df, "fingerprint", "component_id", "is_representative"
    )
    expected = [
        (fingerprint, component, component == doc_id)
        for doc_id, (fingerprint, component) in enumerate(zip(fingerprints, components))
    ]
    assert [(fingerprint % 2**64, *rest) for fingerprint, *rest in rows] == expected
