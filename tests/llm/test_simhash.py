import itertools
import random

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    write_documents,
    split_words,
)
from txnrisk.llm import vantage
from txnrisk.llm.components import connected_components
from txnrisk.llm.queries import near_duplicates
from txnrisk.llm.simhash import drop_near_duplicates, near_duplicate_groups
from txnrisk.operators.frames import create_literal_df


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def make_clustered_points(n_clusters, points_per_cluster):
    rng, points = random.Random(0), set()
    for centre in (rng.getrandbits(64) for _ in range(n_clusters)):
        variable_bits = rng.sample(range(64), 16)
        for _ in range(points_per_cluster):
            points.add(
                (centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 4))) - 2**63
            )
    return sorted(points)


def test_components_match_brute_force_reference(spark, tmp_path):
    similar_texts = [
        f"{prose(seed % 6, 300)} {prose(seed, seed % 9)}" for seed in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, "One two", "one\tTWO", "É", "é", *similar_texts]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_near(fingerprints[a], fingerprints[b])]
    roots = reference_components(range(len(texts)), edges)
    rows = collect_sorted_by_id(
        near_duplicates(spark, write_documents(tmp_path, texts))
    )
    assert list(map(tuple, rows)) == [
        (i, f"{fingerprints[i]:016x}", roots[i]) for i in roots
    ]
    assert len(set(roots.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("n_clusters", "shard_size"), [(30, 400), (90, 100)], ids=["tree", "forest"]
)
def test_find_near_pairs_matches_brute_force(
    spark, monkeypatch, n_clusters, shard_size
):
    monkeypatch.setattr(vantage, "_VISITORS_PER_RESIDENT", 0.25)
    points = make_clustered_points(n_clusters, 30)
    df = create_literal_df(
        spark, [(point,) for point in points], {"fingerprint": "bigint"}
    )
    expected = [pair for pair in itertools.combinations(points, 2) if is_near(*pair)]
    assert (
        sorted(map(tuple, vantage.find_near_pairs(df, 4, shard_size).collect()))
        == expected
    )


def test_spanning_mode_preserves_dense_components_with_fewer_edges(spark):
    points = make_clustered_points(2, 400)
    df = create_literal_df(
        spark, [(point,) for point in points], {"fingerprint": "bigint"}
    )
    pairs = [pair for pair in itertools.combinations(points, 2) if is_near(*pair)]
    edges = vantage.find_near_pairs(df, 4, 300, spanning=True).collect()
    assert reference_components(points, edges) == reference_components(points, pairs)
    assert len(edges) < 3 * len(points) < len(pairs)


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(40), 40)
    star = [(leaf, 199) for leaf in range(100, 150)]
    edges = [
        sorted(edge)
        for edge in [*zip(chain, chain[1:]), *star, (-3, -2), (-2, -1), (-3, -1)]
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_literal_df(spark, edges, {"low": "bigint", "high": "bigint"})
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_near_duplicate_groups_handles_edge_cases(awkward):
    rows = collect_sorted_by_id(near_duplicate_groups(awkward))
    assert [row.component_id for row in rows[:12]] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        20,
        20,
        21,
        21,
    ]
    assert {row.component_id for row in rows[12:]} == {0, None}
    assert near_duplicate_groups(awkward.limit(0)).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        3,
        4,
        5,
        6,
        7,
        20,
        21,
        21,
        None,
    ]
