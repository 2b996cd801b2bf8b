import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from meterhouse.llm import simhash
from meterhouse.llm.bit_slices import cluster_by_hamming_distance
from meterhouse.llm.components import connected_components
from meterhouse.operators import skew
from meterhouse.scratch import stage
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    prose,
    table,
    make_dirty_rows,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("small_batches")

BASE_TEXT = prose(1, 900)
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(f"{BASE_TEXT} tail{i}" for i in range(8)),
            BASE_TEXT.replace("k", "K").replace(" ", "\t "),
            *[prose(2, 50)] * 3,
            *(prose(i, 4 + i) for i in range(3, 20)),
            "two shingles tie here",
            prose(3, 70_000),
        ],
        start=-3,
    )
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint_clusters(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(seed, size, max_flips):
    rng = random.Random(seed)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return [rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in flips]


def test_groups_match_all_pairs_reference(spark):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in TEXTS.items()}
    expected = reference_fingerprint_clusters(fingerprints, 2)
    docs_df = with_conflicting_columns(
        documents(spark, make_dirty_rows(TEXTS)), "fingerprint", "component_id", "node"
    )
    actual = collect_by_id(simhash.find_near_duplicate_groups(docs_df))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(3, BASE_TEXT), (2, BASE_TEXT), (2, BASE_TEXT), (9, "other")]
        ),
        "component_id",
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(collect_by_id(deduped_df)) == {
        2,
        9,
    }


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_clustering_matches_popcount_reference(radius):
    fingerprints = generate_clustered_fingerprints(radius, 400, radius + 3)
    stops = np.repeat([1, 3, 130, 192, 400], [1, 2, 127, 62, 208])
    edges = [
        (a, b)
        for a in range(400)
        for b in range(a, stops[a])
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    actual = cluster_by_hamming_distance(
        np.array(fingerprints, np.uint64), stops, radius
    )
    assert dict(enumerate(actual.tolist())) == reference_connected_components(
        range(400), edges
    )


def test_splitting_oversized_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 20)
    fingerprints = dict(enumerate(generate_clustered_fingerprints(5, 900, 4)))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    staged_df = stage(
        table(spark, rows, pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()}))
    )
    actual = collect_by_id(simhash.group_fingerprints(staged_df, 2))
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_fingerprint_clusters(fingerprints, 2)


def test_connected_components_of_chain_star_and_random_graphs_with_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 20)
    rng = random.Random(4)
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(199, node) for node in range(100, 160)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(200, 230), rng.randrange(200, 230)) for _ in range(25)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, edges, pa.schema({"one": pa.int64(), "other": pa.int64()})), stage
    )
    assert sorted(components_df.collect()) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, {})).isEmpty()
