"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from eventpanel.llm.components import find_connected_components, find_local_components
from eventpanel.llm.simhash import (
    choose_anchor_bytes,
    anchor_masks,
    drop_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    collect_retained_documents,
    generate_text,
    table,
)


def generate_near_duplicate_chain():
    words = generate_text(50, 1_500).split()
    for step in range(30):
        words[step * 40] = "changed"
        yield 200 - step, " ".join(words)


DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *generate_near_duplicate_chain(),
    (300, "TWO\t words\n"),
    (None, generate_text(9, 80)),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def pairs_within_hamming_distance(simhashes, max_distance):
    return [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def expected_groups():
    simhashes = {text: reference_simhash(text) for _, text in DOCUMENTS}
    roots = reference_connected_components(
        simhashes.values(), pairs_within_hamming_distance(simhashes.values(), 3)
    )

    def get_min_doc_id(text):
        ids = [
            key
            for key, other in DOCUMENTS
            if key is not None and roots[simhashes[other]] == roots[simhashes[text]]
        ]
        return min(ids, default=None)

    return [
        (doc_id, simhashes[text], get_min_doc_id(text)) for doc_id, text in DOCUMENTS
    ]


def test_groups_match_brute_force_reference(spark, expected_groups):
    assert count_rows_by(near_duplicate_groups(table(spark, DOCUMENTS))) == Counter(
        expected_groups
    )


def test_deduplication_keeps_one_document_per_group(spark, expected_groups):
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(DOCUMENTS, expected_groups)
        if doc_id == group_id
    }
    assert collect_retained_documents(
        drop_near_duplicates(table(spark, DOCUMENTS))
    ) == Counter(representatives)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(simhash(F.lit("Ünë  TWO\nthree")), F.xxhash64(F.lit("Ünë two three")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("distance", "anchor_bytes", "tile_size"),
    [(3, 3, 256), (3, 4, 8), (3, 0, 100), (6, 3, 64)],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, anchor_bytes, tile_size
):
    rng, simhashes = random.Random(1), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        simhashes |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    noisy_bits = rng.sample(range(64), 20)
    simhashes |= {
        base ^ sum(1 << bit for bit in rng.sample(noisy_bits, 5)) for _ in range(400)
    }
    simhashes = [value - 2**63 for value in simhashes]

    df = spark.createDataFrame(pa.table({"fingerprint": simhashes}))
    edges = build_similarity_edges(
        df, distance, anchor_bytes=anchor_bytes, tile_size=tile_size
    ).collect()
    assert reference_connected_components(
        simhashes, edges
    ) == reference_connected_components(
        simhashes, pairs_within_hamming_distance(simhashes, distance)
    )


def test_anchor_bytes_increase_before_shards_exceed_tile_size():
    assert [
        choose_anchor_bytes(count) for count in (0, 10**6, 10**9, 2 * 10**9, 10**11)
    ] == [3, 3, 3, 4, 4]


@pytest.mark.parametrize("anchor_bytes", [3, 4, 5])
@pytest.mark.parametrize("min_shared", range(1, 9))
def test_every_combination_of_shared_bytes_contains_an_anchor(min_shared, anchor_bytes):
    masks = [mask % 2**64 for mask in anchor_masks(min_shared, anchor_bytes)]
    for shared_positions in combinations(range(8), min_shared):
        assert any(
            mask & ~sum(0xFF << 8 * position for position in shared_positions) == 0
            for mask in masks
        )


def test_path_and_star_components_are_rooted_at_min_node(spark):
    nodes = random.Random(2).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[150], leaf) for leaf in nodes[151:]),
    ]
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    edges_df = spark.createDataFrame(
        pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    )
    assert count_rows_by(find_connected_components(edges_df)) == Counter(
        expected.items()
    )
    assert dict(zip(*find_local_components(*np.array(edges).T))) == expected


def test_empty_input_produces_no_groups(spark):
    assert (
        near_duplicate_groups(table(spark, [])).count()
        == drop_near_duplicates(table(spark, [])).count()
        == 0
    )
