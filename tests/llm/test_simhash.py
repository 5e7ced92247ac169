"""Tests for SimHash against a pure Python reference and a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stationlake.llm.queries import simhash_groups
from stationlake.llm.simhash import (
    TILE_SIZE,
    bucket_masks,
    find_candidate_tile_pairs,
    drop_near_duplicates,
    find_spanning_edges,
    with_simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    sorted_tuples,
    ascii_lower,
    generate_text,
    split_on_whitespace,
)


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(values):
    return find_components(
        values,
        (
            (a, b)
            for a, b in combinations(values, 2)
            if ((a ^ b) % 2**64).bit_count() <= 3
        ),
    )


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({value for _, value in fingerprints})
    for doc_id, value in fingerprints:
        member_ids = {
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        }
        yield doc_id, value, min(member_ids - {None}, default=None)


def test_sample_groups_match_brute_force(spark, data_dir, sample):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force([row[:2] for row in sample])
    ]
    assert sorted_tuples(simhash_groups(spark, data_dir).collect()) == sorted_tuples(
        expected
    )


def test_groups_and_deduplicates_edge_cases_and_edit_chains(spark, no_broadcasts):
    rng = random.Random(12)
    chain = [generate_text(rng, 900)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    rows = [
        *enumerate(chain),
        *EDGE_CASE_ROWS,
        (None, chain[0]),
        (500, generate_text(rng, 150_000)),
    ]
    expected = list(brute_force(rows))
    actual = with_simhash_groups(make_corpus(spark, rows), block_rows=8).collect()
    unsigned = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert sorted_tuples(unsigned) == sorted_tuples(expected)

    groups = group_by_hamming_distance({value for _, value, _ in expected})
    min_id_by_group = {groups[value]: min_id for _, value, min_id in expected}
    deduplicated = drop_near_duplicates(make_corpus(spark, rows)).collect()
    assert len(deduplicated) == len(min_id_by_group)
    assert {
        groups[reference_simhash(row.text)]: row.doc_id for row in deduplicated
    } == min_id_by_group


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_spanning_edges_connect_dense_cluster_without_listing_all_pairs(
    spark, block_rows
):
    rng = random.Random(13)
    centres = [rng.getrandbits(64) for _ in range(300)]
    centres = centres * 2 + centres[:1] * 1500
    flipped = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres
    ]
    values = {value - 2**63 for value in flipped}
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints, 3, block_rows).collect()
    assert find_components(values, edges) == group_by_hamming_distance(values)
    assert len(edges) < 15 * len(values)


@pytest.mark.parametrize("bits", [0, 5, 16, 20, 30, 40])
def test_any_three_bits_are_excluded_by_at_least_one_mask(bits):
    masks = bucket_masks(3, bits)
    assert min(mask.bit_count() for mask in masks) >= min(bits, 36)
    for differing_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(differing_bits) == 0 for mask in masks)


def test_skips_tile_pairs_when_popcount_gap_exceeds_max_distance():
    values = np.repeat(
        np.array([2**count - 1 for count in (10, 13, 17)], np.uint64), TILE_SIZE
    )
    assert list(find_candidate_tile_pairs(values, values, 3)) == [
        (0, 0),
        (0, TILE_SIZE),
        (TILE_SIZE, TILE_SIZE),
        (2 * TILE_SIZE, 2 * TILE_SIZE),
    ]
