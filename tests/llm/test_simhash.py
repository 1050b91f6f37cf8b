"""Tests for SimHash near-deduplication, covering LSH and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.components import connected_components
from quayside.llm.covering_lsh import build_covering_masks, find_hamming_edges
from quayside.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.building import make_df, values
from tests.llm.brute_force import (
    find_connected_components,
    fingerprint,
    find_near_duplicate_components,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_documents,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("radius", "fixed"),
    [(0, 0), (1, 0), (3, 0), (3, build_covering_masks(3)[4]), (5, 2**48 - 1)],
)
def test_covering_masks_guarantee_collision_within_radius(radius, fixed):
    masks = build_covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(
        any(sum(flipped_bits) & mask == 0 for mask in masks)
        for flipped_bits in combinations(free_bits, radius)
    )
    assert all(mask & fixed == fixed and mask != fixed for mask in masks)


@pytest.mark.parametrize("bucket_limit", [512, 8])
def test_hamming_edge_components_match_brute_force(spark, like_a_cluster, bucket_limit):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for center in centers
        for num_flips in range(6)
    }
    fingerprints |= {centers[0] ^ rng.getrandbits(18) << 46 for _ in range(400)}
    signed_to_unsigned = dict(
        zip(
            np.array(list(fingerprints), np.uint64).view(np.int64).tolist(),
            fingerprints,
            strict=True,
        )
    )
    edges_df = find_hamming_edges(
        make_df(spark, "fingerprint long", [(value,) for value in signed_to_unsigned]),
        3,
        bucket_limit,
    )
    assert find_connected_components(
        signed_to_unsigned, edges_df.collect()
    ) == find_near_duplicate_components(signed_to_unsigned, 3)


def test_connected_components_on_path_and_star_graphs(spark, like_a_cluster):
    path_nodes = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *pairwise(path_nodes),
        *[(500, leaf) for leaf in range(400, 600)],
        (900, 900),
        (700, 701),
        (701, 700),
    ]
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, "one long, other long", edges))
    assert values(components_df, "node", "root") == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_job_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_stored_documents(small_dir)
    }
    groups = find_near_duplicate_components(fingerprints, 3)
    expected = [
        (doc_id, f"{simhash:016x}", groups[doc_id])
        for doc_id, simhash in fingerprints.items()
    ]
    assert to_sorted_tuples(
        jobs.simhash_near_dedup(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_edge_cases_are_fingerprinted_and_grouped(spark, like_a_cluster):
    rows = [
        *make_edge_case_documents(),
        (20, "Two\x0bWORDS"),
        (21, "two  words\n"),
        (22, "two\N{NO-BREAK SPACE}words"),
    ]
    expected_groups = [1, 1, 1, 4, 5, 5, 6, 6, 5, None, -(2**63), 2**63 - 1, 20, 20, 22]
    result_rows = find_near_duplicates(documents(spark, rows)).collect()
    actual = [
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in result_rows
    ]
    expected = [
        (doc_id, fingerprint(text), group)
        for (doc_id, text), group in zip(rows, expected_groups, strict=True)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    original = generate_text(40, 3000)
    assert (
        0
        < (
            fingerprint(original) ^ fingerprint(f"{original} with a short new ending")
        ).bit_count()
        <= 3
    )
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            (41, original),
            (40, f"{original} with a short new ending"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        40,
        2**63 - 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
