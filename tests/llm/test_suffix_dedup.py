"""Tests for suffix-array deduplication and its array algorithms against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.suffix_array import (
    longest_previous_factors,
    find_previous_smaller,
    build_suffix_array,
)
from quayside.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import sha256, remove_duplicate_substrings
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_documents,
    to_sorted_tuples,
)


def assert_equals_brute_force(spark, rows, min_length=50, **settings):
    result_rows = remove_repeated_passages(
        documents(spark, rows), min_length, **settings
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        remove_duplicate_substrings(rows, min_length)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 64, 301])
def test_previous_smaller_values(count):
    values = np.random.default_rng(count).integers(0, 20, count)
    expected = [
        max((j for j in range(i) if values[j] < values[i]), default=-1)
        for i in range(count)
    ]
    assert find_previous_smaller(values).tolist() == expected


@pytest.mark.parametrize("depth", [8, 13, 24])
def test_suffix_array_and_longest_previous_factors_match_brute_force(depth):
    text = b"".join(random.Random(depth).choices([b"\0", b"\xff", b"abcabcab"], k=120))
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text) - depth + 1)
    suffix_array = build_suffix_array(data, starts, depth)
    prefixes = [text[start : start + depth] for start in starts]
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)

    def get_longest_match_length(start):
        return max(
            (
                len(commonprefix([prefixes[start], earlier_prefix]))
                for earlier_prefix in prefixes[: start // 10 * 10]
            ),
            default=0,
        )

    assert longest_previous_factors(
        data, suffix_array, suffix_array // 10, depth
    ).tolist() == [get_longest_match_length(start) for start in suffix_array]


def test_job_matches_brute_force(spark, small_dir):
    reference_results = remove_duplicate_substrings(
        read_stored_documents(small_dir), 50
    )
    expected = [
        (doc_id, size, size - len(remaining_bytes), len(spans), sha256(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in reference_results
    ]
    assert to_sorted_tuples(
        jobs.suffix_array_dedup(spark, small_dir)
    ) == to_sorted_tuples(expected)
    assert any(spans for _, _, spans, _ in reference_results)


def test_handles_edge_cases_and_match_boundaries(spark, like_a_cluster):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    boundary_texts = [
        passage,
        passage[:49],
        passage[:50],
        f"é{passage[50:]}è{passage[:50]}",
        passage[50:] + passage[:50],
    ]
    boundary_texts += [
        "q" * 30,
        "q" * 30,
        "q" * 60,
        "q" * 5000,
        generate_text(30) * 3,
        "é" * 40,
        "é" * 25 + "è",
    ]
    assert_equals_brute_force(
        spark, [*make_edge_case_documents(), *enumerate(boundary_texts, start=100)]
    )


@pytest.mark.parametrize("min_length", [8, 50])
def test_repartitions_oversized_buckets_without_losing_matches(spark, min_length):
    shared_line = "the line that every text has"
    passage = generate_text(1, 25)
    rows = [
        (
            n,
            f"{generate_text(n % 70, 8)}{shared_line}{generate_text(n % 50, 8)}{passage * (n % 3 == 0)}",
        )
        for n in range(200)
    ]
    assert_equals_brute_force(spark, rows[::-1], min_length, bucket_suffixes=200)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_below_min_length(spark, rows):
    assert_equals_brute_force(spark, rows)
