"""Tests for benchmark decontamination against a brute-force comparison of every window with every item."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import jobs
from quayside.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from quayside.llm.hamming_index import HammingIndex, iter_window_fingerprints
from tests.building import collect_by_key, make_df, values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_documents,
)

BENCHMARK_ITEMS = [
    (length, generate_text(1000 + length, length)) for length in (*range(5, 70), 400)
]


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def split_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def max_cosine_similarity(text, item):
    def compute_shingle_weights(words):
        counts = Counter(zip(*[words[offset:] for offset in range(5)]))
        return {
            shingle: count * len("".join(shingle)) for shingle, count in counts.items()
        }

    def cosine_similarity(left, right):
        dot_product = sum(
            left[shingle] * right[shingle] for shingle in left.keys() & right.keys()
        )
        return dot_product and dot_product / math.hypot(*left.values()) / math.hypot(
            *right.values()
        )

    doc_words = split_words(text)
    item_words = split_words(item)
    return max(
        cosine_similarity(
            compute_shingle_weights(doc_words[start : start + len(item_words)]),
            compute_shingle_weights(item_words),
        )
        for start in range(len(doc_words))
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 15]) for i in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected)
    )


def test_sliding_fingerprints_match_per_window_majority_vote():
    features = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)
    features[::7] = 0
    votes = (np.unpackbits(features.view(np.uint8)).reshape(-1, 64) * 2.0 - 1) * (
        features != 0
    )[:, None]
    for window_size in (1, 12, 33_000):
        actual = np.concatenate(
            [chunk for _, _, chunk in iter_window_fingerprints(features, [window_size])]
        )
        assert len(actual) == len(features) - window_size + 1
        for start in {0, min(16_380, len(actual) - 2), len(actual) - 1}:
            assert (
                actual[start]
                == np.packbits(votes[start : start + window_size].sum(axis=0) > 0).view(
                    np.uint64
                )[0]
            )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(split_words(text))
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    normalized_texts = {
        doc_id: " ".join(split_words(text))
        for doc_id, text in read_stored_documents(medium_dir)
    }
    expected = sorted(
        (doc_id, sum(item in text for item in items))
        for doc_id, text in normalized_texts.items()
    )
    assert (
        values(jobs.benchmark_decontamination(spark, medium_dir), "doc_id", "n_items")
        == expected
    )
    assert sum(count for _, count in expected) > 10


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"max_index_bytes": 6000},
        {"matching": MatchConfig(radius=0, size_digits=64)},
    ],
)
def test_detects_copies_regardless_of_length_case_and_punctuation(spark, settings):
    rows = [
        (
            item_id,
            f"{generate_text(item_id, 30)} “{text.upper().replace(' ', ', ')}” {generate_text(7)}",
        )
        for item_id, text in BENCHMARK_ITEMS
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS * 2), **settings
    )
    assert values(result_df, "doc_id", "leaks") == [
        (item_id, [(item_id, 30, 1.0)]) for item_id, _ in BENCHMARK_ITEMS
    ]


def test_detects_edited_copies_and_reports_exact_similarity(spark):
    def replace_word(text):
        words = text.split()
        return " ".join([*words[:20], "changed", *words[21:]])

    items = dict(BENCHMARK_ITEMS[35:])
    texts_by_id = {
        item_id: f"{generate_text(item_id, 9)} {replace_word(text)} {generate_text(7, 9)}"
        for item_id, text in items.items()
    }
    results_by_id = collect_by_key(
        find_contamination(
            documents(spark, texts_by_id.items()), benchmark(spark, BENCHMARK_ITEMS)
        ),
        "doc_id",
    )
    similarities = {
        doc_id: row.leaks[0].similarity
        for doc_id, row in results_by_id.items()
        if row.leaks
    }
    assert len(similarities) >= 0.9 * len(texts_by_id)
    assert similarities == pytest.approx(
        {
            doc_id: max_cosine_similarity(texts_by_id[doc_id], items[doc_id])
            for doc_id in similarities
        }
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item_words = dict(BENCHMARK_ITEMS)[33].split()
    clean_rows = [
        (40, " ".join(item_words[:16])),
        (41, " ".join(item_words[16:])),
        (42, " ".join(reversed(item_words))),
    ]
    contaminated_rows = [
        (43, " ".join(item_words[:-1])),
        (None, " ".join(item_words)),
        (44, " ".join([generate_text(3, 40_000), *item_words])),
    ]
    docs_df = documents(
        spark, [*make_edge_case_documents(), *clean_rows, *contaminated_rows]
    ).coalesce(1)
    benchmark_df = benchmark(
        spark, [(None, " ".join(item_words)), (1, None), (2, ""), (3, "x")]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, max_index_bytes=100)
    assert clean_df.columns == docs_df.columns
    assert Counter(values(clean_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in [*make_edge_case_documents(), *clean_rows]
    )


def test_handles_empty_inputs(spark):
    assert values(
        drop_contaminated(
            documents(spark, [(1, generate_text(1))]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [1]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert values(
        find_contamination(
            documents(spark, [(1, None)]), benchmark(spark, BENCHMARK_ITEMS)
        ),
        "leaks",
    ) == [[]]


def test_single_shard_plan_has_one_udf_and_no_shuffle(spark, small_dir, capsys):
    tables = [
        jobs.read_corpus_table(spark, small_dir, name)
        for name in ("documents", "benchmark")
    ]
    for result_df in (
        jobs.benchmark_decontamination(spark, small_dir),
        drop_contaminated(*tables),
    ):
        result_df.explain()
        plan = capsys.readouterr().out
        assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
