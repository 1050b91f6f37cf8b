"""Tests for the toxicity SVM and its string kernel. The insults and their obfuscations are synthetic test data."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import jobs
from quayside.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from quayside.llm.toxicity import drop_toxic, score_toxicity
from quayside.llm.toxicity_training import train_toxicity_model
from tests.building import make_df, values
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

INSULTS = ("nitwit", "blockhead", "dunderhead")
SENTENCES = [
    (
        n,
        f"{generate_text(n, 5).replace('.', '')} {INSULTS[n % 3] if n % 4 == 0 else 'friend'}",
    )
    for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]


def train_model(spark, rows, labels):
    return train_toxicity_model(
        documents(spark, rows), make_df(spark, "doc_id long, label int", labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, SENTENCES, LABELS)


def test_kernel_matches_reference_implementation():
    kernel = SubsequenceKernel()

    def compute_weights(word):
        weights = Counter()
        for gaps in range(kernel.max_gaps + 1):
            for skipped in combinations(range(1, len(word)), gaps):
                weights[
                    "".join(char for i, char in enumerate(word) if i not in skipped)
                ] += (kernel.decay**gaps)
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    def compute_similarity(word, landmark):
        cosine = sum(
            weight * compute_weights(landmark).get(subsequence, 0)
            for subsequence, weight in compute_weights(word).items()
        )
        return cosine * kernel.decay ** (len(landmark) - len(word))

    words = [
        "nitwit",
        "nitxwit",
        "wit",
        "a",
        "aaaa",
        "banana",
        "größe",
        "nitwt",
        "nixwit",
        "nniitwit",
        "aa",
        "n" * 90,
    ]
    expected = [
        [compute_similarity(word, landmark) for landmark in words[:5]] for word in words
    ]
    np.testing.assert_allclose(
        LandmarkIndex(words[:5], kernel).similarities(words), expected, atol=1e-6
    )


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, large_dir):
    labels_df = jobs.read_corpus_table(spark, large_dir, "labels")
    scored_pdf = (
        jobs.toxicity_scoring(spark, large_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf["doc_id"]
    ]
    assert (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.5)).all()
    positive_rate_by_label = (
        scored_pdf[scored_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.01


def test_detects_obfuscated_insults_at_any_position(spark, model):
    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "nitwiiiit",
        "block7head",
        "dunderhhead",
        "nit*wit",
    ]
    rows = [
        (100 + n, f"{generate_text(n)} {word} {generate_text(n + 1)}")
        for n, word in enumerate(obfuscated)
    ]
    rows += [
        (200, generate_text(1, 50_000).replace(".", "") + " nitwit"),
        (300, "wit ahead under the block"),
        (301, generate_text(3)),
    ]
    assert values(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    ) == [(doc_id, int(doc_id < 300)) for doc_id, _ in rows]


def test_detects_insults_with_two_insertions_or_leetspeak(spark, model):
    variants = [
        f"{word[:i]}x{word[i:j]}q{word[j:]}"
        for word in INSULTS
        for i, j in combinations(range(1, len(word) + 1), 2)
    ]
    rows = [
        (n, f"{generate_text(n)} {word}")
        for n, word in enumerate([*variants, "n17w17", "bl0ckh3@d", "@nitwit"])
    ]
    assert drop_toxic(documents(spark, rows), model).collect() == []


def test_partial_matches_are_not_flagged(spark, model):
    rows = list(
        enumerate(
            ["nitwat", "clockhead", "blockhed", "thunderhead", "dunder", "17 4 $5 @"]
        )
    )
    assert values(score_toxicity(documents(spark, rows), model), "predicted") == [
        0
    ] * len(rows)


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(spark, [*make_edge_case_documents(), (None, "you nitwit")])
    assert all(
        0 < score < 1 for score in values(score_toxicity(docs_df, model), "score")
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(values(filtered_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert values(
        score_toxicity(documents(spark, [(1, None)]), model), "predicted"
    ) == [0]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    invalid_labels = [(None, 1), (1, None), (2, 7), (0, 0), (9999, 1)]
    assert (
        train_model(
            spark, SENTENCES[::-1] + SENTENCES[:50], LABELS[::-1] + invalid_labels
        )
        == model
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (5, 0)], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_trained_on_fewer_than_two_classes(spark, labels):
    fallback_model = train_model(spark, make_edge_case_documents(), labels)
    assert values(
        score_toxicity(documents(spark, [(1, "nitwit")]), fallback_model), "predicted"
    ) == [0]


def test_learns_insult_seen_only_in_fixed_phrase(spark):
    rows = [
        (n, f"{generate_text(n, 40)}. You are a {'nitwit' if label else 'gem'}. Bye.")
        for n, label in LABELS[:80]
    ]
    unseen_df = documents(spark, [(1, "What a nit.wit!"), (2, "You are a marvel.")])
    assert values(
        drop_toxic(unseen_df, train_model(spark, rows, LABELS)), "doc_id"
    ) == [2]
