"""Tests for language identification, including accuracy and calibration on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from quayside.llm import jobs
from quayside.llm.language_id import (
    LanguageTrainingConfig,
    fit_temperature,
    identify_languages,
    train_language_model,
)
from tests.building import collect_by_key, make_df, values
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

# Create a second synthetic language by mapping the first to Cyrillic letters.
LATIN_TO_CYRILLIC = {
    code_point: code_point - ord("a") + ord("а")
    for code_point in range(ord("a"), ord("z") + 1)
}
LABELLED_ROWS = [(generate_text(n), "latin") for n in range(60)] + [
    (generate_text(n).translate(LATIN_TO_CYRILLIC), "cyrillic") for n in range(60)
]


def train_model(spark, rows, **settings):
    return train_language_model(
        make_df(spark, "text string, lang string", rows),
        LanguageTrainingConfig(**settings),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark, [*LABELLED_ROWS, (None, "latin"), ("unlabelled", None), ("", "latin")]
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    docs_df = jobs.read_corpus_table(spark, medium_dir, "documents")
    predictions_pdf = (
        jobs.language_identification(spark, medium_dir)
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert predictions_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in predictions_pdf["doc_id"]
    ]
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    accuracy = (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean()
    assert len(predictions_pdf) == docs_df.count()
    assert accuracy >= 0.98
    assert held_out_pdf["score"].mean() == pytest.approx(accuracy, abs=0.03)


def test_returns_prediction_for_every_edge_case(spark, model):
    rows = [
        *make_edge_case_documents(),
        (30, "12 + 3 = 15 ²!"),
        (
            31,
            generate_text(1, 50) + generate_text(2, 5000).translate(LATIN_TO_CYRILLIC),
        ),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert len(
        values(predictions_df.where(col("score").between(0, 1)), "doc_id")
    ) == len(rows)
    assert values(
        predictions_df.where("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == [1, 2, 3, 30]
    assert (
        collect_by_key(predictions_df.where("doc_id > 30"), "doc_id")[31].lang_pred
        == "cyrillic"
    )
    assert values(predictions_df.where("doc_id = 5"), "lang_pred") == ["latin", "latin"]


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_model(spark, [("", "latin"), *reversed(LABELLED_ROWS)])
    np.testing.assert_array_equal(retrained_model.weights, model.weights)
    assert retrained_model.temperature == model.temperature


def test_stronger_l1_penalty_produces_sparser_model(spark, model):
    assert (
        0
        < len(train_model(spark, LABELLED_ROWS, l1=0.2).weights)
        < len(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.06)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0)),
        ([("only", "one")], ("one", 1.0)),
        ([("1", "one")], ("one", 1.0)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = train_model(spark, rows)
    assert values(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []
