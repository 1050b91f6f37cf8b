"""Tests for the four models, trained once with production settings and evaluated on held-out data."""

import numpy as np
import pyarrow.compute as pc
import pytest

from quayside.functions.stock import SERIES_KEYS
from quayside.plans import delay_models, streams
from quayside.sources.outputs import read_table
from tests.building import (
    day,
    update,
    values,
)


def merge_one_to_one(actual, expected, join_keys):
    merged = actual.merge(
        expected, on=join_keys, suffixes=("", "_expected"), validate="1:1"
    )
    assert len(merged) == len(actual) == len(expected)
    return merged


def auc(labels, scores):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(scope="module")
def selection(spark, medium_dir):
    return delay_models.delay_model_selection(spark, medium_dir).toPandas()


def to_feature_matrix(pdf, features):
    """Ordinal-encode categorical features in sorted order and impute numeric nulls with the median."""
    categorical_cols = [
        name for name in features if isinstance(pdf[name].dropna().iloc[0], str)
    ]
    encoded_cols = {
        name: pdf[name].fillna("None").rank(method="dense") for name in categorical_cols
    }
    numeric_pdf = pdf[list(features)].assign(**encoded_cols).astype(float)
    return numeric_pdf.fillna(numeric_pdf.median()).to_numpy()


@pytest.mark.parametrize(
    "job", [delay_models.open_shipment_response_plan, streams.stream_delay_scoring]
)
def test_missing_model_raises_instead_of_training(spark, small_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        job(spark, small_dir, str(tmp_path))
