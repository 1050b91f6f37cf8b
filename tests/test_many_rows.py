"""Tests that run the model training jobs the same way they run on large tables."""

import pytest

from quayside.functions.stock import SERIES_KEYS
from quayside.plans import delay_models


def test_response_plan_predicts_delay_days_only_for_flagged_shipments(spark, small_dir):
    plan_pdf = delay_models.open_shipment_response_plan(spark, small_dir).toPandas()
    assert plan_pdf["delay_probability"].between(0, 1).all()
    assert plan_pdf["risk_flag"].any()
    assert (plan_pdf["predicted_delay_days"].notna() == plan_pdf["risk_flag"]).all()


def test_every_candidate_model_is_cross_validated(spark, medium_dir):
    metrics_pdf = delay_models.delay_model_selection(spark, medium_dir).toPandas()
    assert len(metrics_pdf) == 3
    assert (metrics_pdf[["cv_auc", "test_auc"]] > 0.6).all(axis=None)


def test_every_shipment_is_scored(spark, small_dir):
    scored_df = delay_models.delay_risk_scoring(spark, small_dir).where(
        "delay_probability BETWEEN 0 AND 1"
    )
    assert scored_df.count() == delay_models.delay_features(spark, small_dir).count()
