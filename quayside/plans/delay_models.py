"""Feature engineering, training and inference jobs for the delay classifier and the severity regressor."""

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import map_concurrently
from quayside.functions.shipments import IN_TRANSIT, has_status
from quayside.ml import (
    delay_risk,
    delay_severity,
    evaluation,
    shipment_features,
    splits,
)
from quayside.ml.models import TrainedModel
from quayside.ml.shipment_features import SOURCE_COLUMNS
from quayside.ml.splits import TEST, TRAIN, in_split
from quayside.plans.inputs import Inputs
from quayside.plans.saved_models import saved_model
from quayside.sources.outputs import MODEL, Output
from quayside.workspace import checkpoint_eagerly, stage_as_parquet


def _build_uncapped_features(inputs: Inputs) -> DataFrame:
    shipments = inputs.unique_shipments(*SOURCE_COLUMNS, "status", "is_delayed")
    return shipment_features.delay_features(shipments, inputs.settings.delay_test_from)


def _stage_delay_features(inputs: Inputs) -> DataFrame:
    return stage_as_parquet(_build_uncapped_features(inputs), "delay-features")


def _stage_severity_features(inputs: Inputs) -> DataFrame:
    features = severity_features(inputs.spark, inputs.folder)
    return stage_as_parquet(
        features.withColumn("split", splits.holdout_split("shipment_id")),
        "severity-features",
    )


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24 delay classifier features for every shipment, with its label and split."""
    inputs = Inputs(spark, data_dir)
    split = shipment_features.delay_split(inputs.settings.delay_test_from).alias(
        "split"
    )
    values = inputs.unique_shipments(
        "status", "is_delayed", "shipment_value_usd"
    ).select(split, "shipment_value_usd")
    caps = delay_risk.fit_caps(stage_as_parquet(values, "shipment-values"))
    return delay_risk.capped_features(_build_uncapped_features(inputs), caps).drop(
        "status"
    )


def severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 features and the target for the delay severity regressor."""
    shipments = Inputs(spark, data_dir).unique_shipments(
        *SOURCE_COLUMNS, "status", "is_delayed", "delay_days"
    )
    return shipment_features.severity_features(shipments)


def delay_feature_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode, impute and standardise the delay features, and save the fitted encoder for later scoring."""
    features = _stage_delay_features(Inputs(spark, data_dir))
    encoder = delay_risk.fit_encoder(features)
    encoder.save(
        Output.of(spark, output_dir, "delay_feature_preparation").path("encoder")
    )
    return encoder.encode(features, keep=["shipment_id", "split"])


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Assign a cross-validation fold and class weight to each shipment in the classifier's training set."""
    inputs = Inputs(spark, data_dir)
    is_train = shipment_features.delay_split(inputs.settings.delay_test_from) == TRAIN
    train_df = (
        inputs.unique_shipments("status", "is_delayed")
        .filter(is_train)
        .select("shipment_id", "is_delayed")
    )
    weighted = splits.with_class_weights(checkpoint_eagerly(train_df), "is_delayed")
    folds_df = splits.with_stratified_folds(
        weighted, "shipment_id", "is_delayed", delay_risk.FOLDS, seed
    )
    return folds_df.select("shipment_id", "is_delayed", "fold", "class_weight")


def delay_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validation and test AUC for the three candidate classifiers, flagging the best model."""
    return delay_risk.select_classifier(
        _stage_delay_features(Inputs(spark, data_dir)), cross_validate=True
    ).comparison


def delay_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the delay classifier, then write and return risk scores for all shipments."""
    output = Output.of(spark, output_dir, "delay_risk_scoring")
    features = _stage_delay_features(Inputs(spark, data_dir))
    selection = delay_risk.select_classifier(features)
    model = selection.best.save(output.path(MODEL))

    risk_cols = [
        "delay_probability",
        "delay_risk_score",
        "risk_level",
        "risk_flag",
        "model_name",
    ]
    scored = delay_risk.score_shipments(model, features)
    scored = stage_as_parquet(
        scored.select("shipment_id", "status", *risk_cols, "split", "is_delayed"),
        "delay-scores",
    )
    test_scores = scored.filter(in_split(TEST))
    output.write_all(
        {
            "candidates": lambda: selection.comparison,
            "classification_report": lambda: evaluation.classification_report(
                test_scores
            ),
            "threshold_sweep": lambda: evaluation.threshold_sweep(test_scores),
            "curves": lambda: evaluation.roc_pr_curves(test_scores),
            "confusion_matrix": lambda: evaluation.confusion_matrix(test_scores),
            "feature_importance": model.feature_importance,
        }
    )
    return output.export("shipment_risk_scores", scored.drop("split", "is_delayed"))


def delay_severity_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the severity regressor, then write and return its predictions."""
    output = Output.of(spark, output_dir, "delay_severity_prediction")
    features = _stage_severity_features(Inputs(spark, data_dir))
    selection = delay_severity.select_regressor(features)
    model = selection.best.save(output.path(MODEL))

    predictions = delay_severity.predict_delays(model, features).select(
        "shipment_id",
        "delay_days",
        "split",
        "predicted_delay_days",
        "response",
        "model_name",
    )
    predictions = output.write("predictions", predictions)
    output.write("candidates", selection.comparison)
    severity_error_report(spark, predictions.filter(in_split(TEST)), output.folder)
    return predictions


def severity_error_report(
    spark: SparkSession, predictions: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write the residual histogram and prediction errors by actual ``delay_days``, and return the errors."""
    reports = {
        "error_by_severity": lambda: evaluation.error_by_severity(
            predictions, "delay_days", "predicted_delay_days"
        ),
        "residual_histogram": lambda: residual_histogram(spark, predictions),
    }
    return Output.of(spark, output_dir, "severity_error_report").write_all(reports)[
        "error_by_severity"
    ]


def residual_histogram(spark: SparkSession, predictions: DataFrame) -> DataFrame:
    """Return a 40-bin histogram of residuals (``delay_days - predicted_delay_days``) with their mean."""
    return evaluation.residual_histogram(
        predictions, "delay_days", "predicted_delay_days"
    )


def saved_classifier(inputs: Inputs, output_dir: str | None) -> TrainedModel:
    """Load the ``delay_risk_scoring`` model from ``output_dir``, or train one if no directory is given."""

    def train() -> TrainedModel:
        return delay_risk.select_classifier(_stage_delay_features(inputs)).best

    return saved_model(inputs.spark, output_dir, ["delay_risk_scoring"], train)


def saved_regressor(inputs: Inputs, output_dir: str | None) -> TrainedModel:
    """Load the ``delay_severity_prediction`` model from ``output_dir``, or train one if no directory is given."""

    def train() -> TrainedModel:
        return delay_severity.select_regressor(_stage_severity_features(inputs)).best

    return saved_model(inputs.spark, output_dir, ["delay_severity_prediction"], train)


def delay_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top: int = 15
) -> DataFrame:
    """Return the top features of the saved delay classifier by importance."""
    return saved_classifier(Inputs(spark, data_dir), output_dir).feature_importance(top)


def open_shipment_response_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict delay risk and duration for in-transit shipments with both saved models, and recommend responses."""
    inputs = Inputs(spark, data_dir)
    classifier, regressor = map_concurrently(
        spark,
        lambda load_model: load_model(inputs, output_dir),
        (saved_classifier, saved_regressor),
    )
    in_transit = inputs.unique_shipments(*SOURCE_COLUMNS, "status").filter(
        has_status(IN_TRANSIT)
    )
    return delay_severity.response_plan(classifier, regressor, in_transit)
