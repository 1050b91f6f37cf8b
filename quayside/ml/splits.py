"""Train/test splits. Randomness comes from hashing IDs, so results are reproducible across reruns and retries."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from quayside.operators.ordering import with_row_numbers
from quayside.operators.shaping import with_global_aggregates

SEED = 42

# Allowed values of the ``split`` column.
TRAIN = "train"
TEST = "test"
SCORE = "score"


def in_split(*splits: str) -> Column:
    """Return a condition matching rows in any of the given splits."""
    return col("split").isin(*splits)


def deterministic_uniform(*keys: str, seed: int = SEED) -> Column:
    """Return a pseudorandom number between 0 and 1 that depends only on the keys and the seed."""
    return xxhash64(*keys, lit(seed)) / 2.0**64 + 0.5


def time_split(date_col: str, test_start: date, gap_days: int = 0) -> Column:
    """Assign earlier rows to ``TRAIN`` and later rows to ``TEST``, since a deployed model predicts on newer data.

    Rows in the ``gap_days`` before ``test_start`` are assigned to ``SCORE``, so that forward-looking
    training targets do not overlap the test period.
    """
    train_cutoff = test_start - timedelta(days=gap_days)
    return (
        when(col(date_col) < train_cutoff, TRAIN)
        .when(col(date_col) >= test_start, TEST)
        .otherwise(SCORE)
    )


def holdout_split(key: str, test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Assign a pseudorandom fraction of rows to ``TEST`` and the rest to ``TRAIN``."""
    return when(deterministic_uniform(key, seed=seed) < test_fraction, TEST).otherwise(
        TRAIN
    )


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``class_weight`` column that gives both classes of a boolean label equal total weight."""
    counts_df = with_global_aggregates(
        df, _positives=count_if(label_col), _negatives=count_if(~col(label_col))
    )
    class_count = when(col(label_col), col("_positives")).otherwise(col("_negatives"))
    weight = (col("_positives") + col("_negatives")) / (2 * class_count)
    return counts_df.select(*df.columns, weight.alias("class_weight"))


def with_stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigned round-robin within each shuffled class so its fold sizes differ by at most one row."""
    numbered_df = with_row_numbers(
        df, [deterministic_uniform(key, seed=seed), key], by=[label_col]
    )
    return numbered_df.select(
        *df.columns, ((col("position") - 1) % num_folds).cast("int").alias("fold")
    )
