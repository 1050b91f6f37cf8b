"""Lookup joins that handle key skew regardless of the session configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | list[str],
    spread_by: Column | str | None,
    how: str = "inner",
    among: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``join_key``, salting hot keys to avoid skew.

    A lookup table within the broadcast threshold needs no shuffle. Otherwise, key frequencies are computed from
    ``df``, or from ``among`` if given as a cheaper source of roughly the same rows. Keys larger than half an
    average shuffle partition are split into salt buckets of that size by hashing ``spread_by``, and their lookup
    rows are replicated for each bucket. Null keys are salted the same way. Pass None for ``spread_by`` to skip
    salting when ``df`` is already aggregated to a few rows per key.
    """
    if spread_by is None or fits_broadcast(lookup_df):
        return df.join(lookup_df, join_key, how)

    key_cols = [join_key] if isinstance(join_key, str) else join_key
    key_counts = (
        (df if among is None else among)
        .groupBy(xxhash64(*key_cols).alias("_key_hash"))
        .count()
    )
    target_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_key = ceil(
        col("count") / key_counts.agg(F.sum("count")).scalar() * target_buckets
    )
    # Fewer than ``target_buckets`` keys can need more than one bucket, which bounds the broadcast size.
    hot_keys = key_counts.select("_key_hash", buckets_per_key.alias("_parts")).filter(
        col("_parts") > 1
    )
    num_salts = coalesce("_parts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = input_df.withColumn("_key_hash", xxhash64(*key_cols)).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return annotated_df.withColumn("_salt", salt).drop("_key_hash", "_parts")

    salted_df = add_salt(df, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup_df, [*key_cols, "_salt"], how).drop("_salt")
