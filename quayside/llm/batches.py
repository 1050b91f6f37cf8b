"""Helpers for applying NumPy code to a column in size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quayside.llm.ragged import lengths_to_offsets

# Small enough for per-character arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 18
MAX_SLICE_ROWS = 1 << 13

_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 9 << 20


def limit_arrow_batches(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so with long texts Spark's default limit of 64 MB can
    cause a small executor to run out of memory.
    """
    spark.conf.set(
        _BATCH_LIMIT_SETTING, spark.conf.get(_BATCH_LIMIT_SETTING, str(max_bytes))
    )


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` string bytes or list elements. An oversized value gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_slices(
    column: Column,
    make_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_size: int = SLICE_SIZE,
) -> Column:
    """Apply a function to each slice of a column in an Arrow UDF. Each task calls ``make_fn`` once to create it.

    Only this column is sent to Python. Task memory scales with ``max_size`` or the longest value, whichever is larger.
    """
    limit_arrow_batches(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = make_fn()
        for batch in batches:
            for row_slice in iter_slices(batch, max_size):
                yield slice_fn(batch[row_slice])
            pa.default_memory_pool().release_unused()

    return apply_to_slices(column)
