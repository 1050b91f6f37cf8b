"""Tests for the batch size limits that bound Python memory usage."""

import pyarrow as pa

from quayside.llm.batches import limit_arrow_batches, iter_slices


def test_slices_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["ab", "", "cd", "far too long", None, "e"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 4)] == [
        ["ab", "", "cd"],
        ["far too long"],
        [None, "e"],
    ]


def test_existing_batch_limit_is_not_overwritten(spark):
    session = spark.newSession()
    for max_bytes in (1000, 2000):
        limit_arrow_batches(session, max_bytes)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "1000"
