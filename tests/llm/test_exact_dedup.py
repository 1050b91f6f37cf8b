"""Tests for exact deduplication, covering both heavy hitters and regular keys."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from quayside.llm import jobs, jobs_sql
from quayside.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    heavy_hitters,
)
from tests.building import make_df, values
from tests.comparing import assert_same_table
from tests.llm.corpus import documents, make_edge_case_documents, to_sorted_tuples

# At the lower threshold every duplicated text is a heavy hitter; at the higher, only the most frequent one is.
PARAMETRIZE_HOT_SHARE = pytest.mark.parametrize("hot_share", [1e-4, 0.3])
ROWS = [
    *make_edge_case_documents(),
    (20, "ÉCOLE"),
    (21, "École"),
    (22, "école"),
    *enumerate(["Hot", "hOT"] * 6, start=100),
]


def run_exact_dedup_sql(documents):
    return duckdb.sql(jobs_sql.EXACT_DEDUP).to_arrow_table()


def test_job_matches_reference_sql(spark, medium_dir):
    docs_relation = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    assert_same_table(
        jobs.exact_dedup(spark, medium_dir), run_exact_dedup_sql(docs_relation)
    )


@PARAMETRIZE_HOT_SHARE
def test_edge_cases_match_reference_sql(spark, like_a_cluster, hot_share):
    docs_df = documents(spark, ROWS)
    assert_same_table(
        find_exact_duplicates(docs_df, hot_share),
        run_exact_dedup_sql(docs_df.select("doc_id", "text").toArrow()),
    )


@PARAMETRIZE_HOT_SHARE
def test_keeps_one_row_per_text_and_preserves_schema(spark, hot_share):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, hot_share)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == [
        None,
        -(2**63),
        2,
        3,
        4,
        5,
        6,
        6,
        21,
        22,
        111,
        2**63 - 1,
    ]


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "a", "x"), (1, "A", "y"), (1, "a", "z")]
    schema = "doc_id long, text string, note string"
    deduped_dfs = [
        drop_exact_duplicates(make_df(spark, schema, ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert deduped_dfs[0].count() == 1
    assert to_sorted_tuples(deduped_dfs[0]) == to_sorted_tuples(deduped_dfs[1])


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 1000).cast("string")
    )
    digests_df = spark.range(9000, numPartitions=5).select(
        col("id").alias("doc_id"), digest.alias("text_sha256")
    )
    assert to_sorted_tuples(heavy_hitters(digests_df, hot_share=0.01)) == [
        ("hot", 8997, 3000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
