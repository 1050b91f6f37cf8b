"""End-to-end tests for the corpus pipeline on known cases. All texts and insults are synthetic."""

import pytest

import corpus_pipeline
from tests.building import make_df, values
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

ITEM = generate_text(500, 30)
LONG = generate_text(40, 3000)
LABELLED_DOCUMENTS = [
    (
        1000 + n,
        f"{generate_text(100 + n, 12)} {'nitwit' * (n % 4 == 0)} {generate_text(300 + n, 12)}",
    )
    for n in range(120)
]
EDGE_CASE_DOCUMENTS = [
    (20, generate_text(20)),
    (21, generate_text(20).replace("a", "A")),
    (30, LONG),
    (31, f"{LONG} with a short new ending"),
    (40, f"{generate_text(41)} {ITEM} {generate_text(42)}"),
    (50, f"{generate_text(50)} nitwit"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark,
            [*LABELLED_DOCUMENTS, *EDGE_CASE_DOCUMENTS, *make_edge_case_documents()],
        ),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int("nitwit" in text)) for doc_id, text in LABELLED_DOCUMENTS],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_drops_flagged_documents_and_encodes_clean_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    clean_ids = [doc_id for doc_id, text in LABELLED_DOCUMENTS if "nitwit" not in text]
    expected_ids = [None, -(2**63), 2, 4, 5, 6, 6, 21, 30, *clean_ids, 2**63 - 1]
    assert values(encoded_df, "doc_id", "parity", "round_trip") == [
        (doc_id, True, True) for doc_id in expected_ids
    ]


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, data_dir):
    empty_df = documents(spark, [])
    results = [stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [df.collect() for df in results] == [[]] * 5
    assert [df.dtypes for df in results[:-1]] == [empty_df.dtypes] * 4
