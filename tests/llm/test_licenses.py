"""Tests for license scanning, using a brute-force search for stock phrases and edited license notices."""

import pytest

from quayside.llm import jobs
from quayside.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from quayside.llm.licenses import scan_licenses
from tests.building import collect_by_key
from tests.llm.brute_force import find_stock_phrases
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_documents,
    to_sorted_tuples,
)

NUMBER_WORDS_TEMPLATE = LicenseTemplate(
    "counting", "one two three four {five six} seven eight nine ten eleven twelve"
)


def find_license_spans(spark, texts, *scan_args):
    results_by_id = collect_by_key(
        scan_licenses(documents(spark, list(enumerate(texts))), *scan_args), "doc_id"
    )
    return [results_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_stock_phrases_match_brute_force(spark, like_a_cluster, medium_dir, tmp_path):
    edge_case_texts = [
        "CC BY cc-by_CC\nBY cc",
        "cc by",
        "acc by",
        "cc byé",
        "all rights  reserved!general,PUBLIC license",
    ]
    edge_case_texts += [
        "all rights are reserved",
        "cc\N{NO-BREAK SPACE}by",
        generate_text(1, 30_000) + " All rights reserved",
    ]
    rows = [
        *read_stored_documents(medium_dir),
        *make_edge_case_documents(),
        *enumerate(edge_case_texts),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.license_scan(spark, str(tmp_path)).collect()

    assert to_sorted_tuples([row[:6] for row in actual]) == to_sorted_tuples(
        [(doc_id, *find_stock_phrases(text)) for doc_id, text in rows]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} < {
        row.labels for row in actual
    }


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    cases = {
        "so one two three four five six seven eight nine ten eleven twelve": [
            (1, 13, 1.0)
        ],
        "one two three four five six seven and then eight nine ten eleven twelve": [
            (0, 14, 12 / 14)
        ],
        "one two three four five six seven nine ten eleven twelve": [(0, 11, 11 / 12)],
        "one two three four five six seven a b c d e eight nine ten eleven twelve": [],
        "seven eight nine ten eleven twelve one two three four five six": [],
        "one two three four five sixty seven eight nine ten eleven twelve": [],
        "one two three four five or six seven eight nine ten eleven twelve": [],
    }
    actual = find_license_spans(spark, list(cases), [NUMBER_WORDS_TEMPLATE])
    assert [
        [(span.start, span.end, span.score) for span in spans] for spans in actual
    ] == list(cases.values())


def test_identifies_every_notice_despite_inserted_word(spark):
    def make_edited_notice(notice):
        words = notice.text.replace("{", "").replace("}", "").upper().split()
        return "\n * ".join(
            [generate_text(1), *words[:-4], "kindly", *words[-4:], generate_text(2)]
        )

    for notice, spans in zip(
        LICENSE_NOTICES,
        find_license_spans(
            spark,
            [make_edited_notice(notice) for notice in LICENSE_NOTICES],
            LICENSE_NOTICES,
        ),
        strict=True,
    ):
        assert [span.label for span in spans] == [notice.label]
        assert 0.9 < spans[0].score < 1


def test_empty_input_returns_no_rows_and_blank_template_raises(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", " - ")])
