"""Tests for secret scanning. All credentials in this file are fake."""

import random

from quayside.llm import jobs
from quayside.llm.credential_rules import ENDPOINT, IDENTIFIER, SECRET
from quayside.llm.credentials import link_credential_parts, scan_secrets
from tests.building import collect_by_key, make_df
from tests.llm.brute_force import find_generic_secrets
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_documents,
    to_sorted_tuples,
)

KEY_ID = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_SECRET = "abcdefghijKLMNOPQRST0123456789+/uvwxyzAB"


def test_generic_findings_match_brute_force(
    spark, like_a_cluster, medium_dir, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\N{KELVIN SIGN}en",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "é😀",
    ]
    fragments += ["AKIA", "EXAMPLE", "0123abcd", "deadbeef", "x/y+z.", "\n\n"]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        f"{generate_text(1, 30_000)} {KEY_ID}"
    ]
    rows = [
        *read_stored_documents(medium_dir),
        *make_edge_case_documents(),
        *enumerate(fuzz_texts),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.secret_scan(spark, str(tmp_path)).collect()

    expected = [(doc_id, *find_generic_secrets(text)) for doc_id, text in rows]
    assert to_sorted_tuples([row[:5] for row in actual]) == to_sorted_tuples(expected)
    assert all(
        sum(row[name] for row in actual) > 0
        for name in ("n_assign", "n_access", "n_hex")
    )
    assert all(row.spans.count("hex:") == row.n_hex for row in actual)


def test_low_confidence_parts_require_complementary_part_in_scope(spark):
    cases = {
        "user = alice": [],
        "password = plum7": [],
        HIGH_ENTROPY_SECRET: [],
        "user = alice\nhost = db.example.com": [],
        "user = alice\npassword = plum7\nhost = db.example.com": [
            "account",
            "short_secret",
            "host",
        ],
        "user = alice\n\npassword = plum7": [],
        "[one]\nuser = alice\n[two]\npassword = plum7": [],
        f"user = alice {generate_text(1, 100)} password = plum7": [],
        f"{KEY_ID} {HIGH_ENTROPY_SECRET}": ["access", "opaque"],
        f"{KEY_ID} {'ab' * 10 + 'XY' * 10}": ["access", "hex"],
        "postgres://bob:plum7@db.example.com/shop": ["url", "url_password"],
    }
    results_by_id = collect_by_key(
        scan_secrets(documents(spark, list(enumerate(cases)))), "doc_id"
    )
    assert {
        text: [finding.kind for finding in results_by_id[doc_id].findings]
        for doc_id, text in enumerate(cases)
    } == cases
    assert results_by_id[4].findings[1].linked_to == [ENDPOINT, IDENTIFIER]


def test_interval_join_matches_brute_force(spark):
    rng, max_distance = random.Random(2), 10
    starts = [
        (rng.randrange(3), rng.randrange(2), rng.randrange(600)) for _ in range(150)
    ]
    roles = (IDENTIFIER, SECRET, ENDPOINT)
    parts = {
        (row, scope, start, start + rng.randint(1, 25), rng.choice(roles))
        for row, scope, start in starts
    }

    def find_linked_roles(row, scope, start, end, role):
        parts_in_scope = [part for part in parts if part[:2] == (row, scope)]
        nearby_parts = [
            part
            for part in parts_in_scope
            if part[2] - max_distance <= end and start <= part[3] + max_distance
        ]
        return sorted(
            {
                part[4]
                for part in nearby_parts
                if (part[4] == SECRET) != (role == SECRET)
            }
        )

    linked_df = link_credential_parts(
        make_df(
            spark, "row int, scope int, start int, end int, role string", list(parts)
        ),
        max_distance,
    )
    assert to_sorted_tuples(linked_df) == to_sorted_tuples(
        [(*part, find_linked_roles(*part)) for part in parts]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0
