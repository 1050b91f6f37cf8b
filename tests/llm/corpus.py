"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df
from tests.llm.brute_force import Documents

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñé ßa".split()
)

# Column names the operators also use, added to inputs to catch name collisions.
_CLASHING_NAMES = "row key place data text_sha256 keep_id group_size fingerprint score leaks spans words label".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, with extra columns that could break an operator."""
    extra_columns = {name: lit(name) for name in _CLASHING_NAMES} | {
        "a.map": create_map(lit(1), lit(2))
    }
    return (
        make_df(spark, "doc_id long, text string", list(rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_edge_case_documents() -> Documents:
    """Return documents covering nulls, blanks, duplicate rows, an ID with two texts, extreme IDs and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "x"),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (6, generate_text(6)),
        (6, generate_text(7)),
        (None, generate_text(5)),
        (None, generate_text(8)),
        (-(2**63), "\0 \U0001f600 é İ ẞ"),
        (2**63 - 1, generate_text(9, 70_000) + " " + generate_text(6)),
    ]


def read_stored_documents(data_dir: str) -> Documents:
    """Read (id, text) pairs from the documents table in ``data_dir``."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()
    ]


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
