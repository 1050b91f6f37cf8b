"""Detect leaked credentials by linking related parts.

A username, short password or host is a weak signal alone, but together they can grant access. Each text is scanned
for identifiers, secrets and endpoints. An interval join then links every part to nearby complementary parts in
the same scope (a paragraph or a config file section). Weak parts are reported only if they are linked. A secret
complements an identifier or an endpoint; identifiers and endpoints do not complement each other.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from quayside.llm.batches import map_slices
from quayside.llm.columns import null_to_empty
from quayside.llm.credential_rules import (
    RULES,
    SCOPE_BREAK_PATTERN,
    SECRET,
    CredentialRule,
)
from quayside.workspace import stage_as_parquet

_PARTS_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("start", "end", "rule", "scope")])
)
_PARTS_SQL_TYPE = "array<struct<start:int,end:int,rule:int,scope:int>>"
_SLICE_BYTES = 1 << 22


def _shannon_entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


def _is_valid_match(rule: CredentialRule, match: re.Match) -> bool:
    value = match[match.lastindex or 0]
    return (
        rule.min_length <= len(value) <= rule.max_length
        and _shannon_entropy(value) >= rule.min_entropy
    )


def _find_credential_parts(
    rules: Sequence[CredentialRule], texts: pa.Array
) -> pa.Array:
    """Return the candidate parts in each text. RE2 prefilters the rows, then ``re`` extracts the match offsets."""
    encoded = texts.cast(pa.large_binary())
    rule_indices_by_row = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(encoded, rule.pattern)
        ).to_pylist():
            rule_indices_by_row[row].append(rule_idx)

    parts = [[] for _ in range(len(texts))]
    for row, rule_indices in rule_indices_by_row.items():
        text = encoded[row].as_py().decode(errors="replace")
        scope_breaks = [
            match.end() for match in re.finditer(SCOPE_BREAK_PATTERN, text, re.ASCII)
        ]
        parts[row] = [
            (
                match.start(),
                match.end(),
                rule_idx,
                bisect_right(scope_breaks, match.start()),
            )
            for rule_idx in rule_indices
            for match in re.finditer(rules[rule_idx].pattern, text, re.ASCII)
            if _is_valid_match(rules[rule_idx], match)
        ]
    return pa.array(parts, _PARTS_ARROW_TYPE)


def link_credential_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Add ``linked_to``: the complementary roles within ``max_distance`` characters, in the same row and scope.

    Offsets are binned into cells of width ``max_distance``, and the parts of each role in a cell are aggregated
    into one bounding interval. A part's search range is wider than any gap within a cell, so it overlaps that
    interval if and only if it overlaps one of the parts. This avoids a quadratic join in scopes with many candidates.
    """

    def explode_cells(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / max_distance), floor(end / max_distance)))

    range_start = col("start") - max_distance
    range_end = col("end") + max_distance
    cell_intervals = (
        parts.withColumn("cell", explode_cells(col("start"), col("end")))
        .groupBy("row", "scope", "cell", col("role").alias("other_role"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    is_in_range = (col("other_start") <= range_end) & (col("other_end") >= range_start)
    is_complementary = (col("role") == SECRET) != (col("other_role") == SECRET)
    return (
        parts.withColumn("cell", explode_cells(range_start, range_end))
        .join(cell_intervals, ["row", "scope", "cell"])
        .groupBy(*parts.columns)
        .agg(
            sort_array(
                collect_set(when(is_in_range & is_complementary, col("other_role")))
            ).alias("linked_to")
        )
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, max_distance: int = 256
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start offset and then rule index.

    Each finding has a ``start`` and an exclusive ``end`` in code points, a ``rule`` index into ``rules``, that
    rule's ``kind`` and ``role``, and the roles it is ``linked_to``. Secret values are never copied, staged or
    shuffled.

    Null text is treated as empty and has no findings. Each row is scanned independently and in full, including
    duplicate rows and rows with a null id. Empty input returns no rows.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1")

    def get_rule_field(field: str) -> Column:
        return lit([getattr(rule, field) for rule in rules])[col("rule")]

    parts_col = map_slices(
        null_to_empty("text"),
        lambda: partial(_find_credential_parts, rules),
        _PARTS_SQL_TYPE,
        _SLICE_BYTES,
    )
    with_row_ids = docs.select("doc_id", parts_col.alias("parts")).withColumn(
        "row", monotonically_increasing_id()
    )
    # Staging also materializes the row ids, which are nondeterministic and could change when a task is rerun.
    scanned = stage_as_parquet(with_row_ids, "credential-parts")

    parts = scanned.select("row", inline("parts")).withColumn(
        "role", get_rule_field("role")
    )
    finding = struct(
        "start",
        "rule",
        "end",
        get_rule_field("kind").alias("kind"),
        "role",
        "linked_to",
    )
    findings = (
        link_credential_parts(parts, max_distance)
        .filter(~get_rule_field("is_weak") | (size("linked_to") > 0))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
