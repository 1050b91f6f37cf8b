"""License detection using n-gram matching and diagonal voting.

Word n-grams from each document are joined to template n-grams on their hash. Each hit votes for a diagonal: its
position in the document minus its offset in the template. An exact match puts all its votes on one diagonal,
while inserted or deleted words shift the remaining votes to a nearby one. Nearby diagonals are merged into a
band, which is reported if its words, aligned in order, cover enough of the template.

Words are runs of digits, letters a-z and non-ASCII characters, after lowercasing A-Z.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.columns import lower_ascii
from quayside.llm.license_templates import TEMPLATES, LicenseTemplate
from quayside.workspace import stage_as_parquet

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast with one row per word. This limit fits the full texts of all common licenses.
MAX_TEMPLATE_WORDS = 1_000_000

_NGRAM_SCHEMA = "template int, offset int, template_gram array<string>"
_TEMPLATE_SCHEMA = "template int, label string, length int, gram_size int, key_words array<int>, key_tails array<int>"


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """Return a template's words and the word offsets of each required phrase (marked by braces)."""
    words, required_phrases = [], []
    for part_idx, part in enumerate(re.split("[{}]", template.text)):
        start = len(words)
        words += re.findall(WORD_PATTERN, part.encode().lower().decode())
        if part_idx % 2:
            required_phrases.append(range(start, len(words)))
    if not words:
        raise ValueError(f"a template for {template.label} has no words")
    return words, required_phrases


def _build_template_rows(
    templates: Sequence[LicenseTemplate], gram_size: int
) -> tuple[list[dict], list[dict]]:
    """Build template metadata rows and n-gram rows. A template shorter than ``gram_size`` yields one shorter n-gram."""
    template_rows, ngram_rows = [], []
    for template_id, template in enumerate(templates):
        words, required_phrases = _parse_template(template)
        size = min(gram_size, len(words))
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "length": len(words),
                "gram_size": size,
                "key_words": [
                    offset for phrase in required_phrases for offset in phrase
                ],
                "key_tails": [
                    offset for phrase in required_phrases for offset in phrase[1:]
                ],
            }
        )
        ngram_rows += [
            {
                "template": template_id,
                "offset": offset,
                "template_gram": words[offset : offset + size],
            }
            for offset in range(len(words) - size + 1)
        ]
    if not 0 < len(ngram_rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return template_rows, ngram_rows


def _broadcast_rows(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )
    )


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return document n-grams that match a template, plus a row for the first position of every document."""
    tokenized = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_extract_all(lower_ascii("text"), lit(WORD_PATTERN), 0).alias("words"),
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(max(sizes))
    ]
    word_cols = [col(f"following.word_{shift}") for shift in range(max(sizes))]
    doc_ngrams = tokenized.select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("zipped"),
    )
    doc_ngrams = doc_ngrams.select(
        "*", posexplode_outer("zipped").alias("position", "following")
    ).drop("zipped")
    doc_ngrams = doc_ngrams.withColumn(
        "gram", explode(array(*[array(*word_cols[:size]) for size in sizes]))
    )
    # Compare the actual words to rule out hash collisions.
    matched_template = when(col("gram") == col("template_gram"), col("template")).alias(
        "template"
    )
    return (
        doc_ngrams.join(
            template_ngrams, xxhash64("gram") == xxhash64("template_gram"), "left"
        )
        .where(col("template").isNotNull() | (coalesce("position", lit(0)) == 0))
        .select("row", "doc_id", "n_words", matched_template, "position", "offset")
    )


def _group_diagonal_bands(
    hits: DataFrame, templates: DataFrame, max_drift: int
) -> DataFrame:
    """Aggregate the votes and hits of nearby diagonals into bands. A full template match gets its own band."""
    diagonals = (
        hits.where(col("template").isNotNull())
        .groupBy("row", "template", (col("position") - col("offset")).alias("diagonal"))
        .agg(
            count("*").alias("votes"),
            collect_list(struct("position", "offset")).alias("hits"),
        )
        .join(templates, "template")
        .withColumn("is_whole", col("votes") == col("length") - col("gram_size") + 1)
    )
    diagonal_window = Window.partitionBy("row", "template", "is_whole").orderBy(
        "diagonal"
    )
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens_band", col("is_whole") | (drift > max_drift))
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy("row", "template", "is_whole", "band")
        .agg(F.sum("votes").alias("votes"), flatten(collect_list("hits")).alias("hits"))
        .join(templates, "template")
    )


def _align_hits() -> Column:
    """Greedily align a band's matched words, keeping those that advance in both the document and the template.

    Returns a struct with the last aligned position and offset, the aligned word count, and the number of
    required words matched contiguously within their phrase.
    """

    def expand_to_word_pairs(hit: Column) -> Column:
        return transform(
            sequence(lit(0), col("gram_size") - 1),
            lambda step: struct(
                (hit["position"] + step).alias("position"),
                (hit["offset"] + step).alias("offset"),
            ),
        )

    def extend_alignment(acc: Column, pair: Column) -> Column:
        is_phrase_intact = (pair["position"] == acc["position"] + 1) | ~array_contains(
            "key_tails", pair["offset"]
        )
        is_required_match = (
            array_contains("key_words", pair["offset"]) & is_phrase_intact
        )
        extended = struct(
            pair["position"].alias("position"),
            pair["offset"].alias("offset"),
            (acc["words"] + 1).alias("words"),
            (acc["keys"] + is_required_match.cast("int")).alias("keys"),
        )
        is_increasing = (pair["position"] > acc["position"]) & (
            pair["offset"] > acc["offset"]
        )
        return when(is_increasing, extended).otherwise(acc)

    init = {"position": -1, "offset": -1, "words": 0, "keys": 0}
    pairs = sort_array(flatten(transform("hits", expand_to_word_pairs)))
    return aggregate(
        pairs,
        struct(*[lit(value).alias(name) for name, value in init.items()]),
        extend_alignment,
    )


def _verify_spans(bands: DataFrame, min_score: float) -> DataFrame:
    start = array_min("hits")["position"]
    end = col("aligned.position") + 1
    score = col("aligned.words") / greatest("length", end - start)
    span = struct(
        start.alias("start"),
        end.alias("end"),
        "template",
        "label",
        score.alias("score"),
    )
    is_verified = (score >= min_score) & (col("aligned.keys") == F.size("key_words"))
    return (
        bands.where(col("votes") * col("gram_size") >= col("length") * min_score)
        .withColumn("aligned", _align_hits())
        .select("row", when(is_verified, span).alias("span"))
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched license ``spans``, ordered by position, for each input row.

    Each span has zero-based word positions ``start`` and ``end`` (exclusive), a ``template`` index into
    ``templates``, its ``label``, and a ``score``: the aligned word count divided by the template length or the
    span length, whichever is greater. Up to ``max_drift`` words may be inserted or deleted at any one position.

    Null text is treated as empty and yields no words or spans. Every row is scanned independently and in full,
    including duplicates and rows with a null ID. Empty input returns no rows. Only the hits are shuffled.
    """
    spark = docs.sparkSession
    template_rows, ngram_rows = _build_template_rows(templates, gram_size)
    sizes = sorted({template["gram_size"] for template in template_rows})
    # Staging also materializes the nondeterministic row IDs, which could otherwise change on a task retry.
    hits = stage_as_parquet(
        _find_ngram_hits(
            docs, _broadcast_rows(spark, ngram_rows, _NGRAM_SCHEMA), sizes
        ),
        "license-hits",
    )
    spans = _verify_spans(
        _group_diagonal_bands(
            hits, _broadcast_rows(spark, template_rows, _TEMPLATE_SCHEMA), max_drift
        ),
        min_score,
    )
    scanned = hits.select("row", "doc_id", "n_words").distinct()
    return scanned.join(spans, "row", "left").select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )
