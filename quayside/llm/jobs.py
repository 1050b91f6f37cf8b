"""Job entry points. Each runs one operator with production settings on a full table in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from quayside.llm.chat import format_conversations
from quayside.llm.columns import assign_fold
from quayside.llm.credential_rules import GENERIC_RULES
from quayside.llm.credentials import scan_secrets
from quayside.llm.decontamination import find_contamination
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.language_id import identify_languages, train_language_model
from quayside.llm.license_templates import COMMON_PHRASES, TEMPLATES
from quayside.llm.licenses import scan_licenses
from quayside.llm.simhash import find_near_duplicates
from quayside.llm.suffix_dedup import remove_repeated_passages
from quayside.llm.tokenizing import PieceTokenizer, encode_documents
from quayside.llm.toxicity import ToxicityModel, score_toxicity
from quayside.llm.toxicity_training import train_toxicity_model


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep for that group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of a longer conversation."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their highest ``score``, or 0 if there are none.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the start positions of ``COMMON_PHRASES`` matches.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(
        spans,
        lambda span: span["template"].isin(
            [TEMPLATES.index(phrase) for phrase in COMMON_PHRASES]
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential findings as ``kind:start:end``, with counts and a hash of the generic ones."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, whether they match SentencePiece's, and whether they round-trip to the text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(documents, PieceTokenizer.load(model_path), verify=True)


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. A quarter of documents are ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", 4) == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched benchmark items, and best match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_similarity = array_max("leaks.similarity")
    best_match = get(
        F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0
    )
    return find_contamination(*tables).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["start"].alias("first_word"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, returning removal counts and a digest of the rest."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out a fifth of them."""
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"),
        labels.filter(~_is_toxicity_holdout()),
    )


def toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. A fifth of the labels are ``held_out`` from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )
