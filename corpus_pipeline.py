"""Corpus preparation pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. The four filter stages
return the retained rows unchanged, including any extra columns. Every stage treats null text as empty, processes
text without truncation and returns no rows for empty input. The second stage also deduplicates identical rows.
See each operator for its handling of null ids and ties.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jobs import read_corpus_table, toxicity_model
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.tokenizing import PieceTokenizer, encode_documents
from quayside.llm.toxicity import drop_toxic
from quayside.workspace import shuffle_cleanup, stage_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance at most 3) and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, verified against the reference library and by round-trip decoding."""
    return encode_documents(docs, PieceTokenizer.load(), verify=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each filter's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    with shuffle_cleanup(spark):
        for name, stage in filters:
            docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)
