"""Training the toxicity SVM on labelled sentences.

Labels are per text, and most sentences in a toxic text are harmless. Every sentence of a clean text is therefore
a clean example, while a toxic text contributes only sentences containing a *cue* (a word significantly
overrepresented in toxic texts), or its only sentence. Cues are augmented with obfuscated variants made by inserting
letters. The SVM is fitted on a bounded working set with hard negative mining: between fits, Spark scores all clean
sentences in the sample and adds the highest-scoring ones. Finally, the margins are calibrated on text-level labels.
"""

import random
import string
from dataclasses import dataclass, replace
from itertools import chain, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    broadcast,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.functions.arithmetic import null_to_zero
from quayside.llm.batches import map_slices
from quayside.llm.columns import null_to_empty
from quayside.llm.ragged import lengths_to_offsets
from quayside.llm.sentences import SentenceBatch
from quayside.llm.string_kernel import (
    LandmarkIndex,
    SubsequenceKernel,
    fit_nystroem_svm,
)
from quayside.llm.toxicity import BIAS, MARGIN_RANGE, DEFAULT_CALIBRATION, ToxicityModel
from quayside.operators.shaping import union_all
from quayside.workspace import stage_as_parquet

_CALIBRATION_STEPS = 500
_NEGLIGIBLE_COEFFICIENT = 0.02
_OBFUSCATIONS_PER_KIND = 8


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and hyperparameters for training.

    At most ``texts_per_label`` texts are sampled per label, by a hash of the id. The working set starts with
    ``sentences_per_label`` clean sentences and half as many toxic ones, and each later round adds half as many hard
    negatives. Up to half of the ``landmarks`` are cues; the rest are the clean words most similar to those
    cues.
    """

    texts_per_label: int = 5000
    sentences_per_label: int = 3000
    landmarks: int = 384
    rounds: int = 3
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    # Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a word to qualify as a cue.
    min_cue_ratio: float = 20.0
    min_cue_evidence: float = 8.0


def _sample_texts(
    docs: DataFrame, labels: DataFrame, texts_per_label: int
) -> DataFrame:
    """Sample ``label`` and ``sentences``, deduplicated per label by a ``sketch`` that most near-duplicates share."""
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    strata = (
        valid_labels.where(col("label") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = stage_as_parquet(
        union_all(df.limit(texts_per_label) for df in strata), "toxicity-labels"
    )
    sentences = map_slices(
        null_to_empty("text"),
        lambda: lambda texts: SentenceBatch(texts).as_lists(),
        "array<array<string>>",
    )
    dedup_window = Window.partitionBy("sketch", "label").orderBy(xxhash64("sentences"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", sentences.alias("sentences"))
        .withColumn(
            "sketch", xxhash64(array_max(transform("sentences", _length_sort_key)))
        )
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .drop("place")
    )


def _length_sort_key(words: Column) -> Column:
    return struct(size(words), xxhash64(words))


def _select_top_cues(
    word_counts: DataFrame, totals: Row, config: ToxicityTrainingConfig, limit: int
) -> list[str]:
    """Select the top cues from per-word ``toxic`` and ``clean`` counts, given their ``totals`` over all words."""
    (total_toxic, total_clean), toxic, clean = totals, col("toxic"), col("clean")
    if not (total_toxic and total_clean):
        return []
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * log(toxic / (pooled_rate * total_toxic)) + null_to_zero(
        clean * log(clean / (pooled_rate * total_clean))
    )
    is_cue = (toxic / total_toxic >= config.min_cue_ratio * clean / total_clean) & (
        llr >= config.min_cue_evidence
    )
    return [
        row.word
        for row in word_counts.where(is_cue).orderBy(llr.desc(), "word").take(limit)
    ]


def find_toxic_cues(sentences: DataFrame, config: ToxicityTrainingConfig) -> list[str]:
    """Return the words that indicate toxic text, strongest first.

    The first pass caps each word's count at its number of distinct preceding words, so that rare words from one
    heavily duplicated text are not mistaken for cues. Toxic texts left without a cue may share a fixed phrase, so
    a second pass uses the uncapped document frequency of their words.
    """
    prev_words = concat(lit([""]), F.slice("words", 1, size("words") - 1))
    bigrams = inline(arrays_zip(col("words").alias("word"), prev_words.alias("before")))
    occurrences = sentences.select("sketch", "label", bigrams)
    distinct_counts = count_distinct("sketch").alias("texts"), count_distinct(
        "before"
    ).alias("contexts")
    counts_by_label = stage_as_parquet(
        occurrences.groupBy("word", "label").agg(*distinct_counts), "word-counts"
    )

    def sum_by_label(count: Column) -> list[Column]:
        return [
            F.sum(count * col("label")).alias("toxic"),
            F.sum(count * (1 - col("label"))).alias("clean"),
        ]

    capped_sums = sum_by_label(least("texts", "contexts"))
    uncapped_sums = sum_by_label(col("texts"))
    max_cues = config.landmarks // 2
    cues = _select_top_cues(
        counts_by_label.groupBy("word").agg(*capped_sums),
        counts_by_label.agg(*capped_sums).first(),
        config,
        max_cues,
    )

    toxic_occurrences = occurrences.where(col("label") == 1)
    matched_sketches = (
        toxic_occurrences.where(col("word").isin(cues)).select("sketch").distinct()
    )
    unmatched_occurrences = toxic_occurrences.join(
        broadcast(matched_sketches), "sketch", "left_anti"
    )
    remaining_counts = (
        unmatched_occurrences.groupBy("word", "label")
        .agg(*distinct_counts)
        .unionByName(counts_by_label.where(col("label") == 0))
    )
    word_counts = remaining_counts.groupBy("word").agg(*uncapped_sums)
    return cues + _select_top_cues(
        word_counts,
        counts_by_label.agg(*uncapped_sums).first(),
        config,
        max_cues - len(cues),
    )


def _take_sentences(
    sentences: DataFrame, limit: int, *order_by: Column
) -> list[list[str]]:
    return [
        row.words
        for row in sentences.orderBy(*order_by, xxhash64("words"))
        .select("words")
        .take(limit)
    ]


def _sample_toxic_sentences(
    sentences: DataFrame, cues: list[str], limit: int
) -> list[list[str]]:
    """Sample toxic sentences round-robin across cues so that rare cues are represented."""
    is_cue = col("word").isin(cues)
    cue_window = Window.partitionBy("cue").orderBy(xxhash64("words"))
    examples = (
        sentences.where(col("label") == 1)
        .withColumn("word", explode("words"))
        .where(is_cue | col("is_whole_text"))
        .select("words", when(is_cue, col("word")).alias("cue"))
        .distinct()
        .withColumn("turn", row_number().over(cue_window))
    )
    return _take_sentences(examples, limit, col("turn"))


def _generate_obfuscations(
    cues: list[str], max_clean_similarity: np.ndarray, kernel: SubsequenceKernel
) -> list[str]:
    """Insert random letters into the cues, keeping variants that are closer to their cue than any clean word is."""
    rng = random.Random(0)

    def insert_random_letters(word: str, insertions: int) -> str:
        for _ in range(insertions):
            position = rng.randrange(1, max(len(word), 2))
            word = (
                word[:position] + rng.choice(string.ascii_lowercase) + word[position:]
            )
        return word

    variant_specs = (
        list(product(range(len(cues)), range(1, kernel.max_gaps + 1)))
        * _OBFUSCATIONS_PER_KIND
    )
    variants = [
        insert_random_letters(cues[cue_index], insertions)
        for cue_index, insertions in variant_specs
    ]
    is_closer_than_clean = (
        LandmarkIndex(cues, kernel).similarities(variants) > max_clean_similarity
    )
    return [
        variants[row]
        for row, (cue_index, _) in enumerate(variant_specs)
        if is_closer_than_clean[row, cue_index]
    ]


def _fit_working_set(
    toxic: list[list[str]],
    clean: list[list[str]],
    cues: list[str],
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Select the landmarks and fit the SVM on one working set."""
    clean_words = sorted(set(chain(*clean)))
    cue_similarities = LandmarkIndex(cues, config.kernel).similarities(clean_words)
    nearest_clean_words = [
        clean_words[i] for i in np.argsort(-cue_similarities.max(axis=1), kind="stable")
    ]
    landmark_words = list(dict.fromkeys(cues + nearest_clean_words))[: config.landmarks]
    landmarks = LandmarkIndex(landmark_words, config.kernel)

    obfuscated = [
        [word]
        for word in _generate_obfuscations(
            cues, cue_similarities.max(axis=0), config.kernel
        )
    ]
    examples = toxic + obfuscated + clean
    word_ids, vocabulary = pd.factorize(pd.Series(chain(*examples)))
    word_features = landmarks.similarities(list(vocabulary))
    offsets = lengths_to_offsets([len(words) for words in examples])
    sentence_features = np.array(
        [word_features[ids].sum(axis=0) for ids in np.split(word_ids, offsets[1:-1])]
    )
    # Obfuscation is always deliberate, so obfuscated cues get the maximum margin as their target.
    targets = np.repeat(
        [1.0, MARGIN_RANGE[1], -1.0], [len(toxic), len(obfuscated), len(clean)]
    )
    landmark_similarities = landmarks.similarities(landmark_words)
    # The length factors of the two directions cancel out, leaving the symmetric kernel.
    gram, active_indices = np.sqrt(
        landmark_similarities * landmark_similarities.T
    ), np.arange(len(landmark_words))
    while True:
        coefficients = fit_nystroem_svm(
            sentence_features[:, active_indices],
            gram[np.ix_(active_indices, active_indices)],
            targets,
            BIAS,
            config.cost,
        )
        # A clean landmark with a positive coefficient merely co-occurred with an insult, so drop it and refit.
        is_spurious = (active_indices >= len(cues)) & (
            coefficients > _NEGLIGIBLE_COEFFICIENT
        )
        if not is_spurious.any():
            return ToxicityModel(
                config.kernel,
                tuple(landmark_words[i] for i in active_indices),
                tuple(coefficients.tolist()),
            )
        active_indices = active_indices[~is_spurious]


def _calibrate_model(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on each sampled text's top-k margins, using the default calibration as the prior."""
    joined_text = array_join(
        transform("sentences", lambda words: array_join(words, " ")), "\n"
    )
    labels, margins = zip(
        *sorted(texts.select("label", model.margins(joined_text)).collect()),
        strict=True
    )
    features = np.column_stack([np.ones(len(labels)), np.clip(margins, *MARGIN_RANGE)])
    # Using an upper bound on the Hessian of the logistic loss guarantees that every step reduces the loss.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(features.shape[1])
    )
    weights = np.array(DEFAULT_CALIBRATION)
    for _ in range(_CALIBRATION_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= inv_hessian_bound @ (
            features.T @ errors + weights - DEFAULT_CALIBRATION
        )
    return replace(model, calibration=tuple(weights.tolist()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the texts (sentences or documents) whose ``doc_id`` has a ``label`` of 1 (toxic) or 0 (clean).

    Other labels, null ids and ids without a text are ignored, and an id with both labels is treated as toxic. If no
    cues are found, for example because there are no toxic texts, the model classifies every text as clean. The
    result does not depend on row order or partitioning.
    """
    texts = stage_as_parquet(
        _sample_texts(docs, labels, config.texts_per_label), "toxicity-sample"
    )
    is_whole_text = (size("sentences") == 1).alias("is_whole_text")
    sentences = texts.select(
        "sketch", "label", is_whole_text, explode("sentences").alias("words")
    )
    cues = find_toxic_cues(sentences, config)
    if not cues:
        return ToxicityModel(config.kernel, landmarks=(), coefficients=())

    clean_sentences = sentences.where(col("label") == 0).select("words").distinct()
    toxic = _sample_toxic_sentences(sentences, cues, config.sentences_per_label // 2)
    clean = _take_sentences(clean_sentences, config.sentences_per_label)
    model = _fit_working_set(toxic, clean, cues, config)
    for _ in range(config.rounds - 1):
        scored = clean_sentences.withColumn(
            "margin", model.margins(array_join("words", " "))[0]
        )
        clean += _take_sentences(
            scored, config.sentences_per_label // 2, desc("margin")
        )
        model = _fit_working_set(toxic, clean, cues, config)
    return _calibrate_model(model, texts)
