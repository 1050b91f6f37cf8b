"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are fitted by follow-the-regularised-leader
with L1 and L2 penalties (FTRL-Proximal; McMahan et al., KDD 2013): in each epoch, every shard makes one pass over its
rows, and the optimizer states are averaged. Temperature scaling, fitted on a held-out calibration set, then converts
the logits to calibrated probabilities (Guo et al., ICML 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from quayside.llm.batches import limit_arrow_batches, map_slices, iter_slices
from quayside.llm.characters import classify_code_points, to_normalized_code_points
from quayside.llm.columns import null_to_empty
from quayside.llm.ragged import members, lengths_to_offsets, is_run_start
from quayside.workspace import stage_as_parquet

UNDETERMINED = "und"

# Bit width for n-gram feature hashing. Together with the language limit, it bounds the model size for any corpus.
FEATURE_BITS = 18
MAX_LANGUAGES = 256
MAX_NGRAM_SIZE = 3

_NUM_FEATURES = 1 << FEATURE_BITS
_CALIBRATION_EVERY = 8


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. About ``rows_per_language`` full texts per language are sampled by hash."""

    rows_per_language: int = 4000
    shards: int = 8
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.001


class _NgramMatrix(NamedTuple):
    """A sparse COO matrix with a row per text and a column per hashed n-gram, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _count_ngrams(texts: pa.Array) -> _NgramMatrix:
    """Count lowercase character n-grams, collapsing each run of non-letters to a single space."""
    code_points, bounds = to_normalized_code_points(texts)
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = np.logical_or.reduceat(is_letter, bounds[:-1])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
    )[keep_mask]

    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_SIZE):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:]
        ) * 0x9E3779B1
        within_text = rows[offset:] == rows[: len(hashes)]
        keys.append((rows[offset:] | hashes >> (32 - FEATURE_BITS))[within_text])
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(keys))
    unique_keys = keys[run_starts].astype(np.intp)
    return _NgramMatrix(
        unique_keys >> FEATURE_BITS,
        unique_keys & (_NUM_FEATURES - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _NgramMatrix:
    """Compute L2-normalized TF-IDF rows with sublinear term frequencies. Texts without letters have no entries."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return _NgramMatrix(
        rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Only nonzero weights are stored, in CSR format with one row per feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_offsets: np.ndarray
    weight_languages: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated logits per text and language, and a mask of the texts that contain letters."""
        ngrams = _tf_idf(texts, self.idf)
        num_languages = len(self.languages)
        entry_indices, weight_indices = members(self.weight_offsets, ngrams.features)
        flat_indices = (
            ngrams.rows[entry_indices] * num_languages
            + self.weight_languages[weight_indices]
        )
        sums = np.bincount(
            flat_indices,
            ngrams.values[entry_indices] * self.weights[weight_indices],
            minlength=len(texts) * num_languages,
        )
        return (
            sums.reshape(-1, num_languages),
            np.bincount(ngrams.rows, minlength=len(texts)) > 0,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        logits, has_letters = self.logits(texts)
        langs = np.where(
            has_letters,
            np.array(self.languages, dtype=object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(
            langs != UNDETERMINED, _softmax(logits / self.temperature).max(axis=1), 0.0
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language of the full text (``lang``) and its probability (``score``).

        Ties are broken by language name, ascending. Null texts and texts without letters get ``und`` with a score
        of 0, as do all texts if the training set was empty.
        """
        return map_slices(
            null_to_empty(text),
            lambda: self._predict,
            "struct<lang:string,score:double>",
        )


def _build_sparse_model(
    languages: list[str], idf: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    rows, columns = np.nonzero(weights)
    offsets = lengths_to_offsets(np.bincount(vocabulary[rows], minlength=_NUM_FEATURES))
    return LanguageModel(
        tuple(languages), idf, offsets, columns, weights[rows, columns]
    )


def _compute_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the texts that contain each feature. Each task pre-aggregates to one row per observed feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                np.add.at(counts, _count_ngrams(batch["text"][row_slice]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    limit_arrow_batches(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        totals["feature"].to_numpy(),
        totals["texts"].to_numpy(),
        minlength=_NUM_FEATURES,
    )


def _ftrl_weights(state: np.ndarray, config: LanguageTrainingConfig) -> np.ndarray:
    """Compute the weights that minimise past losses plus the elastic-net penalty from FTRL's z and n accumulators."""
    z, grad_sq_sum = state[:, 0], state[:, 1]
    thresholded_z = z - np.clip(z, -config.l1, config.l1)
    return -thresholded_z / (
        (config.smoothing + np.sqrt(grad_sq_sum)) / config.learning_rate + config.l2
    )


def _ftrl_step(
    state: np.ndarray, values: np.ndarray, label: int, config: LanguageTrainingConfig
) -> np.ndarray:
    """Return the accumulator increments for the features of one training example."""
    weights = _ftrl_weights(state, config)
    grad_sq_sum = state[:, 1]
    errors = _softmax(values @ weights)
    errors[label] -= 1
    gradient = np.outer(values, errors)
    sigma = (
        np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
    ) / config.learning_rate
    return np.stack([gradient - sigma * weights, gradient**2], axis=1)


def _ftrl_epoch(
    sample: DataFrame,
    initial_state: np.ndarray,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    config: LanguageTrainingConfig,
) -> np.ndarray:
    """Run one pass over each shard from ``initial_state`` and return the averaged optimizer state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        state = initial_state.copy()
        feature_to_vocab_idx = np.searchsorted(vocabulary, np.arange(_NUM_FEATURES))
        shard = shard.sort_by("turn")
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for row_slice in iter_slices(texts):
            ngrams = _tf_idf(texts[row_slice], idf)
            splits = np.searchsorted(
                ngrams.rows, np.arange(1, row_slice.stop - row_slice.start)
            )
            examples = (
                np.split(feature_to_vocab_idx[ngrams.features], splits),
                np.split(ngrams.values, splits),
                labels[row_slice],
            )
            for vocab_indices, values, label in zip(*examples, strict=True):
                state[vocab_indices] += _ftrl_step(
                    state[vocab_indices], values, label, config
                )
        return pa.table({"shard": shard["shard"][:1], "state": [state.tobytes()]})

    results = (
        sample.groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .toArrow()
        .sort_by("shard")
    )
    shard_states = [
        np.frombuffer(state.as_buffer(), initial_state.dtype).reshape(
            initial_state.shape
        )
        for state in results["state"]
    ]
    return sum(shard_states) / len(shard_states) if shard_states else initial_state


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Label smoothing keeps it above 0 even at perfect accuracy."""
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(
            np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()
        )

    return min(np.geomspace(0.01, 100, 185).tolist(), key=log_loss)


def _calibrate_model(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(model.logits(texts)[0].tolist(), pa.list_(pa.float64()))

    logits = map_slices(col("text"), lambda: compute_logits, "array<double>")
    scored = holdout.select("label", logits.alias("logits")).toArrow()
    logit_matrix = np.array(scored["logits"].to_pylist()).reshape(
        -1, len(model.languages)
    )
    return replace(
        model, temperature=fit_temperature(logit_matrix, scored["label"].to_numpy())
    )


def _balanced_sample(
    labelled: DataFrame, lang_counts: dict[str, int], rows_per_language: int
) -> DataFrame:
    """Sample distinct rows per language: ``text``, ``label`` (index into ``lang_counts``) and ``draw`` (stable hash)."""
    label = array_position(lit(list(lang_counts)), col("lang")) - 1
    rows = labelled.select(
        "text", label.alias("label"), xxhash64("text", "lang").alias("draw")
    )
    lang_count = lit(list(lang_counts.values()))[col("label").cast("int")]
    return rows.filter(pmod("draw", lang_count) < rows_per_language).distinct()


def train_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, dropping rows where either is null.

    Duplicate rows each count towards the document frequencies, but are deduplicated before fitting the weights. The
    result does not depend on row order or partitioning.
    """
    labelled = labelled.select("text", "lang").dropna()
    lang_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"one model can tell apart at most {MAX_LANGUAGES} languages")

    doc_frequencies = _compute_document_frequencies(labelled)
    vocabulary = np.flatnonzero(doc_frequencies)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )
    if not lang_counts:
        return _build_sparse_model([UNDETERMINED], idf, vocabulary, np.zeros((0, 1)))

    sample = stage_as_parquet(
        _balanced_sample(labelled, lang_counts, config.rows_per_language),
        "language-sample",
    )
    is_calibration = (
        pmod(xxhash64("draw", lit("calibration")), lit(_CALIBRATION_EVERY)) == 0
    )
    state = np.zeros((len(vocabulary), 2, len(lang_counts)), np.float32)
    for epoch in range(config.epochs):
        shuffle_key = xxhash64("draw", lit(epoch))
        sharded = sample.filter(~is_calibration).withColumns(
            {"turn": shuffle_key, "shard": pmod(shuffle_key, lit(config.shards))}
        )
        state = _ftrl_epoch(sharded, state, idf, vocabulary, config)
    model = _build_sparse_model(
        list(lang_counts), idf, vocabulary, _ftrl_weights(state, config)
    )
    return _calibrate_model(model, sample.filter(is_calibration))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row. See ``LanguageModel.predict`` for details.

    Each row is classified independently and in full, including duplicate rows and rows with a null id. Empty input
    returns no rows. No shuffle is required.
    """
    predictions = docs.select("doc_id", model.predict("text").alias("predicted"))
    return predictions.select(
        "doc_id", col("predicted.lang").alias("lang_pred"), "predicted.score"
    )
