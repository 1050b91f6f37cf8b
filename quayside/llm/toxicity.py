"""Toxicity scoring with a sentence-level string-kernel SVM.

The kernel between two sentences is the sum of the subsequence kernel over all word pairs, so an insult still
matches with one or two letters inserted. The Nyström landmarks are single words. A sentence's margin is therefore
the bias plus one score per word, which a task computes once per distinct word. A text's score is calibrated
from its highest sentence margins. ``toxicity_training`` fits the model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    greatest,
    least,
    lit,
    transform,
    zip_with,
)

from quayside.llm.batches import map_slices
from quayside.llm.characters import hash_spans
from quayside.llm.columns import null_to_empty
from quayside.llm.ragged import lengths_to_segment_ids
from quayside.llm.sentences import SentenceBatch
from quayside.llm.string_kernel import LandmarkIndex, SubsequenceKernel

THRESHOLD = 0.5

# The SVM bias is fixed at the clean-class margin, so only the presence of words, never their absence, signals toxicity.
BIAS = -1.0

# A text is scored on its top-k sentence margins, each clipped to this range.
TOP_K_SENTENCES = 3
MARGIN_RANGE = (-1.0, 2.0)

# Prior for the intercept and per-margin weights: only the highest sentence margin contributes.
DEFAULT_CALIBRATION = (0.0, 3.0, 0.0, 0.0)

_CACHE_BITS = 21
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM: landmark words, their coefficients and the margin calibration parameters."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION

    def margins(self, text: Column | str) -> Column:
        """Return a text's top-k sentence margins in descending order, then the bias for any missing sentences."""
        if not self.landmarks:
            return lit([BIAS] * TOP_K_SENTENCES)
        return map_slices(
            null_to_empty(text), partial(_Scorer, self), "array<double>", _SLICE_BYTES
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, as a logistic function of its ``margins``."""
        (intercept, *weights), (min_margin, max_margin) = self.calibration, map(
            lit, MARGIN_RANGE
        )
        clipped = transform(
            self.margins(text),
            lambda margin: least(greatest(margin, min_margin), max_margin),
        )
        terms = zip_with(clipped, lit(weights), lambda margin, weight: margin * weight)
        return 1 / (
            1 + exp(-aggregate(terms, lit(intercept), lambda acc, term: acc + term))
        )


class _Scorer:
    """Per-task scorer with a fixed-size cache of word scores."""

    def __init__(self, model: ToxicityModel) -> None:
        self._landmarks = LandmarkIndex(list(model.landmarks), model.kernel)
        self._coefficients = np.array(model.coefficients, np.float32)
        self._cached_words = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._cached_terms = np.zeros(1 << _CACHE_BITS, np.float32)

    def _terms(self, sentences: SentenceBatch) -> np.ndarray:
        starts = sentences.word_bounds[:-1]
        ends = sentences.word_bounds[1:]
        hashes = hash_spans(sentences.letters, starts, ends)
        slots = (hashes >> (64 - _CACHE_BITS)).view(np.int64)
        word_scores = self._cached_terms[slots]
        cache_misses = np.flatnonzero(self._cached_words[slots] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_scores = self._landmarks.expansions(
            sentences.letters,
            starts[unique_misses],
            (ends - starts)[unique_misses],
            self._coefficients,
        )
        (
            self._cached_words[slots[unique_misses]],
            self._cached_terms[slots[unique_misses]],
        ) = (hashes[unique_misses], new_scores)
        word_scores[cache_misses] = new_scores[inverse_indices]
        return word_scores

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = SentenceBatch(texts)
        sentence_scores = np.add.reduceat(
            self._terms(sentences), sentences.sentence_bounds[:-1], dtype=np.float64
        )
        text_indices = lengths_to_segment_ids(np.diff(sentences.text_bounds))
        ranks = np.arange(len(sentence_scores)) - sentences.text_bounds[text_indices]
        is_top_k = ranks < TOP_K_SENTENCES
        top_scores = np.zeros((len(texts), TOP_K_SENTENCES))
        top_scores[text_indices[is_top_k], ranks[is_top_k]] = sentence_scores[
            np.lexsort((-sentence_scores, text_indices))
        ][is_top_k]
        return pa.array((top_scores + BIAS).tolist(), pa.list_(pa.float64()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``predicted`` (1 if ``score >= threshold``) per row.

    Text that is null or has no words is scored as an empty sentence. Rows are scored independently without
    truncation, including duplicates and null ids. Empty input returns no rows. No shuffle is needed.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows for which ``score_toxicity`` predicts 0."""
    return docs.filter(model.score("text") < threshold)
