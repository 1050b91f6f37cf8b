"""A gap-weighted subsequence kernel (based on Lodhi et al., JMLR 2002) and an SVM using Nyström landmarks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from quayside.llm.characters import HASH_BASE, to_code_points
from quayside.llm.ragged import (
    members,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
)

_GAP_BITS = 4
_WORDS_PER_BLOCK = 1024
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel over subsequences that keep a word's first letter and skip at most ``max_gaps`` others.

    Each skipped letter multiplies the weight by ``decay``, and the kernel is the cosine similarity of the two words'
    weight vectors. Shorter subsequences are excluded because they cannot distinguish a word padded with extra
    letters from one that merely shares a syllable.
    """

    decay: float = 0.3
    max_gaps: int = 2

    def profiles(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and weight of each distinct subsequence in a matrix with one word per row."""
        letters = words.T.astype(np.uint64)
        # Subsequence hashes of the current prefix, indexed by gap count. Each either appends or skips the next letter.
        by_gaps = [letters[:1]] + [letters[:0]] * self.max_gaps
        for letter in letters[1:]:
            extended = [hashes * HASH_BASE + letter for hashes in by_gaps]
            by_gaps = extended[:1] + [
                np.concatenate(pair)
                for pair in zip(extended[1:], by_gaps[:-1], strict=True)
            ]
        hashes = np.concatenate(by_gaps).T
        gap_counts = lengths_to_segment_ids(
            np.array([len(group) for group in by_gaps])
        ).astype(np.uint64)
        # Pack the gap count into the low bits so one sort groups each subsequence's occurrences with their weights.
        keys = np.sort(hashes << _GAP_BITS | gap_counts, axis=1).ravel()
        is_group_start = is_run_start(keys >> _GAP_BITS)
        is_group_start[:: len(gap_counts)] = True
        group_starts = np.flatnonzero(is_group_start)
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.bincount(
            np.cumsum(is_group_start) - 1,
            decays[keys.view(np.int64) & (len(decays) - 1)],
        )
        rows = group_starts // len(gap_counts)
        return (
            rows,
            keys[group_starts] >> _GAP_BITS,
            weights / np.sqrt(np.bincount(rows, weights * weights))[rows],
        )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, used to score other words against the landmarks.

    A word's *similarity* to a landmark is their kernel value, divided by ``decay`` for each extra letter in the word
    and multiplied by it for each missing letter. Insertions are therefore penalized lightly and deletions heavily.
    """

    def __init__(self, words: list[str], kernel: SubsequenceKernel) -> None:
        self._kernel, self._count = kernel, len(words)
        codes, offsets = to_code_points(words)
        self._lengths, entries = np.diff(offsets), []
        for word_idx, block in _iter_blocks_by_length(
            codes, offsets[:-1], self._lengths
        ):
            rows, hashes, weights = kernel.profiles(block)
            entries.append((word_idx[rows], hashes, weights))
        landmarks, hashes, weights = map(np.concatenate, zip(*entries, strict=True))
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        hash_order = np.argsort(hashes, kind="stable")
        self._subsequences = pd.Index(unique_hashes)
        self._offsets = lengths_to_offsets(counts)
        self._landmarks = landmarks[hash_order]
        self._weights = weights[hash_order]

    def _block_similarities(self, block: np.ndarray) -> np.ndarray:
        rows, hashes, weights = self._kernel.profiles(block)
        subsequence_ids = self._subsequences.get_indexer(hashes)
        hits = np.flatnonzero(subsequence_ids >= 0)
        hit_idx, entry_idx = members(self._offsets, subsequence_ids[hits])
        flat_idx = (rows[hits] * self._count)[hit_idx] + self._landmarks[entry_idx]
        cosines = np.bincount(
            flat_idx,
            weights[hits][hit_idx] * self._weights[entry_idx],
            len(block) * self._count,
        )
        # Words whose lengths differ by more than max_gaps share no subsequences.
        length_diffs = np.maximum(
            self._lengths - block.shape[1], -self._kernel.max_gaps
        )
        length_factors = (self._kernel.decay**length_diffs).astype(np.float32)
        return (
            cosines.astype(np.float32).reshape(len(block), self._count) * length_factors
        )

    def similarities(self, words: list[str]) -> np.ndarray:
        """Return the similarity matrix, with one row per word and one column per landmark."""
        codes, offsets = to_code_points(words)
        scores = np.zeros((len(words), self._count), np.float32)
        for word_idx, block in _iter_blocks_by_length(
            codes, offsets[:-1], np.diff(offsets)
        ):
            scores[word_idx] = self._block_similarities(block)
        return scores

    def expansions(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        coefficients: np.ndarray,
    ) -> np.ndarray:
        """Sum each word's landmark similarities, weighted by ``coefficients``. Words are given as code point spans."""
        sums = np.zeros(len(starts))
        for word_idx, block in _iter_blocks_by_length(codes, starts, lengths):
            sums[word_idx] = (self._block_similarities(block) * coefficients).sum(
                axis=1
            )
        return sums


def _iter_blocks_by_length(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of equal-length words as their indices into ``starts`` and a matrix with one word per row."""
    for length in np.unique(lengths):
        same_length_idx = np.flatnonzero(lengths == length)
        for block_start in range(0, len(same_length_idx), _WORDS_PER_BLOCK):
            word_idx = same_length_idx[block_start : block_start + _WORDS_PER_BLOCK]
            yield word_idx, codes[starts[word_idx, None] + np.arange(length)]


def fit_nystroem_svm(
    similarities: np.ndarray,
    landmark_gram: np.ndarray,
    targets: np.ndarray,
    bias: float,
    cost: float,
) -> np.ndarray:
    """Fit an SVM with a fixed bias and squared hinge loss, and return one coefficient per landmark.

    Each target's sign is the class label and its magnitude is the required margin. ``similarities`` compares each
    example with each landmark. Whitening it with the landmark Gram matrix gives Nyström features (Williams
    and Seeger, 2001), on which the primal problem is solved by Newton's method.
    """
    labels = np.sign(targets)
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram.astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    signed_features = (similarities @ whitening) * labels[:, None]
    margins = labels * (targets - bias)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + 2
            * cost
            * np.square(np.maximum(margins - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = signed_features @ weights <= margins
        vectors = signed_features[is_support]
        solution = np.linalg.solve(
            vectors.T @ vectors + np.eye(len(weights)) / (2 * cost),
            margins[is_support] @ vectors,
        )
        best_weights = min(
            (weights + (solution - weights) / 2**halvings for halvings in range(12)),
            key=objective,
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-6):
            break
        weights = best_weights
    return whitening @ weights
