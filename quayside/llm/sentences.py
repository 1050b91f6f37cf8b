"""Task-local sentence and word tokenization that normalizes common word obfuscations."""

import numpy as np
import pyarrow as pa

from quayside.llm.characters import (
    classify_code_points,
    to_normalized_code_points,
    find_true_runs,
    from_code_points,
)
from quayside.llm.ragged import split_long_sequences, lengths_to_offsets, concat_ranges

# Words and sentences over these limits are split rather than truncated.
MAX_WORD_LETTERS = 24
MAX_SENTENCE_WORDS = 16

_SPACE, _STOP, _LINE_END = 1, 2, 4

# Maps look-alike characters to the letters they replace.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "$": "s",
    "@": "a",
}


def _classify_separators(characters: np.ndarray) -> np.ndarray:
    flags = _SPACE * np.strings.isspace(characters) + _STOP * np.isin(
        characters, list(".!?")
    )
    return (flags + _LINE_END * (characters == "\n")).astype(np.uint8)


def _normalize_leetspeak(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each run of leetspeak characters adjacent to a letter into letters, unless it starts an @mention."""
    mapped = np.array(
        [ord(_LEETSPEAK_MAP.get(chr(code), "\0")) for code in range(128)], np.uint8
    ).take(codes, mode="clip")
    starts, ends = find_true_runs(mapped != 0)
    follows_letter, precedes_letter = (
        np.strings.isalpha(codes[idx].view("U1")) for idx in (starts - 1, ends)
    )
    in_word = follows_letter | precedes_letter & (codes[starts] != ord("@"))
    replace_idx = concat_ranges(starts[in_word], (ends - starts)[in_word])
    normalized = codes.copy()
    normalized[replace_idx] = mapped[replace_idx]
    return normalized, offsets


def _collapse_repeated_chars(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of three or more identical characters, except spaces, to a single character."""
    triples = np.flatnonzero(
        (codes[:-2] == codes[1:-1])
        & (codes[:-2] == codes[2:])
        & (codes[:-2] != ord(" "))
    )
    drop_idx = np.union1d(triples + 1, triples + 2)
    return np.delete(codes, drop_idx), offsets - np.searchsorted(drop_idx, offsets)


class SentenceBatch:
    """A batch of texts stored as lowercase alphanumeric code points (``letters``) with word, sentence and text offsets.

    Normalization drops punctuation within words, decodes leetspeak ("l00k"), collapses repeated characters
    ("streeetched") and joins spaced-out letters ("s p e l l e d").
    """

    def __init__(self, texts: pa.Array) -> None:
        codes, offsets = _collapse_repeated_chars(
            *_normalize_leetspeak(*to_normalized_code_points(texts))
        )
        is_alnum = classify_code_points(codes, np.strings.isalnum)
        starts, ends = find_true_runs(is_alnum)
        separator_flags = classify_code_points(codes, _classify_separators)
        separator_flags[offsets[1:] - 1] |= _LINE_END
        trailing_flags = np.bitwise_or.reduceat(separator_flags, starts)

        is_single_char = ends - starts == 1
        ends_line = trailing_flags & _LINE_END > 0
        ends_word = ends_line | (trailing_flags & _SPACE > 0) & ~(
            is_single_char & np.roll(is_single_char, -1)
        )
        ends_sentence = ends_line | ends_word & (trailing_flags & _STOP > 0)

        run_offsets = lengths_to_offsets(ends - starts)
        self.letters = codes[is_alnum]
        self.word_bounds = split_long_sequences(
            run_offsets[np.append(True, ends_word)], MAX_WORD_LETTERS
        )
        sentence_bounds = np.searchsorted(
            self.word_bounds, run_offsets[np.append(True, ends_sentence)]
        )
        self.sentence_bounds = split_long_sequences(sentence_bounds, MAX_SENTENCE_WORDS)
        text_letter_offsets = run_offsets[np.searchsorted(starts, offsets)]
        self.text_bounds = np.searchsorted(
            self.word_bounds[self.sentence_bounds], text_letter_offsets
        )

    def as_lists(self) -> pa.Array:
        """Return each text as a list of sentences, where each sentence is a list of words."""
        words = pa.array(from_code_points(self.letters, self.word_bounds), pa.string())
        return pa.ListArray.from_arrays(
            self.text_bounds, pa.ListArray.from_arrays(self.sentence_bounds, words)
        )
