"""Vectorized helpers for converting text to case-folded code points and finding and hashing word spans."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quayside.llm.ragged import lengths_to_offsets, mix64

HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a flat array of code points and an array of string offsets."""
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in strings])


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Convert code points and offsets back to strings. This is the inverse of ``to_code_points``."""
    text = code_points.tobytes().decode("utf-32-le")
    return [
        text[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ]


def to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``to_code_points`` to case-folded texts padded with a space on each side. Invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return to_code_points(
        [f" {text.decode(errors='replace').casefold()} " for text in encoded]
    )


def classify_code_points(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Evaluate a NumPy string predicate, such as ``np.strings.isalpha``, for each code point."""
    return predicate(
        np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash for each span of code points."""
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(code_points), HASH_BASE, np.uint64)) * code_points,
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(code_points), _INVERSE_BASE, np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
