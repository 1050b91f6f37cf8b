"""Brute-force reference implementations of the operators in plain Python. Documents are (id, text) pairs."""

import hashlib
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

Documents = Sequence[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_stock_phrases(text: str | None) -> tuple:
    """Return the word count, then the count, first offset, last offset and labels of stock license phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    tokenized_phrases = [(label, phrase.split()) for label, phrase in phrases.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, tokens in tokenized_phrases
        if words[start : start + len(tokens)] == tokens
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def find_generic_secrets(text: str | None) -> tuple:
    """Return the counts of secret assignments, access key IDs and hex strings, plus a digest of their spans."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            patterns.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return *[sum(span[2] == kind for span in spans) for kind in patterns], sha256(
        serialized_spans
    )


def remove_duplicate_substrings(docs: Documents, min_length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes after substring deduplication."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_substring = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - min_length + 1):
            min_id_by_substring.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if min_id_by_substring[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        removed_spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                removed_spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash of the text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(words[start : start + shingle_words]).encode(), seed=42
        ).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    """Run ``find_connected_components`` on all key pairs whose unsigned fingerprints are within the Hamming radius."""
    keys = list(fingerprints)
    hashes = np.array(list(fingerprints.values()), np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(hashes ^ value) <= radius) for value in hashes
    )
    return find_connected_components(
        keys,
        (
            (key, keys[index])
            for key, indices in zip(keys, neighbors)
            for index in indices
        ),
    )
