"""Hash functions for words, word shingles and character n-grams that are deterministic across machines."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers: 2^32 and 2^64 divided by the golden ratio, and the 32-bit FNV prime.
_GOLDEN_32 = np.uint32(0x9E3779B1)
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_FNV_PRIME = np.uint32(0x01000193)

# Maximum word length in bytes for vectorised hashing. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_space_delimited_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in `text.split(b" ")`.

    Much faster than `hash_words` on long texts, but produces different hash values.
    """
    data = np.frombuffer(text + b" " + bytes(7), np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _mix64(lengths.astype(np.uint64) + _GOLDEN_64)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        word_idx = np.flatnonzero(lengths > offset)
        excess_bits = 8 * np.maximum(offset + 8 - lengths[word_idx], 0).astype(
            np.uint64
        )
        hashes[word_idx] = _mix64(
            hashes[word_idx] ^ (uint64_view[starts[word_idx] + offset] << excess_bits)
        )
    long_idx = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    hashes[long_idx] = hash_words(
        [
            text[start:end]
            for start, end in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
        ]
    )
    return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(token_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` token hashes, ordered by position."""
    n_windows = max(len(token_hashes) - window_size + 1, 0)
    hashes = token_hashes[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= _GOLDEN_64
        hashes += token_hashes[offset : offset + n_windows]
    return hashes


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(
    code_points: np.ndarray, orders: Collection[int], bits: int
) -> np.ndarray:
    """Hash each character n-gram whose length is in `orders` to a bucket index below 2^`bits`."""
    hashes, selected_hashes = code_points, []
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = hashes[:-1] * _FNV_PRIME + code_points[order - 1 :]
        if order in orders:
            selected_hashes.append(hashes)
    return (np.concatenate(selected_hashes) * _GOLDEN_32) >> np.uint32(32 - bits)


def count_distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]
