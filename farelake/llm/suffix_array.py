"""Find passages shared by multiple token streams, using a suffix array of their concatenation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from farelake.llm.hashing import hash_windows


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of zero-based symbols, and the rank of each suffix by its first `depth` symbols.

    Prefix doubling (Manber and Myers, 1993) stops at `depth`, and remaining ties are ordered by position. Adjacent
    suffixes in the array share a prefix of at least `depth` symbols if and only if their ranks are equal.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[: max(len(ranks) - step, 0)] = ranks[step:] + 1
        pair_keys = ranks * (ranks.max(initial=0) + 2) + next_ranks
        order = _stable_argsort(pair_keys)
        ranks[order] = np.cumsum(np.diff(pair_keys[order], prepend=-1) != 0) - 1
        prefix_length += step
    return _stable_argsort(ranks), ranks


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys, using a much faster plain sort if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def find_shared_passages(
    streams: Sequence[np.ndarray], length: int, min_streams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and stream counts of the `length`-token windows that occur in at least `min_streams` streams.

    Hashes come from `hash_windows`. Any longer shared substring is made up of such windows, so together they cover
    exactly the shared substrings of `length` tokens or more. Repeats within one stream count once.
    """
    stream_lengths = [len(stream) for stream in streams]
    tokens = np.concatenate(streams)
    stream_ids = np.repeat(np.arange(len(streams)), stream_lengths)
    suffixes, ranks = build_suffix_array(
        np.unique(tokens, return_inverse=True)[1], length
    )
    suffixes = suffixes[
        suffixes + length <= np.cumsum(stream_lengths)[stream_ids[suffixes]]
    ]
    if not len(suffixes):
        return tokens[:0], suffixes
    is_new_passage = np.diff(ranks[suffixes], prepend=-1) != 0
    is_new_stream = is_new_passage | (np.diff(stream_ids[suffixes], prepend=-1) != 0)
    group_starts = np.flatnonzero(is_new_passage)
    stream_counts = np.add.reduceat(is_new_stream, group_starts, dtype=int)
    is_frequent = stream_counts >= min_streams
    return (
        hash_windows(tokens, length)[suffixes[group_starts[is_frequent]]],
        stream_counts[is_frequent],
    )
