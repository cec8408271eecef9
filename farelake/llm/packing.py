"""Compress sorted integers with delta encoding and Rice coding."""

from __future__ import annotations

import struct

import numpy as np

# The first value, the number of deltas, and the Rice parameter (how many low bits of each delta are stored verbatim).
_HEADER = struct.Struct("<QIB")


def pack_sorted(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned integers in about log2(mean delta) + 2 bits each."""
    deltas = np.diff(values.astype("<u8", copy=False))
    width = max((int(values[-1] - values[0]) // len(values)).bit_length() - 1, 0)
    remainder_bits = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    unary_ends = ((deltas >> np.uint64(width)).astype(np.int64) + 1).cumsum()
    quotient_bits = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotient_bits[unary_ends - 1] = 1
    return (
        _HEADER.pack(values[0], len(deltas), width)
        + np.packbits(np.append(remainder_bits, quotient_bits)).tobytes()
    )


def unpack_sorted(packed: bytes) -> np.ndarray:
    first_value, count, width = _HEADER.unpack_from(packed)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[_HEADER.size :]).view(bool)
    remainders = np.zeros((count, 8), np.uint8)
    remainders[:, : (width + 7) // 8] = np.packbits(
        bits[: count * width].reshape(count, width), axis=1, bitorder="little"
    )
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    deltas = (quotients.astype(np.uint64) << np.uint64(width)) | remainders.view(
        "<u8"
    ).ravel()
    return np.append(np.uint64(first_value), deltas).cumsum()


def pack_counts(counts: np.ndarray) -> bytes:
    """Encode a non-empty array of positive integers in any order, using about one bit each if most are 1."""
    return pack_sorted((counts - 1).cumsum())


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.diff(unpack_sorted(packed).view(np.int64), prepend=0) + 1
