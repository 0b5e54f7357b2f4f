"""Vectorised XXH64 over substrings of one buffer, following the published xxHash specification."""

import numpy as np
from xxhash import xxh64_intdigest

from aislewise.llm.batches import sliding_uint64

# The five XXH64 primes, and the minimum input length for stripe processing.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Return the unsigned hash of each `data[start:end]`.

    For short substrings the library's per-call overhead far exceeds the cost of hashing, so those
    are vectorised with NumPy.
    """
    is_long = ends - starts >= _STRIPE_BYTES
    hashes = _xxh64_short(
        sliding_uint64(data + b"\0"), starts, np.where(is_long, starts, ends), seed
    )
    bounds = zip(starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.fromiter(
        (xxh64_intdigest(data[start:end], seed) for start, end in bounds), np.uint64
    )
    return hashes


def _xxh64_short(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        active = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(words[starts[active] + offset] * _P2, 31) * _P1
        hashes[active] = _rotate_left(hashes[active] ^ lane, 27) * _P1 + _P4

    tails = words[ends - (lengths & 7)]
    active = np.flatnonzero(lengths & 4)
    hashes[active] = (
        _rotate_left(hashes[active] ^ (tails[active] & 0xFFFFFFFF) * _P1, 23) * _P2
        + _P3
    )
    tails[active] >>= 32
    for offset in range(3):
        active = np.flatnonzero(lengths & 3 > offset)
        hashes[active] = (
            _rotate_left(
                hashes[active] ^ (tails[active] >> 8 * offset & 0xFF) * _P5, 11
            )
            * _P1
        )

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
