"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1, 2**64, dtype=np.uint64)) | 1
_UNDO = pow(_BASE, -1, 2**64)
_SLICE_WORDS = 200_000
_powers = {}


def _powers_of(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``length`` each."""
    if length > _powers.get("length", 0):
        size = 1 << length.bit_length()
        _powers.update(length=size, tables=(_powers_of(_BASE, size), _powers_of(_UNDO, size)))
    return _powers["tables"]


def words_of(text: str | None) -> list[bytes]:
    """Words cut at ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """The distinct runs of ``width`` words as sorted 64-bit hashes.

    Fewer words than that are one shingle; no words are none.  The hash of a run is a
    difference of the text's running polynomial hash, so its cost is per byte, not per run.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) > _SLICE_WORDS + width:
        return np.unique(np.concatenate([shingle_hashes(words[k:k + _SLICE_WORDS + width - 1], width)
                                         for k in range(0, len(words) - width + 1, _SLICE_WORDS)]))
    data = np.frombuffer(b" ".join(words), np.uint8)
    powers, undo = _powers_to(len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=running[1:])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    hashes = (running[ends] - running[starts]) * undo[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


class MinHash:
    """Minima of a set's hashes under ``count`` fixed permutations of 32-bit numbers."""

    def __init__(self, count: int):
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 2**31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = random.integers(0, 2**32, (count, 1), dtype=np.uint32)

    def __call__(self, hashes: np.ndarray, step: int = 1024) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for k in range(0, len(short), step):
            np.minimum(lowest, (short[k:k + step] * self.factors + self.shifts).min(1), out=lowest)
        return lowest
