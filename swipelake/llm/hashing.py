"""Hashes and permutations on NumPy arrays, for use inside tasks."""

import numpy as np
from xxhash import xxh3_64_intdigest

_FEISTEL_ROUNDS = 6


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit `values` over all bits, as SplitMix64 does."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word. ASCII white space parts words, and only A to Z are lowered."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of `length` consecutive `words`, in order."""
    runs = words
    for offset in range(1, length):
        runs = mix64(runs[:-1]) + words[offset:]
    return runs


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of `range(size)`, chosen by `key`, sends each `index`.

    A Feistel network permutes the next power of four, and is applied until the value is back in
    range. So no permutation is ever held in memory. An index out of range stays as it is.
    """
    value = index.astype(np.uint64)
    key = mix64(key.astype(np.uint64))
    half = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    walking = np.flatnonzero(index < size)
    while walking.size:
        bits = half[walking]
        mask = (np.uint64(1) << bits) - 1
        left = value[walking] >> bits
        right = value[walking] & mask
        for turn in range(1, _FEISTEL_ROUNDS + 1):
            left, right = right, left ^ (
                mix64(right + mix64(key[walking] + turn)) & mask
            )
        value[walking] = (left << bits) | right
        walking = walking[value[walking].astype(np.int64) >= size[walking]]
    return value.astype(np.int64)
