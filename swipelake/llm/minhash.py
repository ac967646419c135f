"""MinHash signatures of word shingles, and near-duplicate detection within a size-bounded tile."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from xxhash import xxh3_128_digest

from swipelake.llm.hashing import ngram_hashes, word_hashes

# Apply all hash functions to this many shingles at a time so the working set fits in the CPU cache.
_STRIDE = 128


class MinHash:
    """Near-duplicate detection using MinHash signatures and LSH banding.

    Two documents match if the Jaccard similarity of their shingle sets (distinct n-grams of
    `shingle_words` words) is at least `percent`. The number of bands and of required signature
    matches are derived from `false_negative_rate`: the probability that either filter misses a
    pair exactly at the threshold.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        band_rows: int = 6,
        false_negative_rate: float = 1e-6,
        seed: int = 0,
    ):
        if shingle_words < 1 or not 0 < percent < 100:
            raise ValueError(
                "shingles need a word, and the threshold must be from 1 to 99 percent"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.band_rows = band_rows
        self.bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-((percent / 100) ** band_rows))
        )
        self.hashes = self.bands * band_rows
        self.min_agreeing = _binomial_quantile(
            self.hashes, percent / 100, false_negative_rate
        )
        hash_params = np.random.default_rng(seed).integers(
            2**64, size=(2, self.hashes), dtype=np.uint64
        )
        self._factors, self._offsets = hash_params

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A too-short text forms a single shingle."""
        words = word_hashes(text)
        return np.sort(
            np.unique(ngram_hashes(words, min(self.shingle_words, len(words))))
        )

    def sketch(self, text: bytes | None) -> tuple[int, bytes, bytes]:
        """Return the shingle set's size, digest and MinHash signature (one byte per hash function).

        The hashes are multiply-add-shift functions of 32-bit keys, a strongly universal family.
        """
        shingles = self.shingles(text)
        keys = shingles >> 32
        min_hashes = np.full(self.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _STRIDE):
            hashed = np.multiply.outer(keys[start : start + _STRIDE], self._factors)
            hashed += self._offsets
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        signature = (min_hashes >> 32).astype(np.uint8).tobytes()
        return len(shingles), xxh3_128_digest(shingles.tobytes()), signature

    def verify(self, tile: list[dict]) -> list[dict]:
        """Return the documents in at least one candidate pair that passes the signature filter."""
        is_paired = np.zeros(len(tile), bool)
        for query, candidates in self._candidates(tile, _component_ids(tile)):
            is_paired[candidates] = True
            is_paired[query] |= candidates.size > 0
        return [tile[index] for index in np.flatnonzero(is_paired)]

    def confirm(self, tile: list[dict]) -> list[tuple[int, int]]:
        """Return a minimal set of edges connecting components that match on exact Jaccard."""
        if not tile:
            return []
        shingle_sets = [self.shingles(doc["text"]) for doc in tile]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitsets = _to_bitsets(shingle_sets)
        components, edges = _component_ids(tile), []
        for query, candidates in self._candidates(tile, components):
            overlap = np.array(
                [(bitsets[query] & bitsets[i]).bit_count() for i in candidates.tolist()]
            )
            union = sizes[query] + sizes[candidates] - overlap
            matched = np.unique(
                components[candidates[100 * overlap >= self.percent * union]]
            )
            edges += [(int(components[query]), other) for other in matched.tolist()]
            components[np.isin(components, matched)] = components[query]
        return edges

    def _candidates(
        self, tile: list[dict], components: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each query (`seeker`) document and the indices of its candidates.

        Candidates are later documents in other components that pass the signature filter.
        """
        signatures = np.frombuffer(b"".join(doc["signature"] for doc in tile), np.uint8)
        signatures = signatures.reshape(len(tile), self.hashes)
        for query in range(sum(doc["seeker"] for doc in tile)):
            candidates = query + np.flatnonzero(components[query:] != components[query])
            match_counts = (signatures[candidates] == signatures[query]).sum(
                axis=1, dtype=np.int32
            )
            yield query, candidates[match_counts >= self.min_agreeing]


def _to_bitsets(shingle_sets: list[np.ndarray]) -> list[int]:
    """Encode each set as an integer bitset, with one bit per shingle found in two or more sets."""
    shingles, doc_freq = np.unique(np.concatenate(shingle_sets), return_counts=True)
    bit_positions = np.cumsum(doc_freq > 1) * (doc_freq > 1)
    width = bit_positions.max(initial=0) + 1

    def pack(shingle_set: np.ndarray) -> int:
        flags = np.zeros(width, bool)
        flags[bit_positions[np.searchsorted(shingles, shingle_set)]] = True
        return int.from_bytes(np.packbits(flags[1:]).tobytes())

    return [pack(shingle_set) for shingle_set in shingle_sets]


def _component_ids(tile: list[dict]) -> np.ndarray:
    return np.array([doc["component"] for doc in tile], np.int64)


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that P(successes >= k) is at least `1 - tail_prob`."""
    log_p = math.log(success_prob)
    log_q = math.log1p(-success_prob)
    pmf = (
        math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
        for k in range(trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > tail_prob)
