"""Lempel-Ziv fingerprints for estimating how well two texts would compress together.

Each text is parsed into its LZ78 phrase dictionary and represented by a bottom-k sketch of the
phrase hashes (Raff and Nicholas, 2017). Unlike word shingling, this requires no tokenization.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    sort_array,
    when,
)
from xxhash import xxh32_intdigest

from swipelake.llm.batches import batched_udf, readable
from swipelake.llm.columns import let

FINGERPRINT_SIZE = 128


def split_phrases(text: str) -> set[str]:
    """Parse `text` left to right into LZ78 phrases, each the shortest not yet in the dictionary."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: Column | str, size: int = FINGERPRINT_SIZE) -> Column:
    """Return the `size` smallest 32-bit phrase hashes of the full text, in ascending order.

    The result depends only on the text. Null or empty text yields an empty array.
    """
    return fingerprints(text, size=size)[0]


def fingerprints(*texts: Column | str, size: int = FINGERPRINT_SIZE) -> Column:
    """Return the `fingerprint` of each of `texts`, reusing cached results from the previous row."""
    cache: dict[str, np.ndarray] = {}

    def lowest_hashes(row: list[str]) -> list[np.ndarray]:
        nonlocal cache
        cache = {
            text: cache[text] if text in cache else _bottom_k_hashes(text, size)
            for text in row
        }
        return [cache[text] for text in row]

    return batched_udf(lowest_hashes, "array<array<int>>")(array(*map(readable, texts)))


def jaccard_similarity(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from their fingerprints of `size` hashes.

    The smallest hashes of the union are a uniform sample of the phrases in either text. Returns 1
    for identical fingerprints, including empty ones, and null if either is null.
    """

    def compute_overlap(sample: Column) -> Column:
        intersection = array_intersect(sample, array_intersect(left, right))
        sample_size = array_size(sample)
        return when(sample_size == 0, 1.0).otherwise(
            array_size(intersection) / sample_size
        )

    return let(F.slice(sort_array(array_union(left, right)), 1, size), compute_overlap)


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    phrases = split_phrases(text)
    hashes = np.sort(
        np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases)).view(
            np.int32
        )
    )
    is_first_occurrence = np.diff(hashes.astype(np.int64), prepend=-(2**32)) > 0
    return hashes[is_first_occurrence][:size].copy()
