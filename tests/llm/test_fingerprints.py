import pytest
from pyspark.sql.functions import lit, unhex

from swipelake.llm.fingerprints import (
    FINGERPRINT_SIZE,
    fingerprint,
    jaccard_similarity,
    split_phrases,
)
from tests.llm import corpora
from tests.llm.corpora import random_text


def fingerprint_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints = df.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return [
        row[0] for row in fingerprints.select(jaccard_similarity("a", "b")).collect()
    ]


def overlap(a, b):
    return len(split_phrases(a) & split_phrases(b)) / len(
        split_phrases(a) | split_phrases(b)
    )


def test_splits_text_into_shortest_unseen_phrases():
    assert split_phrases("aababcabcda😀a😀") == {"a", "ab", "abc", "abcd", "a😀"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    text = random_text(1, 3_000)
    short_pairs = [("abracadabra", "abracadabro"), ("abc", "xyz")]
    long_pairs = [
        (text, text[:offset] + random_text(2, 3_000)[offset:])
        for offset in (0, 6_000, 13_000, 17_000)
    ]
    similarities = fingerprint_similarities(spark, short_pairs + long_pairs)
    assert similarities[:2] == [overlap(*pair) for pair in short_pairs]
    assert similarities[2:] == pytest.approx(
        [overlap(*pair) for pair in long_pairs], abs=0.12
    )
    assert similarities[2:] == sorted(similarities[2:])


def test_null_and_empty_texts_match_only_each_other(spark):
    assert fingerprint_similarities(
        spark, [(None, ""), (None, None), ("", "text")]
    ) == [1.0, 1.0, 0.0]


def test_suffix_of_long_text_affects_similarity(spark):
    prefix = random_text(1, 40_000)
    assert (
        fingerprint_similarities(
            spark, [(prefix + random_text(2, 40_000), prefix + random_text(3, 40_000))]
        )[0]
        < 0.9
    )


def test_fingerprints_are_deterministic_and_bounded_in_size(spark):
    df = corpora.with_conflicting_columns(
        corpora.documents_from_texts(spark, corpora.EDGE_CASE_TEXTS * 2)
    )
    fingerprints = [row[0] for row in df.select(fingerprint("text")).collect()]
    assert (
        fingerprints[: len(corpora.EDGE_CASE_TEXTS)]
        == fingerprints[len(corpora.EDGE_CASE_TEXTS) :]
    )
    assert all(hashes == sorted(set(hashes)) for hashes in fingerprints)
    assert fingerprints[0] == [] and len(fingerprints[-1]) == FINGERPRINT_SIZE
    assert df.limit(0).select(fingerprint("text")).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_utf8 = unhex(lit("61FF62")).cast("string")
    actual, expected = (
        spark.range(1)
        .select(fingerprint(invalid_utf8), fingerprint(lit("a�b")))
        .first()
    )
    assert actual == expected
