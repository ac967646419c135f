import pytest
from pyspark.sql.functions import col, lit, nullif

from swipelake.llm import frames
from swipelake.llm.frames import bloom_prefilter, anti_join_keys
from tests.llm import corpora

NUMBERS = range(6_000)
LISTED = range(0, 6_000, 30)


def numbers(spark):
    """Build a DataFrame of integer keys, including a null, narrower in type than the lookup keys.

    Extra columns collide with the Bloom filter's internal column names.
    """
    number = nullif("id", lit(-1)).cast("int").alias("number")
    df = spark.range(-1, NUMBERS.stop).select(number)
    internal_columns = {
        name: lit(name) for name in ("row", "key", "block", "maybe_held")
    }
    return corpora.with_conflicting_columns(df.withColumns(internal_columns))


def listed(spark):
    return spark.range(LISTED.start, LISTED.stop, LISTED.step)


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(numbers(spark), col("number"), listed(spark))
    assert not {"row", "number"} & corpora.shuffled_columns(filtered_df)
    candidate_keys = {row.number for row in filtered_df.collect()}
    assert candidate_keys >= set(LISTED) and len(candidate_keys) < len(LISTED) + 30


@pytest.mark.parametrize("limit", [None, "_FILTER_BLOCKS", "_FILTER_KEYS"])
def test_anti_join_is_exact_with_selective_saturated_or_no_bloom_filter(
    spark, cluster_plans, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(frames, limit, 1)
    unmatched_df = anti_join_keys(numbers(spark), col("number"), listed(spark))
    rows = unmatched_df.collect()
    assert unmatched_df.columns == numbers(
        spark
    ).columns and corpora.preserves_conflicting_columns(rows)
    assert len(rows) == len(NUMBERS) - len(LISTED) + 1
    assert {row.number for row in rows} == {None, *NUMBERS} - set(LISTED)
