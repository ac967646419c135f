from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipelake.llm import queries
from swipelake.llm.hashing import permute
from swipelake.llm.mixing import draw_counts, mix_sources, allocate_by_weight
from tests.llm import corpora

WEIGHTS = {"big": 1, "small": 5, None: 1, "blank": 3, "absent": 9}


def text(doc_id, num_words):
    """Generate text in which each word encodes its document id and position."""
    return "\n".join(f"{doc_id}:{position}" for position in range(num_words))


ROWS = [
    *((i, text(i, 10 + i), "big") for i in range(60)),
    (60, text(60, 3_630), "big"),
    *((i, text(i, 20), "small") for i in range(100, 105)),
    *((i, text(i, 45), None) for i in range(200, 240)),
    (300, text(300, 100), "unweighted"),
    (301, None, "blank"),
    (302, " ", "big"),
]


def run_mix(df):
    return mix_sources(df, WEIGHTS, scale=0.75, max_epochs=2, block_words=32, shards=4)


@pytest.fixture(scope="module")
def mixture(spark):
    return run_mix(corpora.with_conflicting_columns(corpora.documents(spark, ROWS)))


def test_sources_meet_targets_and_no_document_exceeds_max_epochs(mixture):
    usage = mixture.usage().collect()
    words_by_source = Counter()
    for row in usage:
        assert row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    # The small source is capped at 200 of the 6,000 words, and the remainder is split 1:1.
    expected = {"big": 2_900, "small": 200, None: 2_900, "unweighted": 0, "blank": 0}
    assert (
        {row.source: row.target for row in usage} == dict(words_by_source) == expected
    )
    assert sorted(row.doc_id for row in usage) == [row[0] for row in ROWS]


def test_blocks_and_documents_match_reported_usage(mixture):
    blocks = mixture.blocks().collect()
    rows = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    words_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_by_doc == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )
    assert Counter(word for row in rows for word in row.text.split()) == word_counts
    assert max(word_counts.values()) == 2 and corpora.preserves_conflicting_columns(
        rows
    )
    assert [row.text for row in rows if row.doc_id == 100] == [text(100, 20)] * 2

    assert max(len(block.words) for block in blocks) == 32
    partial_blocks = [
        (block.source, block.epoch) for block in blocks if len(block.words) < 32
    ]
    assert len(partial_blocks) == len(set(partial_blocks))
    for shard in range(4):
        slots = sorted(
            (block.slot, block.source) for block in blocks if block.shard == shard
        )
        assert [slot for slot, _ in slots] == list(range(len(slots)))
        assert abs(len(slots) - len(blocks) / 4) < 1
        assert sum(a[1] != b[1] for a, b in zip(slots, slots[1:])) > 10


def test_blocks_are_deterministic_across_partitioning_and_plans(
    spark, mixture, cluster_plans
):
    repartitioned_mixture = run_mix(corpora.documents(spark, ROWS[::-1]).repartition(7))
    assert sorted(repartitioned_mixture.blocks().collect()) == sorted(
        mixture.blocks().collect()
    )


def test_counts_duplicate_rows_and_null_ids(spark):
    df = corpora.documents(spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")])
    upsampled = mix_sources(df, {"s": 1}, scale=2, block_words=3)
    usage_counts = Counter(
        (row.doc_id, row.taken) for row in upsampled.usage().collect()
    )
    assert usage_counts == {(1, 4): 2, (None, 2): 1}
    assert Counter(row.text for row in upsampled.documents().collect()) == {
        "a b": 4,
        "c": 2,
    }


def test_query_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sizes = {"a": 1_000, None: 2_000, "B": 100, "é": 900}
    rows = [
        (i, text(i, size), source) for i, (source, size) in enumerate(sizes.items())
    ]
    folder = corpora.write_folder(tmp_path, documents=corpora.as_table(rows))
    # B has weight 5 but is capped at 200 words. The other 5,800 split 2:1:5 across a, é and null.
    assert sorted(
        row[:5] for row in queries.source_mixture(spark, folder).collect()
    ) == [
        (0, 1_000, 1_000, 1_450.0, 1_450),
        (1, 2_000, 2_000, 3_625.0, 3_625),
        (2, 100, 100, 200.0, 200),
        (3, 900, 900, 725.0, 725),
    ]


def test_slots_scale_with_corpus_and_are_not_broadcast(spark):
    plan = corpora.physical_plan(run_mix(corpora.documents(spark, ROWS)).pieces)
    (join,) = (
        line for line in plan.splitlines() if "Join" in line and "block#" in line
    )
    assert "Broadcast" not in join


def test_allocation_redistributes_excess_until_within_limits():
    weights = {"a": 1, "b": 1, "c": 1, "d": 0}
    limits = {"a": 10, "b": 40, "c": 99, "d": 99}
    assert allocate_by_weight(100, weights, limits) == {
        "a": 10,
        "b": 40,
        "c": 50,
        "d": 0,
    }
    assert allocate_by_weight(1_000, weights, limits) == {
        "a": 10,
        "b": 40,
        "c": 99,
        "d": 0,
    }


@given(st.lists(st.integers(0, 500), max_size=6), st.integers(1, 9))
def test_draw_counts_preserve_source_totals_and_balance_shards(draws, shards):
    counts = draw_counts(np.array(draws, np.int64), shards, seed=0)
    assert counts.sum(axis=0).tolist() == draws and np.ptp(counts.sum(axis=1)) <= 1


@given(st.integers(0, 3_000), st.integers(-(2**63), 2**63 - 1))
def test_permute_is_a_bijection(size, key):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key)
    )
    assert sorted(permuted) == list(range(size + 1)) and permuted[-1] == size
    assert size < 100 or (permuted == np.arange(size + 1)).mean() < 0.2
