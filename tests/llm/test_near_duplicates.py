import random
from itertools import combinations

import numpy as np
import pytest

from swipelake.llm import near_duplicates, stars
from swipelake.llm.minhash import MinHash
from swipelake.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from swipelake.llm.stars import star_components
from swipelake.session import BROADCAST_BYTES, overriding
from swipelake.sources.scratch import stored
from tests.llm import corpora
from tests.llm.corpora import replace_words, random_text


def shingles(text, shingle_words):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_words, 0) + 1)
    return {tuple(tokens[start : start + shingle_words]) for start in starts if tokens}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_groups_match_brute_force_when_buckets_are_tiled(spark, cluster_plans):
    # A large group with pairs above and below the similarity threshold, and a chain of small edits.
    texts = [replace_words(random_text(1, 100), seed, seed % 11) for seed in range(260)]
    chain = [random_text(2, 100)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 1_000 + step, 4))
    texts += chain + [random_text(3, 40)] * 150 + corpora.EDGE_CASE_TEXTS * 2
    texts += [f"{random_text(4, 60)} {random_text(seed, 20)}" for seed in range(10, 50)]
    random.Random(0).shuffle(texts)

    sets = [shingles(text, 2) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 9 * overlap >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    with overriding(spark, {TILE_SHINGLES.key: "4000"}):
        groups = near_duplicate_groups(
            corpora.documents_from_texts(spark, texts), MinHash(shingle_words=2)
        )
    expected = [(i, len(sets[i]), labels[i], labels[i] == i) for i in range(len(texts))]
    assert sorted(groups.collect()) == expected


def test_similarity_threshold_is_inclusive():
    minhash = MinHash(shingle_words=1)

    def find_edges(*sizes):
        texts = [" ".join(map(str, range(size))).encode() for size in sizes]
        tile = [
            {
                "seeker": i == 0,
                "component": i,
                "signature": minhash.sketch(text)[2],
                "text": text,
            }
            for i, text in enumerate(texts)
        ]
        return minhash.confirm(minhash.verify(tile))

    assert find_edges(100, 80) == [(0, 1)]
    assert find_edges(100, 79) == []


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)

    def get_signature(start, stop):
        text = " ".join(map(str, range(start, stop))).encode()
        return np.frombuffer(minhash.sketch(text)[2], np.uint8)

    starts = range(0, 200_000, 200)
    matches = np.array(
        [get_signature(i, i + 90) == get_signature(i + 10, i + 100) for i in starts]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.sum(axis=1).min() >= minhash.min_agreeing
    assert matches.reshape(len(starts), minhash.bands, -1).all(axis=2).any(axis=1).all()


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, either_plan):
    text = random_text(1, 200)
    other = random_text(2, 200)
    expected = [(-4, text), (3, other), (5, None), (6, None), (7, ""), (None, text)]
    duplicates = [
        (3, other),
        (8, text.upper()),
        (8, text.upper()),
        (9, replace_words(text, 0, 2)),
    ]
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, duplicates + expected)
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    rows = deduplicated_df.collect()
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert corpora.preserves_conflicting_columns(rows)


def test_intermediate_results_are_not_broadcast_based_on_file_size(spark, monkeypatch):
    plan_lines = []

    def record_plan_and_materialize(df, within=None):
        plan_lines.extend(corpora.physical_plan(df).splitlines())
        return stored(df, within)

    for module in (near_duplicates, stars):
        monkeypatch.setattr(module, "stored", record_plan_and_materialize)
    texts = [
        *(replace_words(random_text(1, 200), seed, 1) for seed in range(3)),
        random_text(2, 200),
    ]
    groups = near_duplicate_groups(stored(corpora.documents_from_texts(spark, texts)))
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 0, 3]
    # Each pass measures the set of ids whose texts it needs and may broadcast that set.
    assert [
        "LeftSemi" in line for line in plan_lines if "BroadcastHashJoin" in line
    ] == [True, True]


def test_ids_over_size_limit_are_not_broadcast_despite_small_files(spark):
    rows = [
        (1, random_text(1, 50)),
        (1, random_text(1, 50)),
        (2, random_text(1, 50)),
        (3, random_text(2, 50)),
    ]
    with overriding(spark, {BROADCAST_BYTES.key: "0"}):
        deduplicated_df = drop_near_duplicates(stored(corpora.documents(spark, rows)))
    plan_lines = corpora.physical_plan(deduplicated_df).splitlines()
    # Only the Bloom filter blocks are broadcast.
    assert all("[block#" in line for line in plan_lines if "BroadcastHashJoin" in line)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_star_components_labels_chains_and_hubs_with_min_node(spark, tmp_path):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 901),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = star_components(
        spark.createDataFrame(edges, "node long, other long"), str(tmp_path)
    )
    assert sorted(actual.collect()) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_rejects_threshold_unsupported_by_lsh_banding():
    with pytest.raises(ValueError):
        MinHash(percent=0)
