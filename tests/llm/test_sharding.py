import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from swipelake.llm import queries
from swipelake.llm.sharding import assign_shards, write_shards
from swipelake.session import SHUFFLE_PARTITIONS, overriding
from tests.llm import corpora
from tests.llm.corpora import random_text


def size(text):
    return len((text or "").encode()) + 1


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_duplicate_texts(spark):
    texts = [
        random_text(i, 1 + i % 40) if i % 3 else "the same text" * 9
        for i in range(6_000)
    ]
    with overriding(spark, {SHUFFLE_PARTITIONS: "20"}):
        sharded_df = assign_shards(corpora.documents_from_texts(spark, texts), 7)
    shards = group_by_shard(sharded_df.collect())
    mean_shard_size = sum(map(size, texts)) / 7
    max_doc_size = max(map(size, texts))
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(6_000)
    )
    assert list(shards) == list(range(7))
    assert all(
        abs(sum(size(r.text) for r in rows) - mean_shard_size) <= max_doc_size
        for rows in shards.values()
    )


def test_identical_rows_from_one_file_are_distributed_evenly(spark, tmp_path):
    table = corpora.as_table([(7, "the same row")] * 600).append_column(
        "_metadata", [[1] * 600]
    )
    duplicates_df = queries.read_table(
        spark, corpora.write_folder(tmp_path, documents=table)
    )
    sharded_df = assign_shards(duplicates_df, 6)
    assert sharded_df.columns == [*duplicates_df.columns, "shard", "slot"]
    assert [len(rows) for rows in group_by_shard(sharded_df.collect()).values()] == [
        100
    ] * 6


def test_skewed_key_is_range_partitioned_evenly(spark):
    ids = [None, -(2**62), *range(500), *range(10**15, 10**15 + 497), 2**63 - 1]
    docs_df = corpora.documents(spark, [(doc_id, "text") for doc_id in reversed(ids)])
    shards = group_by_shard(
        assign_shards(docs_df, 10, [col("doc_id")], tolerance=0).collect()
    )
    ids_by_shard = [[row.doc_id for row in rows] for rows in shards.values()]
    assert ids_by_shard == [ids[start : start + 100] for start in range(0, 1_000, 100)]


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, None), *[(50, "repeated")] * 3]
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("old")), 16)
    actual = sharded_df.collect()
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(rows, key=repr)
    assert set(group_by_shard(actual)) <= set(
        range(16)
    ) and corpora.preserves_conflicting_columns(actual)
    assert len({row.shard for row in actual if row.doc_id == 50}) == 1


def test_write_shards_writes_all_texts_in_slot_order(spark, tmp_path):
    texts = [random_text(i, 10) for i in range(300)]
    with overriding(spark, {SHUFFLE_PARTITIONS: "9"}):
        write_shards(
            corpora.documents_from_texts(spark, texts), str(tmp_path / "shards"), 3
        )
    written_texts = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) == 3 and [row["slot"] for row in rows] == list(
            range(len(rows))
        )
        written_texts += [row["text"] for row in rows]
    assert sorted(written_texts) == sorted(texts)


def test_shard_assignments_shuffles_once_without_python_udfs(spark, sample_dir):
    assignments_df = queries.shard_assignments(spark, sample_dir)
    plan = corpora.physical_plan(assignments_df)
    assert (
        plan.count("Exchange") == 1 and "Python" not in plan and "from_json" not in plan
    )
    docs = queries.read_table(spark, sample_dir).collect()
    rows = assignments_df.collect()
    expected = [
        (row.doc_id, size(row.text), zlib.crc32(row.text.encode())) for row in docs
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert list(group_by_shard(rows)) == list(range(16))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(corpora.documents_from_texts(spark, ["text"]), 0)
