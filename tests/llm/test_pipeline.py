from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from swipelake.llm.queries import read_table
from swipelake.sources.scratch import stored
from tests.llm import corpora
from tests.llm.corpora import replace_words, random_text
from tests.llm.test_toxicity import make_toxic_text

QUESTION = random_text(-7_000, 14)
CLEAN = [(i, random_text(1_000 + i, 200), "abc"[i % 3]) for i in range(90)]
EDGE_CASES = [(90, None, "a"), (91, "", None), (None, random_text(5_000, 200), "b")]
TOXIC = [(i, make_toxic_text(100 * i, 180), "a") for i in range(100, 130)]
DUPLICATES = [
    CLEAN[0],
    (200, CLEAN[1][1], "c"),
    (201, replace_words(CLEAN[2][1], 0, 2), "a"),
]
CONTAMINATED = [(300, f"{random_text(6_000, 99)} {QUESTION.upper()}", "b")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = CLEAN + EDGE_CASES + TOXIC + DUPLICATES + CONTAMINATED
    lengths = pa.array([None if text is None else len(text) for _, text, _ in rows])
    labelled_ids = [*range(60), *range(100, 120)]
    return corpora.write_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=corpora.as_table(rows).append_column("n_chars", lengths),
        labels=pa.table(
            {"doc_id": labelled_ids, "toxic": [int(i >= 100) for i in labelled_ids]}
        ),
        benchmark=pa.table({"item_id": [0], "text": [QUESTION]}),
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = corpora.with_conflicting_columns(read_table(spark, folder))
    input_columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, folder))
        results[name] = docs_df.collect()
        assert docs_df.columns == input_columns + ["shard", "slot"] * (
            name == "sharding"
        )
        assert corpora.preserves_conflicting_columns(results[name])

    row_counts = {
        name: Counter(row[:3] for row in rows) for name, rows in results.items()
    }
    assert row_counts["toxicity"] == Counter(
        CLEAN + EDGE_CASES + DUPLICATES + CONTAMINATED
    )
    assert row_counts["near_duplicates"] == Counter(CLEAN + EDGE_CASES + CONTAMINATED)
    assert row_counts["decontamination"] == Counter(CLEAN + EDGE_CASES)
    assert row_counts["sharding"] == row_counts["mixing"]

    words_per_source = Counter()
    for row in results["mixing"]:
        assert row.n_chars == len(row.text)
        words_per_source[row.source] += len(row.text.split())
    # Source a is capped at two epochs; b and c split the rest of the 27,300-word budget 2:1.
    assert words_per_source == {"a": 12_000, "b": 10_200, "c": 5_100}

    def index_by_shard_slot(rows):
        return {(row.shard, row.slot): row[:4] for row in rows}

    assert {row.shard for row in results["sharding"]} == set(range(16))
    assert index_by_shard_slot(
        corpus_pipeline.run(spark, folder).collect()
    ) == index_by_shard_slot(results["sharding"])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    empty_df = stored(read_table(spark, folder).limit(0))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []
