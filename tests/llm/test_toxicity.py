import zlib

import pytest

from swipelake.llm import queries
from swipelake.llm.toxicity import drop_toxic, train_toxicity
from tests.llm import corpora
from tests.llm.corpora import random_text

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, num_words=60):
    """Generate random text with a synthetic toxic token after every 30 words."""
    return " ".join(
        f"{random_text(seed + start, 30)} snarkle" for start in range(0, num_words, 30)
    )


def make_training_rows():
    return [
        (i, make_toxic_text(100 * i) if i % 5 == 0 else random_text(100 * i, 60))
        for i in range(200)
    ]


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    labels = {
        r.doc_id: r.toxic
        for r in queries.read_table(spark, sample_dir, "labels").collect()
    }
    assert len(scores) == queries.read_table(spark, sample_dir).count()
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    predictions_and_labels = [
        (r.predicted, labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name, flip_held_out):
        held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(200)]
        labels = [
            (i, int((i % 5 == 0) != (flip_held_out and held_out[i])))
            for i in range(200)
        ]
        (tmp_path / name).mkdir()
        data_dir = corpora.write_folder(
            tmp_path / name,
            documents=corpora.as_table(make_training_rows()),
            labels=spark.createDataFrame(labels, LABEL_SCHEMA).toArrow(),
        )
        return sorted(queries.toxicity_scores(spark, data_dir).collect())

    assert compute_scores("true", flip_held_out=False) == compute_scores(
        "flipped", flip_held_out=True
    )


def test_drops_only_toxic_rows_with_edge_case_and_long_texts(spark):
    training_df = corpora.documents(
        spark, [*make_training_rows() * 2, (None, "x"), (200, None)]
    )
    labels = [(i, int(i % 5 == 0)) for i in range(201)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        training_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=150
    )

    clean_rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, random_text(7, 50)),
        (20, "twice"),
        (20, "twice"),
    ]
    toxic_suffix_text = f"{random_text(8, 20_000)} {make_toxic_text(9, 20_000)}"
    toxic_rows = [
        (30, make_toxic_text(1)),
        (31, make_toxic_text(2).upper()),
        (32, toxic_suffix_text),
        (None, make_toxic_text(3)),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.documents(spark, clean_rows + toxic_rows)
    )
    actual = drop_toxic(docs_df, model).collect()
    assert [
        row[:2] for row in actual
    ] == clean_rows and corpora.preserves_conflicting_columns(actual)


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(1, 0)]])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, labels):
    training_df = corpora.documents(spark, make_training_rows())
    model = train_toxicity(training_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert training_df.select(model.score("text")).distinct().collect() == [(0.0,)]
