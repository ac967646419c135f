from pyspark.sql import functions as F
from pyspark.sql.functions import size

from swipelake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import corpora
from tests.llm.corpora import random_text

# A synthetic benchmark for three-word windows.
BENCHMARK_ITEMS = [
    (2, "a b c d"),
    (2, "a b c d"),
    (10, "C, D; E!"),
    (3, "Über"),
    (None, "x y"),
    (4, None),
]
LONG_TEXT = random_text(1, 60_000)
# (text, word count, contaminated spans, matched item ids, text after span removal)
CASES = [
    (None, 0, [], [], None),
    ("", 0, [], [], ""),
    ("a b z c d", 5, [], [], "a b z c d"),
    ("(A-b\nc) then", 4, [(0, 3)], ["2"], "(then"),
    ("so b c d e. Or a b c", 9, [(1, 5), (6, 9)], ["10", "2"], "so Or "),
    ("a b c a b c", 6, [(0, 6)], ["2"], ""),
    ("über ÜBER", 2, [(1, 2)], ["3"], "über "),
    ("x_y", 2, [(0, 2)], [], ""),
    (f"{LONG_TEXT} c d e", 60_003, [(60_000, 60_003)], ["10"], f"{LONG_TEXT} "),
]


def tables(spark):
    """Return the documents and benchmark DataFrames.

    Each case appears twice with the same id and once with a null id.
    """
    rows = [
        (doc_id, case[0]) for i, case in enumerate(CASES) for doc_id in (i, i, None)
    ]
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    return corpora.with_conflicting_columns(corpora.documents(spark, rows)), benchmark


def test_marks_expected_spans_and_item_ids(spark, either_plan):
    rows = mark_contamination(*tables(spark), window_words=3).collect()
    actual = [
        (row.text, row.n_words, [*map(tuple, row.spans)], row.item_ids) for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        (case[:4] for case in CASES * 3), key=repr
    )
    assert corpora.preserves_conflicting_columns(rows)


def test_report_does_not_shuffle_text_when_broadcast_is_disabled(spark, cluster_plans):
    report = mark_contamination(*tables(spark), window_words=3).select(
        "doc_id", "n_words", "spans"
    )
    shuffled = corpora.shuffled_columns(report)
    assert "n_words" in shuffled and "text" not in shuffled


def test_span_removal_preserves_remaining_text(spark):
    texts = [
        row.text
        for row in remove_contaminated_spans(*tables(spark), window_words=3).collect()
    ]
    assert sorted(texts, key=repr) == sorted((case[4] for case in CASES * 3), key=repr)


def test_drop_contaminated_keeps_clean_rows_without_python_udfs(spark, either_plan):
    documents, benchmark = tables(spark)
    clean_df = drop_contaminated(documents, benchmark, window_words=3)
    assert (
        clean_df.columns == documents.columns
        and "Python" not in corpora.physical_plan(clean_df)
    )
    expected = [case[0] for case in CASES * 3 if not case[2]]
    assert sorted((row.text for row in clean_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", size)
    assert drop_contaminated(*tables(spark), window_words=3).count() == 9


def test_empty_benchmark_drops_no_documents(spark):
    documents, benchmark = tables(spark)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()
