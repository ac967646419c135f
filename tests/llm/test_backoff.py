import math
from collections import Counter

import pytest
from pyspark import TaskContext

from swipelake.llm.backoff import (
    CHUNK_WORDS,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from swipelake.session import overriding
from tests.llm import corpora
from tests.llm.corpora import random_text


def words(text):
    return tuple((text or "").encode().lower().split())


def reference_log_score(text, corpus, order):
    counts = Counter({(): sum(len(words(doc)) for doc in corpus)})
    for doc in map(words, corpus):
        for n in range(1, order + 1):
            counts.update(doc[start : start + n] for start in range(len(doc) - n + 1))

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    tokens = words(text)
    return sum(
        math.log(score(tokens[max(0, end - order) : end]))
        for end in range(1, len(tokens) + 1)
    )


def test_each_backoff_level_matches_hand_computed_score(spark):
    counts = count_ngrams(
        corpora.documents_from_texts(spark, ["a b c", "a b d", "b c", "d e"])
    )
    row = score_documents(
        corpora.documents_from_texts(spark, ["A b d e a zzz"]), counts
    ).first()
    expected = [2 / 10, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 10, 0.4**3 / 10]
    assert row[:4] == (0, 6, 5, 1)
    assert row.log_score == pytest.approx(math.log(math.prod(expected)))
    assert row.perplexity == pytest.approx(math.prod(expected) ** (-1 / 6))


@pytest.mark.parametrize("order", [1, 4])
def test_chunked_leave_one_out_scores_match_reference(spark, order):
    rows = [(i, random_text(i, i % 30, vocabulary=6)) for i in range(60)]
    rows += [
        (None, "w1 w2"),
        (70, "w1 " * 400),
        (70, "w1 " * 400),
        (71, None),
        (72, "unheard"),
    ]
    corpus = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    with overriding(spark, {CHUNK_WORDS.key: "100"}):
        scores = score_leave_one_out(corpus, order).collect()
    texts = [text for _, text in rows]
    expected = {
        doc_id: reference_log_score(text, texts[:i] + texts[i + 1 :], order)
        for i, (doc_id, text) in enumerate(rows)
    }
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id: row.log_score for row in scores} == pytest.approx(expected)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scores)


def test_salting_hot_word_does_not_change_scores(spark):
    texts = [f"the {random_text(i, 6, vocabulary=12)} the" for i in range(40)]
    unseen_texts = [f"{text} unheard the" for text in texts[:20]]
    corpus = corpora.documents_from_texts(spark, texts)
    # Each text is its own chunk, giving five times as many chunks as one salt value covers.
    with overriding(spark, {CHUNK_WORDS.key: "8"}):
        leave_one_out_scores = score_leave_one_out(corpus, order=2).collect()
        counts = count_ngrams(corpus, order=2)
        unseen_scores = score_documents(
            corpora.documents_from_texts(spark, unseen_texts), counts
        ).collect()
    assert [row.log_score for row in sorted(leave_one_out_scores)] == pytest.approx(
        [
            reference_log_score(text, texts[:i] + texts[i + 1 :], 2)
            for i, text in enumerate(texts)
        ]
    )
    assert [row.log_score for row in sorted(unseen_scores)] == pytest.approx(
        [reference_log_score(text, texts, 2) for text in unseen_texts]
    )


def test_task_retry_does_not_change_counts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost for the test")

    corpus = corpora.documents_from_texts(
        spark, [random_text(i, 40, vocabulary=9) for i in range(20)]
    )
    with overriding(spark, {CHUNK_WORDS.key: "50"}):
        retried = score_leave_one_out(
            corpus.mapInArrow(fail_first_attempt, corpus.schema), order=2
        )
    assert sorted(retried.collect()) == sorted(
        score_leave_one_out(corpus, order=2).collect()
    )


def test_all_words_are_out_of_vocabulary_for_empty_corpus(spark):
    counts = count_ngrams(corpora.documents_from_texts(spark, []), order=2)
    row = score_documents(corpora.documents_from_texts(spark, ["a b"]), counts).first()
    assert row[1:4] == (2, 0, 0) and row.log_score == pytest.approx(3 * math.log(0.4))
