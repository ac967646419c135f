"""A toxicity classifier on character n-grams scaled by naive Bayes (Wang and Manning, 2012).

An n-gram's presence is its length-normalized frequency, capped at 1 at roughly one occurrence per
thousand characters. Binary presence would make every long document look toxic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, log, udf, when

from swipelake.llm.batches import batched_udf, readable
from swipelake.llm.frames import bounded_sample, workspace
from swipelake.session import planned_cores
from swipelake.sources.scratch import stored

THRESHOLD = 0.3

_NGRAM_LENGTHS = range(3, 7)
_HASH_BITS = 22
_PRESENCE_CHARACTERS = 1_000
# Presence is summed as fixed-point integers so that summation order cannot affect the model.
_UNITS = 1_024
# Likelihood-ratio (G-test) threshold for selecting an n-gram, corresponding to p of about 0.025.
_MIN_EVIDENCE = 5.0


class ToxicityModel(NamedTuple):
    """A linear model with one weight per hashed n-gram. `features` is sorted in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null and empty texts get the base rate."""
        return batched_udf(self._toxicity, "double")(readable(text))

    def _toxicity(self, text: str) -> float:
        indices, presence = _match_features(self.features, text)
        return 0.5 + 0.5 * np.tanh(
            (self.intercept + self.weights[indices] @ presence) / 2
        )


_EMPTY_MODEL = ToxicityModel(np.empty(0, np.int32), np.empty(0), -np.inf)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Train on at most `max_rows` documents whose `toxic` value in `labels` is 0 or 1.

    The `max_features` n-grams most significantly overrepresented in toxic texts are scaled by their
    log-count ratios and weighted by logistic regression. Features come only from the text.

    Null IDs and null labels are ignored. A duplicate ID counts once, and is toxic if any label is.
    If the labels are uninformative, such as when one class is missing, every text scores 0.
    """
    spark = documents.sparkSession
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        bool_or("toxic").cast("int").alias("label")
    )
    with workspace(spark, "toxicity") as scratch_dir:
        examples = stored(
            documents.select("doc_id", "text")
            .join(broadcast(bounded_sample(doc_labels, max_rows)), "doc_id")
            .groupBy("doc_id", "label")
            .agg(readable(F.max("text")).alias("text"))
            .repartition(planned_cores(spark)),
            scratch_dir,
        )
        features, ratios = _log_count_ratios(examples, max_features, scratch_dir)
        if not features.size:
            return _EMPTY_MODEL

        @udf(VectorUDT(), useArrow=True)
        def vectorize(text):
            indices, presence = _match_features(features, text)
            return SparseVector(len(features), indices, presence * ratios[indices])

        vectors = examples.select(
            "doc_id", "label", vectorize("text").alias("features")
        )
        # The sample is bounded, so sort it in a single partition to make training deterministic.
        sorted_vectors = vectors.repartition(1).sortWithinPartitions("doc_id")
        regression = LogisticRegression(
            regParam=1 / examples.count(), standardization=False, maxIter=60, tol=1e-5
        )
        lr_model = regression.fit(stored(sorted_vectors, scratch_dir).coalesce(1))
    return ToxicityModel(
        features, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row independently and keep those below `threshold`, preserving all columns."""
    return documents.where(model.score("text") < threshold)


def _log_count_ratios(
    examples: DataFrame, max_features: int, scratch_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected n-grams in ascending order and their toxic-to-clean log-count ratios."""
    clean, toxic = col("clean"), col("toxic")
    partial_counts = examples.mapInArrow(
        _class_counts, "feature long, clean long, toxic long"
    )
    sums = [(F.sum(name) / _UNITS).alias(name) for name in ("clean", "toxic")]
    counts = stored(partial_counts.groupBy("feature").agg(*sums), scratch_dir)
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    if not total_clean or not total_toxic:
        return _EMPTY_MODEL.features, _EMPTY_MODEL.weights

    def g_test_term(count: Column, prior: float) -> Column:
        return when(
            count > 0, count * log(count / ((clean + toxic) * prior))
        ).otherwise(0.0)

    prior = total_toxic / (total_clean + total_toxic)
    g_stat = 2 * (g_test_term(toxic, prior) + g_test_term(clean, 1 - prior))
    ratio = log((toxic + prior) / total_toxic) - log((clean + 1 - prior) / total_clean)
    significant = counts.where((ratio > 0) & (g_stat > _MIN_EVIDENCE))
    selected = (
        significant.orderBy(g_stat.desc(), "feature")
        .limit(max_features)
        .select("feature", ratio)
    )
    rows = sorted(selected.collect())
    return np.array([row[0] for row in rows], np.int32), np.array(
        [row[1] for row in rows]
    )


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2**_HASH_BITS), np.int64)
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            ngrams, presence = _ngram_presence(text.as_py())
            counts[label.as_py(), ngrams] += np.ceil(presence * _UNITS).astype(np.int64)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _ngram_presence(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of `text` in ascending order and their presence, capped at 1."""
    padded = f" {' '.join(text.lower().split())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    ngrams = []
    for length in range(1, _NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * 0x9E3779B97F4A7C15
        if length in _NGRAM_LENGTHS:
            ngrams.append((hashes >> (64 - _HASH_BITS)).astype(np.int32))
    unique_ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return unique_ngrams, np.minimum(
        1, counts / (1 + len(code_points) / _PRESENCE_CHARACTERS)
    )


def _match_features(features: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `features` that occur in `text` and their presence values."""
    ngrams, presence = _ngram_presence(text)
    indices = np.searchsorted(features, ngrams)
    is_match = np.append(features, -1)[indices] == ngrams
    return indices[is_match], presence[is_match]
