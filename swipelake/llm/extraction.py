"""Extract web page main text by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often each token feature occurs in
the main text of labelled pages. A single linear scan then finds the span with the highest sum.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct

from swipelake.llm.batches import batched_udf, readable
from swipelake.llm.frames import bounded_sample
from swipelake.llm.markup import (
    FURNITURE,
    LAYOUT_BLOCKS,
    LINKED_WORD,
    STRAY_WORD,
    WORD,
    Page,
    Token,
)
from swipelake.session import planned_cores

MAX_PAGES = 2_000
# Enclosed tags share one weight so that an ad or wrapper cannot cut off a short title or ending.
ENCLOSED_TAG = "#enclosed"

# Prior probability that each token feature is in the main text, and the strength of the prior as a
# pseudo-count of tokens. Tags used in body text get the default prior.
_PRIORS = {
    WORD: 0.95,
    LINKED_WORD: 0.1,
    STRAY_WORD: 0.02,
    ENCLOSED_TAG: 0.99,
} | dict.fromkeys([FURNITURE, *LAYOUT_BLOCKS], 0.25)
_DEFAULT_PRIOR = 0.95
_PRIOR_TOKENS = 20
# Tag penalty, in words, per unit of negative log probability of being in the main text.
_TAG_COST = 2.0
_MIN_SHARE = 0.01


def learn_weights(
    labelled_pages: DataFrame, max_pages: int = MAX_PAGES
) -> dict[str, float]:
    """Fit token feature weights on up to `max_pages` rows of `html` and ground-truth main `text`.

    `text` has one line per block. Pages with a null in either column do not contribute.
    """

    def count_features(page: dict) -> list[tuple[str, int, int]]:
        tokens = Page(page["html"]).tokens
        lines = set(page["text"].split("\n")) - {""}
        return _count_token_features(
            tokens, [i for i, token in enumerate(tokens) if token.text in lines]
        )

    page = struct(readable("html").alias("html"), readable("text").alias("text"))
    return _fit_weights(
        labelled_pages.select(page.alias("page")), count_features, max_pages
    )


def learn_weights_from_markup(
    pages: DataFrame, max_pages: int = MAX_PAGES
) -> dict[str, float]:
    """Fit weights like `learn_weights`, using `<article>` or `<main>` elements as labels."""

    def count_features(html: str) -> list[tuple[str, int, int]]:
        page = Page(html)
        return _count_token_features(page.tokens, page.marked)

    return _fit_weights(
        pages.select(readable("html").alias("page")), count_features, max_pages
    )


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a `text` column with the highest-scoring span of each page's `html`, one line per block.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages yield an empty string. Ties go to the first span. Rows are
    processed independently. Features missing from `weights` fall back to their priors.
    """
    feature_weights = {feature: _feature_weight(feature) for feature in _PRIORS} | dict(
        weights
    )
    default_weight = _feature_weight("")

    def score_token(token: Token) -> float:
        return token.count * feature_weights.get(
            ENCLOSED_TAG if token.enclosed else token.feature, default_weight
        )

    def extract_text(html: str) -> str:
        tokens = Page(html).tokens
        best_span = max_sum_span(map(score_token, tokens))
        return "\n".join(token.text for token in tokens[best_span] if token.text)

    return pages.withColumn(
        "text", batched_udf(extract_text, "string")(readable("html"))
    )


def max_sum_span(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice of `scores`, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
        elif running_sum < 0:
            start, running_sum = index + 1, 0.0
    return best_span


def _fit_weights(pages: DataFrame, count_features, max_pages: int) -> dict[str, float]:
    sample = bounded_sample(pages, max_pages).repartition(
        planned_cores(pages.sparkSession)
    )
    counts = batched_udf(
        count_features, "array<struct<feature string, inside long, seen long>>"
    )(col("page"))
    feature_totals = (
        sample.select(inline(counts)).groupBy("feature").sum("inside", "seen")
    )
    return {
        feature: _feature_weight(feature, main_count, total_count)
        for feature, main_count, total_count in feature_totals.collect()
    }


def _count_token_features(
    tokens: list[Token], block_indices: list[int]
) -> list[tuple[str, int, int]]:
    """Count each feature within the main text spanned by `block_indices`, and in the whole page."""
    if not block_indices:
        return []
    # Extend the span to include the tags wrapping the first and last blocks.
    start = block_indices[0]
    stop = block_indices[-1] + 1
    while start > 0 and tokens[start - 1].feature not in _PRIORS:
        start -= 1
    while stop < len(tokens) and tokens[stop].feature not in _PRIORS:
        stop += 1
    main_counts, total_counts = Counter(), Counter()
    for index, token in enumerate(tokens):
        for feature in (
            [token.feature, ENCLOSED_TAG] if token.enclosed else [token.feature]
        ):
            total_counts[feature] += token.count
            main_counts[feature] += token.count * (start <= index < stop)
    return [
        (feature, main_counts[feature], count)
        for feature, count in total_counts.items()
    ]


def _feature_weight(feature: str, main_count: int = 0, total_count: int = 0) -> float:
    prior = _PRIORS.get(feature, _DEFAULT_PRIOR)
    probability = max(
        (main_count + prior * _PRIOR_TOKENS) / (total_count + _PRIOR_TOKENS), _MIN_SHARE
    )
    return (
        probability
        if feature in (WORD, LINKED_WORD, STRAY_WORD)
        else _TAG_COST * math.log(probability)
    )
