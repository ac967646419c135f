"""Predefined corpus queries. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries read the `documents`, `pages`, `labels` and `benchmark` tables in the data directory. Where
a result can be expressed exactly, a `<QUERY>_SQL` constant holds the equivalent DuckDB SQL.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from swipelake.llm.backoff import score_leave_one_out
from swipelake.llm.decontamination import mark_contamination
from swipelake.llm.extraction import extract_main_text, learn_weights_from_markup
from swipelake.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from swipelake.llm.minhash import MinHash
from swipelake.llm.mixing import Mixture, mix_sources
from swipelake.llm.near_duplicates import near_duplicate_groups
from swipelake.llm.personal_data import BASIC_PII_TYPES, detect_pii
from swipelake.llm.sharding import assign_shards, text_bytes
from swipelake.llm.toxicity import THRESHOLD, train_toxicity
from swipelake.sources.datasets import table_path

SHARDS = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def standard_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture of 150% of the corpus size, using at most two epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 5, 2, 1. The weight
    table has one entry per source, so a source should identify a collection, not a single site.
    """
    source_rows = documents.select(col("source").cast("string")).distinct().collect()
    sources = sorted(
        (name for (name,) in source_rows), key=lambda name: (name is None, name)
    )
    weights = dict(zip(sources, cycle((5, 2, 1))))
    return mix_sources(documents, weights, scale=1.5, max_epochs=2, shards=SHARDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those with at least 80% Jaccard similarity on word bigrams."""
    return near_duplicate_groups(read_table(spark, data_dir), MinHash(shingle_words=2))


_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"coalesce(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), [])"
_PLAIN_WORDS = (
    rf"coalesce(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_zip(words[1:greatest(len(words) - 1, 1)], words[2:])) AS shingle
    FROM texts),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, learn_weights_from_markup(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards, with a checksum of each text after the shuffle."""
    return assign_shards(read_table(spark, data_dir), SHARDS).select(
        "doc_id",
        text_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a deterministic 25% of IDs from training."""
    documents = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    score = train_toxicity(documents, labels.where(~held_out)).score("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return score_leave_one_out(read_table(spark, data_dir))


LANGUAGE_MODEL_SCORES_SQL = f"""
WITH texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
tokens AS (
    SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT *, lag(w3, 2) OVER in_order AS w1, lag(w3) OVER in_order AS w2
    FROM tokens WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place, least(place, 3) AS longest,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3)
            - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM grams),
scores AS (
    SELECT doc_id, c1, c3, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER in_order
        WHEN c2 > 0 THEN pow(0.4, longest - 2) * c2 / lag(c1) OVER in_order
        WHEN c1 > 0 THEN pow(0.4, longest - 1) * c1 / c0
        ELSE pow(0.4, longest) / greatest(c0, 1) END AS score
    FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 > 0) AS n_known,
    count(*) FILTER (c3 > 0) AS n_matched, coalesce(sum(ln(score)), 0) AS log_score,
    exp(-avg(ln(score))) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and its most probable confirmed license `family`."""
    documents = read_table(spark, data_dir)
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    ranked = transform(
        confirmed, lambda n: struct(n["probability"], n["family"].alias("name"))
    )
    family = coalesce(array_max(ranked)["name"], lit(UNKNOWN))
    scanned = scan_licenses(documents, train_license_model(documents))
    return scanned.select("doc_id", family.alias("family"), "families", "notices")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    documents = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return mark_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0),
tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
onwards AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM tokens),
passages AS (
    SELECT doc_id, start, words[1:n] AS passage
    FROM onwards, (SELECT DISTINCT len(passage) AS n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mixture` samples from each document."""
    usage = standard_mixture(read_table(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the basic PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    detections = read_table(spark, data_dir).select(
        "doc_id", detect_pii("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASIC_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
