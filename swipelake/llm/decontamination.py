"""Detect and remove benchmark contamination in training documents.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
matching ignores ASCII case, punctuation and line breaks. A window is `window_words` consecutive
words of a benchmark item, or the entire item if it is shorter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from swipelake.llm.columns import let
from swipelake.llm.frames import (
    broadcast_if_small,
    bloom_prefilter,
    unique_column_name,
    anti_join_keys,
    workspace,
)
from swipelake.operators.skew import fits_broadcast
from swipelake.sources.scratch import stored

WINDOW_WORDS = 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# All non-alphanumeric ASCII characters, listed individually. Java's regex engine looks up single
# characters in a bitmap, which is much faster than checking ranges.
_WORD_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_WORD_SEPARATORS}]+"
# Number of hash buckets for the windows' first words. Caps their broadcast at a few megabytes.
_FIRST_WORD_BUCKETS = 2**17


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `spans` and `item_ids` to `documents`, given an `(item_id, text)` benchmark.

    `spans` lists the maximal word ranges covered by matching windows, in order, as `start` and
    exclusive `end`. `item_ids` lists the matching benchmark items, sorted as strings.

    Null text in either table has no words. An item with a null ID produces spans but is omitted
    from `item_ids`. Results depend only on the text, so IDs may be null or duplicated, and every
    row is returned.
    """
    # Count before the join so that `text` can be pruned from it if the caller does not select it.
    n_words = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    with_word_counts = documents.withColumn("n_words", n_words)
    annotated, contamination_col = _with_contamination(
        with_word_counts, benchmark, window_words
    )
    array_cols = {
        name: coalesce(col(contamination_col)[name], array())
        for name in ("spans", "item_ids")
    }
    return annotated.withColumns(array_cols).drop(contamination_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark window. Keeps all columns, and null or empty texts."""
    with workspace(documents.sparkSession, "decontamination") as temp_dir:
        windows = stored(_benchmark_windows(benchmark, window_words), temp_dir)
        contaminated = stored(
            _find_window_matches(documents, windows).select("digest").distinct()
        )
    return anti_join_keys(documents, _text_digest(), contaminated)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans and their trailing punctuation from `text`, keeping every row.

    Text without spans, including null text, is unchanged.
    """
    annotated, contamination_col = _with_contamination(
        documents, benchmark, window_words
    )
    spans = col(contamination_col)["spans"]

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    words_with_separators = regexp_extract_all(
        "text", lit(f"{_WORD_PATTERN}[{_WORD_SEPARATORS}]*"), 0
    )
    cleaned_text = concat(
        regexp_extract("text", f"^[{_WORD_SEPARATORS}]*", 0),
        let(words_with_separators, remove_spans),
    )
    text = when(spans.isNull(), col("text")).otherwise(cleaned_text)
    return annotated.withColumn("text", text).drop(contamination_col)


def _tokenize() -> Column:
    return regexp_extract_all(translate("text", _UPPER, _LOWER), lit(_WORD_PATTERN), 0)


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _first_word_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_FIRST_WORD_BUCKETS)).alias("opening")


def _with_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Add a `(spans, item_ids)` struct, null if clean. Return the DataFrame and column name."""
    with workspace(documents.sparkSession, "decontamination") as temp_dir:
        windows = stored(_benchmark_windows(benchmark, window_words), temp_dir)
        matches = stored(_find_window_matches(documents, windows).distinct(), temp_dir)
        contamination = stored(_aggregate_matches(matches, windows))
    digest_col = unique_column_name(documents, "digest")
    contamination_col = unique_column_name(documents, "found")
    lookup = contamination.select("digest", struct("spans", "item_ids")).toDF(
        digest_col, contamination_col
    )
    joined = documents.withColumn(digest_col, _text_digest()).join(
        broadcast_if_small(lookup), digest_col, "left"
    )
    return joined.drop(digest_col), contamination_col


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return `(item_id, window)` for each distinct sliding window of each benchmark item."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    windows = explode(let(_tokenize(), build_windows)).alias("window")
    item_windows = benchmark.select(col("item_id").cast("string"), windows)
    return item_windows.where(size("window") > 0).distinct()


def _find_window_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `(digest, start, window)` for every occurrence of a window in a document.

    At each position, passages are hashed only for the window lengths in that word's first-word
    bucket. Hash matches are then verified word by word. If the windows are too large to broadcast,
    a Bloom filter is broadcast instead, and only the passages that pass it are shuffled.
    """
    window = col("window")
    lengths = collect_set(size(window)).alias("lengths")
    lengths_by_bucket = windows.groupBy(_first_word_bucket(window[0])).agg(lengths)
    hashed_windows = windows.select(xxhash64(window).alias("hash"), "window").distinct()
    candidates = (
        documents.select(_text_digest().alias("digest"), _tokenize().alias("words"))
        # With a non-outer explode, Spark would infer a filter that tokenizes each text twice more.
        .select("*", posexplode_outer("words").alias("start", "word"))
        .select("*", _first_word_bucket(col("word")))
        .join(broadcast(lengths_by_bucket), "opening")
        .withColumn("length", explode("lengths"))
    )
    passage = F.slice("words", col("start") + 1, col("length"))
    passages = candidates.select("digest", "start", passage.alias("passage"))
    if fits_broadcast(hashed_windows):
        hashed_windows = broadcast(hashed_windows)
    else:
        passages = bloom_prefilter(
            passages, xxhash64("passage"), windows.select(xxhash64(window))
        )
    # An equality predicate would become part of the join key and be built for every candidate.
    is_exact_match = array_contains(array("passage"), window)
    return (
        passages.withColumn("hash", xxhash64("passage"))
        .join(hashed_windows, "hash")
        .where(is_exact_match)
        .select("digest", "start", "window")
    )


def _aggregate_matches(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `(digest, spans, item_ids)` for each text with at least one match."""

    def merge_into_spans(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        inclusive_ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts,
            inclusive_ends,
            lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
        )

    position = explode(sequence("start", col("start") + size("window") - 1))
    matched_positions = matches.select("digest", position.alias("word"))
    positions_by_digest = matched_positions.groupBy("digest").agg(
        collect_set("word").alias("covered")
    )
    spans = positions_by_digest.select(
        "digest", let(sort_array("covered"), merge_into_spans).alias("spans")
    )
    matched_items = (
        matches.select("digest", "window").distinct().join(windows, "window")
    )
    item_ids = matched_items.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return spans.join(item_ids, "digest")
