"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. For every
output shard, the number of slots per source is sampled. Each source supplies blocks from a new
permutation per epoch, so no block repeats until all have been used. Slots are then joined to
blocks by index. Document text is shuffled only when the mixture is written out.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from swipelake.llm.columns import let
from swipelake.llm.frames import (
    broadcast_if_small,
    literal_table,
    unique_column_name,
    workspace,
)
from swipelake.llm.hashing import permute
from swipelake.operators.ordered import add_preceding_aggregates
from swipelake.session import SHUFFLE_PARTITIONS
from swipelake.sources.scratch import stored

_WHITESPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE}]+"
_RANGES_PER_TASK = 4
# Composite key that identifies a layout row, even for duplicate documents.
_POSITION_COLUMNS = ["row_key", "start"]
_SLOTS_SCHEMA = "shard long, slot long, stream long, epoch long, block long, words long"


@dataclass(frozen=True)
class Mixture:
    """An assignment of word ranges in `corpus` to output shards and slots.

    `layout` has each document's `size` in words and its `start` offset within its source. `pieces`
    has one row per document segment in a slot: `shard`, `slot`, `epoch`, `first_word`, `n_words`.
    """

    corpus: DataFrame
    layout: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and words `taken` per row."""
        taken_df = self.pieces.groupBy(*_POSITION_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.layout.join(taken_df, _POSITION_COLUMNS, "left").fillna(
            0, "taken"
        )
        return usage_df.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: `shard`, `slot`, `source`, `epoch`, `doc_ids` and `words`.

        All are full length except the last block of an epoch and a source's final block.
        """
        texts_df, parts_col = self._with_parts(
            self.corpus.select("doc_id", "source", "text")
        )
        words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
        parts_df = texts_df.select(
            "doc_id", "source", inline(_fill_parts(col(parts_col), words))
        )
        sorted_parts = sort_array(collect_list(struct("start", "doc_id", "words")))
        group_keys = ["shard", "slot", "source", "epoch"]
        contents = col("parts.doc_id").alias("doc_ids"), flatten("parts.words").alias(
            "words"
        )
        return (
            parts_df.groupBy(*group_keys)
            .agg(sorted_parts.alias("parts"))
            .select(*group_keys, *contents)
        )

    def documents(self) -> DataFrame:
        """Return the mixture as corpus rows, one per document per epoch that samples from it.

        Text is unchanged if the epoch uses all of it, and otherwise trimmed to the sampled words.
        """
        df, parts_col = self._with_parts(self.corpus)
        spaced_words = regexp_extract_all(
            "text", lit(f"{_WORD_PATTERN}[{_WHITESPACE}]*"), 0
        )
        excerpt = array_join(
            flatten(_fill_parts(col(parts_col), spaced_words)["words"]), ""
        )
        num_sampled = aggregate(
            col(parts_col)["n_words"], lit(0), lambda acc, n: acc + n
        )
        text = when(num_sampled == col(parts_col)[0]["size"], col("text")).otherwise(
            excerpt
        )
        return df.withColumn("text", text).drop(parts_col)

    def _with_parts(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Join `df` to its pieces grouped by epoch; return the result and the array column name."""
        join_key = unique_column_name(df, "row_key")
        parts_col = unique_column_name(df, "parts")
        piece = struct(
            "first_word", "n_words", "shard", "slot", "epoch", "start", "size"
        )
        sorted_parts = sort_array(collect_list(piece)).alias(parts_col)
        parts_df = self.pieces.groupBy(*_POSITION_COLUMNS, "epoch").agg(sorted_parts)
        deduped_df = df.withColumn(join_key, _row_key(self.seed)).dropDuplicates(
            [join_key]
        )
        return (
            deduped_df.join(
                parts_df.select(col("row_key").alias(join_key), parts_col), join_key
            ).drop(join_key),
            parts_col,
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    scale: float = 1.0,
    max_epochs: float = 4,
    block_words: int = 1_024,
    shards: int = 16,
    seed: int = 0,
) -> Mixture:
    """Sample `scale` times the word count of `documents`, allocated across sources by `weights`.

    Each source is capped at `max_epochs` epochs; see `allocate_by_weight`. Targets are met to the
    nearest word, and the result is deterministic for a given seed regardless of partitioning.

    Words are split on ASCII whitespace; null or blank texts are never sampled. A null `source`
    uses the weight key `None`. Sources without a weight are excluded. Ids may be null or
    duplicated: every row is counted, but rows with the same id, source and text are all
    represented by one of them.
    """
    if min(block_words, shards) < 1 or min(scale, max_epochs, *weights.values()) < 0:
        raise ValueError(
            "blocks and shards must be positive, and no amount may be negative"
        )
    spark = documents.sparkSession
    layout_df = _compute_layout(documents, seed)
    streams_df = stored(
        layout_df.groupBy("stream").agg(F.sum("size").alias("source_size"))
    )
    weight_rows = [
        {"source": source, "weight": weight} for source, weight in weights.items()
    ]
    weights_df = literal_table(
        spark, weight_rows, "source string, weight double"
    ).select(_source_stream_id(), "weight")
    stream_rows = sorted(streams_df.join(broadcast(weights_df), "stream").collect())

    sizes = {row.stream: row.source_size for row in stream_rows}
    limits = {stream: Fraction(max_epochs) * size for stream, size in sizes.items()}
    total = (
        Fraction(scale) * streams_df.agg(zeroifnull(F.sum("source_size"))).first()[0]
    )
    targets = allocate_by_weight(
        total, {row.stream: row.weight for row in stream_rows}, limits
    )
    quotas = {
        key: min(round(target), math.floor(limits[key]))
        for key, target in targets.items()
    }
    slots_df = _assign_slots(spark, sizes, quotas, block_words, shards, seed)

    target_rows = [
        {"stream": stream, "target": float(target)}
        for stream, target in targets.items()
    ]
    targets_df = streams_df.join(
        literal_table(spark, target_rows, "stream long, target double"),
        "stream",
        "left",
    )
    enriched_df = layout_df.join(
        broadcast_if_small(stored(targets_df.fillna(0.0, "target"))), "stream"
    )
    return Mixture(
        documents, enriched_df, _build_pieces(layout_df, slots_df, block_words), seed
    )


def allocate_by_weight(
    total: Fraction | float, weights: Mapping, limits: Mapping
) -> dict:
    """Allocate `total` by weight, capping keys at their limits and redistributing the excess."""
    allocations = dict.fromkeys(weights, Fraction(0))
    active_weights = {
        key: Fraction(weight) for key, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for key in sorted(
        active_weights, key=lambda key: limits[key] / active_weights[key]
    ):
        allocations[key] = min(
            Fraction(limits[key]), remaining * active_weights[key] / remaining_weight
        )
        remaining = remaining - allocations[key]
        remaining_weight = remaining_weight - active_weights[key]
    return allocations


def draw_counts(draws: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Distribute each source's `draws` over equal-sized `shards`; return one count row per shard.

    A shard's counts are sampled from a multinomial weighted by the remaining draws. Any excess
    over a source's remainder is resampled, so randomness affects block placement but not totals.
    """
    rng = np.random.default_rng(seed)
    remaining = draws.copy()
    counts = np.zeros((shards, len(draws)), np.int64)
    for shard, row in enumerate(counts):
        num_slots = -(-remaining.sum() // (shards - shard))
        while unfilled := num_slots - row.sum():
            sampled = np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
            row += sampled
            remaining -= sampled
    return counts


def _source_stream_id() -> Column:
    """Hash each source, including null, to a numeric stream id."""
    return xxhash64(col("source").cast("string")).alias("stream")


def _row_key(seed: int) -> Column:
    rank = xxhash64(lit(seed), _source_stream_id(), "doc_id", "text")
    return struct(rank.alias("rank"), col("doc_id").alias("doc_id"))


def _compute_layout(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word count and start offset within its source.

    The prefix sum is split into enough key ranges for a single source to keep all tasks busy.
    """
    spark = documents.sparkSession
    range_bits = (
        _RANGES_PER_TASK * int(spark.conf.get(SHUFFLE_PARTITIONS))
    ).bit_length()
    word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    sizes_df = documents.select(
        "doc_id",
        "source",
        _source_stream_id(),
        _row_key(seed).alias("row_key"),
        word_count.alias("size"),
    )
    with workspace(spark, "mixing") as scratch_dir:
        layout_df = add_preceding_aggregates(
            stored(sizes_df, scratch_dir),
            ["stream"],
            ["row_key"],
            block=shiftright("row_key.rank", 64 - range_bits),
            bounded=True,
            start=(F.sum, col("size")),
        )
        return stored(layout_df.fillna(0, "start"))


def _assign_slots(
    spark: SparkSession,
    sizes: Mapping,
    quotas: Mapping,
    block_words: int,
    shards: int,
    seed: int,
) -> DataFrame:
    """Assign a source block, and the number of words to take from it, to every slot of every shard."""
    active_streams = [
        (stream, sizes[stream], quota) for stream, quota in quotas.items() if quota
    ]
    stream, size, quota = np.array(active_streams, np.int64).reshape(-1, 3).T
    num_blocks = -(-size // block_words)
    counts = draw_counts(
        quota // size * num_blocks - (-(quota % size) // block_words), shards, seed
    )
    shard_size = counts.sum(axis=1)
    cell_size = counts.ravel()
    shard_start = np.cumsum(shard_size) - shard_size
    cell_start = np.cumsum(cell_size) - cell_size
    draw_offsets = (np.cumsum(counts, axis=0) - counts).ravel()

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            global_slot = batch["id"].to_numpy()
            shard = np.searchsorted(shard_start, global_slot, "right") - 1
            slot = global_slot - shard_start[shard]
            position = shard_start[shard] + permute(
                slot, shard_size[shard], shard + seed * shards
            )
            cell = np.searchsorted(cell_start, position, "right") - 1
            source = cell % len(stream)
            epoch, index = np.divmod(
                draw_offsets[cell] + position - cell_start[cell], num_blocks[source]
            )
            # A source's partial block is outside the permutation range, so it is last in each epoch.
            block = permute(
                index, size[source] // block_words, (stream[source] ^ seed) + epoch
            )
            epoch_quota = np.minimum(size[source], quota[source] - epoch * size[source])
            num_words = np.minimum(block_words, epoch_quota - index * block_words)
            columns = [shard, slot, stream[source], epoch, block, num_words]
            yield pa.record_batch(
                columns, ["shard", "slot", "stream", "epoch", "block", "words"]
            )

    return spark.range(int(shard_size.sum())).mapInArrow(assign_blocks, _SLOTS_SCHEMA)


def _build_pieces(
    layout_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    block_ids = sequence(floor(start / block_words), floor((end - 1) / block_words))
    doc_blocks_df = layout_df.where(col("size") > 0).withColumn(
        "block", explode(block_ids)
    )
    block_start = col("block") * block_words
    first = greatest(start, block_start)
    stop = least(end, block_start + col("words"))
    span_cols = {
        "first_word": (first - start).cast("int"),
        "n_words": (stop - first).cast("int"),
    }
    # Force a sort-merge join: Spark estimates the slots' size from the input range and would
    # otherwise broadcast them.
    joined_df = doc_blocks_df.join(slots_df.hint("merge"), ["stream", "block"]).where(
        first < stop
    )
    return joined_df.withColumns(span_cols).drop("stream", "words")


def _fill_parts(parts: Column, words: Column) -> Column:
    """Add the matching slice of `words` to each of a document's `parts`."""

    def fill_parts(doc_words: Column) -> Column:
        def add_words(part: Column) -> Column:
            return part.withField(
                "words", F.slice(doc_words, part["first_word"] + 1, part["n_words"])
            )

        return transform(parts, add_words)

    return let(words, fill_parts)
