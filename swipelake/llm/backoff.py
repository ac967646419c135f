"""Language model scoring with stupid backoff (Brants et al., 2007), implemented as joins.

The model is never loaded into a single process. For each order, the documents' n-grams are
exploded, hash-partitioned and joined to the matching partition of the count table. The counts are
then joined back to the documents and the scores are summed per document.

One row per n-gram would add overhead several times the size of its 8-byte hash, so documents are
grouped into chunks, and each row holds the distinct n-grams of one chunk for one partition. A chunk
emits each n-gram once, regardless of its frequency. If even one row per chunk would overload a
task, the chunks are salted, and both the aggregation and the join run in two stages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from swipelake.llm.batches import use_small_batches
from swipelake.llm.frames import workspace
from swipelake.llm.hashing import ngram_hashes, word_hashes
from swipelake.session import Setting, planned_cores
from swipelake.sources.scratch import stored

BACKOFF = 0.4
# Target words per chunk, and the approximate maximum number of n-grams per count table partition.
CHUNK_WORDS = Setting("spark.swipelake.llm.chunkWords", 400_000)

_CHUNK_SCHEMA = "doc_ids array<long>, words long, lines binary"
_NGRAMS_SCHEMA = "partition long, chunk long, grams array<long>, counts array<int>"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_known long, n_matched long, log_score double"
)
# A materialized row can reach a megabyte, and Spark reads 4,096 rows per batch by default.
_WIDE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}
_WHOLE = ["partition"]
_SALTED = ["partition", "salt"]


@dataclass(frozen=True)
class NgramCounts:
    """N-gram count tables, one per order starting at unigrams, for a corpus of `words` words.

    The 64-bit hash space is split into `partitions` ranges. Each table has one row per range,
    containing its sorted `grams` and their `counts`.
    """

    tables: list[DataFrame]
    partitions: int
    words: int


def count_ngrams(corpus: DataFrame, order: int = 3) -> NgramCounts:
    """Count all n-grams of up to `order` words. N-grams never cross document boundaries.

    Text is split on ASCII whitespace, and A-Z are lowercased. Duplicate rows are counted too.
    """
    with workspace(corpus.sparkSession, "ngrams", _WIDE_ROW_CONF) as temp_dir:
        chunks = stored(_chunk_documents(corpus), temp_dir)
        total_words, partitions = _measure_corpus(chunks)
        tables = [
            stored(_PartitionedNgrams(chunks, n, partitions).counted())
            for n in _ngram_orders(order)
        ]
    return NgramCounts(tables, partitions, total_words)


def score_documents(
    documents: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row of `documents` using the n-gram `counts` of another corpus.

    A word's score is the relative frequency of its longest known n-gram, multiplied by `backoff`
    for each dropped context word. An out-of-vocabulary word backs off once more, to a count of one.

    Returns `doc_id`, `n_words`, `n_known` (in-vocabulary words), `n_matched` (highest-order n-grams
    found in the corpus), `log_score` (sum of natural log scores) and `perplexity`. Null or blank
    text has a `log_score` of 0 and a null perplexity. Null and duplicate IDs are passed through
    unchanged, and other columns are not read.
    """
    with workspace(documents.sparkSession, "backoff", _WIDE_ROW_CONF) as temp_dir:
        chunks = stored(_chunk_documents(documents), temp_dir)
        counts_by_order = [
            stored(
                _PartitionedNgrams(chunks, n, counts.partitions).joined(table), temp_dir
            )
            for n, table in enumerate(counts.tables, start=1)
        ]
        return stored(
            _score_chunks(
                chunks, counts_by_order, counts.words, backoff, leave_out=False
            )
        )


def score_leave_one_out(
    corpus: DataFrame, order: int = 3, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row like `score_documents`, using the n-gram counts of all other rows.

    If its own counts were included, a document would never back off. Duplicates still inflate each
    other's scores, so deduplicate first to avoid that.
    """
    with workspace(corpus.sparkSession, "backoff", _WIDE_ROW_CONF) as temp_dir:
        chunks = stored(_chunk_documents(corpus), temp_dir)
        total_words, partitions = _measure_corpus(chunks)
        counts_by_order = []
        for n in _ngram_orders(order):
            ngrams = _PartitionedNgrams(chunks, n, partitions)
            # Prune singleton n-grams, since they cannot occur in any other document.
            counts_by_order.append(
                stored(ngrams.joined(ngrams.counted(min_count=2)), temp_dir)
            )
        return stored(
            _score_chunks(chunks, counts_by_order, total_words, backoff, leave_out=True)
        )


def _ngram_orders(order: int) -> range:
    if order < 1:
        raise ValueError("the order must be at least 1")
    return range(1, order + 1)


def _chunk_documents(documents: DataFrame) -> DataFrame:
    """Pack adjacent documents into chunk rows, one line per document. Materialize the result."""
    use_small_batches(documents.sparkSession)
    chunk_size = CHUNK_WORDS.of(documents.sparkSession)

    def build_chunk(
        doc_ids: list[int | None], lines: list[bytes], word_count: int
    ) -> pa.RecordBatch:
        id_array = pa.array([doc_ids], pa.list_(pa.int64()))
        compressed = zstandard.compress(b"\n".join(lines))
        return pa.record_batch(
            {"doc_ids": id_array, "words": [word_count], "lines": [compressed]}
        )

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lines, word_count = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                words = (text.as_py() or b"").split()
                doc_ids.append(doc_id.as_py())
                lines.append(b" ".join(words))
                word_count += len(words)
                if word_count + len(doc_ids) >= chunk_size:
                    yield build_chunk(doc_ids, lines, word_count)
                    doc_ids, lines, word_count = [], [], 0
        if doc_ids:
            yield build_chunk(doc_ids, lines, word_count)

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.mapInArrow(generate_chunks, _CHUNK_SCHEMA).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _measure_corpus(chunks: DataFrame) -> tuple[int, int]:
    """Return the corpus word count and the number of partitions for its count tables."""
    spark = chunks.sparkSession
    total_words = chunks.agg(zeroifnull(F.sum("words"))).first()[0]
    return total_words, max(
        planned_cores(spark), math.ceil(total_words / CHUNK_WORDS.of(spark))
    )


class _PartitionedNgrams:
    """The n-grams of `chunks`, shuffled once for both the aggregation and the join.

    A frequent word sends one row from every chunk to its partition. To limit skew, each salt covers
    about `CHUNK_WORDS` chunks, and rows are pre-aggregated by salt before the per-partition stage.
    """

    def __init__(self, chunks: DataFrame, n: int, partitions: int):
        num_salts = math.ceil(chunks.count() / CHUNK_WORDS.of(chunks.sparkSession))
        ngrams = _explode_ngrams(chunks, n, partitions)
        self._is_salted = num_salts > 1
        if self._is_salted:
            salt = pmod(xxhash64("chunk"), lit(num_salts))
            self._rows = ngrams.withColumn("salt", salt).repartition(*_SALTED)
            self._combined = _aggregate_counts(self._rows, _SALTED)
        else:
            self._rows = self._combined = ngrams.repartition(*_WHOLE)

    def counted(self, min_count: int = 1) -> DataFrame:
        """Build the count table by summing each n-gram's counts across all chunks."""
        return _aggregate_counts(self._combined, _WHOLE, min_count)

    def joined(self, count_table: DataFrame) -> DataFrame:
        """Look up each chunk's n-grams in `count_table`, returning `(partition, chunk, counts)`."""
        if not self._is_salted:
            return _join_counts(self._rows, count_table, _WHOLE, ["partition", "chunk"])
        salted_counts = _join_counts(
            self._combined, count_table, _WHOLE, [*_SALTED, "grams"]
        )
        return _join_counts(self._rows, salted_counts, _SALTED, ["partition", "chunk"])


def _explode_ngrams(chunks: DataFrame, n: int, partitions: int) -> DataFrame:
    """Return each chunk's distinct n-grams and their counts, one row per hash range."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, lines in zip(*batch.columns, strict=True):
                ngrams, counts = np.unique(
                    _ChunkWords(lines.as_py()).grams(n), return_counts=True
                )
                partition_ids = (((ngrams >> 32) + 2**31) * partitions) >> 32
                distinct_partitions, offsets = np.unique(
                    partition_ids, return_index=True
                )
                yield pa.record_batch(
                    {
                        "partition": distinct_partitions,
                        "chunk": np.full(len(distinct_partitions), chunk_id.as_py()),
                        "grams": _to_list_array(ngrams, offsets),
                        "counts": _to_list_array(counts.astype(np.int32), offsets),
                    }
                )

    return chunks.select("chunk", "lines").mapInArrow(explode_batches, _NGRAMS_SCHEMA)


def _aggregate_counts(
    ngrams: DataFrame, group_keys: list[str], min_count: int = 1
) -> DataFrame:
    """Return one row per group with its sorted `grams` and their summed `counts`."""

    def sum_counts(group: pa.Table) -> pa.Table:
        distinct, inverse = np.unique(
            _flatten_to_numpy(group["grams"]), return_inverse=True
        )
        counts = np.bincount(inverse, _flatten_to_numpy(group["counts"])).astype(
            np.int64
        )
        mask = counts >= min_count
        arrays = {
            "grams": _to_list_array(distinct[mask], [0]),
            "counts": _to_list_array(counts[mask], [0]),
        }
        return pa.table({key: group[key][:1] for key in group_keys} | arrays)

    return ngrams.groupBy(*group_keys).applyInArrow(
        sum_counts, _schema_with_arrays(ngrams, group_keys, "grams", "counts")
    )


def _join_counts(
    ngrams: DataFrame,
    count_table: DataFrame,
    join_keys: list[str],
    keep_cols: list[str],
) -> DataFrame:
    """Left join each row's n-grams to `count_table` by group. Unmatched n-grams count as 0."""

    def lookup_counts(left: pa.Table, right: pa.Table) -> pa.Table:
        left_hashes = _flatten_to_numpy(left["grams"])
        right_hashes = _flatten_to_numpy(right["grams"])
        positions = np.searchsorted(right_hashes, left_hashes)
        is_match = np.append(right_hashes, 0)[positions] == left_hashes
        counts = np.append(_flatten_to_numpy(right["counts"]), 0)[positions] * is_match
        lengths = left["grams"].combine_chunks().value_lengths().to_numpy()
        counts_array = _to_list_array(counts, np.cumsum(lengths) - lengths)
        return left.select(keep_cols).append_column("counts", counts_array)

    cogrouped = ngrams.groupBy(*join_keys).cogroup(count_table.groupBy(*join_keys))
    return cogrouped.applyInArrow(
        lookup_counts, _schema_with_arrays(ngrams, keep_cols, "counts")
    )


def _schema_with_arrays(
    df: DataFrame, keep_cols: list[str], *array_cols: str
) -> StructType:
    array_fields = [StructField(name, ArrayType(LongType())) for name in array_cols]
    return StructType([df.schema[name] for name in keep_cols] + array_fields)


def _score_chunks(
    chunks: DataFrame,
    counts_by_order: list[DataFrame],
    corpus_words: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    """Cogroup each chunk with its n-gram counts for every order and score its documents."""
    order = len(counts_by_order)

    def score_chunk(chunk: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        words = _ChunkWords(chunk["lines"][0].as_py())
        context_counts = (corpus_words - leave_out * words.lengths)[words.document]
        scores = -np.log(np.maximum(context_counts, 1))
        match_counts = []
        orders = chunk_counts["n"].to_numpy()
        sort_indices = np.argsort(chunk_counts["partition"].to_numpy())
        for n in range(1, order + 1):
            ends = words.ends(n)
            ngram_ids = np.unique(words.grams(n), return_inverse=True)[1]
            counts = _flatten_to_numpy(
                chunk_counts["counts"].take(sort_indices[orders[sort_indices] == n])
            )[ngram_ids]
            if leave_out:
                counts -= _in_document_counts(ngram_ids, words.document[ends])
            match_ends = ends[counts > 0]
            counts = counts[counts > 0]
            scores[ends] += math.log(backoff)
            scores[match_ends] = np.log(
                counts / np.maximum(context_counts[match_ends], counts)
            )
            context_counts = np.zeros(len(scores) + 1, np.int64)
            context_counts[match_ends + 1] = counts
            match_counts.append(
                np.bincount(words.document[match_ends], minlength=len(words.lengths))
            )
        return pa.table(
            {
                "doc_id": chunk["doc_ids"][0].values,
                "n_words": words.lengths,
                "n_known": match_counts[0],
                "n_matched": match_counts[-1],
                "log_score": np.bincount(
                    words.document, scores, len(words.lengths)
                ).astype(float),
            }
        )

    tagged_counts = (
        df.withColumn("n", lit(n)) for n, df in enumerate(counts_by_order, start=1)
    )
    cogrouped = chunks.groupBy("chunk").cogroup(
        reduce(DataFrame.union, tagged_counts).groupBy("chunk")
    )
    perplexity = exp(-try_divide("log_score", "n_words"))
    return cogrouped.applyInArrow(score_chunk, _SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


class _ChunkWords:
    """A chunk's word hashes as a flat array, with the `document` index of each word."""

    def __init__(self, lines: bytes):
        documents = [
            word_hashes(line) for line in zstandard.decompress(lines).split(b"\n")
        ]
        self.hashes = np.concatenate(documents)
        self.lengths = np.array([len(words) for words in documents])
        self.document = np.repeat(
            np.arange(len(documents), dtype=np.int32), self.lengths
        )

    def ends(self, n: int) -> np.ndarray:
        """Return the position of the last word of each n-gram that fits within one document."""
        end_documents = self.document[n - 1 :]
        return np.flatnonzero(end_documents == self.document[: len(end_documents)]) + (
            n - 1
        )

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position in `ends`."""
        return ngram_hashes(self.hashes, n)[self.ends(n) - (n - 1)].view(np.int64)


def _in_document_counts(ngram_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return each n-gram's frequency within its own document. `doc_indices` must be sorted."""
    # Packing the position into the low bits and sorting is several times faster than `argsort`.
    packed = np.sort((ngram_ids << 32) | np.arange(len(ngram_ids)))
    positions = packed & 0xFFFFFFFF
    boundaries = np.diff(packed >> 32, prepend=-1) | np.diff(
        doc_indices[positions], prepend=-1
    )
    run_lengths = np.diff(np.flatnonzero(boundaries), append=len(ngram_ids))
    counts = np.empty_like(ngram_ids)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _to_list_array(values: np.ndarray, offsets) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy()
