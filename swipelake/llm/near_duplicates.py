"""Near-duplicate document clustering with MinHash LSH banding.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match on an
entire band share a bucket. Two passes avoid materializing all candidate pairs of a bucket:

1. Compare each member with the bucket's minimum node ID. This takes linear time and connects
   almost all nodes, even in a very large cluster of near-duplicates.
2. If a bucket's other members still span multiple components, resolve it exactly by comparing
   the nodes outside its largest component with all the rest.

Both passes partition the comparisons into tiles of bounded size. Each tile checks signatures first,
and text is fetched only for candidates that pass. Edges are confirmed on the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from swipelake.llm.batches import batched_udf
from swipelake.llm.frames import (
    broadcast_if_small,
    adaptive_broadcast_conf,
    bloom_prefilter,
    totals,
    unique_column_name,
    anti_join_keys,
    workspace,
)
from swipelake.llm.minhash import MinHash
from swipelake.llm.stars import star_components
from swipelake.operators.skew import fits_broadcast
from swipelake.session import Setting
from swipelake.sources.scratch import stored

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = Setting("spark.swipelake.llm.tileShingles", 200_000)
# Fixed per-document overhead in a tile, measured in shingles.
_ROW_SHINGLES = 100
_SKETCH = "n_shingles long, digest binary, signature binary"
_MEMBERS = "array<struct<seeker boolean, node long, component long, signature binary>>"
_LINKS = "array<struct<node long, other long>>"


def near_duplicate_groups(
    documents: DataFrame, scheme: MinHash | None = None
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents`.

    `component_id` is the minimum ID in the connected component, and that document is `kept`.
    Null or blank texts have no shingles and never match. Rows with a null ID never match either;
    they are kept with a null component. Duplicate rows get the same result, and different texts
    that share an ID may merge their clusters. Only `doc_id` and `text` are read.
    """
    scheme = scheme or MinHash()
    spark = documents.sparkSession
    doc_id = col("doc_id")
    texts = documents.select(
        doc_id.cast("long").alias("node"), col("text").cast("binary")
    )
    with workspace(
        spark, "near-duplicates", adaptive_broadcast_conf(spark)
    ) as scratch_dir:
        sketch = batched_udf(scheme.sketch, _SKETCH)(col("text"))
        sketches = texts.select(col("node").alias("doc_id"), sketch.alias("sketch"))
        sketches = stored(sketches.select("doc_id", "sketch.*"), scratch_dir)
        nodes = stored(
            sketches.where(doc_id.isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("node")),
            scratch_dir,
        )
        labels = _LinkSearch(scheme, nodes, texts, scratch_dir).components()
        component = when(doc_id.isNotNull(), coalesce("component", doc_id))
        return stored(
            sketches.join(labels, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                doc_id.eqNullSafe(component).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash | None = None
) -> DataFrame:
    """Return the `documents` that `near_duplicate_groups` keeps, preserving all columns.

    Rows are also deduplicated on ID and text. All rows with a null ID are retained.
    """
    join_key = unique_column_name(documents, "listed")
    groups = near_duplicate_groups(documents, scheme).dropna(subset="doc_id")
    duplicate_ids = stored(
        groups.groupBy(col("doc_id").alias(join_key))
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .where(~col("kept") | (col("copies") > 1))
    )
    join_condition = col("doc_id") == col(join_key)
    unique_docs = anti_join_keys(
        documents, col("doc_id"), duplicate_ids.select(join_key)
    )
    repeated_ids = broadcast_if_small(duplicate_ids.where("kept").select(join_key))
    deduped_docs = documents.join(
        repeated_ids, join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduped_docs)


@dataclass(frozen=True)
class _LinkSearch:
    """Finds near-duplicate edges among `nodes`, each of which has a distinct shingle set."""

    scheme: MinHash
    nodes: DataFrame
    texts: DataFrame
    folder: str

    def components(self) -> DataFrame:
        """Return `(digest, component)` for each node."""
        followers = stored(self._followers(), self.folder)
        first_pass = star_components(
            self._links(_group_by_leader(followers)), self.folder
        )
        members = stored(
            _apply_merges(_init_components(followers), first_pass), self.folder
        )
        second_pass = star_components(
            self._links(_unresolved_members(members)), self.folder
        )
        labels = _apply_merges(
            _apply_merges(_init_components(self.nodes), first_pass), second_pass
        )
        return labels.select("digest", "component")

    def _followers(self) -> DataFrame:
        """Return `(bucket, leader, node)` for each bucket member except the leader (minimum ID)."""
        band_rows = self.scheme.band_rows
        band_starts = sequence(lit(1), lit(self.scheme.hashes), lit(band_rows))
        bucket = xxhash64("start", substring("signature", col("start"), band_rows))
        bands = self.nodes.withColumn("start", explode(band_starts))
        members = bands.select(bucket.alias("bucket"), "node")
        buckets = totals(members, "bucket", leader=F.min("node"), size=count("*"))
        shared_buckets = buckets.where(col("size") > 1).drop("size")
        return members.join(shared_buckets, "bucket").where(
            col("node") != col("leader")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Link components by comparing each `seeker` with the other nodes in its `home` group."""
        with_signatures = stored(
            candidates.join(self.nodes.drop("digest"), "node"), self.folder
        )
        verified = batched_udf(self.scheme.verify, _MEMBERS)(col("members"))
        matches = _collect_tiles(_assign_tiles(with_signatures)).select(
            "tile", inline(verified)
        )
        matches = stored(matches, self.folder)
        with_texts = matches.join(
            self._texts_of(matches.select("node").distinct()), "node"
        )
        confirmed_edges = batched_udf(self.scheme.confirm, _LINKS)(col("members"))
        return _collect_tiles(with_texts, "text").select(inline(confirmed_edges))

    def _texts_of(self, node_ids: DataFrame) -> DataFrame:
        """Filter texts to `node_ids` without a shuffle. The result may include false positives."""
        if fits_broadcast(node_ids):
            return self.texts.join(broadcast(node_ids), "node", "left_semi")
        return bloom_prefilter(self.texts, col("node"), node_ids)


def _init_components(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("component", col("node"))


def _apply_merges(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each `component` with the component it was merged into."""
    joined = nodes.join(merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _group_by_leader(followers: DataFrame) -> DataFrame:
    """Group each leader with its followers from all bands, marking only the leader as `seeker`."""
    endpoint = explode(array("leader", "node"))
    members = followers.select(
        col("leader").alias("home"), endpoint.alias("node")
    ).distinct()
    return _init_components(members).withColumn("seeker", col("node") == col("home"))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, keyed by the bucket's largest component (`home`).

    A cluster shares many buckets, so this key groups its nodes once instead of once per band.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.min(struct(-col("count"), "component"))["component"]
    buckets = totals(
        component_sizes, "bucket", home=largest_component, components=count("*")
    )
    unresolved = members.join(buckets.where(col("components") > 1), "bucket")
    candidates = unresolved.select("home", "node", "component").distinct()
    return candidates.withColumn("seeker", col("component") != col("home"))


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Partition each `home` group into a tile grid: `seeker` nodes by row, all nodes by column."""
    tile_size = TILE_SHINGLES.of(candidates.sparkSession)
    is_seeker = col("seeker")
    n_rows = col("rows")
    n_cols = col("columns")
    weight = least(col("n_shingles") + _ROW_SHINGLES, lit(tile_size))
    grids = totals(
        candidates,
        "home",
        rows=ceil(F.sum(when(is_seeker, weight)) / tile_size),
        columns=ceil(F.sum(weight) / tile_size),
    )
    row_start = pmod(xxhash64("node"), n_rows) * n_cols
    row_end = row_start + n_cols - 1
    column_cells = sequence(pmod(xxhash64("node"), n_cols), n_rows * n_cols - 1, n_cols)
    row_cells = when(is_seeker, sequence(row_start, row_end)).otherwise(array())
    return (
        candidates.join(grids, "home")
        .withColumn("cell", explode(array_union(column_cells, row_cells)))
        .withColumn("seeker", is_seeker & col("cell").between(row_start, row_end))
        # With two separate keys, Spark could reuse the join's partitioning: one task per `home`.
        .withColumn("tile", struct("home", "cell"))
    )


def _collect_tiles(tiled: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per tile with its distinct `members`, `seeker` nodes first."""
    member = struct("seeker", "node", "component", "signature", *extra_columns)
    members = sort_array(collect_set(member), asc=False)
    return tiled.groupBy("tile").agg(members.alias("members"))
