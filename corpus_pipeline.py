"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents`,
`labels` and `benchmark`. Every stage preserves its input columns, and the last stage adds two.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from swipelake.llm.decontamination import drop_contaminated
from swipelake.llm.near_duplicates import drop_near_duplicates
from swipelake.llm.queries import SHARDS, read_table, standard_mixture
from swipelake.llm.sharding import assign_shards
from swipelake.llm.toxicity import drop_toxic, train_toxicity
from swipelake.session import build_session
from swipelake.sources.scratch import confined_scratch, scratch_root, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Rows are scored independently. Null or blank text is scored as having no toxicity signal.
    """
    model = train_toxicity(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Exact duplicate rows are kept once. Rows with blank text or a null id pass through unchanged.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from the benchmark, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per sampled document and epoch.

    `text` holds only the sampled words and `n_chars` is recomputed. Blank documents are dropped.
    """
    mixed = standard_mixture(docs).documents()
    return mixed.withColumn("n_chars", length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, balancing shards by size in bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    output_root = scratch_root(spark)
    *upstream_stages, (_, final_stage) = STAGES
    with confined_scratch(spark):
        for _, stage in upstream_stages:
            docs = stored(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), output_root)


def main() -> None:
    parser = ArgumentParser(
        description="Turn a table of documents into training shards."
    )
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one folder for each shard"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with confined_scratch(spark):
        shards = run(spark, args.data).sortWithinPartitions("shard", "slot")
        shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
