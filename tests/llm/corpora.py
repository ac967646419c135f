"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "_key _part _listed _digest _found _row_key _parts _group node component digest size start"
    " words score stream window hash count odd.name"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def as_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(as_table(rows))


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def write_folder(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the physical plan of `df`."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    names = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            names |= {column.name() for column in to_list(node.output())}
        is_adaptive = node.nodeName() == "AdaptiveSparkPlan"
        nodes += [node.initialPlan()] if is_adaptive else to_list(node.children())
    return names


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Two\x0bwords",
    "two words",
    "ÉCOLE İstanbul K 😀 a b",
    "école istanbul k 😀 a b",
    "again " * 300,
    random_text(99, 60_000),
]
