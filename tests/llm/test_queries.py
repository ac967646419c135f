import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swipelake.llm import queries
from tests.llm import corpora

WITH_SQL = ["near_duplicates", "language_model_scores", "benchmark_overlap"]
WITHOUT_SQL = [
    "page_texts",
    "shard_assignments",
    "toxicity_scores",
    "license_notices",
    "source_mixture",
    "personal_data_spans",
]


@pytest.fixture(scope="module")
def odd_sample(sample_dir):
    """Return the sample documents and benchmark tables with edge-case texts appended."""
    tables = {}
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        table = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=[id_column, "text"]
        )
        edge_cases = [
            {id_column: -1 - i, "text": text}
            for i, text in enumerate(corpora.EDGE_CASE_TEXTS[:-1])
        ]
        tables[name] = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
    return tables


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, tmp_path, odd_sample, name):
    actual = getattr(queries, name)(
        spark, corpora.write_folder(tmp_path, **odd_sample)
    ).toArrow()
    with duckdb.connect() as conn:
        for table_name, table in odd_sample.items():
            conn.register(table_name, table)
        expected = pa.table(conn.sql(getattr(queries, f"{name.upper()}_SQL")))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_col, expected_col in zip(
        actual.sort_by("doc_id"), expected.sort_by("doc_id"), strict=True
    ):
        is_exact = not pa.types.is_floating(expected_col.type)
        assert (
            actual_col == expected_col
            if is_exact
            else actual_col.to_pylist() == pytest.approx(expected_col.to_pylist())
        )


@pytest.mark.parametrize("name", WITH_SQL + WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, sample_dir, name):
    tables = {
        table_name: pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table()
        for table_name in ("documents", "pages", "labels", "benchmark")
    }
    assert (
        getattr(queries, name)(
            spark, corpora.write_folder(tmp_path, **tables)
        ).collect()
        == []
    )
