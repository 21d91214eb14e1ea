"""Tests comparing reports with their reference SQL, plus end-to-end pipeline tests."""

import duckdb
import pytest

import corpus_pipeline
from tallytree.llm import queries, queries_sql
from tallytree.llm.steps import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df, generate_text

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


@pytest.mark.parametrize("name", ["nearest_embeddings", "repeated_passages"])
def test_report_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = connection.execute(getattr(queries_sql, name.upper())).fetchall()
    actual = getattr(queries, name)(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_each_pipeline_stage_produces_expected_output(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 30_000)
    footer = generate_text(3, 10)
    rewrapped = "\n".join(
        " ".join(first.split()[i : i + 10]) for i in range(0, 200, 10)
    )
    texts = [
        f"{first}\n{footer}",
        f"{second}\n{footer}",
        first,
        rewrapped,
        "short",
        "",
        None,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = create_corpus_df(
        spark,
        [*rows, rows[1], (None, generate_text(4, 60), "en", None, 1)],
        EXTRA_COLUMNS_DDL,
    )
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.orderBy("doc_id").collect())
    ids = [[row.doc_id for row in result] for result in results]
    assert ids[:3] == [[None, 0, 1, 1, 2, 3], [None, 0, 1, 1, 3], [None, 0, 1]]
    assert set(ids[3]) == {None, 0, 1} and ids[4] == ids[3]
    assert (results[2][2].text, results[2][2].n_chars) == (second, len(second))
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in results[4]
    )
    assert all(row[name] == name for row in results[4] for name in CONFLICTING_COLUMNS)


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_corpus_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
