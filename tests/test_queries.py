"""Every named query that has reference SQL returns exactly the same rows as that SQL."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tallytree.plans.catalog import get_named_queries
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

# Queries with a step that could fail on empty input: a loop, a model fit or a file listing.
EMPTY_INPUT_QUERIES = [
    *(name for name in QUERIES if name not in QUERIES_WITH_SQL),
    *(name for name in QUERIES if name.startswith("stream_")),
    "billing_ingest",
    "commitment_plan",
    "daily_cost_merge",
    "dormant_projects",
    "filter_under_ancestor",
    "hierarchy_refresh",
    "label_update",
    "label_validation_summary",
    "linked_billing_accounts",
    "load_ndjson",
    "member_cells_load",
    "project_id_corrections",
    "total_cost",
]


def assert_scalable(df):
    assert not UNSCALABLE_OPERATORS.findall(
        df._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.fixture
def checked_writes(monkeypatch):
    """Also check the plan of every written DataFrame, since writes trigger a job's computation."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)


def check_empty(spark, data_dir, name):
    if name in QUERIES_WITH_SQL:
        check(spark, data_dir, name)
    else:
        header_row_count = 4 if name == "write_validation_report" else 0
        assert len(QUERIES[name](spark, data_dir).collect()) == header_row_count


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_realistic_tables(spark, small_dir, checked_writes, side_by_side, name):
    side_by_side(partial(check, spark, small_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_edge_cases_with_shuffled_joins(
    spark, awkward_dir, no_broadcast, side_by_side, name
):
    side_by_side(partial(check, spark, awkward_dir))


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_on_empty_tables(spark, empty_dir, side_by_side, name):
    side_by_side(partial(check_empty, spark, empty_dir))
