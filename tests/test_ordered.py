"""Block-partitioned operators match a single sequential pass over the sorted rows."""

from datetime import timedelta
from functools import partial
from itertools import accumulate, count

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallytree.operators import joins, ordered
from tests.builders import NOON, to_multiset, create_df, sum_plan_metric


def block_id_column(block_size):
    return F.floor(F.col("position") / block_size)


@given(st.text("ab", min_size=20, max_size=60), st.integers(1, 7))
@example("aaaabbbbbbbbabababaa", 4)
def test_runs_start_where_the_value_changes(spark, values, block_size):
    rows = [(None, *entry) for entry in enumerate(values)]
    df = create_df(spark, "key int, position int, value string", rows)
    starts_df = ordered.find_run_starts(
        df, ["key"], ["position"], "value", block_id_column(block_size)
    )
    adjacent_pairs = enumerate(zip([None, *values], values))
    expected = [
        (position, previous)
        for position, (previous, value) in adjacent_pairs
        if previous != value
    ]
    assert to_multiset(starts_df, "position", "previous") == to_multiset(expected)


def test_run_starts_avoid_skew_when_value_changes_on_every_row(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(20_000).selectExpr(
        "id % 1 AS key", "id AS position", "id % 2 AS value"
    )
    starts_df = ordered.find_run_starts(
        df, ["key"], ["position"], "value", block_id_column(100)
    )
    partition_sizes = [
        size for _, size in starts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


@given(st.sets(st.integers(0, 99), min_size=1, max_size=40), st.integers(1, 20))
def test_row_number_and_lead_span_blocks_and_gaps(spark, positions, block_size):
    rows = [(key, position) for key in (1, None) for position in positions]
    df = create_df(spark, "key int, position int", rows)
    result_df = ordered.with_row_number_and_lead(
        df, ["key"], "position", block_id_column(block_size)
    )
    sorted_positions = sorted(positions)
    expected = list(zip(count(1), sorted_positions, [*sorted_positions[1:], None]))
    assert to_multiset(result_df, "place", "position", "next") == to_multiset(
        expected * 2
    )


@given(st.lists(st.integers(0, 9), min_size=10, max_size=40), st.integers(1, 7))
def test_preceding_totals_are_running_sums(spark, amounts, block_size):
    rows = [(key, *entry) for key in (1, None) for entry in enumerate(amounts)]
    df = create_df(spark, "key int, position int, amount int", rows)
    order = F.asc("position")
    result_df = ordered.with_preceding_total(
        df, ["key"], order, "amount", block_id_column(block_size)
    )
    running_totals = accumulate(amounts[:-1], initial=0)
    expected = [
        (position, preceding, sum(amounts))
        for position, preceding in enumerate(running_totals)
    ]
    assert to_multiset(result_df, "position", "preceding", "total") == to_multiset(
        expected * 2
    )


@pytest.fixture(params=[0.0, 1.0], ids=["whole", "by_day"])
def either_merge(request, monkeypatch):
    """Cover both merge paths by treating a small table's keys as regular keys, then as hot keys."""
    patched_hot_key_shares = partial(joins.hot_key_shares, fraction=request.param)
    monkeypatch.setattr(ordered, "hot_key_shares", patched_hot_key_shares)


@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(1, 30)), min_size=10, max_size=40
    )
)
@example([(0, 100), (30, 1), (60, 1), (100, 1), (102, 1), (102, 1)])
def test_merge_intervals_matches_sweep_line_reference(spark, either_merge, spans):
    intervals = sorted(
        (NOON + timedelta(hours=start), NOON + timedelta(hours=start + length))
        for start, length in spans
    )
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][1]:
            expected[-1] = (
                expected[-1][0],
                max(end, expected[-1][1]),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    schema = "key int, start timestamp_ntz, end timestamp_ntz, size int"
    df = create_df(spark, schema, [(1, *interval, 1) for interval in intervals])
    merged_df = ordered.merge_intervals(df, ["key"], "start", "end", ["size"])
    assert to_multiset(merged_df, "start", "end", "size") == to_multiset(expected)


def test_merge_intervals_handles_null_keys_and_duplicates(spark, either_merge):
    def make_interval(key, start_hour, end_hour, size=1):
        return (
            key,
            NOON + timedelta(hours=start_hour),
            NOON + timedelta(hours=end_hour),
            size,
        )

    spans = [(0, 30), (0, 30), (20, 21), (30, 31), (40, 40)]
    schema = "key int, start timestamp_ntz, end timestamp_ntz, size int"
    df = create_df(
        spark,
        schema,
        [make_interval(key, *span) for key in (1, None) for span in spans],
    )
    expected = [
        make_interval(key, *span)
        for key in (1, None)
        for span in [(0, 31, 4), (40, 40, 1)]
    ]
    assert to_multiset(
        ordered.merge_intervals(df, ["key"], "start", "end", ["size"])
    ) == to_multiset(expected)
    assert ordered.merge_intervals(
        df.limit(0), ["key"], "start", "end", ["size"]
    ).isEmpty()


@pytest.mark.parametrize(("hot_rows", "most_shuffled"), [(0, 50_000), (10_000, 80_000)])
def test_merge_intervals_reshuffles_only_hot_keys(spark, hot_rows, most_shuffled):
    df = spark.range(50_000, numPartitions=4).selectExpr(
        f"if(id < {hot_rows}, NULL, id % 1000) AS key",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2019-05-01') AS start",
        "timestampadd(MINUTE, id + 1, TIMESTAMP_NTZ '2019-05-01') AS end",
        "1 AS size",
    )
    merged_df = ordered.merge_intervals(df, ["key"], "start", "end", ["size"])
    assert (
        sum_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten") <= most_shuffled
    )
    expected_hot_sizes = {(hot_rows,): 1} if hot_rows else {}
    assert (
        to_multiset(merged_df, "size") == {(1,): 50_000 - hot_rows} | expected_hot_sizes
    )
