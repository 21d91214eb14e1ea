"""Tests comparing sketch estimates with exact values and the audit sample with its population."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallytree.operators import sampling, sketches
from tallytree.plans import billing as billing_plans
from tallytree.plans import members as member_plans
from tallytree.plans.common_sql import BILLED_CTE, MEMBER_CTES
from tallytree.sources.inputs import load
from tests.builders import to_multiset
from tests.comparison import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query):
    """Run a DuckDB query and return its last column keyed by a tuple of the other columns."""
    with connect_duckdb(data_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(query).fetchall()}


def test_approx_quantiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    query = "SELECT service.id, currency, list(cost ORDER BY cost) FROM billing GROUP BY ALL"
    costs_by_group = query_exact_values(data_dir, query)
    rows = billing_plans.approx_cost_quantiles(spark, data_dir).collect()
    assert len(rows) == len(costs_by_group)
    for row in rows:
        costs = costs_by_group[row.service_id, row.currency]
        assert (row.row_count, row.min_cost, row.max_cost) == (
            len(costs),
            costs[0],
            costs[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(costs, row[name]) + 1
            max_rank = bisect_right(costs, row[name])
            tolerance = 0.002 * len(costs) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )


def test_project_estimates_are_close_to_exact_distinct_counts(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""WITH {BILLED_CTE} SELECT id, usage_month, count(DISTINCT projectid)
        FROM (SELECT *, unnest(ids) AS id FROM billed WHERE projectid IS NOT NULL)
        GROUP BY id, ROLLUP (usage_month)""",
    )
    rows = billing_plans.approx_projects_per_ancestor(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for ancestor, month, estimate in rows:
        count = exact_counts[ancestor, month]
        assert estimate >= 1 and abs(estimate - count) <= max(0.05 * count, 1)


def test_frequent_labels_include_all_heavy_hitters_and_exclude_rare_labels(
    spark, data_dir
):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT pair.key, pair.value, count(DISTINCT row_id)
        FROM (SELECT row_id, unnest(labels) AS pair
            FROM (SELECT *, row_number() OVER () AS row_id FROM billing))
        WHERE pair.key IS NOT NULL AND pair.value IS NOT NULL GROUP BY ALL""",
    )
    total = load(spark, data_dir, "billing").count()
    rows = billing_plans.approx_frequent_labels(spark, data_dir).collect()
    frequent_labels = {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_labels <= {row[:2] for row in rows}
    for key, value, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[key, value] >= 0.004 * total
        assert abs(estimate - exact_counts[key, value]) <= 0.001 * total


def test_model_overlap_estimates_are_close_to_exact_counts(spark, data_dir):
    query = f"WITH {MEMBER_CTES} SELECT modelcode, list(id_no) FROM latest GROUP BY ALL"
    ids_by_model = query_exact_values(data_dir, query)
    members = {model: set(ids) for (model,), ids in ids_by_model.items()}
    rows = member_plans.approx_model_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(members), 2))
    for model_a, model_b, union_estimate, intersection_estimate in rows:
        union_size = len(members[model_a] | members[model_b])
        intersection_size = len(members[model_a] & members[model_b])
        assert (
            max(
                abs(union_estimate - union_size),
                abs(intersection_estimate - intersection_size),
            )
            <= 0.05 * union_size + 1
        )


def test_model_overlap_stays_accurate_beyond_sketch_capacity(spark):
    scores_df = spark.range(600_000).select(
        (F.col("id") % 500_000).cast("string").alias("id_no"),
        F.when(F.col("id") < 300_000, "a").otherwise("b").alias("modelcode"),
        F.lit("1").alias("r_bb"),
    )
    row = sketches.estimate_model_overlap(scores_df).first()
    estimates = (row.union_estimate, row.shared_estimate)
    assert estimates == pytest.approx((500_000, 100_000), abs=25_000)


def test_model_overlap_scales_to_thousands_of_models(spark):
    scores_df = spark.range(2001).selectExpr(
        "'m' AS id_no", "string(id) AS modelcode", "'1' AS r_bb"
    )
    pairs_df = sketches.estimate_model_overlap(scores_df)
    assert pairs_df.count() == 2001 * 2000 // 2
    assert to_multiset(pairs_df.where("model_a = '998'")) == to_multiset(
        [("998", "999", 1, 1)]
    )


def test_audit_sample_is_unbiased_subset_with_correct_weights(spark, data_dir):
    charges_by_account = query_exact_values(
        data_dir,
        """SELECT billing_account_id, list((project.id, sku.id, usage_start_time, cost, currency))
        FROM billing GROUP BY ALL""",
    )
    rows = billing_plans.billing_audit_sample(spark, data_dir).collect()
    expected_sizes = {
        account: min(len(charges), 20)
        for account, charges in charges_by_account.items()
    }
    assert to_multiset(row[:1] for row in rows) == expected_sizes
    population = to_multiset(
        account + row
        for account, charges in charges_by_account.items()
        for row in charges
    )
    assert to_multiset(row[:6] for row in rows) <= population
    for row in rows:
        size = len(charges_by_account[row[:1]])
        assert (row.account_rows, row.weight) == (size, size / min(size, 20))
    for column_index in (2, 3):
        sorted_values = {
            key: sorted(row[column_index] for row in charges)
            for key, charges in charges_by_account.items()
        }
        ranks = []
        for row in rows:
            values = sorted_values[row[:1]]
            value = row[column_index + 1]
            midrank = (bisect_left(values, value) + bisect_right(values, value)) / 2
            ranks.append(midrank / len(values))
        assert abs(mean(ranks) - 0.5) <= 1.5 / len(rows) ** 0.5


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    billing_df = load(spark, awkward_dir, "billing")
    sample = to_multiset(sampling.draw_audit_sample(billing_df))
    assert sample == to_multiset(sampling.draw_audit_sample(billing_df.repartition(5)))
    assert sample != to_multiset(sampling.draw_audit_sample(billing_df, seed=2))


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    position = F.col("id") % 90
    population_df = spark.range(90 * 2000).select(
        F.floor(F.col("id") / 90).alias("group"),
        F.greatest(position - 29, F.lit(0)).alias("value"),
    )
    sample_df = sampling.sample_per_group(population_df, ["group"], size=9, seed=1)
    duplicate_counts_df = sample_df.groupBy("group").agg(
        F.count_if(F.col("value") == 0).alias("copies")
    )
    # Sampling 9 of 90 rows, 30 of which are duplicates, gives a hypergeometric duplicate count.
    expected = (3, 9 * (1 / 3) * (2 / 3) * (81 / 89))
    actual = duplicate_counts_df.agg(F.avg("copies"), F.variance("copies")).first()
    assert tuple(actual) == pytest.approx(expected, abs=0.15)
