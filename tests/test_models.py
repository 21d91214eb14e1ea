"""Tests for model reproducibility and accuracy on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.jobs import labels as label_jobs
from tallytree.models import anomalies, completion, environments, forecast, peers
from tallytree.operators import label_merge, label_requests, offers
from tallytree.sources.inputs import load
from tallytree.sources.sheets import read_sheet
from tests.builders import NOON, to_multiset, billing, charge, create_df, stored_row

END_OF_MAY = date(2019, 5, 31)


def predict_scores(scores_df):
    """Return predicted scores as a pandas DataFrame indexed by member and model."""
    predictions = completion.impute_scores(scores_df).toPandas()
    return predictions.set_index(["id_no", "modelcode"]).sort_index()


def test_forecast_beats_mean_baseline_without_future_data_leakage(spark, large_dir):
    billing_df = load(spark, large_dir, "billing").where(
        "project.id IS NOT NULL AND service.id IS NOT NULL AND currency_conversion_rate > 0"
    )
    train_df = billing_df.where(
        F.col("usage_start_time").cast("date") <= F.lit(END_OF_MAY)
    )
    num_days = (
        END_OF_MAY - train_df.agg(F.min("usage_start_time")).first()[0].date()
    ).days + 1
    cost_usd = F.col("cost") / F.col("currency_conversion_rate")
    means = dict(
        train_df.groupBy("service.id").agg(F.sum(cost_usd) / num_days).collect()
    )
    result = forecast.forecast_spend(billing_df, END_OF_MAY).collect()
    assert len(result) == 28 * len(means)
    error = sum(abs(row.forecast_usd - row.actual_usd) for row in result)
    assert error < 0.8 * sum(
        abs(means[row.service_id] - row.actual_usd) for row in result
    )
    train_only_forecast_df = forecast.forecast_spend(
        train_df.repartition(5), END_OF_MAY
    )
    assert to_multiset(train_only_forecast_df.drop("actual_usd")) == to_multiset(
        (*row[:2], row.forecast_usd) for row in result
    )


def test_forecast_captures_trend_and_weekly_seasonality_and_is_non_negative(spark):
    def daily_cost(day):
        return (100 + day) * (0.5 if (NOON + timedelta(day)).weekday() >= 5 else 1)

    rows = [
        charge(daily_cost(day), start=NOON + timedelta(day)) for day in range(-99, 59)
    ]
    rows.append(charge(-5.0, service={"id": "refunds"}))
    rows.append(charge(start=datetime(2019, 6, 2), service={"id": "new"}))
    result = forecast.forecast_spend(billing(spark, *rows), END_OF_MAY).collect()
    assert {row.service_id for row in result} == {"service", "refunds"}
    actual = [row.actual_usd for row in result]
    assert [row.forecast_usd for row in result] == pytest.approx(actual, rel=0.2)


def test_predict_environments_beats_majority_class_baseline(spark, medium_dir):
    billing_df = load(spark, medium_dir, "billing")
    resources_df = load(spark, medium_dir, "cloud_resources")
    result_df = environments.predict_environments(billing_df, resources_df)
    projects = result_df.toPandas()
    train, test = (
        projects[projects.data_split == split] for split in ("train", "test")
    )
    baseline = (test.actual_env == train.actual_env.mode()[0]).mean()
    assert (test.actual_env == test.predicted_env).mean() >= baseline + 0.25
    assert set(projects.predicted_env) <= set(train.actual_env)
    assert projects.confidence.between(0, 1).all()
    assert to_multiset(result_df) == to_multiset(
        environments.predict_environments(billing_df.repartition(5), resources_df)
    )


def test_propose_environments_writes_sheet_for_unlabelled_projects(
    spark, small_dir, tmp_path
):
    billing_df = load(spark, small_dir, "billing")
    resources_df = load(spark, small_dir, "cloud_resources")
    proposed_df = label_jobs.propose_environments(
        billing_df, resources_df, str(tmp_path)
    )
    changes_df = label_merge.preview_changes(
        resources_df, label_requests.prepare_requests(read_sheet(spark, str(tmp_path)))
    )
    unlabelled = to_multiset(
        proposed_df.where("data_split = 'unlabelled'"), "projectid", "predicted_env"
    )
    assert (
        unlabelled and to_multiset(changes_df, "projectid", "new_value") == unlabelled
    )


@pytest.mark.parametrize(
    ("labelled", "expected"), [("p1", (None, None)), ("pa", ("prod", 1.0))]
)
def test_predict_environments_handles_zero_or_one_training_project(
    spark, labelled, expected
):
    envs = {labelled: "prod", "q": ""}
    projects = [
        ("project", name, "", "", "", {"env": env}) for name, env in envs.items()
    ]
    billing_df = billing(spark, charge(project=labelled), charge(project="q"))
    result_df = environments.predict_environments(
        billing_df, create_df(spark, schemas.RESOURCES, projects)
    )
    assert to_multiset(result_df, "predicted_env", "confidence") == to_multiset(
        [expected] * 2
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_clustering_has_low_inertia_and_reports_centroid_distances(
    spark, request, tables
):
    billing_df = load(spark, request.getfixturevalue(tables), "billing")
    result_df = peers.cluster_projects(billing_df)
    projects = result_df.toPandas().set_index("projectid").sort_index()
    usage = (
        billing_df.select(F.col("project.id").alias("project"), "service.id")
        .dropna()
        .toPandas()
    )
    counts = usage.value_counts().unstack(fill_value=0).sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert projects.row_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(projects.cluster_id) <= set(range(6))
    centroids = profiles.groupby(projects.cluster_id).mean()
    sq_dist = ((profiles.values - centroids.loc[projects.cluster_id].values) ** 2).sum(
        axis=1
    )
    min_sq_dist = (
        ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert projects.squared_distance.values == pytest.approx(sq_dist)
    assert (sq_dist <= min_sq_dist + 1e-12).mean() >= 0.95
    assert sq_dist.sum() <= 0.7 * ((profiles - profiles.mean()) ** 2).values.sum()
    rerun_df = peers.cluster_projects(billing_df.repartition(5))
    assert to_multiset(result_df, "projectid", "cluster_id") == to_multiset(
        rerun_df, "projectid", "cluster_id"
    )


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    billing_df = billing(
        spark, charge(project="a"), charge(project="b"), charge(project="b")
    )
    assert to_multiset(peers.cluster_projects(billing_df)) == to_multiset(
        [("a", 1, 0, 0), ("b", 2, 0, 0)]
    )


def test_impute_scores_beats_mean_baseline_without_holdout_leakage(spark, medium_dir):
    scores_df = load(spark, medium_dir, "member_scores")
    train = offers.get_numeric_scores(scores_df).where("seq % 10 != 0").toPandas()
    result = predict_scores(scores_df)
    assert len(result) == train.id_no.nunique() * train.modelcode.nunique() - len(train)
    assert result.predicted.between(train.score.min(), train.score.max()).all()
    holdout = result.dropna().reset_index()
    baseline = holdout.modelcode.map(train.groupby("modelcode").score.mean())
    error = np.linalg.norm(holdout.predicted - holdout.held_out)
    assert error <= 0.7 * np.linalg.norm(baseline - holdout.held_out)
    masked_df = scores_df.withColumn(
        "r_bb", F.expr("if(seq % 10 = 0 AND r_bb IS NOT NULL, '9', r_bb)")
    )
    masked_result = predict_scores(masked_df)
    assert np.allclose(masked_result.predicted, result.predicted, atol=2e-6)


def test_impute_scores_handles_members_with_no_shared_model(spark):
    rows = [(1, "m1", "a", "1"), (2, "m2", "b", "3"), (10, "m1", "b", "2")]
    scores_df = create_df(spark, schemas.MEMBER_SCORES, rows)
    assert to_multiset(completion.impute_scores(scores_df)) == to_multiset(
        [("m1", "b", 2, 3), ("m2", "a", None, 1)]
    )


def test_impute_scores_handles_double_overflow(spark):
    rows = [(1, "m1", "a", "9" * 400), (2, "m1", "b", "1"), (3, "m2", "a", "2")]
    (row,) = completion.impute_scores(
        create_df(spark, schemas.MEMBER_SCORES, rows)
    ).collect()
    assert row[:2] == ("m2", "b") and 1 <= row.predicted < np.inf


def test_impute_scores_scales_to_thousands_of_models(spark):
    scores_df = spark.range(2500).selectExpr(
        "10 * id + 1 AS seq",
        "string(id % 2) AS id_no",
        "string(id) AS modelcode",
        "string(id) AS r_bb",
    )
    expected = [(str(1 - model % 2), str(model), None, model) for model in range(2500)]
    assert to_multiset(completion.impute_scores(scores_df)) == to_multiset(expected)


def test_clustering_scales_to_thousands_of_services(spark):
    billing_df = spark.range(30_000).selectExpr(
        "named_struct('id', string(id % 20)) AS project",
        "named_struct('id', string(if(id < 2500, id + 2, id % 2))) AS service",
    )
    assignments = peers.cluster_projects(billing_df, clusters=2).collect()
    assert len({(int(row.projectid) % 2, row.cluster_id) for row in assignments}) == 2
    assert len(assignments) == 20 and {row.cluster_id for row in assignments} == {0, 1}


def test_anomaly_detection_flags_spike_and_ignores_shared_weekly_seasonality(spark):
    rows = [
        charge(base_cost * (0.2 if start.weekday() == 6 else 1), project, start=start)
        for project, base_cost in {"small": 1.0, "medium": 10.0, "large": 100.0}.items()
        for start in (NOON + timedelta(day) for day in range(140))
    ]
    rows.append(charge(3.0, "small", start=NOON + timedelta(8)))
    hierarchy_rows = [
        stored_row(project, "org", "A") for project in ("small", "medium", "large")
    ]
    hierarchy_df = create_df(spark, schemas.HIERARCHY, hierarchy_rows)
    (anomaly,) = anomalies.detect_spend_anomalies(
        billing(spark, *rows), hierarchy_df
    ).collect()
    assert (anomaly.projectid, anomaly.usage_date, anomaly.actual_usd) == (
        "small",
        date(2019, 5, 9),
        4,
    )
    assert anomaly.expected_usd == pytest.approx(1, rel=0.1)


def test_anomaly_detection_flags_spikes_outages_and_refunds_without_false_positives(
    spark,
):
    costs_by_project = {
        "spiky": [500.0 if day % 5 == 1 and day < 125 else 10.0 for day in range(140)],
        "outage": [1000.0] * 30 + [None] + [1000.0] * 30,
        "refund": [50.0] * 30 + [-20.0] + [50.0] * 30,
        "cents": [0.001] * 20 + [0.5],
        "now and then": [5.0, None, None] * 20,
        "half out": [900.0] * 30 + [None] + [900.0] * 30,
    }
    rows = [
        charge(cost, project, start=NOON + timedelta(day))
        for project, daily_costs in costs_by_project.items()
        for day, cost in enumerate(daily_costs)
        if cost
    ]
    overrides = {"service": {"id": "other"}}
    rows += [
        charge(2.0, "half out", start=NOON + timedelta(day), **overrides)
        for day in range(61)
    ]
    anomalies_df = anomalies.detect_spend_anomalies(
        billing(spark, *rows), create_df(spark, schemas.HIERARCHY, [])
    )
    ranked = anomalies_df.orderBy("place").collect()
    expected = [("outage", 0), ("refund", -20), ("cents", 0.5), ("half out", 2)]
    assert to_multiset(
        (row.projectid, row.actual_usd) for row in ranked
    ) == to_multiset(expected + [("spiky", 500)] * 25)
    assert [row.place for row in ranked] == list(range(1, 30))
    assert ranked == sorted(ranked, key=lambda row: -abs(row.score))
    assert {row.main_service_id for row in ranked} == {"service"}


def test_scoring_partition_count_accounts_for_idle_days(spark, monkeypatch):
    original_scored = anomalies._scored
    partition_counts = []

    def record_partition_count(daily_df):
        partition_counts.append(daily_df.rdd.getNumPartitions())
        return original_scored(daily_df)

    monkeypatch.setattr(anomalies, "_scored", record_partition_count)
    monkeypatch.setattr(anomalies, "DAYS_PER_TASK", 500, raising=False)
    starts = (NOON, NOON + timedelta(199))
    rows = [
        charge(project=f"p{i}", start=start) for i in range(100) for start in starts
    ]
    anomalies.detect_spend_anomalies(
        billing(spark, *rows), create_df(spark, schemas.HIERARCHY, [])
    )
    assert partition_counts[0] >= 100 * 200 / 500
