"""Tests for charge deduplication, cost change breakdowns and commitment recommendations."""

from datetime import date, datetime, timedelta

import pytest

from tallytree.operators import charges, planning
from tests.builders import NOON, to_multiset, billing, charge, sum_plan_metric

LATER_DATE = date(2019, 7, 1)


def test_dedup_keeps_rows_that_differ_in_any_nested_field(spark):
    label_a = {"key": "a", "value": "1"}
    label_b = {"key": "b", "value": "2"}
    label_lists = [
        None,
        [],
        [None],
        [{}],
        [label_a, label_b],
        [label_b, label_a],
        [{"key": "null"}],
    ]
    label_lists += [[{"value": "null"}], [{"key": 'x":-0.0,'}], [{"key": 'x":0.0,'}]]
    rows = [charge(labels=labels) for labels in label_lists]
    rows += [charge(location={}), charge(start=NOON + timedelta(microseconds=1))]
    assert charges.deduplicate_charges(billing(spark, *rows, *rows)).count() == len(
        rows
    )


def test_dedup_keeps_earliest_delivery_and_normalizes_negative_zero(spark):
    original = charge(0.0, credits=[("promo", -0.0)])
    duplicate = charge(-0.0, credits=[("promo", 0.0)], ingested=LATER_DATE)
    deduplicated_df = charges.deduplicate_charges(billing(spark, duplicate, original))
    assert to_multiset(deduplicated_df, "ingest_date") == to_multiset([(NOON.date(),)])
    assert charges.deduplicate_charges(
        billing(spark, duplicate), seen=deduplicated_df
    ).isEmpty()


def test_dedup_shuffles_only_duplicated_charges(spark):
    rows = [charge(float(cost)) for cost in range(500)]
    seen_df = charges.with_fingerprint(
        billing(spark, charge(1.0), charge(-1.0), charge(-1.0))
    )
    deduplicated_df = charges.deduplicate_charges(
        billing(spark, charge(2.0, ingested=LATER_DATE), *rows), seen_df
    )
    assert sum_plan_metric(deduplicated_df, "Exchange", "shuffleRecordsWritten") < 10
    expected = [(float(cost), NOON.date()) for cost in range(500) if cost != 1]
    assert to_multiset(deduplicated_df, "cost", "ingest_date") == to_multiset(expected)


def test_repeated_cost_excludes_first_delivery(spark):
    rows = [charge(2.0), charge(2.0), charge(2.0, ingested=LATER_DATE), charge(5.0)]
    report_df = charges.summarize_duplicate_charges(
        billing(spark, *rows, charge(currency="EUR"))
    )
    metric_columns = ("row_count", "repeated_rows", "billed_cost", "repeated_cost")
    assert to_multiset(report_df, *metric_columns) == to_multiset([(4, 2, 11, 4)])


def test_breaks_down_monthly_change_by_cost_driver(spark):
    def make_charge(month, sku, units, cost):
        usage = {"amount_in_pricing_units": units}
        return charge(
            cost, start=datetime(2019, month, 5), sku={"id": sku}, usage=usage
        )

    april = [
        make_charge(4, "disk", 10.0, 20.0),
        make_charge(4, "tape", 1.0, 7.0),
        make_charge(4, None, None, 1.0),
    ]
    may = [
        make_charge(5, "disk", 15.0, 45.0),
        make_charge(5, "cache", 1.0, 3.0),
        make_charge(5, None, None, 2.0),
    ]
    report_df = planning.compute_change_breakdown(billing(spark, *april, *may))
    metric_columns = ("previous_cost", "cost", "started", "stopped", "volume", "price")
    assert to_multiset(report_df, *metric_columns) == to_multiset(
        [(0, 28, 28, 0, 0, 0), (28, 50, 3, -7, 11, 15)]
    )


def test_commitment_covers_baseline_spend_and_excludes_peaks(spark):
    daily_costs = [100.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 2.0, 2.0]
    rows = [
        charge(cost, start=NOON - timedelta(day))
        for day, cost in enumerate(daily_costs)
    ]
    rows += [
        charge(500.0, service={"id": "bursts"}),
        charge(900.0, start=NOON - timedelta(10)),
    ]
    (plan,) = planning.recommend_commitments(
        billing(spark, *rows), discount_percent=30, days=10
    ).collect()
    assert (plan.service_id, plan.daily_commitment, plan.covered) == ("service", 10, 84)
    assert (plan.utilization, plan.saving) == pytest.approx((0.84, 14))
