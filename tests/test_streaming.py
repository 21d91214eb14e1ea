"""Streams give the batch result however rows arrive, and however the job is stopped."""

import json
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.errors import InputError
from tallytree.plans import streams_sql
from tallytree.plans.common_sql import (
    VALID_REPLIES_CTE,
    LABEL_CTES,
    REPLY_ENTRIES_CTES,
    SOURCE_SHEET_CTE,
)
from tallytree.sources.inputs import load
from tallytree.sources.tables import Table
from tallytree.sources.versions import VersionedFolder
from tallytree.streaming import billing, hierarchy, labels, members
from tallytree.streaming.feeds import replay, run_file_stream
from tests import builders
from tests.builders import NOON, to_multiset, charge
from tests.comparison import assert_matches_sql

# Each job with the table it streams, the tables it is given, and the result it must reach.
JOBS = {
    billing.DashboardTotals: (
        "billing",
        ["project_hierarchy"],
        streams_sql.STREAM_COST_WITH_HIERARCHY,
    ),
    billing.DistinctCharges: ("billing", [], streams_sql.STREAM_BILLING_DEDUP),
    billing.SlidingCost: ("billing", [], streams_sql.STREAM_SLIDING_COST),
    billing.BudgetAlerts: ("billing", [], streams_sql.STREAM_BUDGET_ALERTS),
    billing.UsageSessions: ("billing", [], streams_sql.STREAM_USAGE_SESSIONS),
    labels.LabelUpdates: (
        "label_sheet",
        ["cloud_resources"],
        streams_sql.STREAM_LABEL_UPDATE,
    ),
    members.MemberDocuments: ("member_scores", [], streams_sql.STREAM_MEMBER_DOCUMENTS),
    hierarchy.ProjectMoves: (
        "ancestry_responses",
        [],
        streams_sql.STREAM_PROJECT_MOVES,
    ),
    hierarchy.HierarchyRefresh: (
        "ancestry_responses",
        ["org_nodes", "project_hierarchy"],
        streams_sql.STREAM_HIERARCHY_REFRESH,
    ),
}
ORDER_DEPENDENT_JOBS = (
    billing.DistinctCharges,
    billing.SlidingCost,
    billing.BudgetAlerts,
)


def deliveries(rows, job_type):
    if job_type in ORDER_DEPENDENT_JOBS:
        part = sum(
            (F.col("ingest_date") > day).cast("int")
            for day in ("2019-05-18", "2019-05-30")
        )
    else:
        part = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(3))
    numbered = rows.withColumn("part", part)
    return [numbered.where(F.col("part") == number).drop("part") for number in range(3)]


@pytest.fixture
def stops(monkeypatch):
    """Stop a job after each write of its second batch or of a seed, and list those writes."""
    write, stopped = VersionedFolder.write, []

    def write_and_stop(folder, writer, kind, tag=None):
        version = write(folder, writer, kind, tag)
        if tag is None or tag.endswith(".1"):
            stopped.append((folder.path, tag))
            raise RuntimeError("stopped by the test")
        return version

    monkeypatch.setattr(VersionedFolder, "write", write_and_stop)
    return stopped


def check_restarts(spark, data_dir, scratch, stops, job_type):
    streamed, given, statement = JOBS[job_type]
    inbox, output = (
        str(scratch / job_type.__name__ / name) for name in ("inbox", "job")
    )

    def open_job():
        return job_type(spark, output, *[load(spark, data_dir, name) for name in given])

    def run_until_caught_up():
        try:
            run_file_stream(open_job(), inbox)
        except StreamingQueryException as error:
            writes = list(stops)
            assert "stopped by the test" in str(error) and len(set(writes)) == len(
                writes
            )
            run_until_caught_up()

    for delivery in deliveries(load(spark, data_dir, streamed), job_type):
        delivery.write.mode("append").parquet(inbox)
        run_until_caught_up()
    assert any(table.startswith(output) and tag for table, tag in stops)
    assert_matches_sql(open_job().result(), statement, data_dir)


@pytest.mark.parametrize("job_type", JOBS)
def test_a_job_that_is_stopped_after_every_write_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, stops, side_by_side, job_type
):
    side_by_side(partial(check_restarts, spark, awkward_dir, tmp_path, stops))


def test_late_rows_are_set_aside_and_future_usage_makes_no_row_late(spark, tmp_path):
    today = NOON.date()
    rows = [charge(1.0, start=NOON + timedelta(300), ingested=today)]
    days_late = {2.0: 1, 4.0: 7, 8.0: 8}
    rows += [
        charge(cost, ingested=today + timedelta(days))
        for cost, days in days_late.items()
    ]
    job = billing.SlidingCost(spark, str(tmp_path), partitions=2)
    windows = replay(job, builders.billing(spark, *rows), "ingest_date", batches=4)
    assert to_multiset(windows, "cost") == {(1.0,): 4, (6.0,): 4}
    assert to_multiset(job.late.read(), "cost") == {(8.0,): 1}
    assert len(list(tmp_path.glob("checkpoints/windows/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_history_is_split_into_deliveries_without_a_sort(spark, tmp_path, monkeypatch):
    rows = [charge(float(day), start=NOON + timedelta(day % 9)) for day in range(200)]
    job = billing.SlidingCost(spark, str(tmp_path))
    delivered = []
    history = spark._jsparkSession.sharedState().statusStore()

    def note_last_plan(stream):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        delivered.append(history.executionsList().last().physicalPlanDescription())

    monkeypatch.setattr(job, "run", note_last_plan)
    monkeypatch.setattr(job, "result", lambda: None)
    replay(job, builders.billing(spark, *rows), "ingest_date")
    assert len(delivered) == 3
    assert "WriteFiles" in delivered[0] and "Sort" not in delivered[0]


def run_deduplication_job(spark, folder, batches, prepare=lambda stream: stream):
    job = billing.DistinctCharges(spark, str(folder / "job"))
    inbox = str(folder / "inbox")
    for rows in batches:
        builders.billing(spark, *rows).coalesce(2).write.mode("append").parquet(inbox)
        job.run(prepare(spark.readStream.schema(job.SCHEMA).parquet(inbox)))
    return job.charges.read()


def test_a_batch_of_charges_is_read_twice_and_leaves_nothing_behind(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def counted(cost):
        reads.add(1)
        return True

    kept_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    batches = [map(charge, [1.0, 2.0, 2.0]), map(charge, [2.0, 3.0, 3.0])]
    stored = run_deduplication_job(
        spark, tmp_path, batches, lambda rows: rows.where(counted("cost"))
    )
    assert to_multiset(stored, "cost") == to_multiset([(1.0,), (2.0,), (3.0,)])
    assert reads.value == 2 * 6
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept_before


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_charges_with_nulls_and_copies_are_stored_once(
    spark, tmp_path, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    first = [charge(project=None), charge(sku=None), charge(labels=[]), charge()]
    late = charge(start=NOON - timedelta(90), ingested=NOON.date() + timedelta(1))
    again = [
        row | {"ingest_date": NOON.date() + timedelta(2)} for row in [*first, late]
    ]
    stored = run_deduplication_job(spark, tmp_path, [first * 4, [], [*again, late]])
    expected = builders.billing(spark, *first, late)
    assert stored.columns == [*expected.columns, "fingerprint", "usage_date"]
    assert (
        stored.count() == 5
        and expected.exceptAll(stored.select(expected.columns)).isEmpty()
    )


def test_a_shuffled_batch_is_not_matched_by_position(spark, tmp_path, monkeypatch):
    append, plans = Table.append, []

    def note_plan(table, rows, tag):
        plans.append(builders.get_physical_plan(rows))
        return append(table, rows, tag)

    monkeypatch.setattr(Table, "append", note_plan)
    batch = [charge(float(number % 20)) for number in range(50)]
    stored = run_deduplication_job(
        spark, tmp_path, [batch], lambda rows: rows.repartition(3)
    )
    assert to_multiset(stored, "cost") == to_multiset(
        (float(cost),) for cost in range(20)
    )
    assert "_position" not in plans[0]


def test_every_request_without_effect_is_logged_once(spark, awkward_dir, tmp_path):
    job = labels.LabelUpdates(
        spark, str(tmp_path), load(spark, awkward_dir, "cloud_resources")
    )
    replay(job, load(spark, awkward_dir, "label_sheet"), "row_no")
    statement = f"""WITH {SOURCE_SHEET_CTE}, {LABEL_CTES}
    SELECT sheet.*, coalesce(reason, if(kind IS NULL, 'unrouted', 'not_found')) AS error
    FROM sheet JOIN requests USING (row_no) ANTI JOIN applying USING (row_no)"""
    assert_matches_sql(job.errors.read(), statement, awkward_dir)
    assert job.errors.version() == 3


def test_every_bad_reply_is_logged_with_its_body(spark, awkward_dir, tmp_path):
    given = [
        load(spark, awkward_dir, name) for name in ("org_nodes", "project_hierarchy")
    ]
    job = hierarchy.HierarchyRefresh(spark, str(tmp_path), *given)
    replay(job, load(spark, awkward_dir, "ancestry_responses"), "response_id")
    statement = f"""WITH {REPLY_ENTRIES_CTES}, {VALID_REPLIES_CTE}
    SELECT DISTINCT * FROM ancestry_responses ANTI JOIN good_replies USING (response_id)"""
    assert_matches_sql(job.errors.read().drop("error"), statement, awkward_dir)


def test_a_late_reply_withdraws_one_move_and_adds_another(spark, tmp_path):
    def reply(response_id, hour, folder):
        body = json.dumps(
            {"ancestor": [{"resourceId": {"type": "folder", "id": folder}}]}
        )
        return response_id, "p", NOON + timedelta(hours=hour), body

    rows = [reply(1, 0, "21"), reply(2, 9, "22"), reply(3, 5, "22")]
    job = hierarchy.ProjectMoves(spark, str(tmp_path))
    moves = replay(
        job, builders.create_df(spark, schemas.ANCESTRY_RESPONSES, rows), "response_id"
    )
    assert job.moves.version() == 3
    assert to_multiset(moves, "response_id", "old_path", "new_path") == to_multiset(
        [(3, "/21/", "/22/")]
    )


def test_an_alert_stands_after_a_refund_and_is_not_raised_again(spark, tmp_path):
    days = [NOON.date() + timedelta(day) for day in range(3)]
    rows = [charge(cost, ingested=day) for cost, day in zip([10.0, -9.0, 99.0], days)]
    job = billing.BudgetAlerts(spark, str(tmp_path))
    alerts = replay(job, builders.billing(spark, *rows), "ingest_date")
    expected = [(10, days[0], 10), (100, days[2], 100)]
    assert to_multiset(alerts, "threshold", "alert_date", "spend") == to_multiset(
        expected
    )


def test_budget_alerts_refuse_batches_that_could_split_a_day(spark, tmp_path):
    with pytest.raises(InputError, match="split a day"):
        run_file_stream(
            billing.BudgetAlerts(spark, str(tmp_path)), str(tmp_path), files_per_batch=1
        )
