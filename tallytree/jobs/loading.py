"""Jobs that ingest exports and incrementally update the daily cost summary."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallytree import schemas
from tallytree.operators import charges, keyed, trends
from tallytree.operators.profile import profile_fields
from tallytree.sources.json_lines import infer_json
from tallytree.sources.landing import LandedBilling
from tallytree.sources.scratch import scratch_scope
from tallytree.sources.tables import Table

logger = logging.getLogger(__name__)

_SUMMARY_KEY = ["projectid", "currency", "usage_date"]


def ingest_billing(
    export: DataFrame, target: LandedBilling, day: date | None = None
) -> None:
    """Ingest the whole export, or a single ``day``, overwriting existing data for those days."""
    schemas.validate_schema(export, schemas.BILLING, "the billing export")
    if day is not None:
        export = export.where(F.col("ingest_date") == F.lit(day))
    target.write(charges.with_quarantine_reason(export), gather_days=day is None)


def merge_daily_cost(
    billing: DataFrame,
    summary: Table,
    before: date | None = None,
    rebuild: bool = False,
    tag: str | None = None,
) -> None:
    """Incrementally merge new ingestion days into the summary, up to but excluding ``before``.

    The high-water mark comes from the summary itself, so no day is read or added twice. Days must
    be complete when merged; use ``before`` to exclude one that is still arriving. After correcting
    a merged day, use ``rebuild`` to recompute the summary from all days. ``tag`` labels the write.
    """
    billing = _filter_ingested_before(billing, before)
    high_water_mark = None if rebuild else _last_ingest_date(summary)
    if high_water_mark is None:
        summary.replace(trends.build_daily_summary(billing), tag)
        return

    logger.info("merging the billing rows ingested after %s", high_water_mark)
    increment = trends.build_daily_summary(
        billing.where(F.col("ingest_date") > F.lit(high_water_mark))
    )
    date_aggs = {"first_ingest_date": F.min, "last_ingest_date": F.max}
    with scratch_scope(summary.spark):
        totals = keyed.accumulate_totals(
            summary.read(), increment, _SUMMARY_KEY, "usage_date", date_aggs
        )
        summary.upsert(totals, _SUMMARY_KEY, tag=tag)


def merge_landed_cost(
    landed: LandedBilling,
    summary: Table,
    before: date | None = None,
    rebuild: bool = False,
) -> None:
    """Run ``merge_daily_cost``, rebuilding automatically if an older day was reloaded or arrived late.

    Each write is tagged with its last day and the latest load up to that day. Any later load of
    those days changes the expected tag, so it is detected without scanning the charges. This job
    must not run concurrently with a load.
    """

    def build_tag(day: date) -> str:
        return f"load-{landed.last_load(day)}-through-{day}"

    high_water_mark = _last_ingest_date(summary)
    if high_water_mark is not None and not summary.has(build_tag(high_water_mark)):
        logger.warning(
            "days up to %s were landed anew; rebuilding the summary", high_water_mark
        )
        rebuild = True
    billing = _filter_ingested_before(landed.loaded(), before)
    last_day = billing.agg(F.max("ingest_date")).first()[0]
    if last_day is not None and last_day == high_water_mark and not rebuild:
        return
    tag = None if last_day is None else build_tag(last_day)
    merge_daily_cost(
        billing, summary, rebuild=rebuild, tag=None if summary.has(tag) else tag
    )


def load_json(lines: DataFrame, output: Table, overwrite: bool = False) -> DataFrame:
    """Write the JSON objects in ``lines`` with an inferred schema, and return a field profile.

    If the objects have no fields, nothing is written and the profile is empty.
    """
    output.refuse_if_finished(unless=overwrite)
    parsed = infer_json(lines)
    if not parsed.columns:
        return profile_fields(parsed)
    output.replace(parsed)
    return profile_fields(output.read())


def _filter_ingested_before(billing: DataFrame, day: date | None) -> DataFrame:
    return billing if day is None else billing.where(F.col("ingest_date") < F.lit(day))


def _last_ingest_date(summary: Table) -> date | None:
    return (
        summary.read().agg(F.max("last_ingest_date")).first()[0]
        if summary.exists()
        else None
    )
