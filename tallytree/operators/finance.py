"""Finance reports: invoices, chargeback, credits, allocation and accrual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallytree.functions.billing import invoice_month, project_id, service_id
from tallytree.functions.dates import seconds_between, usage_date, usage_month
from tallytree.functions.money import (
    sum_partial_totals,
    cast_totals_to_double,
    credit_amount,
    exact_sum,
    to_usd,
    safe_divide,
    round_to_micros,
)
from tallytree.functions.paths import level_id
from tallytree.operators.joins import null_safe_join
from tallytree.operators.ledger import (
    explode_credit_entries,
    sum_gross_and_credits,
    net,
)

_INVOICE_KEY = ["billing_account_id", "invoice_month", "currency"]


def compute_invoice_totals(billing: DataFrame) -> DataFrame:
    """Compute monthly invoice totals per account. ``total_usd`` is null if any row lacks a valid rate."""
    is_regular, is_tax = (
        F.col("cost_type").eqNullSafe(cost_type) for cost_type in ("regular", "tax")
    )
    net_usd = to_usd(round_to_micros(F.col("cost") + F.col("credited")))
    totals = (
        billing.withColumn("credited", credit_amount())
        .groupBy("billing_account_id", invoice_month(), "currency")
        .agg(
            _sum_cost_where(is_regular).alias("regular_cost"),
            _sum_cost_where(is_tax).alias("tax_cost"),
            _sum_cost_where(~is_regular & ~is_tax).alias("other_cost"),
            exact_sum("credited").alias("credit_total"),
            (exact_sum("cost") + exact_sum("credited")).alias("total"),
            F.when(F.count(net_usd) == F.count("*"), F.sum(net_usd)).alias("total_usd"),
        )
    )
    return cast_totals_to_double(totals)


def compute_chargeback(billing: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute monthly gross, credits, net and month-over-month change per top-level folder."""
    chargeback_key = ["organization_id", "folder_id", "currency"]
    monthly = (
        sum_gross_and_credits(
            billing, "project.ancestry_numbers", "currency", usage_month()
        )
        .groupBy(
            level_id("ancestry_numbers", 0).alias("organization_id"),
            level_id("ancestry_numbers", 1).alias("folder_id"),
            "currency",
            "usage_month",
        )
        .agg(*sum_partial_totals("gross", "credit_total"))
        .select("*", net())
    )
    folder_window = Window.partitionBy(*chargeback_key).orderBy("usage_month")
    is_consecutive = F.lag("usage_month").over(folder_window) == F.add_months(
        "usage_month", -1
    )
    changes = monthly.withColumn(
        "net_change",
        F.when(is_consecutive, F.col("net") - F.lag("net").over(folder_window)),
    )
    folder_names = nodes.select(
        F.col("node_id").alias("folder_id"), F.col("display_name").alias("folder_name")
    )
    return cast_totals_to_double(
        changes.join(folder_names, "folder_id", "left").select(
            *chargeback_key,
            "usage_month",
            "folder_name",
            "gross",
            "credit_total",
            "net",
            "net_change",
        )
    )


def credits_by_type(billing: DataFrame) -> DataFrame:
    """Sum credits by service and credit type, with the service's gross cost and discount rate."""
    is_first_occurrence = (
        F.array_position("credits.name", F.col("credit_name")) == F.col("position") + 1
    )
    credit_totals = (
        explode_credit_entries(billing)
        .groupBy(service_id(), "currency", "credit_name")
        .agg(
            F.count("*").alias("credit_count"),
            F.count_if(is_first_occurrence).alias("row_count"),
            exact_sum("credited").alias("credit_total"),
            exact_sum("gross").alias("service_gross"),
        )
    )
    # Each service has one row per credit type here, so the window partitions are small.
    service_window = Window.partitionBy("service_id", "currency")
    return cast_totals_to_double(
        credit_totals.withColumn(
            "service_gross", F.sum("service_gross").over(service_window)
        )
        .where(F.col("credit_name").isNotNull())
        .withColumn(
            "discount_rate", safe_divide(-F.col("credit_total"), "service_gross")
        )
    )


def cost_by_label(billing: DataFrame) -> DataFrame:
    """Compute gross, credits and net per label and currency. Unlabelled rows get a null key."""
    distinct_labels = F.array_distinct(
        F.filter("labels", lambda label: label["key"].isNotNull())
    )
    totals = (
        # Rows of one resource share its labels, so pre-aggregate by label array before exploding.
        sum_gross_and_credits(billing, "labels", "currency")
        .withColumn("label", F.explode_outer(distinct_labels))
        .groupBy(
            F.col("label.key").alias("label_key"),
            F.col("label.value").alias("label_value"),
            "currency",
        )
        .agg(*sum_partial_totals("row_count", "gross", "credit_total"))
    )
    return cast_totals_to_double(totals.select("*", net()))


def allocate_shared_cost(billing: DataFrame) -> DataFrame:
    """Allocate each invoice's shared cost pro rata across its projects with positive direct cost.

    Shared cost is the cost of charges with no project. If an invoice has no eligible project, it
    remains on a row with a null project.
    """
    costs = billing.groupBy(
        "billing_account_id", invoice_month(), "currency", project_id()
    ).agg(exact_sum("cost").alias("cost"))
    cost = F.col("cost")
    is_shared = F.col("projectid").isNull()
    cost_pools = costs.groupBy(*_INVOICE_KEY).agg(
        F.sum(F.when(is_shared, cost).otherwise(0)).cast("double").alias("pool"),
        F.sum(F.when(~is_shared & (cost > 0), cost)).alias("basis"),
    )
    allocation_ratio = F.when(is_shared, 1.0).when(cost > 0, safe_divide(cost, "basis"))
    return cast_totals_to_double(
        null_safe_join(costs, cost_pools, _INVOICE_KEY)
        .where(~is_shared | F.col("basis").isNull())
        .select(
            *_INVOICE_KEY,
            "projectid",
            F.when(is_shared, 0).otherwise(cost).alias("own_cost"),
            F.coalesce(F.col("pool") * allocation_ratio, F.lit(0.0)).alias("allocated"),
        )
    )


def prorate_by_day(billing: DataFrame) -> DataFrame:
    """Compute accrued cost per account and day by prorating each charge over its usage interval."""
    start = F.col("usage_start_time")
    end = F.col("usage_end_time")
    inclusive_end = end - F.expr("INTERVAL 1 MICROSECOND")
    daily_charges = billing.withColumns(
        {
            "first_day": usage_date(),
            "last_day": F.greatest(start, inclusive_end).cast("date"),
        }
    ).withColumn("usage_date", F.explode(F.sequence("first_day", "last_day")))
    day_start = F.col("usage_date").cast("timestamp_ntz")
    day_end = F.date_add("usage_date", 1).cast("timestamp_ntz")
    overlap_seconds = seconds_between(
        F.greatest(start, day_start), F.least(end, day_end)
    )
    proration_factor = F.when(F.col("first_day") == F.col("last_day"), 1.0).otherwise(
        overlap_seconds / seconds_between(start, end)
    )
    return daily_charges.groupBy("billing_account_id", "currency", "usage_date").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("cost") * proration_factor).alias("cost"),
    )


def reconcile_usage_to_invoices(billing: DataFrame) -> DataFrame:
    """Reconcile ``used`` and ``invoiced`` net cost per account and month.

    ``invoiced = used + carried_in - carried_out - uninvoiced``. Cost is carried if its invoice
    month differs from its usage month, and uninvoiced if it has no valid invoice month.
    ``open_balance`` is the running total of used minus invoiced cost, including the current month.
    """
    account_key = ["billing_account_id", "currency"]
    totals = billing.groupBy(*account_key, usage_month(), invoice_month()).agg(
        (exact_sum("cost") + exact_sum(credit_amount())).alias("net")
    )
    is_valid_month = F.col("invoice_month").rlike(
        r"\A(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])\z"
    )
    year = F.substring("invoice_month", 1, 4)
    month = F.substring("invoice_month", 5, 2)
    billed_month = F.when(
        is_valid_month, F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    )
    months = F.array_distinct(F.array_compact(F.array("usage_month", "billed_month")))
    is_usage_month = F.equal_null("month", "usage_month")
    is_billed_month = F.equal_null("month", "billed_month")
    conditions = {
        "used": is_usage_month,
        "carried_in": is_billed_month & ~is_usage_month,
        "carried_out": ~is_billed_month & F.isnotnull("billed_month"),
        "uninvoiced": F.isnull("billed_month"),
        "invoiced": is_billed_month,
    }
    agg_exprs = [
        F.sum(F.when(cond, F.col("net")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    cumulative_window = Window.partitionBy(*account_key).orderBy("month")
    return cast_totals_to_double(
        totals.withColumn("billed_month", billed_month)
        .withColumn("month", F.explode(months))
        .groupBy(*account_key, "month")
        .agg(*agg_exprs)
        .withColumn(
            "open_balance",
            F.sum(F.col("used") - F.col("invoiced")).over(cumulative_window),
        )
    )


def _sum_cost_where(condition: Column) -> Column:
    return exact_sum(F.when(condition, F.col("cost")).otherwise(0))
