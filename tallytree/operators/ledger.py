"""Billing ledger that puts cost and credits on separate lines so that both can be summed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallytree.functions.columns import ColumnOrName
from tallytree.functions.money import exact_sum

# The metric type of a gross line. The leading space sorts it ahead of the credits in a dashboard.
GROSS_LINE_NAME = " Gross"


def ledger(billing: DataFrame) -> DataFrame:
    """Explode each billing row into one gross line and one line per named credit, in one scan.

    Every column except ``credits`` and ``ingest_date`` is copied to all lines, so ``usage`` must
    only be summed over gross lines.
    """
    zero = F.lit(0).cast(billing.schema["cost"].dataType)
    line_names = F.concat(
        F.array(F.lit(GROSS_LINE_NAME)), F.coalesce("credits.name", F.array())
    )
    is_gross = F.col("_line") == 0
    credit_amount = F.get("credits.amount", F.col("_line") - 1)
    return (
        billing.select("*", F.posexplode(line_names).alias("_line", "cost_metric_type"))
        .where(F.col("cost_metric_type").isNotNull())
        .withColumns(
            {
                "cost": F.when(is_gross, F.col("cost")).otherwise(zero),
                "credit_amount": F.when(is_gross, zero).otherwise(credit_amount),
            }
        )
        .drop("_line", "credits", "ingest_date")
    )


def unnest_credits(billing: DataFrame) -> DataFrame:
    """Explode billing to one row per named credit, adding ``credit_name`` and ``credit_amount``."""
    return (
        billing.select("*", F.explode("credits").alias("_credit"))
        .withColumns(
            {f"credit_{field}": F.col("_credit")[field] for field in ("name", "amount")}
        )
        .where(F.col("credit_name").isNotNull())
        .drop("_credit", "credits")
    )


def explode_credit_entries(billing: DataFrame) -> DataFrame:
    """Explode billing to one entry per credit so that cost and credits can be summed in one scan.

    A row without credits produces a single entry.
    ``gross`` is the row's cost on its first entry (``position`` 0) and 0 on the others.
    ``credited`` is the credit's amount, or 0 if the amount or the ``credit_name`` is null.
    """
    position = F.coalesce("position", F.lit(0))
    credit_name = F.col("_credit.name")
    entry_cols = {
        "position": position,
        "gross": F.when(position == 0, F.col("cost")).otherwise(0),
        "credit_name": credit_name,
        "credited": F.coalesce(
            F.when(credit_name.isNotNull(), F.col("_credit.amount")), F.lit(0)
        ),
    }
    entries = billing.select(
        "*", F.posexplode_outer("credits").alias("position", "_credit")
    )
    return entries.withColumns(entry_cols).drop("_credit")


def sum_gross_and_credits(billing: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate billing rows into ``row_count``, ``gross`` and ``credit_total`` per group."""
    return (
        explode_credit_entries(billing)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.col("position") == 0).alias("row_count"),
            exact_sum("gross").alias("gross"),
            exact_sum("credited").alias("credit_total"),
        )
    )


def net() -> Column:
    """Return the net cost: gross cost plus credits, which are negative amounts."""
    return (F.col("gross") + F.col("credit_total")).alias("net")
