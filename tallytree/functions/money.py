"""Exact sums of monetary amounts with at most six decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallytree.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,6)"


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact six-place decimal sum that is independent of row order.

    Whole units and micros are summed as two 64-bit integers and converted to a decimal once per
    group. This is about ten times faster than casting every row to a decimal, and unlike a single
    sum of micros it does not overflow on very large totals.
    """
    amount = as_column(amount)
    units = F.rint(amount)
    micros = F.rint((amount - units) * 1e6)
    fractional_sum = F.sum(micros.cast("bigint")) * F.lit(Decimal("0.000001"))
    return (F.sum(units.cast("bigint")) + fractional_sum).cast(MONEY_TYPE)


def sum_partial_totals(*columns: str) -> list[Column]:
    """Return a sum aggregate for each partial-total column, preserving its name."""
    return [F.sum(name).alias(name) for name in columns]


def round_to_micros(amount: ColumnOrName) -> Column:
    """Round a double to six decimal places, avoiding the per-row decimal arithmetic of ``round``."""
    return F.rint(as_column(amount) * 1e6) / 1e6


def to_micros(total: ColumnOrName) -> Column:
    """Convert an exact total to integer micros, which sort and compare far faster than decimals."""
    return (as_column(total) * 1_000_000).cast("bigint")


def credit_amount(credits: ColumnOrName = "credits") -> Column:
    """Sum a billing row's credits that have a non-null name, returning 0 if there are none."""

    def add_credit(acc: Column, credit: Column) -> Column:
        amount = F.when(credit["name"].isNotNull(), credit["amount"])
        return acc + F.coalesce(amount, F.lit(0.0))

    return F.coalesce(F.aggregate(credits, F.lit(0.0), add_credit), F.lit(0.0))


def to_usd(
    amount: ColumnOrName, rate: ColumnOrName = "currency_conversion_rate"
) -> Column:
    """Convert to USD at a rate in units per US dollar; return null unless the rate is positive."""
    rate = as_column(rate)
    return as_column(amount) / F.when(rate > 0, rate)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide at full double precision, returning null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def cast_totals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, matching the billing schema."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
