"""Nested billing fields used as grouping keys in reports, aliased to flat column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def project_id() -> Column:
    """Return the billing row's project id, which is null for account-level charges."""
    return F.col("project.id").alias("projectid")


def service_id() -> Column:
    """Return the billing row's service id."""
    return F.col("service.id").alias("service_id")


def sku_id() -> Column:
    """Return the billing row's SKU id, which identifies a priced item within its service."""
    return F.col("sku.id").alias("sku_id")


def invoice_month() -> Column:
    """Return the billing row's invoice month as ``YYYYMM``."""
    return F.col("invoice.month").alias("invoice_month")
