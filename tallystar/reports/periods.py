"""Reports pinned to fixed date ranges. For other ranges, call the underlying report directly."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.calendar import TimeWindow
from tallystar.reports import billing, integrity, publishing, savings
from tallystar.sources.tables import Source

_SUMMER_2026 = TimeWindow(date(2026, 5, 1), date(2026, 7, 31))


def list_cost_late_july_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``list_cost_trailing_days`` as of 31 July 2026."""
    return billing.list_cost_trailing_days(spark, source, as_of=date(2026, 7, 31))


def cost_of_june_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``closed_month_cost`` for June 2026."""
    return billing.closed_month_cost(
        spark, source, TimeWindow(date(2026, 6, 1), date(2026, 7, 1))
    )


def row_identity_summer_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``row_identity_audit`` from 1 May to 31 July 2026 (end exclusive)."""
    return integrity.row_identity_audit(spark, source, _SUMMER_2026)


def grouped_identity_summer_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``grouped_identity_audit`` from 1 May to 31 July 2026 (end exclusive)."""
    return integrity.grouped_identity_audit(spark, source, _SUMMER_2026)


def published_windows_late_july_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``published_window_metrics`` for 24 July 2026 onward, 20 July, and overnight 20-21 July."""
    windows = {
        "trailing_week": TimeWindow(date(2026, 7, 24)),
        "closed_day": TimeWindow(date(2026, 7, 20), date(2026, 7, 21)),
        "overnight": TimeWindow(datetime(2026, 7, 20, 18), datetime(2026, 7, 21, 6)),
    }
    return publishing.published_window_metrics(spark, source, windows)


def unused_tables_july_2026(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``unused_tables`` to find tables not used since 1 July 2026."""
    return savings.unused_tables(spark, source, as_of=date(2026, 7, 31))
