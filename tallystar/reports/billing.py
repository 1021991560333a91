"""Billing reports on usage and cost over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, month, year

from tallystar.functions.calendar import TimeWindow, trailing_days, utc_day
from tallystar.models.billing import BILLING_USAGE, OPTIONAL_TABLES, RECORD_COST
from tallystar.operators.forecast import forecast_weekly_trend
from tallystar.operators.frames import summarize
from tallystar.plans.fields import Dimension, row_count
from tallystar.session import new_scratch_path
from tallystar.sinks.layout import partitioned_writer
from tallystar.sources.tables import Source, Tables, open_tables

ADDITIVE_MEASURES = ("usage_records", "usage_quantity", "list_cost_usd")
CONFIGURATION_DIMENSIONS = (
    "usage_month",
    "billing_origin_product",
    "dbr_version",
    "warehouse_size",
    "pool_node_cores",
)


def list_cost_trailing_days(
    spark: SparkSession, source: Source, as_of: date | None = None, days: int = 7
) -> DataFrame:
    """Sum list cost by product since ``days`` before ``as_of`` (default today), highest first."""
    return BILLING_USAGE.query(
        open_tables(spark, source),
        ["billing_origin_product"],
        ["list_cost_usd"],
        where=trailing_days("usage_date", days, as_of),
        order_by=["-list_cost_usd"],
    )


def billing_grand_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with every billing measure aggregated over all usage."""
    return BILLING_USAGE.query(open_tables(spark, source))


def billing_usage_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage and cost by month, product, and as-of runtime, warehouse and pool size."""
    return BILLING_USAGE.query(open_tables(spark, source), CONFIGURATION_DIMENSIONS)


def billing_metrics_from_prejoined(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write denormalized usage to a new ``folder`` and compute the metrics from that copy.

    When history tables are too large to broadcast, every join shuffles the fact table. Joining
    once up front reduces each later query to a scan of only the columns it references.
    """
    folder = folder or new_scratch_path(spark, "prejoined-usage")
    joined = BILLING_USAGE.prejoin(open_tables(spark, source))
    partitioned_writer(joined, "usage_date").parquet(folder)
    prejoined_df = spark.read.schema(joined.schema).parquet(folder)
    prejoined_tables = Tables.from_frames(spark, billing_usage=prejoined_df)
    return BILLING_USAGE.prejoined().query(prejoined_tables, CONFIGURATION_DIMENSIONS)


def billing_usage_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each usage record with price, cost, workspace, and point-in-time compute and job."""
    core_tables = open_tables(spark, source).without(*OPTIONAL_TABLES)
    return BILLING_USAGE.rows(core_tables)


def billing_etl_and_serving_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage by product, ETL flow and served entity."""
    served_entity_id = Dimension(
        "served_entity_id", "served.served_entity_id", "What was served."
    )
    usage = BILLING_USAGE.query(
        open_tables(spark, source),
        ["billing_origin_product", "pipeline_name", served_entity_id],
        ["usage_records", "usage_quantity"],
    )
    return usage.withColumnRenamed("pipeline_name", "flow_name")


def closed_month_cost(
    spark: SparkSession, source: Source, window: TimeWindow | None = None
) -> DataFrame:
    """Return the cost statement for ``window`` (default last month), counting null-cost records."""
    uncosted_records = row_count(
        "uncosted_records",
        "Records without price or quantity.",
        where=f"({RECORD_COST}) IS NULL",
    )
    costs = BILLING_USAGE.query(
        open_tables(spark, source),
        ["workspace_id", "sku", "usage_unit", "workspace_name"],
        [*ADDITIVE_MEASURES, uncosted_records],
        window=window or TimeWindow.last_month(),
    )
    return costs.withColumnRenamed("sku", "sku_name")


def usage_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of ingestion lag in days, to help decide when a window is closed."""
    lag = Dimension(
        "lag_days", "datediff(ingestion_date, usage_date)", "Days until it landed."
    )
    usage_by_lag = BILLING_USAGE.query(
        open_tables(spark, source),
        ["usage_month", lag],
        ["usage_records", "list_cost_usd"],
    )
    month_window = Window.partitionBy("usage_month")
    running_total = F.sum("usage_records").over(month_window.orderBy("lag_days"))
    return usage_by_lag.withColumn(
        "share_landed", running_total / F.sum("usage_records").over(month_window)
    )


def monthly_cost_from_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up daily per-workspace usage and cost to monthly totals per product."""
    daily = BILLING_USAGE.query(
        open_tables(spark, source),
        ["usage_date", "workspace_id", "billing_origin_product"],
        ADDITIVE_MEASURES,
    )
    return BILLING_USAGE.roll_up(
        daily,
        ["usage_month", "billing_origin_product"],
        ADDITIVE_MEASURES,
        "daily_groups",
    )


def monthly_cost_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly cost per workspace and product with the previous calendar month."""
    series_keys = ["workspace_id", "billing_origin_product"]
    monthly = BILLING_USAGE.query(
        open_tables(spark, source), [*series_keys, "usage_month"], ["list_cost_usd"]
    )
    month_start = expr(utc_day("usage_month"))
    month_index = year(month_start) * 12 + month(month_start)
    previous_month = (
        Window.partitionBy(*series_keys).orderBy(month_index).rangeBetween(-1, -1)
    )
    # At precision 38, Spark would round the difference to make room for a carry digit.
    current, previous = (
        col(n).cast("decimal(37,12)") for n in ("list_cost_usd", "previous_cost_usd")
    )
    with_previous = monthly.withColumn(
        "previous_cost_usd", F.max("list_cost_usd").over(previous_month)
    )
    return with_previous.withColumn("change_usd", current - previous)


def cost_by_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Sum monthly cost by tag. A record counts in full toward each tag, or once if untagged."""
    records = BILLING_USAGE.rows(
        open_tables(spark, source), ["usage_month", "custom_tags", "list_cost_usd"]
    )
    return summarize(
        records.selectExpr("*", "explode_outer(custom_tags) AS (tag_key, tag_value)"),
        ["usage_month", "tag_key", "tag_value"],
        usage_records="count(*)",
        list_cost_usd="sum(list_cost_usd)",
    )


def workspace_cost_forecast(
    spark: SparkSession, source: Source, days: int = 14
) -> DataFrame:
    """Forecast workspace cost for ``days`` past the last usage, from trend and day of week."""
    tables = open_tables(spark, source)
    min_date, max_date = (
        BILLING_USAGE.fact(tables).agg(F.min("usage_date"), F.max("usage_date")).first()
    )
    records = BILLING_USAGE.rows(
        tables, ["workspace_id", "usage_date", "list_cost_usd"]
    )
    forecast = forecast_weekly_trend(
        records.filter("workspace_id IS NOT NULL"),
        ["workspace_id"],
        "usage_date",
        "list_cost_usd",
        calendar=(min_date, max_date) if min_date else None,
        horizon=days,
    )
    return forecast.withColumnsRenamed(
        {"forecast": "forecast_cost_usd", "daily_trend": "daily_trend_usd"}
    )
