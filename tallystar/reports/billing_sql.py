"""DuckDB SQL equivalents of the billing reports."""

from tallystar.reports.common_sql import (
    ENDPOINT_VERSIONS,
    FLOW_VERSIONS,
    JOIN_WORKSPACE,
    PRICED_USAGE,
    USAGE_TOTALS,
    join_as_of,
    join_cluster,
    join_job,
    join_pool,
    join_warehouse,
    month_start,
)

LIST_COST_LATE_JULY_2026 = f"""
SELECT billing_origin_product, sum(cost) AS list_cost_usd
FROM {PRICED_USAGE} WHERE usage_date >= DATE '2026-07-24'
GROUP BY ALL ORDER BY list_cost_usd DESC NULLS LAST
"""

BILLING_GRAND_TOTAL = f"""
SELECT {USAGE_TOTALS}, count(DISTINCT workspace_id) AS distinct_workspaces,
       count(DISTINCT sku_name) AS distinct_skus
FROM {PRICED_USAGE}
"""

BILLING_USAGE_METRICS = f"""
SELECT {month_start("usage_date")} AS usage_month, billing_origin_product, dbr_version, warehouse_size,
       pn.core_count AS pool_node_cores, {USAGE_TOTALS},
       count(DISTINCT f.workspace_id) AS distinct_workspaces,
       count(DISTINCT sku_name) AS distinct_skus
FROM {PRICED_USAGE} f
{join_cluster("f.cluster_id", "usage_start_time")}
{join_warehouse("f.warehouse_id", "usage_start_time")}
{join_pool("f.instance_pool_id", "usage_start_time")}
GROUP BY ALL
"""

BILLING_METRICS_FROM_PREJOINED = BILLING_USAGE_METRICS

BILLING_USAGE_ROWS = f"""
SELECT record_id, f.account_id, f.workspace_id, sku_name, billing_origin_product, usage_start_time,
       usage_end_time, usage_date, usage_unit, usage_quantity, custom_tags, price AS list_price_usd,
       cost AS list_cost_usd, workspace_name, cluster_name, owned_by AS cluster_owner, dbr_version,
       worker_node_type, driver_node_type, warehouse_name, warehouse_type, instance_pool_name,
       j.name AS job_name, j.creator_id AS job_creator_id
FROM {PRICED_USAGE} f
{JOIN_WORKSPACE}
{join_cluster("f.cluster_id", "usage_start_time")}
{join_warehouse("f.warehouse_id", "usage_start_time")}
{join_pool("f.instance_pool_id", "usage_start_time")}
{join_job("f.job_id", "usage_start_time")}
"""

BILLING_ETL_AND_SERVING_USAGE = f"""
SELECT billing_origin_product, flow.name AS flow_name, served_entity_id, count(*) AS usage_records,
       sum(usage_quantity) AS usage_quantity
FROM (
    SELECT *, IF(billing_origin_product = 'DLT', usage_metadata.dlt_pipeline_id, NULL) AS flow_id,
           usage_metadata.endpoint_id
    FROM billing_usage
) f
{join_as_of(FLOW_VERSIONS, "flow", "pipeline_id", "flow_id", "usage_start_time")}
{join_as_of(ENDPOINT_VERSIONS, "served", "endpoint_id", "f.endpoint_id", "usage_start_time")}
GROUP BY ALL
"""

COST_OF_JUNE_2026 = f"""
SELECT f.workspace_id, sku_name, usage_unit, workspace_name, {USAGE_TOTALS},
       count(*) - count(cost) AS uncosted_records
FROM {PRICED_USAGE} f {JOIN_WORKSPACE}
WHERE usage_start_time >= '2026-06-01' AND usage_start_time < '2026-07-01'
GROUP BY ALL
"""

USAGE_ARRIVAL_LAG = f"""
SELECT usage_month, lag_days, count(*) AS usage_records, sum(cost) AS list_cost_usd, share_landed
FROM (
    SELECT {month_start("usage_date")} AS usage_month, (ingestion_date - usage_date)::INT AS lag_days,
           cost, cume_dist() OVER (PARTITION BY usage_month ORDER BY lag_days) AS share_landed
    FROM {PRICED_USAGE}
)
GROUP BY ALL
"""

MONTHLY_COST_FROM_DAILY = f"""
SELECT {month_start("usage_date")} AS usage_month, billing_origin_product,
       count(DISTINCT (usage_date, workspace_id)) AS daily_groups, {USAGE_TOTALS}
FROM {PRICED_USAGE} GROUP BY ALL
"""

MONTHLY_COST_CHANGE = f"""
WITH monthly AS (
    SELECT workspace_id, billing_origin_product, {month_start("usage_date")} AS usage_month,
           sum(cost) AS list_cost_usd
    FROM {PRICED_USAGE} GROUP BY ALL
)
SELECT m.*, b.list_cost_usd AS previous_cost_usd, m.list_cost_usd - b.list_cost_usd AS change_usd
FROM monthly m
LEFT JOIN monthly b ON b.workspace_id IS NOT DISTINCT FROM m.workspace_id
    AND b.billing_origin_product IS NOT DISTINCT FROM m.billing_origin_product
    AND b.usage_month = m.usage_month - INTERVAL 1 MONTH
"""

COST_BY_TAG = f"""
SELECT {month_start("usage_date")} AS usage_month, tag.key AS tag_key, tag.value AS tag_value,
       count(*) AS usage_records, sum(cost) AS list_cost_usd
FROM (
    SELECT usage_date, cost,
           unnest(IF(cardinality(custom_tags) > 0, map_entries(custom_tags), [NULL])) AS tag
    FROM {PRICED_USAGE}
)
GROUP BY ALL
"""

WORKSPACE_COST_FORECAST = f"""
WITH bounds AS (
    SELECT min(usage_date) AS first_day, max(usage_date) - min(usage_date) + 1 AS days
    FROM billing_usage
), calendar AS (
    SELECT first_day + n::INT AS day, n, n >= days AS ahead
    FROM (SELECT *, unnest(range(days + 14)) AS n FROM bounds WHERE days >= 14)
), series AS (
    SELECT workspace_id, day, n, ahead, coalesce(spent, 0)::DOUBLE AS y
    FROM (SELECT DISTINCT workspace_id FROM billing_usage WHERE workspace_id IS NOT NULL)
    JOIN calendar ON true
    LEFT JOIN (
        SELECT workspace_id, usage_date AS day, sum(cost) AS spent FROM {PRICED_USAGE} GROUP BY ALL
    ) USING (workspace_id, day)
), centered AS (
    SELECT *, n - avg(n) FILTER (NOT ahead) OVER same AS x,
           avg(y) FILTER (NOT ahead) OVER same AS usual
    FROM series WINDOW same AS (PARTITION BY workspace_id, dayofweek(day))
), fitted AS (
    SELECT workspace_id, sum(x * (y - usual)) / sum(x * x) AS slope
    FROM centered WHERE NOT ahead GROUP BY ALL
)
SELECT workspace_id, day AS forecast_date, usual + slope * x AS forecast_cost_usd,
       slope AS daily_trend_usd
FROM centered JOIN fitted USING (workspace_id) WHERE ahead
"""
