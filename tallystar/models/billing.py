"""Model for billable usage and its cost at list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.functions.calendar import month_start
from tallystar.functions.pricing import list_cost, list_price
from tallystar.models import shared
from tallystar.plans.edges import Interval, PointInTime
from tallystar.plans.fields import (
    DAY_FORMAT,
    MONTH_FORMAT,
    USD,
    INTEGER_FORMAT,
    Dimension,
    attribute,
    decimal_format,
    low_cardinality_distinct_count,
    row_count,
    total,
)
from tallystar.plans.model import Model

USAGE_TIME = "usage_start_time"

# History tables that exist only on platforms with managed ETL or model serving.
OPTIONAL_TABLES = ("pipelines", "served_entities")

# Each id in usage_metadata is a valid foreign key only for these products.
CLUSTER_PRODUCTS = "billing_origin_product IN ('JOBS', 'ALL_PURPOSE', 'DLT')"
JOB_PRODUCTS = "billing_origin_product = 'JOBS'"
PIPELINE_PRODUCTS = "billing_origin_product = 'DLT'"


def _with_list_price(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(
        "* EXCEPT (pricing)", f"{list_price('pricing')} AS list_price_usd"
    )


PRICE = Interval(
    "price",
    "list_prices",
    ["sku_name"],
    at=USAGE_TIME,
    start="price_start_time",
    end="price_end_time",
    source=_with_list_price,
)

# A usage record references only the few resources it used, so these join keys are often null.
CLUSTER = shared.cluster_as_of(
    USAGE_TIME, "usage_metadata.cluster_id", when=CLUSTER_PRODUCTS
)
WAREHOUSE = shared.warehouse_as_of(USAGE_TIME, "usage_metadata.warehouse_id")
POOL = shared.pool_as_of(USAGE_TIME, "usage_metadata.instance_pool_id")
JOB = shared.job_as_of(USAGE_TIME, "usage_metadata.job_id", when=JOB_PRODUCTS)
PIPELINE = shared.pipeline_as_of(
    USAGE_TIME, "usage_metadata.dlt_pipeline_id", when=PIPELINE_PRODUCTS
)

RECORD_COST = list_cost("usage_quantity", "price.list_price_usd")


def build_billing_model(endpoint_key: str = "endpoint_id") -> Model:
    """Build the billing usage model.

    Each record's endpoint id is joined to ``endpoint_key`` in ``served_entities``. An endpoint can
    serve several entities at once; all its usage is attributed to the most recently changed one,
    with ties broken by the highest id. If usage records reference the entity directly, pass
    ``"served_entity_id"``.
    """
    served_entity_edge = PointInTime(
        "served",
        "served_entities",
        shared.workspace_scoped_keys(**{endpoint_key: "usage_metadata.endpoint_id"}),
        at=USAGE_TIME,
        tie_break=("served_entity_id",),
    )
    return Model(
        name="billing_usage",
        comment="Usage records with their price and the compute they ran on, as it was then.",
        time=USAGE_TIME,
        date="usage_date",
        grain=("record_id",),
        edges=(
            shared.WORKSPACE,
            PRICE,
            CLUSTER,
            WAREHOUSE,
            POOL,
            JOB,
            PIPELINE,
            served_entity_edge,
        ),
        optional_edges=("pipeline", "served"),
        dimensions=(
            attribute("usage_date", "Day that the usage is booked on.", DAY_FORMAT),
            Dimension(
                "usage_month",
                month_start("usage_date"),
                "Month of the usage date.",
                MONTH_FORMAT,
            ),
            *shared.WORKSPACE_FIELDS,
            shared.ACCOUNT_ID,
            Dimension("sku", "sku_name", "The item in the price list."),
            attribute("cloud", "Cloud provider that hosted the work."),
            attribute("billing_origin_product", "Product that caused the usage."),
            attribute("usage_unit", "What the quantity counts."),
            shared.CLUSTER_NAME,
            shared.CLUSTER_OWNER,
            shared.DBR_VERSION,
            shared.CLUSTER_WORKER_CORES,
            shared.CLUSTER_WORKER_MEMORY,
            Dimension(
                "cluster_worker_gpus",
                "cluster.worker_node.gpu_count",
                "GPUs per worker.",
                INTEGER_FORMAT,
            ),
            Dimension(
                "cluster_driver_cores",
                "cluster.driver_node.core_count",
                "Cores of the cluster's driver node.",
                INTEGER_FORMAT,
            ),
            *shared.worker_pool_fields(),
            shared.WAREHOUSE_NAME,
            shared.WAREHOUSE_SIZE,
            shared.POOL_NAME,
            shared.POOL_NODE_CORES,
            shared.JOB_NAME,
            shared.PIPELINE_NAME,
            Dimension(
                "serving_endpoint", "served.endpoint_name", "The endpoint's name then."
            ),
            Dimension(
                "served_entity",
                "served.served_entity_name",
                "What the endpoint served.",
            ),
        ),
        measures=(
            row_count(
                "usage_records", "Usage records, repeats and corrections included."
            ),
            total(
                "usage_quantity",
                "usage_quantity",
                "Quantity used. Units differ, so group or filter by usage unit.",
                decimal_format(2),
            ),
            total(
                "list_cost_usd",
                RECORD_COST,
                "Quantity times the price when the usage began. Unpriced records add nothing.",
                USD,
            ),
            low_cardinality_distinct_count(
                "distinct_workspaces", "workspace_id", "Workspaces with any usage."
            ),
            low_cardinality_distinct_count(
                "distinct_skus", "sku_name", "Price list items with any usage."
            ),
        ),
        reshaped={"cloud": None, "usage_metadata": None, "ingestion_date": None},
        details={
            "list_price_usd": "price.list_price_usd",
            "list_cost_usd": RECORD_COST,
            **shared.WORKSPACE_DETAILS,
            **shared.CLUSTER_DETAILS,
            "dbr_version": "cluster.dbr_version",
            "worker_node_type": "cluster.worker_node_type",
            "driver_node_type": "cluster.driver_node_type",
            "warehouse_name": "warehouse.warehouse_name",
            "warehouse_type": "warehouse.warehouse_type",
            "instance_pool_name": "pool.instance_pool_name",
            "job_name": "job.name",
            "job_creator_id": "job.creator_id",
            "pipeline_name": "pipeline.name",
            "endpoint_name": "served.endpoint_name",
            "served_entity_name": "served.served_entity_name",
        },
    )


BILLING_USAGE = build_billing_model()
