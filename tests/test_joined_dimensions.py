"""Compare all joined dimensions of each model, queried together, with reference SQL joins."""

import pytest

from tallystar import MODELS
from tallystar.reports import common_sql as sql
from tests.comparing import assert_matches_sql

_CLUSTER_COLUMNS = "cluster_name, worker_core_count AS cluster_worker_cores"
_ALL_CLUSTER_COLUMNS = f"""{_CLUSTER_COLUMNS}, owned_by AS cluster_owner, dbr_version,
    worker_memory_mb AS cluster_worker_memory_mb, worker_pool_name,
    worker_pool_core_count AS worker_pool_cores"""
_CLUSTER_POOL_COLUMNS = """worker_pool_name AS cluster_worker_pool_name,
    worker_pool_core_count AS cluster_worker_pool_cores"""
_POOL_COLUMNS = "instance_pool_name, pn.core_count AS pool_node_cores"
_USAGE_SUBQUERY = f"""(
    SELECT *, usage_metadata.endpoint_id, usage_start_time AS t,
           IF(billing_origin_product = 'DLT', usage_metadata.dlt_pipeline_id, NULL) AS flow_id
    FROM {sql.SCOPED_USAGE}
)"""

# Select list and FROM clause for each model's joined dimensions, excluding the workspace name.
JOINED_DIMENSION_SQL = {
    "billing_usage": f"""{_ALL_CLUSTER_COLUMNS}, worker_gpu_count AS cluster_worker_gpus,
        driver_core_count AS cluster_driver_cores, warehouse_name, warehouse_size, {_POOL_COLUMNS},
        j.name AS job_name, flow.name AS pipeline_name, endpoint_name AS serving_endpoint,
        served_entity_name AS served_entity
        FROM {_USAGE_SUBQUERY} f {sql.join_cluster("f.cluster_id", "t")} {sql.join_job("f.job_id", "t")}
        {sql.join_warehouse("f.warehouse_id", "t")} {sql.join_pool("f.instance_pool_id", "t")}
        {sql.join_as_of(sql.FLOW_VERSIONS, "flow", "pipeline_id", "flow_id", "t")}
        {sql.join_as_of(sql.ENDPOINT_VERSIONS, "s", "endpoint_id", "f.endpoint_id", "t")}""",
    "job_run_timeline": f"""j.name AS job_name, creator_id AS job_creator, run_as AS job_run_as
        FROM job_run_timeline f {sql.join_job("f.job_id", "period_start_time")}""",
    "pipeline_update_timeline": f"""flow.name AS pipeline_name, pipeline_type
        FROM (SELECT *, period_start_time AS t FROM pipeline_update_timeline) f
        {sql.join_as_of(sql.FLOW_VERSIONS, "flow", "pipeline_id", "f.pipeline_id", "t")}""",
    "node_timeline": f"""{_ALL_CLUSTER_COLUMNS}, worker_node_type AS cluster_worker_node_type
        FROM node_timeline f {sql.join_cluster("f.cluster_id", "start_time")}""",
    "instance_events": f"""{_CLUSTER_COLUMNS}, worker_node_type AS cluster_worker_node_type,
        {_CLUSTER_POOL_COLUMNS}, {_POOL_COLUMNS}, pn.memory_mb AS pool_node_memory_mb
        FROM instance_events f {sql.join_cluster("f.cluster_id", "event_time")}
        {sql.join_pool("f.instance_pool_id", "event_time")}""",
    "query_history": f"""warehouse_name, warehouse_size, {_CLUSTER_COLUMNS}, {_CLUSTER_POOL_COLUMNS}
        FROM {sql.FLAT_STATEMENTS} f {sql.join_cluster("f.cluster_id", "start_time")}
        {sql.join_warehouse("f.warehouse_id", "start_time")}""",
    "endpoint_usage": f"""endpoint_name, served_entity_name, entity_type, entity_name
        FROM (SELECT workspace_id, served_entity_id AS id, request_time FROM endpoint_usage) f
        {sql.join_as_of(sql.ENTITY_VERSIONS, "s", "served_entity_id", "id", "request_time")}""",
    "run_metrics_history": """e.name AS experiment_name, run_name, status AS run_status,
        created_by AS run_created_by
        FROM run_metrics_history f
        LEFT JOIN experiments_latest e USING (workspace_id, experiment_id)
        LEFT JOIN runs_latest r ON r.workspace_id = f.workspace_id AND r.run_id = f.run_id""",
}


@pytest.mark.parametrize("name", JOINED_DIMENSION_SQL)
def test_joined_dimensions_match_sql(awkward, awkward_folder, name):
    model = MODELS[name]
    edge_prefixes = tuple(f"{edge.name}." for edge in model.edges)
    joined_dims = [
        dimension
        for dimension in model.dimensions
        if dimension.expression.startswith(edge_prefixes)
    ]
    count_measure = model.measures[0]
    expected_sql = f"""SELECT count(*) AS {count_measure.name}, workspace_name, {JOINED_DIMENSION_SQL[name]}
                   {sql.JOIN_WORKSPACE} GROUP BY ALL"""
    assert assert_matches_sql(
        model.query(awkward, joined_dims, [count_measure]), awkward_folder, expected_sql
    )
