"""Fact models for model serving, the inference gateway and experiment tracking."""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.edges import Lookup, PointInTime
from tallystar.plans.fields import (
    DAY_FORMAT,
    USD,
    Dimension,
    attribute,
    average,
    distinct_count,
    row_count,
    total,
)
from tallystar.plans.model import Model

_STATUS_CODE = attribute("status_code", "HTTP status of the reply.")
_REQUEST_COUNT = row_count("requests", "Requests received, whatever their outcome.")
_EXPERIMENT_LOOKUP = Lookup(
    "experiment", "experiments_latest", ["workspace_id", "experiment_id"]
)

ENDPOINT_USAGE = Model(
    name="endpoint_usage",
    comment="Requests to served models, with what the endpoint served at the time.",
    time="request_time",
    edges=(
        shared.WORKSPACE,
        PointInTime(
            "served",
            "served_entities",
            ["workspace_id", "served_entity_id"],
            at="request_time",
        ),
    ),
    dimensions=(
        attribute("request_time", "When the request came in."),
        shared.day_dimension("request_date", "request_time"),
        *shared.WORKSPACE_FIELDS,
        attribute("requester", "Who sent the request."),
        _STATUS_CODE,
        Dimension(
            "streaming",
            "request_streaming",
            "Whether the reply was sent piece by piece.",
        ),
        Dimension(
            "endpoint_name", "served.endpoint_name", "The endpoint's name at the time."
        ),
        Dimension(
            "served_entity_name",
            "served.served_entity_name",
            "Deployment that answered.",
        ),
        Dimension("entity_type", "served.entity_type", "The kind of model deployed."),
        Dimension("entity_name", "served.entity_name", "The model deployed."),
    ),
    measures=(
        _REQUEST_COUNT,
        total("total_input_tokens", "input_token_count", "Tokens sent to the model."),
        total(
            "total_output_tokens",
            "output_token_count",
            "Tokens that the model returned.",
        ),
        average(
            "avg_input_tokens", "input_token_count", "Mean tokens sent per request."
        ),
        average(
            "avg_output_tokens",
            "output_token_count",
            "Mean tokens returned per request.",
        ),
        distinct_count("distinct_requesters", "requester", "Callers seen."),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        "endpoint_name": "served.endpoint_name",
        "served_entity_name": "served.served_entity_name",
        "entity_type": "served.entity_type",
        "entity_name": "served.entity_name",
        "entity_version": "served.entity_version",
    },
)

GATEWAY_USAGE = Model(
    name="gateway_usage",
    comment="Requests passed on by the inference gateway.",
    time="event_time",
    grain=("invocation_id",),
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("endpoint_name", "Gateway endpoint that was called."),
        attribute("destination_type", "The kind of backend that the request went to."),
        attribute("destination_name", "Backend that the request went to."),
        attribute("requester_type", "Whether a person or a service called."),
        attribute("api_type", "The interface used, such as chat or embeddings."),
        _STATUS_CODE,
    ),
    measures=(
        _REQUEST_COUNT,
        total("total_input_tokens", "input_tokens", "Tokens sent to backends."),
        total("total_output_tokens", "output_tokens", "Tokens that backends returned."),
        total(
            "total_tokens",
            "total_tokens",
            "Tokens both ways, as the gateway reports them.",
        ),
        average("avg_latency_ms", "latency_ms", "Mean wait for the whole reply."),
        average(
            "avg_time_to_first_byte_ms",
            "time_to_first_byte_ms",
            "Mean wait for its start.",
        ),
        distinct_count(
            "distinct_endpoints", "endpoint_id", "Gateway endpoints called."
        ),
    ),
    details=shared.WORKSPACE_DETAILS,
)

EXTERNAL_MODEL_SPEND = Model(
    name="external_model_spend",
    comment="Estimated hourly spend with outside model providers.",
    time="usage_start_time",
    date="usage_date",
    grain=("record_id",),
    edges=(shared.WORKSPACE,),
    dimensions=(
        attribute("usage_date", "Day that the spend is booked on.", DAY_FORMAT),
        attribute("usage_start_time", "Start of the hour that the record covers."),
        *shared.WORKSPACE_FIELDS,
        attribute("usage_unit", "Currency of the amount."),
    ),
    measures=(
        row_count("spend_records", "Spend records logged."),
        total(
            "total_spend_usd",
            "usage_quantity",
            "The amounts, which need no price list.",
            USD,
        ),
    ),
    details=shared.WORKSPACE_DETAILS,
)

EXPERIMENT_METRICS = Model(
    name="run_metrics_history",
    comment="Values logged by training runs, with their run and experiment.",
    time="metric_time",
    edges=(
        shared.WORKSPACE,
        Lookup(
            "run",
            "runs_latest",
            ["workspace_id", "run_id"],
            children=(_EXPERIMENT_LOOKUP,),
        ),
        _EXPERIMENT_LOOKUP,
    ),
    dimensions=(
        attribute("metric_time", "When the value was measured."),
        shared.day_dimension("metric_date", "metric_time"),
        *shared.WORKSPACE_FIELDS,
        attribute("metric_name", "What was measured."),
        attribute("experiment_id", "The experiment that the point itself names."),
        Dimension(
            "experiment_name", "experiment.name", "Today's name of that experiment."
        ),
        attribute("run_id", "The training run, within its workspace."),
        Dimension("run_name", "run.run_name", "Today's name of the run."),
        Dimension("run_status", "run.status", "Where the run stands today."),
        Dimension("run_created_by", "run.created_by", "Who started the run."),
    ),
    measures=(
        row_count("metric_datapoints", "Values logged."),
        distinct_count("distinct_runs", "run_id", "Runs that logged anything."),
        distinct_count(
            "distinct_experiments", "experiment_id", "Experiments with any value."
        ),
        distinct_count("distinct_metrics", "metric_name", "Different things measured."),
        average(
            "avg_metric_value",
            "metric_value",
            "Mean value; only meaningful within one metric name.",
            places=4,
        ),
    ),
    details={
        **shared.WORKSPACE_DETAILS,
        "run_name": "run.run_name",
        "run_status": "run.status",
        "run_created_by": "run.created_by",
        "run_start_time": "run.start_time",
        "run_end_time": "run.end_time",
        "experiment_name": "experiment.name",
    },
)
