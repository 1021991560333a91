"""Models for audit logs, assistant events and denied network requests."""

from __future__ import annotations

from tallystar.models import shared
from tallystar.plans.fields import Dimension, attribute, distinct_count, row_count
from tallystar.plans.model import Model

AUDIT_EVENTS = Model(
    name="audit",
    comment="Audited actions. Those at account level stay in, without a workspace name.",
    time="event_time",
    date="event_date",
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.STORED_EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("service_name", "Service that logged the action."),
        attribute("action_name", "What was done."),
        attribute(
            "audit_level", "Whether a workspace or the whole account was concerned."
        ),
    ),
    measures=(
        row_count("audit_events", "Actions logged."),
        distinct_count("distinct_sessions", "session_id", "Sessions with any action."),
        distinct_count("distinct_actions", "action_name", "Different kinds of action."),
    ),
    details=shared.WORKSPACE_DETAILS,
)

ASSISTANT_EVENTS = Model(
    name="assistant_events",
    comment="Messages that users sent to the platform's assistant.",
    time="event_time",
    date="event_date",
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.STORED_EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("user_agent", "Client that the message came from."),
        attribute("initiated_by", "Login that sent the message."),
    ),
    measures=(
        row_count("assistant_events", "Messages sent."),
        distinct_count(
            "distinct_users", "initiated_by", "Logins seen; case tells them apart."
        ),
    ),
    details=shared.WORKSPACE_DETAILS,
)

INBOUND_DENIALS = Model(
    name="inbound_network",
    comment="Incoming requests that a network policy refused or would have refused.",
    time="event_time",
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute("request_path", "What the caller asked for."),
        Dimension("source_ip", "source.ip", "Address that the request came from."),
        attribute("policy_outcome", "Whether the refusal was enforced or a dry run."),
        attribute("rule_label", "Rule that caught the request."),
    ),
    measures=(row_count("inbound_denied_events", "Refusals, dry runs included."),),
    details=shared.WORKSPACE_DETAILS,
)

OUTBOUND_DENIALS = Model(
    name="outbound_network",
    comment="Outgoing requests that a network policy refused or would have refused.",
    time="event_time",
    edges=(shared.WORKSPACE,),
    dimensions=(
        shared.EVENT_TIME,
        shared.EVENT_DATE,
        *shared.WORKSPACE_FIELDS,
        attribute(
            "destination_type", "The kind of target, such as a domain or a bucket."
        ),
        attribute("destination", "Target that the request was meant for."),
        attribute("access_type", "How the policy treated the request."),
        attribute("network_source_type", "The kind of workload that sent it."),
    ),
    measures=(
        row_count("outbound_denied_events", "Refusals, dry runs included."),
        distinct_count("distinct_destinations", "destination", "Targets refused."),
    ),
    details=shared.WORKSPACE_DETAILS,
)
