"""Reusable Spark metrics over the operational logs of a data platform."""

from tallystar.functions.calendar import TimeWindow
from tallystar.models import MODELS
from tallystar.models.platform import PLATFORM
from tallystar.plans.edges import Interval, Latest, Lookup, PointInTime
from tallystar.plans.fields import Dimension, Measure
from tallystar.plans.model import Model
from tallystar.session import create_session
from tallystar.sources.tables import Tables

__all__ = [
    "MODELS",
    "PLATFORM",
    "Dimension",
    "Interval",
    "Latest",
    "Lookup",
    "Measure",
    "Model",
    "PointInTime",
    "Tables",
    "TimeWindow",
    "create_session",
]
