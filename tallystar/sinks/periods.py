"""Extract date and timestamp bounds from a query's filters for partition pruning."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame

# For ``column <comparison> value``: offsets from the value to the inclusive lower and upper bounds.
_COMPARISON_OFFSETS = {
    "EqualTo": (0, 0),
    "EqualNullSafe": (0, 0),
    "GreaterThan": (1, inf),
    "GreaterThanOrEqual": (0, inf),
    "LessThan": (-inf, -1),
    "LessThanOrEqual": (-inf, 0),
}


@dataclass(frozen=True)
class IntRange:
    """An inclusive integer range from ``low`` to ``high``."""

    low: float = -inf
    high: float = inf

    def __and__(self, other: IntRange) -> IntRange:
        return IntRange(max(self.low, other.low), min(self.high, other.high))

    def meets(self, start: int | None, end: int | None) -> bool:
        """Return whether this range overlaps ``[start, end]``. Nulls match only if unbounded."""
        if start is None or end is None:
            return self == IntRange()
        return max(self.low, start) <= min(self.high, end)


@dataclass(frozen=True)
class TimeBounds:
    """Bounds on a row's date, in epoch days, and on its timestamp, in epoch microseconds."""

    days: IntRange = IntRange()
    times: IntRange = IntRange()

    @staticmethod
    def of(df: DataFrame, day_column: str, time_column: str) -> TimeBounds:
        """Derive bounds on the two columns from the constraints in the optimized plan of ``df``.

        The optimizer has already folded constants and rewritten filters on a timestamp's date as
        filters on the timestamp. Only simple column-to-literal comparisons narrow the bounds, so
        they never exclude a matching row.
        """
        ranges = {day_column: IntRange(), time_column: IntRange()}
        constraints = df._jdf.queryExecution().optimizedPlan().constraints().iterator()
        while constraints.hasNext():
            predicate = constraints.next()
            if predicate.nodeName() not in _COMPARISON_OFFSETS:
                continue
            column, literal, (low_offset, high_offset) = (
                predicate.left(),
                predicate.right(),
                _COMPARISON_OFFSETS[predicate.nodeName()],
            )
            if column.nodeName() == "Literal":
                column, literal, low_offset, high_offset = (
                    literal,
                    column,
                    -high_offset,
                    -low_offset,
                )
            is_simple_comparison = (column.nodeName(), literal.nodeName()) == (
                "AttributeReference",
                "Literal",
            )
            if (
                is_simple_comparison
                and column.name() in ranges
                and isinstance(value := literal.value(), int)
            ):
                ranges[column.name()] &= IntRange(
                    value + low_offset, value + high_offset
                )
        return TimeBounds(ranges[day_column], ranges[time_column])
