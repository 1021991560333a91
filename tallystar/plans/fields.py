"""Dimensions and measures: named Spark SQL expressions with a description and a display format."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Display label overrides for words in a field name. All other words are capitalized.
_LABEL_WORDS = {
    "api": "API",
    "cpu": "CPU",
    "dbr": "DBR",
    "gpus": "GPUs",
    "id": "ID",
    "ip": "IP",
    "mb": "MB",
    "ms": "(ms)",
    "percent": "%",
    "s": "(s)",
    "sku": "SKU",
    "skus": "SKUs",
    "usd": "(USD)",
    "vcpu": "vCPU",
}


@dataclass(frozen=True)
class Format:
    """A display format for clients. It is stored as column metadata and never rounds values."""

    format_type: str
    date_format: str | None = None
    decimal_places: int | None = None
    currency_code: str | None = None


def decimal_format(places: int) -> Format:
    """Create a number format with a fixed number of decimal places."""
    return Format("number", decimal_places=places)


INTEGER_FORMAT = decimal_format(0)
USD = Format("currency", decimal_places=2, currency_code="USD")
DAY_FORMAT = Format("date", date_format="year_month_day")
MONTH_FORMAT = Format("date", date_format="locale_short_month")


@dataclass(frozen=True)
class Field:
    """A named expression over fact columns and joined columns, the latter referenced by path.

    ``cluster.worker_node.core_count`` reads ``core_count`` through the join ``cluster`` and its
    child ``worker_node``. The label is derived from the name by default.
    """

    name: str
    expression: str
    comment: str = ""
    format: Format | None = None
    label: str = ""

    def __post_init__(self) -> None:
        if not self.label:
            words = (
                _LABEL_WORDS.get(word, word.capitalize())
                for word in self.name.split("_")
            )
            object.__setattr__(self, "label", " ".join(words))

    @property
    def metadata(self) -> dict[str, object]:
        """The column metadata for this field: label, comment and format."""
        entries = {"label": self.label, "comment": self.comment}
        if self.format:
            entries |= asdict(self.format)
        return {key: value for key, value in entries.items() if value is not None}

    def column(self) -> Column:
        """Return the expression aliased to this field's name, with its metadata attached."""
        return expr(self.expression).alias(self.name, metadata=self.metadata)


@dataclass(frozen=True)
class Dimension(Field):
    """A row-level field used for grouping or filtering."""


@dataclass(frozen=True)
class Measure(Field):
    """An aggregate over fact rows. It is ``additive`` if group values sum to the overall value.

    For a low-cardinality distinct count, ``counts_few`` is the expression being counted.
    """

    additive: bool = False
    counts_few: str | None = None


def attribute(name: str, comment: str, format: Format | None = None) -> Dimension:
    """Expose a fact column as a dimension with the same name."""
    return Dimension(name, name, comment, format)


def row_count(
    name: str, comment: str, *, where: str | None = None, label: str = ""
) -> Measure:
    """Define a count of fact rows, optionally filtered by ``where``."""
    return Measure(
        name,
        _with_filter_clause("count(*)", where),
        comment,
        INTEGER_FORMAT,
        label,
        additive=True,
    )


def distinct_count(
    name: str, value: str, comment: str, *, where: str | None = None
) -> Measure:
    """Define an exact count of distinct non-null values.

    Counts of the same expression with different filters share one copy of the rows in the shuffle.
    """
    return Measure(
        name,
        _with_filter_clause(f"count(DISTINCT {value})", where),
        comment,
        INTEGER_FORMAT,
    )


def low_cardinality_distinct_count(name: str, value: str, comment: str) -> Measure:
    """Define a ``distinct_count`` of a low-cardinality value that benefits from pre-aggregation."""
    return replace(distinct_count(name, value, comment), counts_few=value)


def total(
    name: str,
    value: str,
    comment: str,
    format: Format = INTEGER_FORMAT,
    label: str = "",
) -> Measure:
    """Define a sum, which is null if there are no values. Joined values count once per fact row."""
    return Measure(name, f"sum({value})", comment, format, label, additive=True)


def average(
    name: str, value: str, comment: str, places: int = 1, label: str = ""
) -> Measure:
    """Define an unweighted mean of the non-null values."""
    return Measure(name, f"avg({value})", comment, decimal_format(places), label)


def maximum(name: str, value: str, comment: str) -> Measure:
    """Define a measure for the maximum value."""
    return Measure(name, f"max({value})", comment, INTEGER_FORMAT)


def ratio(name: str, numerator: Measure, denominator: Measure, comment: str) -> Measure:
    """Define a ratio of two measures, computed after aggregation; null if the denominator is 0."""
    quotient = (
        f"try_divide(CAST({numerator.expression} AS DOUBLE), {denominator.expression})"
    )
    return Measure(name, quotient, comment, decimal_format(4))


def _with_filter_clause(aggregate: str, where: str | None) -> str:
    return f"{aggregate} FILTER (WHERE {where})" if where else aggregate
