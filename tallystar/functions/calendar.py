"""Date truncation and time window helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_day(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp.

    The time zone check is constant-folded, so in a UTC session the expression reduces to a plain
    cast, which lets Spark push date filters down to the scan.
    """
    epoch_days = f"CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT)"
    return (
        "IF(current_timezone() IN ('UTC', 'Etc/UTC', 'GMT'), "
        f"CAST({timestamp} AS DATE), date_from_unix_date({epoch_days}))"
    )


def month_start(date_expr: str) -> str:
    """Return a timestamp expression for midnight UTC on the first day of a date's month."""
    return f"timestamp_seconds(unix_date(trunc({date_expr}, 'MONTH')) * {SECONDS_PER_DAY}L)"


def hour_start(timestamp: str) -> str:
    """Return a SQL expression that truncates a timestamp to the UTC hour."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {SECONDS_PER_HOUR}))"


def trailing_days(date_expr: str, days: int, as_of: date | None = None) -> str:
    """Return a predicate for dates on or after ``as_of`` (default today) minus ``days`` days.

    There is no upper bound.
    """
    start_date = (as_of or datetime.now(timezone.utc).date()) - timedelta(days=days)
    return f"{date_expr} >= DATE '{start_date:%Y-%m-%d}'"


@dataclass(frozen=True)
class TimeWindow:
    """The half-open range ``[start, end)``. Dates are midnight UTC and naive datetimes are UTC.

    Checks and statements use a window entirely in the past, so that rows arriving during the run
    cannot change the result. If ``end`` is omitted, the window has no upper bound.
    """

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end and _ensure_timezone(self.end) < _ensure_timezone(self.start):
            raise ValueError(
                f"the window ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def last_month(cls) -> TimeWindow:
        """Return the window for the most recent complete calendar month."""
        end = datetime.now(timezone.utc).date().replace(day=1)
        return cls((end - timedelta(days=1)).replace(day=1), end)

    def holds(self, timestamp: str) -> str:
        """Return a SQL predicate that is true when the timestamp is within the window."""
        return " AND ".join(
            f"{timestamp} {comparison} TIMESTAMP '{_ensure_timezone(bound).isoformat()}'"
            for comparison, bound in ((">=", self.start), ("<", self.end))
            if bound
        )


def _ensure_timezone(value: date) -> datetime:
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
