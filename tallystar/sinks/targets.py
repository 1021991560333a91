"""Publish targets, which replace a table only after its new snapshot passes validation.

Every target follows the write-audit-publish pattern: the new snapshot is staged, reconciled with
the fact table by daily row count and checksum, and then committed atomically. On any failure before
the commit, readers keep the last good snapshot, and a table whose first publish fails is not created.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallystar.operators.lanes import LANE, prune_lanes_before
from tallystar.session import meanwhile
from tallystar.sinks.catalog_versions import CatalogTable, CatalogVersion
from tallystar.sinks.periods import TimeBounds, IntRange
from tallystar.sinks.versions import (
    DAY_COLUMN,
    DEFAULT_RETAINED_VERSIONS,
    Day,
    Version,
    VersionedTable,
    summarize_days,
    build_day_predicate,
    filter_by_days,
)
from tallystar.sources.tables import MissingTableError


class RejectedCopyError(RuntimeError):
    """Raised when a fully written snapshot fails validation and is not published."""


@dataclass(frozen=True)
class ViewCopy:
    """A temporary view in the current session. It has no precomputed partition statistics."""

    rows: DataFrame

    @property
    def schema(self) -> StructType:
        """The view's schema, including column metadata."""
        return self.rows.schema

    def read(self, bounds: TimeBounds = TimeBounds()) -> DataFrame:
        """Return a superset of the rows within ``bounds``."""
        return filter_by_days(self.rows, bounds.days)


Copy = Version | CatalogVersion | ViewCopy

# Returns a fact table's daily statistics from the given date onward, or for all dates if None.
FactDays = Callable[[date | None], list[Day]]


class Target(ABC):
    """A destination for published tables."""

    @abstractmethod
    def release(
        self,
        name: str,
        df: DataFrame,
        get_fact_stats: FactDays,
        key_cols: Sequence[str],
    ) -> None:
        """Publish ``df`` as the table ``name`` if it reconciles with the fact table's statistics.

        ``df`` must contain ``DAY_COLUMN`` and ``key_cols``, the first of which is the time column.
        A lane column, if present, must be consistent with ``DAY_COLUMN`` and is not published.
        """

    @abstractmethod
    def live(self, spark: SparkSession, name: str) -> Copy | None:
        """Return the live snapshot of the table ``name``, if any."""

    def first_replaced_day(self, spark: SparkSession, name: str) -> date | None:
        """Return the first date a release would overwrite, or None if there is no lower bound."""
        return None

    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table ``name`` has a live snapshot."""
        return self.live(spark, name) is not None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all rows from the live snapshot of the table ``name``."""
        if (snapshot := self.live(spark, name)) is None:
            raise MissingTableError(f"{name} has not been published")
        return snapshot.read()


class VersionedTarget(Target):
    """Tables partitioned by date regardless of size, whose versions share unchanged partitions.

    With ``since``, an already published table is refreshed incrementally: only partitions from that
    date onward are read, joined and replaced, and those with no new rows are dropped.
    ``changed_only`` also skips partitions whose fact rows are unchanged, keeping their published
    dimension values, so late-arriving rows of any age cost one narrow scan plus a rewrite of their
    own partitions. When dimensions are too large to broadcast, the dates and join keys of earlier
    partitions are also scanned, but not shuffled.

    The latest ``keep`` versions are retained. ``approve`` receives each complete new version just
    before it is committed, and can reject it by raising ``RejectedCopyError``.
    """

    since: date | None
    keep: int
    changed_only: bool
    approve: Callable[[DataFrame], None] | None

    @abstractmethod
    def table(self, spark: SparkSession, name: str) -> VersionedTable | CatalogTable:
        """Return the versioned table ``name``."""

    def first_replaced_day(self, spark: SparkSession, name: str) -> date | None:
        return self.since if self.since and self.has(spark, name) else None

    def release(
        self,
        name: str,
        df: DataFrame,
        get_fact_stats: FactDays,
        key_cols: Sequence[str],
    ) -> None:
        table = self.table(df.sparkSession, name)
        live, earlier_days, unchanged_days = table.live(), [], []
        if since := self.since if live else None:
            df = prune_lanes_before(df.filter(col(DAY_COLUMN) >= since), since)
            overwrite_bounds = TimeBounds(
                days=IntRange(low=(since - date(1970, 1, 1)).days)
            )
            earlier_days = [day for day in live.days if not day.meets(overwrite_bounds)]

        def validate_version(version: Version | CatalogVersion) -> None:
            _validate_days(version.days, earlier_days + get_expected())
            if self.approve:
                self.approve(version.read())

        # Compute uncached fact statistics concurrently, on cores left idle by dimension preparation.
        with meanwhile(df.sparkSession, lambda: get_fact_stats(since)) as get_expected:
            if live and self.changed_only:
                unchanged_days = [day for day in get_expected() if day in live.days]
                df = df.filter(
                    build_day_predicate(
                        [day.day for day in get_expected() if day not in live.days]
                    )
                )
            table.write(df, key_cols, earlier_days + unchanged_days, validate_version)

    def live(self, spark: SparkSession, name: str) -> Version | CatalogVersion | None:
        return self.table(spark, name).live()


@dataclass(frozen=True)
class FolderTarget(VersionedTarget):
    """Publishes manifest-tracked Parquet tables to subdirectories of ``folder``."""

    folder: str
    since: date | None = None
    keep: int = DEFAULT_RETAINED_VERSIONS
    changed_only: bool = False
    approve: Callable[[DataFrame], None] | None = None

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/{name}", self.keep)


@dataclass(frozen=True)
class CatalogTarget(VersionedTarget):
    """Publishes views to an existing catalog namespace, backed by tables holding the partitions."""

    namespace: str
    since: date | None = None
    keep: int = DEFAULT_RETAINED_VERSIONS
    changed_only: bool = False
    approve: Callable[[DataFrame], None] | None = None
    table_format: str = "parquet"

    def table(self, spark: SparkSession, name: str) -> CatalogTable:
        return CatalogTable(spark, self.namespace, name, self.table_format, self.keep)


class ViewTarget(Target):
    """Publishes temporary views, for querying models with SQL without persisting any data."""

    def release(
        self,
        name: str,
        df: DataFrame,
        get_fact_stats: FactDays,
        key_cols: Sequence[str],
    ) -> None:
        _validate_days(summarize_days(df, key_cols), get_fact_stats(None))
        df.drop(LANE).createOrReplaceTempView(name)

    def live(self, spark: SparkSession, name: str) -> ViewCopy | None:
        return ViewCopy(spark.table(name)) if spark.catalog.tableExists(name) else None


def _validate_days(actual: Collection[Day], expected: Collection[Day]) -> None:
    if mismatched := {day.folder_name for day in set(actual) ^ set(expected)}:
        actual_count, expected_count = (
            sum(day.rows for day in days) for days in (actual, expected)
        )
        raise RejectedCopyError(
            f"the new copy has {actual_count} rows and its fact has {expected_count}; they differ on "
            f"{len(mismatched)} days, first in {min(mismatched)}"
        )
