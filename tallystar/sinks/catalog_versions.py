"""A versioned published table, exposed as a catalog view that any SQL tool can read.

Each version writes one immutable backing table (its ``copy``) with the day partitions it replaces.
That table's properties map every day in the version to the backing table that stores it. The view
is a union of those tables, and a single ``ALTER VIEW`` switches it to the next version.
``CREATE OR REPLACE`` is not atomic, because Spark runs it as a drop followed by a create.

The catalog cannot atomically reject a conflicting commit, so use a single writer per table. Backing
tables that no retained version references are dropped if this run created them, and are otherwise
listed by ``leftovers``.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallystar.functions.names import quoted, text
from tallystar.operators.lanes import LANE
from tallystar.sinks.layout import partitioned_writer
from tallystar.sinks.manifests import (
    UNIQUE_NAME_PATTERN,
    ConcurrentCommitError,
    generate_unique_name,
)
from tallystar.sinks.periods import TimeBounds
from tallystar.sinks.versions import (
    DAY_COLUMN,
    DEFAULT_RETAINED_VERSIONS,
    Day,
    summarize_days,
    narrowed,
    build_day_predicate,
)

logger = logging.getLogger(__name__)

# Maximum backing tables per view. At the limit, the smaller half is compacted into the new table.
MOST_COPIES = 16

# The day column's metadata stores the view's current copy ID, so both are updated atomically.
_COPY_MARKER = "copy"
_VERSION_PROPERTY = "published.version"
_DAY_PROPERTY = "published.day."

# For each view, the IDs of the backing tables that this run has created and not yet dropped.
_copies_created_this_run: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class CatalogVersion:
    """A complete table snapshot. ``earlier`` lists the copy IDs of earlier retained versions."""

    table: CatalogTable
    copy: str
    number: int
    earlier: list[str]
    days: dict[Day, str]

    @property
    def schema(self) -> StructType:
        """The version's schema, including column metadata."""
        return self.table.spark.table(self.table.name_of(self.copy)).schema

    def read(self, bounds: TimeBounds = TimeBounds()) -> DataFrame:
        """Read this version, pruning partitions by ``bounds``. Rows outside them may remain."""
        return narrowed(self.table.spark.sql(self.sql()), self.days, bounds)

    def sql(self) -> str:
        """Build a query that unions this version's backing table with the partitions it reuses."""
        reused_days = defaultdict(list)
        for day, copy_id in self.days.items():
            if copy_id != self.copy:
                reused_days[copy_id].append(day.day)
        filters = {self.copy: "true"} | {
            copy: build_day_predicate(days) for copy, days in reused_days.items()
        }
        queries = (
            f"SELECT * FROM {self.table.name_of(c)} WHERE {f}"
            for c, f in filters.items()
        )
        return " UNION ALL ".join(queries)


@dataclass(frozen=True)
class CatalogTable:
    """A versioned view ``name`` in ``namespace`` that retains its latest ``keep`` versions."""

    spark: SparkSession
    namespace: str
    name: str
    table_format: str = "parquet"
    keep: int = DEFAULT_RETAINED_VERSIONS

    @property
    def view(self) -> str:
        """The qualified name of the view that exposes the current version."""
        return f"{self.namespace}.{self.name}"

    def name_of(self, copy: str) -> str:
        """Return the qualified name of the backing table for ``copy``."""
        return f"{self.view}_{copy}"

    def live(self) -> CatalogVersion | None:
        """Return the current version, or None if no write has succeeded yet."""
        copy = self._live_copy()
        return self._version(copy) if copy else None

    def kept(self) -> list[CatalogVersion]:
        """Return all retained versions, ending with the current one."""
        current = self.live()
        return [*map(self._version, current.earlier), current] if current else []

    def write(
        self,
        rows: DataFrame,
        id_columns: Sequence[str],
        unchanged_days: Sequence[Day],
        approve: Callable[[CatalogVersion], None],
    ) -> None:
        """Publish a new version from ``rows``, which need ``DAY_COLUMN``, and ``unchanged_days``.

        Unchanged days are carried over as is from the current version. ``approve`` receives the
        staged version before it is visible to readers, and may raise to abort the commit.
        """
        current = self.live()
        rows = rows.select(
            *(quoted(n) for n in rows.columns if n != DAY_COLUMN), DAY_COLUMN
        )
        if (
            unchanged_days
            and current.schema.simpleString() != rows.drop(LANE).schema.simpleString()
        ):
            raise ValueError(
                f"the columns of {self.view} have changed; publish it whole"
            )
        days = {day: current.days[day] for day in unchanged_days}
        if days_to_compact := _select_days_to_compact(days):
            rows = rows.drop(LANE).union(
                current.read().filter(
                    build_day_predicate([day.day for day in days_to_compact])
                )
            )
            days = {
                day: copy_id
                for day, copy_id in days.items()
                if day not in days_to_compact
            }
        with self._new_copy(rows) as copy:
            days |= dict.fromkeys(
                summarize_days(self.spark.table(self.name_of(copy)), id_columns), copy
            )
            version = self._following(current, copy, days)
            approve(version)
            self._commit(current, version)

    def roll_back(self, version_number: int) -> None:
        """Restore a retained version by committing it as a new version. No data is copied."""
        versions = self.kept()
        target = next(
            (version for version in versions if version.number == version_number), None
        )
        if target is None:
            raise ValueError(f"{self.view} does not keep a version {version_number}")
        with self._new_copy(target.read().limit(0)) as copy:
            self._commit(versions[-1], self._following(versions[-1], copy, target.days))

    def leftovers(self) -> list[str]:
        """List backing tables that no retained version references, including in-progress writes."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {self.namespace} LIKE {text(self.name + '_*')}"
        )
        suffixes = {row.tableName[len(self.name) + 1 :] for row in tables_df.collect()}
        copy_ids = {
            suffix for suffix in suffixes if re.fullmatch(UNIQUE_NAME_PATTERN, suffix)
        }
        return sorted(map(self.name_of, copy_ids - self._needed()))

    @contextmanager
    def _new_copy(self, rows: DataFrame) -> Iterator[str]:
        """Stage ``rows`` in a new table. On exit, drop this run's expired or uncommitted tables."""
        if self.keep < 1:
            raise ValueError("at least the live version has to be kept")
        copy = generate_unique_name()
        created_copies = _copies_created_this_run[self.view]
        tagged_day_col = col(DAY_COLUMN).alias(
            DAY_COLUMN, metadata={_COPY_MARKER: copy}
        )
        rows = rows.select(*map(quoted, rows.columns[:-1]), tagged_day_col)
        writer = partitioned_writer(rows, DAY_COLUMN)
        try:
            writer.format(self.table_format).saveAsTable(self.name_of(copy))
            yield copy
        finally:
            created_copies.add(copy)
            try:
                for expired_copy in created_copies.copy() - self._needed():
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(expired_copy)}")
                    created_copies.discard(expired_copy)
            except Exception as error:
                logger.warning(
                    "an expired copy of %s stays for now: %s", self.view, error
                )

    def _following(
        self, base: CatalogVersion | None, copy: str, days: dict[Day, str]
    ) -> CatalogVersion:
        if base is None:
            return CatalogVersion(self, copy, 1, [], days)
        *earlier_copies, _ = [*base.earlier, base.copy, copy][-self.keep :]
        return CatalogVersion(self, copy, base.number + 1, earlier_copies, days)

    def _commit(self, base: CatalogVersion | None, version: CatalogVersion) -> None:
        properties = {_VERSION_PROPERTY: [version.number, version.earlier]}
        for day, copy_id in version.days.items():
            properties[_DAY_PROPERTY + day.folder_name.partition("=")[2]] = [
                copy_id,
                *astuple(day),
            ]
        properties_sql = ", ".join(
            f"{text(k)} = {text(json.dumps(v))}" for k, v in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name_of(version.copy)} SET TBLPROPERTIES ({properties_sql})"
        )
        if self._live_copy() != (base and base.copy):
            raise ConcurrentCommitError(
                f"{self.view} has got a new version from another writer"
            )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.view) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.view} AS {version.sql()}")

    def _live_copy(self) -> str | None:
        if not self.spark.catalog.tableExists(self.view):
            return None
        schema = self.spark.table(self.view).schema
        return (
            schema[DAY_COLUMN].metadata.get(_COPY_MARKER)
            if DAY_COLUMN in schema.names
            else None
        )

    def _version(self, copy: str) -> CatalogVersion:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(copy)}").collect()
        )
        day_entries = (
            json.loads(v) for k, v in properties.items() if k.startswith(_DAY_PROPERTY)
        )
        days = {Day(*day_fields): copy_id for copy_id, *day_fields in day_entries}
        return CatalogVersion(
            self, copy, *json.loads(properties[_VERSION_PROPERTY]), days
        )

    def _needed(self) -> set[str]:
        return {
            copy
            for version in self.kept()
            for copy in (version.copy, *version.days.values())
        }


def _select_days_to_compact(days: dict[Day, str]) -> set[Day]:
    """Return the days in the smaller half of the backing tables once ``MOST_COPIES`` is reached."""
    row_counts = Counter()
    for day, copy_id in days.items():
        row_counts[copy_id] += day.rows
    if len(row_counts) < MOST_COPIES:
        return set()
    largest_copies = dict(row_counts.most_common(MOST_COPIES // 2))
    return {day for day, copy_id in days.items() if copy_id not in largest_copies}
