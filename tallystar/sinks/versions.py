"""Versioned tables, where each version lists date partitions that other versions may share.

The manifest records each partition's min and max timestamps, so a filter on either date or time
prunes partitions even when a row's partition date differs from the date of its timestamp. It also
records a checksum of each partition's row keys, to detect partitions changed by late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.functions.checksums import checksum, row_hash
from tallystar.operators.frames import summarize
from tallystar.operators.lanes import LANE
from tallystar.sinks.layout import NULL_PARTITION, partitioned_writer
from tallystar.sinks.manifests import Manifest, ManifestLog
from tallystar.sinks.periods import TimeBounds, IntRange

DAY_COLUMN = "activity_date"
DEFAULT_RETAINED_VERSIONS = 2


@dataclass(frozen=True)
class Day:
    """Statistics for one date partition, in epoch days and microseconds like ``TimeBounds``."""

    day: int | None
    folder_name: str
    rows: int
    checksum: str
    first_time: int | None
    last_time: int | None

    def meets(self, bounds: TimeBounds) -> bool:
        """Return whether this partition may contain rows within ``bounds``."""
        in_date_range = bounds.days.meets(self.day, self.day)
        return in_date_range and bounds.times.meets(self.first_time, self.last_time)


@dataclass(frozen=True)
class Version:
    """An immutable table snapshot that maps each partition to the data directory holding it."""

    log: ManifestLog
    number: int
    schema: StructType
    days: dict[Day, str]

    def read(self, bounds: TimeBounds = TimeBounds()) -> DataFrame:
        """Return a superset of the rows within ``bounds``, without listing pruned partitions."""
        matching_days = [day for day in self.days if day.meets(bounds)]
        return narrowed(
            self.log.read(map(self.folder, matching_days), self.schema),
            matching_days,
            bounds,
        )

    def folder(self, day: Day) -> str:
        """Return a partition's path relative to the table root."""
        return f"{self.days[day]}/{day.folder_name}"


class VersionedTable:
    """A table at ``path`` that retains its latest ``keep`` versions."""

    def __init__(
        self, spark: SparkSession, path: str, keep: int = DEFAULT_RETAINED_VERSIONS
    ):
        self.log = ManifestLog(spark, path)
        self.keep = keep

    def live(self) -> Version | None:
        """Return the live version, or None if no write has succeeded yet."""
        manifest = self.log.latest()
        return manifest and self._version(manifest)

    def kept(self) -> list[Version]:
        """Return all retained versions, with the live version last."""
        return list(map(self._version, self.log.kept()))

    def write(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        retained_days: Sequence[Day],
        approve: Callable[[Version], None],
    ) -> None:
        """Commit a new version from ``rows``, which need ``DAY_COLUMN``, and ``retained_days``.

        Retained partitions are carried over from the live version without being read or rewritten.
        ``approve`` receives the new version, with statistics computed from the written files,
        before it is visible to readers, and may raise to abort the commit.
        """
        base = self.log.latest()
        schema = rows.drop(LANE).schema.toNullable()
        live = base and self._version(base)
        if retained_days and live.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"the columns of {self.log.path} have changed; publish it whole"
            )
        days = {day: live.days[day] for day in retained_days}
        with self.log.new_copy() as copy:
            partitioned_writer(rows, DAY_COLUMN).mode("append").parquet(
                f"{self.log.path}/{copy}"
            )
            days |= dict.fromkeys(
                summarize_days(self.log.read([copy], schema), key_cols), copy
            )
            version = Version(self.log, base.number + 1 if base else 1, schema, days)
            approve(version)
            self._commit(copy, base, version)

    def roll_back(self, version_number: int) -> None:
        """Restore a retained version by committing it as a new one. No data is copied."""
        manifests = self.log.kept()
        matches = [
            manifest for manifest in manifests if manifest.number == version_number
        ]
        if not matches:
            raise ValueError(
                f"{self.log.path} does not keep a version {version_number}"
            )
        with self.log.new_copy() as copy:
            self._commit(copy, manifests[-1], self._version(*matches))

    def leftovers(self) -> list[str]:
        """Return the paths that no retained version references, including in-progress writes."""
        return self.log.leftovers()

    def _commit(self, copy: str, base: Manifest | None, version: Version) -> None:
        days = [(asdict(day), data_dir) for day, data_dir in version.days.items()]
        content = {"schema": version.schema.jsonValue(), "days": days}
        self.log.commit(
            copy, base, list(map(version.folder, version.days)), content, self.keep
        )

    def _version(self, manifest: Manifest) -> Version:
        schema = StructType.fromJson(manifest.content["schema"])
        days = {Day(**day): data_dir for day, data_dir in manifest.content["days"]}
        return Version(self.log, manifest.number, schema, days)


def summarize_days(rows: DataFrame, key_cols: Sequence[str]) -> list[Day]:
    """Compute statistics per date partition. ``key_cols`` must start with the time column.

    The result has one row per date, so it is safe to collect to the driver.
    """
    stats_df = summarize(
        rows,
        [DAY_COLUMN],
        day=f"unix_date({DAY_COLUMN})",
        folder_name=f"'{DAY_COLUMN}=' || nvl(string({DAY_COLUMN}), '{NULL_PARTITION}')",
        rows="count(*)",
        checksum=f"string({checksum(row_hash(rows, key_cols))})",
        first_time=f"unix_micros(timestamp(min({key_cols[0]})))",
        last_time=f"unix_micros(timestamp(max({key_cols[0]})))",
    )
    return sorted(
        (Day(*row[1:]) for row in stats_df.collect()), key=lambda day: day.folder_name
    )


def narrowed(
    rows: DataFrame, partitions: Iterable[Day], bounds: TimeBounds
) -> DataFrame:
    """Filter to the dates spanning the ``partitions`` that may match the date and time bounds."""
    if bounds == TimeBounds():
        return rows
    days = [day.day for day in partitions if day.meets(bounds)]
    if not days or None in days:
        return rows.filter(build_day_predicate(days))
    return filter_by_days(rows, IntRange(min(days), max(days)))


def build_day_predicate(days: Sequence[int | None]) -> str:
    """Build a SQL predicate matching the given epoch days, where None matches a null date."""
    dates = ", ".join(f"date_from_unix_date({day})" for day in days if day is not None)
    predicate = f"{DAY_COLUMN} IN ({dates})" if dates else "false"
    return f"({predicate} OR {DAY_COLUMN} IS NULL)" if None in days else predicate


def filter_by_days(rows: DataFrame, days: IntRange) -> DataFrame:
    """Filter on the partition date so that Spark can prune partitions."""
    for comparison, bound in ((">=", days.low), ("<=", days.high)):
        if isinstance(bound, int):
            rows = rows.filter(
                f"{DAY_COLUMN} {comparison} date_from_unix_date({bound})"
            )
    return rows
