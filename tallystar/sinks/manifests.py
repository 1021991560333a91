"""Versioned tables made of immutable Parquet folders and numbered manifests that reference them.

New data is staged in a new folder (a copy) and committed by atomically publishing a small manifest,
so readers see either the old or the new snapshot, no matter where a write fails. If writers race
for the same version number, one succeeds and the others get a ``ConcurrentCommitError`` (see
``Location.claim``). Object stores cannot guarantee this, so use a single writer on them.

Files that no retained version references are deleted only if this run wrote them. Orphaned files
from earlier runs are never deleted: ``leftovers`` lists them for manual cleanup.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.functions.names import quoted
from tallystar.session import with_defaults
from tallystar.sources.files import Location

logger = logging.getLogger(__name__)

# Spark ignores names with a leading underscore, so reading the table root cannot mix versions.
DATA, VERSIONS = "_data", "_versions"
COPY_COLUMN = "copy_id"
UNIQUE_NAME_PATTERN = r"\d{8}_\d{6}_\d{6}_[0-9a-f]{8}"

# For each table, the data folders and manifests that this run has created and not yet deleted.
_copies_created_this_run: dict[str, dict[str, Location]] = defaultdict(dict)


class ConcurrentCommitError(RuntimeError):
    """Another writer committed a version after this write started."""


@dataclass(frozen=True)
class Manifest:
    """A table version: the data ``folders`` it references, plus table-specific ``content``."""

    number: int
    oldest_kept: int
    folders: list[str]
    content: dict


class ManifestLog:
    """The version log of the table at ``path``. All folder names are relative to that path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.root = Location(spark, path)

    def latest(self) -> Manifest | None:
        """Return the current manifest, or None before the first commit."""
        version = self._last_number()
        return self._manifest(version) if version else None

    def kept(self) -> list[Manifest]:
        """Return the manifests of all retained versions, oldest first."""
        if (latest := self.latest()) is None:
            return []
        return [*map(self._manifest, range(latest.oldest_kept, latest.number)), latest]

    def read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read ``folders``, which must share a partition layout, without listing other folders."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        options = {"basePath": f"{self.path}/{DATA}"} if paths else {}
        # Cap listing parallelism: launching a task per folder takes longer than listing the folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with with_defaults(self.spark, listing_settings):
            df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.select(*map(quoted, schema.names))

    @contextmanager
    def new_copy(self) -> Iterator[str]:
        """Yield a new data folder to write and ``commit``, then clean up expired data on exit."""
        if self.root.has("[!_.]*"):
            raise ValueError(
                f"{self.path} holds a table with no versions; choose a new folder"
            )
        copy_dir = f"{DATA}/{COPY_COLUMN}={generate_unique_name()}"
        try:
            (self.root / copy_dir).make_folder()
            yield copy_dir
        finally:
            self._own()[copy_dir] = self.root / copy_dir
            try:
                self._remove_expired()
            except Exception as error:
                logger.warning("expired data stays in %s for now: %s", self.path, error)

    def commit(
        self,
        copy_dir: str,
        base: Manifest | None,
        folders: list[str],
        content: dict,
        keep: int,
    ) -> None:
        """Commit the version after ``base`` and expire all but the latest ``keep`` versions."""
        if keep < 1:
            raise ValueError("at least the live version has to be kept")
        version, oldest_kept = (base.number + 1, base.oldest_kept) if base else (1, 1)
        manifest = Manifest(
            version, max(oldest_kept, version - keep + 1), folders, content
        )
        temp_file = self.root / f"{copy_dir}/_manifest"
        manifest_name = _manifest_name(version)
        temp_file.write(json.dumps(asdict(manifest)).encode())
        if self._last_number() != version - 1 or not temp_file.claim(
            self.root / manifest_name
        ):
            raise ConcurrentCommitError(
                f"{self.path} has got version {version} from another writer"
            )
        self._own()[manifest_name] = self.root / manifest_name
        # Expiry frees a version number, so a stalled writer can claim one that is already obsolete.
        if self._last_number() > version and self.latest().oldest_kept > version:
            raise RuntimeError(
                f"version {version} of {self.path} may never have been live"
            )

    def leftovers(self) -> list[str]:
        """List the URIs that no retained version references, including in-progress writes."""
        referenced = self._needed()
        entries = (
            f"{parent}/{name}"
            for parent in (DATA, VERSIONS)
            for name in self._names(parent, "*")
        )
        orphan_paths = (
            path for entry in entries for path in self._spare_parts(entry, referenced)
        )
        return sorted((self.root / path).uri() for path in orphan_paths)

    def _remove_expired(self) -> None:
        # Snapshot this run's entries first, so another thread's commit is never treated as expired.
        created_entries = self._own().copy()
        referenced = self._needed()
        for entry, location in created_entries.items():
            for path in self._spare_parts(entry, referenced):
                if path == entry:
                    location.remove()
                    self._own().pop(entry, None)
                else:
                    (location / path.rpartition("/")[2]).remove()

    def _needed(self) -> dict[str, set[str]]:
        """Map each referenced manifest and data folder to its partitions in use ("" means all)."""
        referenced = defaultdict(set)
        for manifest in self.kept():
            for path in (_manifest_name(manifest.number), *manifest.folders):
                parent, name, *subfolders = path.split("/")
                referenced[f"{parent}/{name}"].add("".join(subfolders))
        return referenced

    def _spare_parts(self, entry: str, referenced: dict[str, set[str]]) -> list[str]:
        if entry not in referenced:
            return [entry]
        partitions = [] if "" in referenced[entry] else self._names(entry, "*=*")
        return [
            f"{entry}/{name}" for name in partitions if name not in referenced[entry]
        ]

    def _own(self) -> dict[str, Location]:
        return _copies_created_this_run[self.root.uri()]

    def _names(self, folder: str, pattern: str) -> list[str]:
        return (self.root / folder).names(pattern)

    def _last_number(self) -> int:
        names = self._names(VERSIONS, "[0-9]*.json")
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def _manifest(self, version: int) -> Manifest:
        return Manifest(**json.loads((self.root / _manifest_name(version)).read()))


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def _manifest_name(version: int) -> str:
    return f"{VERSIONS}/{version:010}.json"
