"""Resolve logical table names to files, catalog tables or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.sources.files import Location
from tallystar.sources.schemas import check_schema


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the job's source."""


class Tables:
    """Source tables for a job, looked up by logical name.

    A stored table is loaded on first use, validated against its declared schema, and then reused,
    so all parts of a job see the same files. Reads never drop or repair data.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame | None],
        on_refresh: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self._find = cache(loader)
        self._forget = on_refresh

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Tables:
        """Read tables stored at ``<folder>/<name>.<file_format>`` or ``<folder>/<name>``.

        The file format must be self-describing, such as Parquet or ORC.
        """

        def load_table(name: str) -> DataFrame | None:
            for path in (f"{folder}/{name}.{file_format}", f"{folder}/{name}"):
                location = Location(spark, path)
                if location.exists():
                    schema = _read_cached_schema(
                        spark, path, file_format, location.modified()
                    )
                    check_schema(name, schema)
                    return spark.read.schema(schema).format(file_format).load(path)
            return None

        return cls(spark, load_table)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, names: Mapping[str, str] | None = None
    ) -> Tables:
        """Read catalog tables named ``<namespace>.<name>``; ``names`` overrides the full name."""
        loaded_tables = set()

        def refresh_tables() -> None:
            while loaded_tables:
                spark.catalog.refreshTable(loaded_tables.pop())

        def load_table(name: str) -> DataFrame | None:
            full_name = (names or {}).get(name, f"{namespace}.{name}")
            if not spark.catalog.tableExists(full_name):
                return None
            df = spark.table(full_name)
            check_schema(name, df.schema)
            loaded_tables.add(full_name)
            return df

        return cls(spark, load_table, refresh_tables)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dataframes: DataFrame) -> Tables:
        """Wrap the given DataFrames, which only need the columns that the job uses."""
        return cls(spark, dataframes.get)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a view with tables added or overridden, e.g. by filtered or renamed versions."""
        return self._view(
            lambda name: overrides[name] if name in overrides else self._find(name)
        )

    def without(self, *names: str) -> Tables:
        """Return a view that excludes the named tables."""
        return self._view(lambda name: None if name in names else self._find(name))

    def filtered(
        self, name: str, filter_fn: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        """Apply ``filter_fn``, which filters the rows of table ``name`` and may add columns.

        Implementations with partition metadata use this hook to prune partitions.
        """
        return filter_fn(self)

    def reopen(self) -> None:
        """Invalidate loaded tables so that the next access picks up newly added rows."""
        self._find.cache_clear()
        if self._forget:
            self._forget()

    def _view(self, loader: Callable[[str], DataFrame | None]) -> Tables:
        return Tables(self.spark, loader, self.reopen)

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        df = self._find(name)
        if df is None:
            raise MissingTableError(f"source table {name} was not found")
        return df


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve ``source``, either a folder of Parquet tables or a ``Tables``, to ``Tables``."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)


@lru_cache(maxsize=512)
def _read_cached_schema(
    spark: SparkSession, path: str, file_format: str, modified: int
) -> StructType:
    """Read the schema at ``path``. This runs a Spark job, so cache until ``modified`` changes."""
    return spark.read.format(file_format).load(path).schema
