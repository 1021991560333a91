"""A keyed merge-on-read table that stores each batch as a separate layer.

An append writes only the batch and reads no table data, so its cost is independent of the table's
size and of which keys the batch updates. Compaction is size-tiered: once the newer layers together
are at least as large as an older one, they are all merged into one. A row is thus rewritten about
once each time the table doubles, and the layer count grows logarithmically. Every change is
committed atomically through a manifest (see ``manifests``), so readers never see a partial write.

Several jobs may append and compact concurrently, such as a stream, a backfill and a nightly
compaction. On a commit conflict, a writer reuses its data files and retries only the manifest
commit on top of the latest version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallystar.operators.frames import create_empty_df, stack
from tallystar.operators.history import get_max_row_per_key
from tallystar.operators.joins import Transform
from tallystar.sinks.layout import PartitionLayout
from tallystar.sinks.manifests import Manifest, ManifestLog, ConcurrentCommitError

# Compacting fewer layers than this is not worth the cost.
MIN_LAYERS_TO_COMPACT = 4


@dataclass(frozen=True)
class Layer:
    """A data folder whose rows are already merged by key."""

    folder: str
    bytes: int


@dataclass(frozen=True)
class _TableState:
    """The state stored in a manifest: the layers, oldest first, and each writer's last batch ID."""

    layers: list[Layer]
    batches: dict[str, int | str]

    @classmethod
    def of(cls, manifest: Manifest | None) -> _TableState:
        content = manifest.content if manifest else {"layers": [], "batches": {}}
        return cls([Layer(**layer) for layer in content["layers"]], content["batches"])

    def has(self, writer: str, batch: int | str | None) -> bool:
        return batch is not None and self.batches.get(writer) == batch

    def topped(
        self, layer: Layer, writer: str, batch: int | str | None
    ) -> _TableState | None:
        """Return the state with ``layer`` appended, or None if its batch is already committed."""
        if self.has(writer, batch):
            return None
        batch_update = {} if batch is None else {writer: batch}
        return _TableState([*self.layers, layer], self.batches | batch_update)

    def compacted(self, layer: Layer, merged: list[Layer]) -> _TableState | None:
        """Return the state with ``merged`` replaced by ``layer``, or None if any are missing."""
        if not set(merged) <= set(self.layers):
            return None
        start = self.layers.index(merged[0])
        older_layers = self.layers[:start]
        newer_layers = self.layers[start + len(merged) :]
        return replace(self, layers=[*older_layers, layer, *newer_layers])


@dataclass(frozen=True)
class LayeredTable:
    """A table at ``path`` with the given ``schema``, merged by ``keys`` with null-safe equality.

    By default rows are upserted: the newest layer wins, and within a layer the greatest row wins.
    ``fold`` is an optional merge function that instead reduces the rows for a set of keys to the
    rows to keep. Like a sum, its result must not depend on how rows were grouped into layers.
    A full compaction partitions the table by ``layout``. A DataFrame from ``read`` remains valid
    for ``keep`` commits. If ``compacts_itself`` is False, appends skip compaction and a separate
    job should call ``tidy``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    layout: PartitionLayout | None = None
    fold: Transform | None = None
    keep: int = 8
    compacts_itself: bool = True

    @cached_property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return self._struct.names

    @cached_property
    def log(self) -> ManifestLog:
        """The manifest log that tracks the table's versions."""
        return ManifestLog(self.spark, self.path)

    def layers(self) -> list[Layer]:
        """Return the current layers, oldest first."""
        return _TableState.of(self.log.latest()).layers

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        return self._merged(self.layers())

    def append(
        self, df: DataFrame, batch: int | str | None = None, writer: str = ""
    ) -> None:
        """Append ``df`` as a new layer, filling missing columns with null.

        A retry of the last committed ``batch``, as after a stream restart, is skipped, so ``fold``
        can safely sum rows. Jobs with independent batch IDs each need a distinct ``writer`` name.
        """
        if not _TableState.of(self.log.latest()).has(writer, batch):
            aligned_df = stack([create_empty_df(self.spark, self.schema), df]).select(
                *self.columns
            )
            add_layer = partial(_TableState.topped, writer=writer, batch=batch)
            self._commit(self._settled([aligned_df]), add_layer)
        if self.compacts_itself:
            self.tidy()

    def tidy(self) -> None:
        """Compact from the oldest layer that is no larger than all newer ones combined, if any."""
        if (start := _find_compaction_start(self.layers())) is not None:
            self.compact(start)

    def compact(self, start: int = 0) -> None:
        """Merge the layers from index ``start`` onward. A single-layer table reads as a plain scan.

        Layers appended concurrently stay newer than the result. If two compactions overlap, the
        first to commit wins.
        """
        if input_layers := self.layers()[start:]:
            replace_layers = partial(_TableState.compacted, merged=input_layers)
            self._commit(
                self._merged(input_layers),
                replace_layers,
                None if start else self.layout,
            )

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _commit(
        self,
        df: DataFrame,
        update_state: Callable[[_TableState, Layer], _TableState | None],
        layout: PartitionLayout | None = None,
    ) -> None:
        """Write a layer once, then retry the commit until it succeeds or is no longer needed."""
        typed_df = df.to(self._struct)
        with self.log.new_copy() as copy_dir:
            self._write(typed_df, copy_dir, layout)
            layer = Layer(copy_dir, (self.log.root / copy_dir).files_and_bytes()[1])
            while new_state := update_state(
                _TableState.of(base := self.log.latest()), layer
            ):
                folders = [active_layer.folder for active_layer in new_state.layers]
                with suppress(ConcurrentCommitError):
                    return self.log.commit(
                        copy_dir, base, folders, asdict(new_state), self.keep
                    )

    def _write(
        self, df: DataFrame, copy_dir: str, layout: PartitionLayout | None
    ) -> None:
        writer = layout.writer(df) if layout else df.write
        writer.mode("append").parquet(f"{self.path}/{copy_dir}")

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        """Merge layers by key. The oldest is the largest, so its unchanged keys skip the merge."""
        layer_dfs = [self.log.read([layer.folder], self._struct) for layer in layers]
        if len(layer_dfs) < 2:
            return (
                layer_dfs[0] if layer_dfs else create_empty_df(self.spark, self.schema)
            )
        base_df, *dfs_to_merge = layer_dfs
        updated_keys_df = stack(dfs_to_merge).selectExpr(
            f"struct({', '.join(self.keys)}) AS _touched"
        )
        join_condition = expr(
            " AND ".join(f"{key} <=> _touched.{key}" for key in self.keys)
        )
        if self.fold:
            dfs_to_merge.append(
                base_df.join(updated_keys_df, join_condition, "left_semi")
            )
        return base_df.join(updated_keys_df, join_condition, "left_anti").unionByName(
            self._settled(dfs_to_merge)
        )

    def _settled(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if self.fold:
            return self.fold(stack(dfs))
        indexed_df = stack(df.withColumn("_layer", lit(i)) for i, df in enumerate(dfs))
        return get_max_row_per_key(indexed_df, self.keys, first_by=["_layer"]).drop(
            "_layer"
        )


def _find_compaction_start(layers: Sequence[Layer]) -> int | None:
    sizes = [layer.bytes for layer in layers]
    candidates = range(len(sizes) - MIN_LAYERS_TO_COMPACT + 1)
    return next(
        (start for start in candidates if sizes[start] <= sum(sizes[start + 1 :])), None
    )
