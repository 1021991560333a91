"""Merkle manifests: one root hash for a whole dataset, and a short inclusion proof for each row.

Each row is a leaf. The leaves of a language are sorted by ascending ``doc_id`` and hashed in
groups, level by level, into its subroot; a trailing partial group is hashed too. The subroots,
sorted by language, are hashed into the root in the same way. All digests are SHA-256 in lower-case
hex, and are concatenated as text.

The trees are evaluated by time-forward processing with an external priority queue: messages are
materialized in the shared folder, one table per band of levels, and shuffled by region of labels to
the task that sweeps that region (see ``sweeps``). A region is a subtree with the height of one
band, so its size is bounded regardless of language size. Proofs are built by sweeping the bands in
reverse.

- A null in any field hashes differently from an empty string. Long texts are hashed in full.
- A null language gets its own tree and sorts first. A null ``doc_id`` sorts first within its tree.
- Duplicate rows each get a leaf. Rows with the same ``doc_id`` are ordered by digest.
- Empty input produces no rows and no root. Columns not listed in ``fields`` are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from tallystar.functions.names import quoted
from tallystar.llm.sweeps import sweep_down, sweep_up
from tallystar.llm.workers import map_cogroups, map_groups, lengths_to_offsets
from tallystar.operators.frames import stack, summarize
from tallystar.operators.skew import assign_range_blocks, salted_join, with_prefix_sums
from tallystar.session import materialize
from tallystar.sources.files import Location

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_PROOF_STEP_TYPE = pa.struct([("left", pa.string()), ("right", pa.string())])


@dataclass(frozen=True)
class TreeShape:
    """Tree configuration: the fields hashed per leaf, the column to split trees by, and the arity.

    ``levels_per_band`` only controls task size and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    split_by: str = "lang"
    arity: int = 2
    levels_per_band: int = 12

    def __post_init__(self) -> None:
        if self.arity < 2 or self.levels_per_band < 1:
            raise ValueError(
                "a tree needs an arity of 2 or more, and a band at least one level"
            )

    def leaves(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``tree`` and the ``digest`` of the fields for each document.

        Each field is encoded as ``bytes:value``, or as ``-`` if it is null.
        """

        def encode_field(name: str) -> Column:
            value = col(quoted(name)).cast("string")
            byte_length = octet_length(value).cast("string")
            return coalesce(concat(byte_length, lit(":"), value), lit("-"))

        return documents.select(
            col("doc_id").cast("long"),
            col(quoted(self.split_by)).cast("string").alias("tree"),
            sha2(concat(*map(encode_field, self.fields)), 256).alias("digest"),
        )


class RootMismatchError(ValueError):
    """Raised when a stored manifest does not hash to the expected root."""


class Manifest:
    """The Merkle trees built over ``leaves``, and their ``root`` hash."""

    def __init__(self, leaves: DataFrame, shape: TreeShape = TreeShape()):
        self.shape = shape
        self.leaves = _index_nodes(
            leaves.select("doc_id", "tree", "digest"), "doc_id", "digest"
        )
        self._languages = _MerkleForest(self.leaves, shape)
        subroots = self._languages.roots.selectExpr(
            "tree AS language", "'' AS tree", "digest"
        )
        self._top = _MerkleForest(_index_nodes(subroots, "language"), shape)
        self.root: str | None = next(
            (row.digest for row in self._top.roots.collect()), None
        )

    @classmethod
    def of(cls, documents: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
        """Build a manifest, hashing each document once. Only the digests are shuffled."""
        return cls(shape.leaves(documents), shape)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, root: str | None = None
    ) -> Manifest:
        """Rebuild a manifest saved by ``write`` and validate it against ``root``.

        ``root`` defaults to the one stored in the folder, which detects corruption but not forgery.
        """
        metadata = json.loads((Location(spark, folder) / "manifest.json").read())
        manifest = cls(
            spark.read.parquet(f"{folder}/leaves"), TreeShape(**metadata["shape"])
        )
        if manifest.root != (expected := root or metadata["root"]):
            raise RootMismatchError(
                f"{folder} leads to the root {manifest.root}, not to {expected}"
            )
        return manifest

    def write(self, folder: str) -> None:
        """Write the leaves to a new ``folder``. The shape and root are written last."""
        self.leaves.drop("index").write.parquet(f"{folder}/leaves")
        metadata_json = json.dumps({"root": self.root, "shape": asdict(self.shape)})
        (Location(self.leaves.sparkSession, folder) / "manifest.json").write(
            metadata_json.encode()
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        A proof has one step per level, holding the ``left`` and ``right`` siblings (see ``fold``).
        """
        return self._proved(self.leaves)

    def proofs_for(self, doc_ids: DataFrame) -> DataFrame:
        """Return ``proofs`` for the leaves whose ``doc_id`` is in ``doc_ids`` (null-safe match).

        In the lowest band, which accounts for nearly all the work, only their regions are swept.
        """
        ids = materialize(doc_ids.selectExpr("bigint(doc_id) AS wanted").distinct())
        id_matches = expr("doc_id <=> wanted")
        regions = self._languages.regions_around(
            self.leaves.join(ids, id_matches, "left_semi")
        )
        return self._proved(regions).join(ids, id_matches, "left_semi")

    def changes(self, newer: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ in ``newer``, with its type of ``change``.

        ``rows_removed`` and ``rows_added`` count its removed and added leaves, including
        duplicates. The change is "edited" if both are nonzero, and otherwise "removed" or "added".
        Languages with an unchanged subroot are skipped, and no document text is needed.
        """
        if tuple(self.shape.fields) != tuple(newer.shape.fields):
            raise ValueError("manifests of different fields cannot be compared")

        def get_changed_tree_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_roots = manifest._languages.roots.subtract(other._languages.roots)
            changed_keys = materialize(changed_roots.selectExpr("struct(tree) AS key"))
            leaves = manifest.leaves.selectExpr(
                "*", "struct(tree) AS key", f"{sign} AS step"
            )
            return salted_join(leaves, changed_keys, "key", "index", "left_semi")

        signed_leaves = stack(
            [
                get_changed_tree_leaves(self, newer, -1),
                get_changed_tree_leaves(newer, self, 1),
            ]
        )
        deltas = summarize(
            signed_leaves, ["doc_id", "digest"], more="sum(step)"
        ).filter("more <> 0")
        return summarize(
            deltas,
            ["doc_id"],
            change="IF(max(more) < 0, 'removed', IF(min(more) > 0, 'added', 'edited'))",
            rows_removed="sum(greatest(-more, 0))",
            rows_added="sum(greatest(more, 0))",
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return ``proofs``, each checked against the current ``documents`` row for its ``doc_id``.

        Adds ``folded_root`` (null if the row is missing) and ``verified``. If several rows share an
        id, an unchanged one is preferred, falling back to the one with the smallest digest.
        """
        current_leaves = materialize(self.shape.leaves(documents))
        current_digests = current_leaves.selectExpr(
            "digest", "digest AS unchanged"
        ).distinct()
        min_digests = current_leaves.groupBy(struct("doc_id").alias("id")).agg(
            F.min("digest").alias("least")
        )
        leaves = self.leaves.withColumn("id", struct("doc_id"))
        for lookup, join_key in ((min_digests, "id"), (current_digests, "digest")):
            leaves = materialize(salted_join(leaves, lookup, join_key, "index"))
        # Wrap the fold in a generator so that it is evaluated once for both columns.
        folded_root = explode(array(fold(coalesce("unchanged", "least"), col("proof"))))
        proofs = self._proved(leaves.drop("id")).withColumn("folded_root", folded_root)
        return proofs.selectExpr(
            "* EXCEPT (unchanged, least)", "folded_root <=> root AS verified"
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each new or changed row, whose digest is not in the manifest."""
        known_digests = self.leaves.select("digest").distinct()
        return (
            self.shape.leaves(documents)
            .join(known_digests, "digest", "left_anti")
            .select("doc_id")
        )

    def _proved(self, leaves: DataFrame) -> DataFrame:
        root_proof = self._top.roots.selectExpr(
            "tree", "digest AS top", f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"
        )
        subroot_proofs = self._top.descend(root_proof, self._top.bands[0])
        leaf_proofs = self._languages.descend(
            subroot_proofs.selectExpr("language AS tree", "digest AS top", "proof"),
            leaves,
        )
        renamed = leaf_proofs.withColumnsRenamed({"digest": "leaf", "top": "subroot"})
        return renamed.withColumn("root", lit(self.root).cast("string")).drop(
            "tree", "index"
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf digest and its proof, without the rest of the dataset."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


class _MerkleForest:
    """Hashes nodes with ``tree``, ``index`` and ``digest`` bottom-up into their ``roots``.

    ``bands`` holds the input nodes of each band of levels. A tree that reaches its root before the
    others passes through the remaining bands as a single node.
    """

    def __init__(self, nodes: DataFrame, shape: TreeShape):
        self._shape, self.bands = shape, []
        while not self.bands or not nodes.filter("index > 0").isEmpty():
            self.bands.append(nodes)
            regions = self._in_regions(nodes.select("tree", "index", "digest"))
            schema = "tree string, index long, digest string"
            nodes = materialize(
                map_groups(regions, ["region"], partial(_hash_region, shape), schema)
            )
        self.roots = nodes

    def descend(self, root_proofs: DataFrame, leaves: DataFrame) -> DataFrame:
        """Propagate each tree's ``top`` and ``proof`` down to its ``leaves``, band by band."""
        proofs = root_proofs.withColumn("index", lit(0).cast("long"))
        for band in reversed([leaves, *self.bands[1:]]):
            suffixes = proofs.selectExpr(
                "struct(tree, index) AS region", "top", "proof"
            )
            schema = (
                f"{band.schema.toNullable().toDDL()}, top string, proof {_PROOF_SCHEMA}"
            )
            propagate = partial(_propagate_proofs, self._shape)
            proofs = map_cogroups(
                self._in_regions(band), suffixes, "region", propagate, schema
            )
        return proofs

    def regions_around(self, leaves: DataFrame) -> DataFrame:
        """Return all leaves that share a region with any of the given ``leaves``."""
        regions = materialize(self._in_regions(leaves).select("region").distinct())
        return (
            self._in_regions(self.bands[0])
            .join(regions, "region", "left_semi")
            .drop("region")
        )

    def _in_regions(self, nodes: DataFrame) -> DataFrame:
        """Add the ``region`` key: the tree and index of the region's top node."""
        width = self._shape.arity**self._shape.levels_per_band
        return nodes.selectExpr(
            "*", f"struct(tree, index DIV {width} AS index) AS region"
        )


def _index_nodes(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Index the nodes within each tree. A row number breaks ties so duplicates can span blocks."""
    numbered = materialize(
        nodes.withColumn("row_number", monotonically_increasing_id())
    )
    blocks = assign_range_blocks(numbered, "tree", *order_by, "row_number")
    indexed = with_prefix_sums(
        blocks, ["tree"], [*order_by, "row_number"], index=lit(1)
    )
    return materialize(indexed.select(*nodes.columns, "index"))


def _region_height(shape: TreeShape, nodes: pa.Table) -> int:
    """Return the number of levels to hash in a region.

    A partially filled first region is the entire tree, so it stops once a single node remains.
    """
    if nodes["index"][0].as_py() > 0:
        return shape.levels_per_band
    return next(
        h for h in range(shape.levels_per_band + 1) if shape.arity**h >= len(nodes)
    )


def _hash_region(shape: TreeShape, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("index")
    digest, _ = sweep_up(
        nodes["digest"].to_pylist(), shape.arity, _region_height(shape, nodes)
    )
    return pa.Table.from_struct_array(nodes["region"][:1]).append_column(
        "digest", [[digest]]
    )


def _propagate_proofs(shape: TreeShape, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Extend the proof of a region's top node to each of its ``nodes``.

    Internal digests are recomputed, which is faster than storing and shuffling them.
    """
    if not len(nodes):
        return pa.table({})
    nodes = nodes.drop_columns("region").sort_by("index")
    height = _region_height(shape, nodes)
    _, sibling_groups = sweep_up(nodes["digest"].to_pylist(), shape.arity, height)
    steps, proofs = sweep_down(
        sibling_groups, shape.arity, height, above["proof"][0].as_py()
    )
    flat_steps = pa.array(steps, _PROOF_STEP_TYPE).take(
        np.fromiter(chain.from_iterable(proofs), np.int64)
    )
    offsets = pa.array(lengths_to_offsets(list(map(len, proofs))), pa.int32())
    nodes = nodes.append_column("top", pa.repeat(above["top"][0], len(nodes)))
    return nodes.append_column("proof", pa.ListArray.from_arrays(offsets, flat_steps))
