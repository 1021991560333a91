"""Test manifests against reference Merkle trees built level by level. Tampering is simulated."""

from collections import Counter
from hashlib import sha256
from itertools import batched

import pytest
from pyspark.sql.functions import col

from tallystar.llm.merkle import Manifest, TreeShape, RootMismatchError, fold
from tallystar.llm.sweeps import sweep_down, sweep_up
from tests.comparing import sort_rows, collect_sorted
from tests.llm.by_hand import random_text

FIELDS = ("doc_id", "text", "lang", "source")


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf(values) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the root digest and the inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                {
                    "left": "".join(groups[parent][:offset]),
                    "right": "".join(groups[parent][offset + 1 :]),
                }
            )
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(leaves: list[tuple], arity: int = 2) -> list[tuple]:
    """Build ``(doc_id, leaf, subroot, root, proof)`` rows from ``(lang, doc_id, leaf)`` rows."""
    leaves_by_language = {}
    for language, doc_id, leaf in sort_rows(leaves):
        leaves_by_language.setdefault(language, []).append((doc_id, leaf))
    subtrees = [
        reference_tree([leaf for _, leaf in rows], arity)
        for rows in leaves_by_language.values()
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return sort_rows(
        (*row, subroot, root, proof + subroot_proof)
        for rows, (subroot, proofs), subroot_proof in zip(
            leaves_by_language.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_sweeps_match_reference_tree(arity):
    for leaf_count in range(1, 70):
        digests = [sha256_hex(str(i)) for i in range(leaf_count)]
        expected_root, expected_proofs = reference_tree(digests, arity)
        root, sibling_groups = sweep_up(digests, arity, len(expected_proofs[0]))
        steps, proofs = sweep_down(sibling_groups, arity, len(expected_proofs[0]), [])
        assert (root, [[steps[n] for n in proof] for proof in proofs]) == (
            expected_root,
            expected_proofs,
        )


@pytest.mark.parametrize(("arity", "levels_per_band"), [(2, 12), (2, 2), (3, 1)])
def test_edge_cases_match_reference_across_tree_shapes(
    documents, arity, levels_per_band
):
    sizes = {"en": 37, None: 3, "": 1, "de": 16, "é": 17, "Z": 4, "😀": 2, "\uffff": 9}
    rows = [
        (3 * n - 7, random_text(n, 5), lang, "web")
        for lang in sizes
        for n in range(sizes[lang])
    ]
    rows += [(None, None, None, None), (2, "", "en", None), (2, "größe 😀", "en", "-")]
    rows += [(500, random_text(1, 100_000), "de", "books"), *[rows[0]] * 3]
    manifest = Manifest.of(
        documents(*rows), TreeShape(FIELDS, "lang", arity, levels_per_band)
    )
    proofs_df = manifest.proofs().withColumn("folded", fold(col("leaf"), col("proof")))
    actual = collect_sorted(
        proofs_df, "doc_id", "leaf", "subroot", "root", "proof", "folded"
    )
    expected = reference_manifest(
        [(row[2], row[0], reference_leaf(row)) for row in rows], arity
    )
    assert actual == [(*row, manifest.root) for row in expected]


def test_stored_leaves_detect_modified_missing_and_added_rows(
    spark, documents, tmp_path
):
    shape = TreeShape(FIELDS)
    duplicates = [(50, "one of many copies")] * 600
    rows = [
        *((n, random_text(n, 5)) for n in range(6)),
        (None, "no id"),
        (4, "a second row"),
        *duplicates,
    ]
    original_manifest = Manifest.of(documents(*rows), shape)
    original_manifest.leaves.write.parquet(f"{tmp_path}/leaves")
    manifest = Manifest(spark.read.parquet(f"{tmp_path}/leaves"), shape)

    tampered_df = documents(
        (0, rows[0][1] + " "), (1, rows[1][1], "de"), *rows[3:], (99, "new")
    )
    results = collect_sorted(
        manifest.verify(tampered_df), "doc_id", "verified", "folded_root IS NULL"
    )
    assert manifest.root == original_manifest.root and len(results) == len(rows)
    failures = [
        (doc_id, is_missing) for doc_id, verified, is_missing in results if not verified
    ]
    assert failures == [(0, False), (1, False), (2, True)]
    assert collect_sorted(manifest.unlisted(tampered_df)) == [(0,), (1,), (99,)]


def test_proofs_for_selected_rows_match_full_manifest(documents, frame, cluttered):
    rows = [(n, random_text(n, 3), "en" if n % 5 else None, "web") for n in range(50)]
    rows += [(None, None, "de", None), rows[7]]
    manifest = Manifest.of(documents(*rows), TreeShape(FIELDS, levels_per_band=3))
    selected_ids_df = cluttered(frame("doc_id int", (7,), (7,), (45,), (None,), (999,)))
    actual = collect_sorted(
        manifest.proofs_for(selected_ids_df),
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
    )
    expected = reference_manifest(
        [(row[2], row[0], reference_leaf(row)) for row in rows]
    )
    assert (
        actual == [row for row in expected if row[0] in (7, 45, None)]
        and len(actual) == 4
    )
    assert not collect_sorted(manifest.proofs_for(selected_ids_df.limit(0)))


def test_manifest_diff_matches_row_level_diff(documents):
    unchanged = [(100 + n, random_text(n, 3), "fr", "web") for n in range(5)]
    unchanged += [(50, "one of many copies", "en", "web")] * 600
    old_rows = [
        (1, "moves", "en", "web"),
        (2, None, None, None),
        (3, "goes", "de", "web"),
        unchanged[-1],
    ]
    new_rows = [
        (1, "moves", "it", "web"),
        (2, "", None, None),
        *[(None, "no id", "en", "web")] * 2,
    ]
    before, after = (
        Manifest.of(documents(*unchanged, *rows), TreeShape(FIELDS))
        for rows in (old_rows, new_rows)
    )
    removed, added = (Counter(row[0] for row in rows) for rows in (old_rows, new_rows))
    change_types = {
        None: "added",
        1: "edited",
        2: "edited",
        3: "removed",
        50: "removed",
    }
    expected = [
        (doc_id, change_type, removed[doc_id], added[doc_id])
        for doc_id, change_type in change_types.items()
    ]
    assert collect_sorted(before.changes(after)) == expected and not collect_sorted(
        after.changes(after)
    )


def test_read_validates_manifest_against_trusted_root(spark, documents, tmp_path):
    input_df = documents(*((n, random_text(n, 3)) for n in range(7)))
    manifest = Manifest.of(input_df, TreeShape(FIELDS, arity=3))
    manifest.write(str(tmp_path))
    assert not collect_sorted(Manifest.read(spark, str(tmp_path)).unlisted(input_df))

    manifest.leaves.drop("index").limit(1).write.mode("append").parquet(
        f"{tmp_path}/leaves"
    )
    with pytest.raises(RootMismatchError, match=manifest.root):
        Manifest.read(spark, str(tmp_path), manifest.root)


def test_single_document_leaf_is_root(documents):
    row = (1, "alone", "en", "web")
    leaf = reference_leaf(row)
    manifest = Manifest.of(documents(row), TreeShape(FIELDS))
    assert collect_sorted(manifest.proofs(), "leaf", "subroot", "root", "proof") == [
        (*[leaf] * 3, [])
    ]


def test_empty_input_returns_no_rows_and_no_root(documents):
    manifest = Manifest.of(documents(), TreeShape(FIELDS))
    assert manifest.root is None and not collect_sorted(manifest.verify(documents()))
