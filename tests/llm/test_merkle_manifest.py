"""Merkle manifests against a tree that is built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rentwise.llm import merkle_manifest


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of the tree and every leaf's siblings, bottom up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    siblings[leaf] += [nodes[i] for i in run if i != at]
        nodes, below = [_digest(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], siblings


def _expected(rows: list[tuple]) -> set[tuple]:
    groups: dict = {}
    for doc_id, source, text in rows:
        spelled = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text))
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, _digest(spelled)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree([leaf for *_, leaf in sorted(groups[n])]) for n in names}
    root, above = _tree([trees[n][0] for n in names])
    return {
        (known, doc_id, leaf, trees[n][0], root, _digest(*own, *way))
        for n, way in zip(names, above)
        for (known, doc_id, leaf), own in zip(sorted(groups[n]), trees[n][1])
    }


@pytest.mark.parametrize("case", ["odd", "one", "many"])
def test_proofs_lead_from_every_leaf_to_the_root(spark, case):
    rows = {
        "odd": [(i, None if i % 7 == 0 else f"s{i % 20}", f"text É {i}") for i in range(300)]
        + [(None, "é", None), (5, "", ""), (5, "", ""), (6, "-", "x" * 50_000)],
        "one": [(1, None, None)],
        # One group is far larger than a stretch of leaves.
        "many": [(i, "hot" if i % 3 else f"s{i % 40}", str(i)) for i in range(40_000)],
    }[case]
    # The extra columns have names that the operator uses itself.
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1))
    frame = frame.withColumn("proof", F.lit("x")).withColumn("seq", F.lit(2))
    frame = frame.withColumn("leaf", merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proved = merkle_manifest.prove_leaves(merkle_manifest.build_manifest(frame))
    found = proved.select(
        F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0)), "leaf", "subroot", "root",
        merkle_manifest.proof_digest(F.col("proof")),
        merkle_manifest.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"),
        merkle_manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root"),
    ).collect()
    assert len(found) == len(rows) and all(r[6] and not r[7] for r in found)
    assert {tuple(r[:6]) for r in found} == _expected(rows)


def test_only_nodes_beside_a_stretch_are_fetched(spark):
    spans = spark.createDataFrame([(0, "a", 5, 30, 1000)], "stretch long, tree string, position long, leaves long, size long")
    found = {(r.level, r.position) for r in merkle_manifest.missing_nodes(spans).collect()}
    expected = {(0, p) for p in [*range(5), *range(35, 48)]} | {(1, p) for p in range(3, 16)} | {(2, p) for p in range(1, 4)}
    assert found == expected


def test_a_table_without_rows_has_no_proofs(spark):
    nothing = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle_manifest.prove_leaves(merkle_manifest.build_manifest(nothing)).count() == 0
