"""Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Every row is a leaf. The leaves of a group (say, of a source) stand in order
under a tree of fan-out 16, and the tops of these trees, in order of their
groups, under one more. A proof lists the siblings on the way from a leaf to the
root, so whoever holds the root can check a single row.

Proofs of neighbouring leaves share most of their siblings. Leaves are
therefore proved in stretches: a stretch works out which nodes it can't derive
from its own leaves (only those beside its two ends are missing, on every
level), fetches them once, derives what its leaves share and expands the proofs.
Digests are lowercase hex SHA-256, and inner nodes hash the hex text of their
children.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.workspace import materialize

#: Children per node, as a number of bits of their position.
FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
#: Leaves per stretch, as a number of bits: their proofs are held in memory together.
STRETCH_BITS = 13
#: Name of the tree over the groups; names of groups start with "-" or ":".
TOP = ""

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


@dataclass
class Manifest:
    """Leaves in order and all nodes above them.

    ``leaves``: ``tree``, ``seq`` (ascending in leaf order), ``digest`` and ``given`` (the input row).
    ``nodes``: ``tree``, ``level`` (0: leaves), ``position``, ``digest`` and ``size`` (nodes on that level).
    ``spans``: ``stretch``, ``tree``, ``position`` (of its first leaf there), ``leaves`` and ``size``.
    """

    leaves: DataFrame
    nodes: DataFrame
    spans: DataFrame


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value; a null as ``-``."""

    def spelled(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[spelled(c) for c in columns]), 256)


def _ordered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in order of ``tree``, ``key`` and ``digest``, and the spans of trees in their stretches."""
    order = ["tree", "key", "digest"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Ascending by partition and row, so its high bits name stretches of neighbouring rows.
    ordered = materialize(ordered.withColumn("seq", F.monotonically_increasing_id()), "leaves")
    spans = ordered.groupBy(F.shiftright("seq", STRETCH_BITS).alias("stretch"), "tree").agg(
        F.count(F.lit(1)).alias("leaves"), F.min("seq").alias("first")
    )
    whole = Window.partitionBy("tree")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "stretch", "tree", "leaves", "first",
        F.coalesce(F.sum("leaves").over(before), F.lit(0)).alias("position"),
        F.sum("leaves").over(whole).alias("size"),
    )
    return ordered, materialize(spans, "spans")


def _raise(leaves: DataFrame, spans: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves``, level by level."""
    keys = spans.withColumnRenamed("position", "_start").drop("leaves")
    level = leaves.withColumn("stretch", F.shiftright("seq", STRETCH_BITS)).join(keys, ["stretch", "tree"])
    level = level.select(
        "tree", F.lit(0).alias("level"), (F.col("_start") + F.col("seq") - F.col("first")).alias("position"), "digest", "size"
    )
    nodes = level = materialize(level, "nodes")
    largest = spans.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        level = (
            level.where("size > 1")
            .groupBy("tree", F.shiftright("position", FANOUT_BITS).alias("above"), (F.col("level") + 1).alias("level"), "size")
            .agg(F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest"))
            .select("tree", "level", F.col("above").alias("position"), "digest", _above("size").alias("size"))
        )
        level = materialize(level, "nodes")
        nodes = nodes.union(level)
        largest = -(-largest // FANOUT)
    return nodes


def _above(size: str) -> Column:
    return F.shiftright(F.col(size) + (FANOUT - 1), FANOUT_BITS)


def build_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> Manifest:
    """Trees over the digests in the column ``leaf``, one per value of ``group``, and the tree over their tops.

    Leaves ascend by ``order`` (nulls first; ties by digest), groups by their
    name's bytes, with null first. Repeated rows are leaves of their own.
    """
    name = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    given = rows.select(
        name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("given")
    )
    leaves, spans = _ordered(given)
    nodes = _raise(leaves.select("tree", "seq", "digest"), spans)
    tops = nodes.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "digest")
    groups, group_spans = _ordered(tops)
    upper = _raise(groups.select("tree", "seq", "digest"), group_spans)
    # The trees that a stretch touches are neighbours, so they are one span of the upper tree.
    starts = group_spans.select(F.col("stretch").alias("above"), "first", F.col("position").alias("start"), "size")
    places = groups.select(F.col("key").alias("tree"), "seq", F.shiftright("seq", STRETCH_BITS).alias("above"))
    places = places.join(starts, "above").select("tree", (F.col("start") + F.col("seq") - F.col("first")).alias("place"), "size")
    touched = (
        spans.select("stretch", "tree").join(places, "tree").groupBy("stretch")
        .agg(F.count(F.lit(1)).alias("leaves"), F.min("place").alias("position"), F.first("size").alias("size"))
        .select("stretch", F.lit(TOP).alias("tree"), "position", "leaves", "size")
    )
    spans = spans.select("stretch", "tree", "position", "leaves", "size").union(touched)
    return Manifest(leaves.drop("key"), nodes.union(upper), materialize(spans, "spans"))


def missing_nodes(spans: DataFrame) -> DataFrame:
    """The fewest nodes that every stretch needs besides its own leaves: ``stretch``, ``tree``, ``level``, ``position``."""
    deepest = spans.agg(F.max("size")).first()[0] or 0
    levels = 0
    while deepest > 1:
        levels, deepest = levels + 1, -(-deepest // FANOUT)
    if not levels:
        return spans.where("false").select("stretch", "tree", F.lit(0).alias("level"), "position")
    nothing = F.array().cast("array<bigint>")
    beside = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    up = FANOUT_BITS * F.col("level")
    beside = beside.select(
        "stretch", "tree", "level",
        F.call_function("shiftright", "position", up).alias("low"),
        F.call_function("shiftright", F.col("position") + F.col("leaves") - 1, up).alias("high"),
        F.call_function("shiftright", F.col("size") - 1, up).alias("last"),
    ).where("last > 0")
    start = F.col("low") - F.col("low") % FANOUT
    end = F.least(F.col("high") - F.col("high") % FANOUT + (FANOUT - 1), F.col("last"))
    left = F.when(start < F.col("low"), F.sequence(start, F.col("low") - 1)).otherwise(nothing)
    right = F.when(end > F.col("high"), F.sequence(F.col("high") + 1, end)).otherwise(nothing)
    return beside.select("stretch", "tree", "level", F.explode(F.concat(left, right)).alias("position"))


def _climb(digests: list[str], first: int, size: int, fetched: dict) -> tuple[str, list]:
    """The top of a tree from neighbouring nodes, and the siblings before and after every node passed, by level."""
    siblings = []
    while size > 1:
        beside = fetched.get(len(siblings), {})
        after = first + len(digests)
        parents, pairs = [], []
        for low in range(first - first % FANOUT, after, FANOUT):
            run = [
                digests[at - first] if first <= at < after else beside[at] for at in range(low, min(low + FANOUT, size))
            ]
            for at in range(max(low, first) - low, min(low + FANOUT, after) - low):
                pairs.append(("".join(run[:at]), "".join(run[at + 1 :])))
            parents.append(hashlib.sha256("".join(run).encode()).hexdigest())
        siblings.append((first, pairs))
        digests, first, size = parents, first // FANOUT, -(-size // FANOUT)
    return digests[0], siblings


def _on_the_way(position: int, siblings: list) -> list[tuple[str, str]]:
    return [pairs[(position >> (FANOUT_BITS * level)) - first] for level, (first, pairs) in enumerate(siblings)]


def _expand(leaves: pa.Table, known: pa.Table) -> pa.Table:
    """Proofs of one stretch; ``known`` has its spans (``size`` set) and the nodes fetched for it."""
    leaves = leaves.sort_by("seq")
    spans, fetched = {}, {}
    for row in known.select(["tree", "level", "position", "digest", "size"]).to_pylist():
        if row["size"] is not None:
            spans[row["tree"]] = row["position"], row["size"]
        else:
            fetched.setdefault(row["tree"], {}).setdefault(row["level"], {})[row["position"]] = row["digest"]
    digests = leaves.column("digest").to_pylist()
    runs = leaves.column("tree").combine_chunks().dictionary_encode()
    heads = np.flatnonzero(np.append(True, np.diff(runs.indices.to_numpy()) != 0))
    trees = []
    for tree, head, after in zip(runs.dictionary.to_pylist(), heads, np.append(heads[1:], len(digests))):
        first, size = spans[tree]
        trees.append((first, after - head, *_climb(digests[head:after], first, size, fetched.get(tree, {}))))
    first, size = spans[TOP]
    root, upper = _climb([top for _, _, top, _ in trees], first, size, fetched.get(TOP, {}))
    subroots, lengths, before, after = [], [], [], []
    for place, (start, count, top, siblings) in enumerate(trees, first):
        above = _on_the_way(place, upper)
        for position in range(start, start + count):
            way = _on_the_way(position, siblings) + above
            lengths.append(len(way))
            before += [pair[0] for pair in way]
            after += [pair[1] for pair in way]
        subroots += [top] * count
    pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    proofs = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), pairs)
    return pa.table([leaves.column("given"), subroots, [root] * len(subroots), proofs], ["given", "subroot", "root", "proof"])


def prove_leaves(manifest: Manifest) -> DataFrame:
    """Every row of the manifest with ``subroot`` (top of its group), ``root`` and ``proof``.

    A proof has one entry per level where several nodes remain: the digests
    ``before`` and ``after`` the node among those hashed together, each joined
    without a separator and possibly empty. Other columns are those of the
    input, without any that have the three names.
    """
    nodes = manifest.nodes.select("tree", "level", "position", "digest")
    fetched = missing_nodes(manifest.spans).join(nodes, ["tree", "level", "position"])
    known = manifest.spans.select(
        "stretch", "tree", F.lit(None).cast("int").alias("level"), "position", F.lit(None).cast("string").alias("digest"), "size"
    ).union(fetched.select("stretch", "tree", "level", "position", "digest", F.lit(None).cast("long")))
    given = manifest.leaves.schema["given"]
    schema = T.StructType(
        [given, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", PROOF)]
    )
    leaves = manifest.leaves.withColumn("stretch", F.shiftright("seq", STRETCH_BITS))
    proved = leaves.groupBy("stretch").cogroup(known.groupBy("stretch")).applyInArrow(_expand, schema)
    kept = [F.col("given")[name].alias(name) for name in given.dataType.names if name not in ("subroot", "root", "proof")]
    return proved.select(*kept, "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda level: F.array(level["before"], level["after"]))), ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
