"""Nearest neighbours by a permutation index.

A few vectors serve as pivots, and every vector is known by the order in which
the pivots lie around it. An inverted file per pivot holds the pivot's place in
the order of every vector. Vectors that see the pivots in a similar order are
close, so the files of a query's pivots give the footrule distance between the
orders, the sum of the differences in place. The best by that measure are then
ranked by their true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Place of every pivot (rows) in the order of every vector (columns), ``posted`` if it is farther."""
    distance = (pivots.astype(np.float32) ** 2).sum(axis=1) - 2 * (vectors.astype(np.float32) @ pivots.T.astype(np.float32))
    order = np.argsort(distance, axis=1, kind="stable")[:, :posted]
    places = np.full((len(vectors), len(pivots)), posted, dtype=np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def search_part(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
    pivots: np.ndarray, posted: int, count: int, share: float, least: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and distance of the best ``count`` vectors for each query."""
    files = pivot_places(vectors, pivots, posted)
    wanted = pivot_places(queries, pivots, posted)
    ranked = min(len(ids), max(least, int(np.ceil(share * len(ids)))))
    found: list[tuple] = []
    for q, query in enumerate(queries):
        footrule = np.zeros(len(ids), dtype=np.int32)
        for file, place in zip(files, wanted[:, q]):
            footrule += np.abs(file - place)
        near = np.argpartition(footrule, ranked - 1)[:ranked] if ranked < len(ids) else np.arange(len(ids))
        near = near[ids[near] != query_ids[q]]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:count]
        found.append((np.full(len(best), query_ids[q]), ids[near[best]], distance[best]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*found))


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Leaves out null and zero vectors and those with null or infinite parts or
    NaN. An id that repeats counts once, with the smallest of its vectors.
    """
    doubles = F.col(vector_column).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.where(F.col(id_column).isNotNull() & finite & F.exists(doubles, lambda x: x != 0))
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.min(doubles).alias("vector"))
    )


def nearest(
    vectors: DataFrame,
    queries: F.Column,
    count: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 128,
    posted: int = 128,
    share: float = 0.2,
    least: int = 1000,
    part_rows: int = 20_000,
) -> DataFrame:
    """The ``count`` nearest vectors of every row that the condition ``queries`` (on ``id``) picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. A query
    does not find itself; with fewer other vectors, all are returned.

    ``pivots`` vectors, drawn by a hash of their id, are the only sample; all
    rows are indexed. ``share`` of the vectors of each part, and at least
    ``least``, are ranked by their true distance: more find more. Parts of
    about ``part_rows`` vectors and as many queries meet in one task. Vectors
    of another length than most take no part.
    """
    rows = usable(vectors, id_column, vector_column)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    length, total = sizes[0] if sizes else (0, 0)
    rows = rows.where(F.size("vector") == length)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    shared = rows.sparkSession.sparkContext.broadcast(np.array([r[0] for r in drawn]).reshape(len(drawn), length))

    parts = max(1, -(-total // part_rows))
    wanted = rows.where(queries)
    blocks = max(1, -(-wanted.count() // part_rows))
    part, block = F.pmod(F.xxhash64("id"), F.lit(parts)), F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    # Each part of the vectors meets each block of the queries once.
    held = rows.select("id", "vector", part.alias("part"), every(blocks).alias("block"))
    asked = wanted.select("id", "vector", block.alias("block"), every(parts).alias("part"))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if held.empty or asked.empty:
            return pd.DataFrame({n: [] for n in names})
        sides = [x for side in (held, asked) for x in (side["id"].to_numpy(), np.stack(side["vector"].to_numpy()))]
        return pd.DataFrame(dict(zip(names, search_part(*sides, shared.value, posted, count, share, least))))

    found = (
        held.groupBy("part", "block")
        .cogroup(asked.groupBy("part", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, count)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )
