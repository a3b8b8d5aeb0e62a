"""Exact Jaccard join of texts on word n-grams, by a tree over count vectors.

A text is the set of its word n-grams (shingles). Its shingles are hashed into
groups, and the number in each group makes the text a point. Two texts share at
most the sum over the groups of the smaller count, which gives a bound on their
similarity without looking at a shingle. Points lie in trees whose nodes keep
the largest count per group of all points below, so one sum can rule out two
whole branches. Pairs that survive are held against a second bound, from short
bit patterns of the sets, while their cell is at hand. What then is left is
nearly always similar and is verified on the full sets, which only now are made
again from the texts: most texts are in no such pair, and theirs never move.

Trees are kept small by dealing the points into cells first. Similar texts of
about ``n`` shingles differ in a limited number ``d`` of them, so if the
shingles are cut into more than ``d`` parts by a hash, at least one part is the
same in both texts. A cell holds the texts that agree in one such part. Texts whose
sets are equal count as one throughout. ``link_similar`` returns all links.
``group_similar`` needs only what they connect: it doesn't compare pairs again
that verified links already connect, so large groups of near copies stay cheap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.components import connected_components, join_components
from rentwise.llm.parity import FittedPatterns, fitted_patterns
from rentwise.llm.textarrays import TextBlock, narrow, widen
from rentwise.workspace import materialize

GROUPS = 128
FANOUT = 8
#: Pairs of branches compared at a time. Each may lead to ``FANOUT`` squared further ones.
PORTION = 1 << 12
#: Tasks that share the rows of one group when they learn its smallest id.
SHARES = 16
#: Bits that mark the ids of wanted texts: 2 MB, whatever the number of texts.
MARKS = 1 << 24
_PAIRS = "a long, b long, one long, other long, highest double, cell long"


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner text and hash of every distinct shingle, sorted by both.

    ASCII capitals count as small letters. A text of fewer than ``width`` words
    has one shingle, all its words; a text without words has none.
    """
    data = textarrays.lowered(block.data)
    starts, ends = block.words()
    owner = block.owner(starts)
    words = textarrays.span_hashes(data, starts, ends)
    shingles = textarrays.combine(words, width)
    inside = owner[: len(shingles)] == owner[width - 1 :] if len(shingles) else np.zeros(0, bool)
    owners, hashes = [owner[: len(shingles)][inside]], [shingles[inside]]
    per_text = np.bincount(owner, minlength=len(block))
    for size in range(1, width):
        texts = np.flatnonzero(per_text == size)
        if len(texts):
            at = np.searchsorted(owner, texts)
            owners.append(texts)
            hashes.append(textarrays.mix(textarrays.combine(words, size)[at] + np.uint64(size)))
    owner, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    return owner[new], hashes[new]


def _set_ids(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id per text that depends on its set of shingles alone."""
    total = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        heads = (np.cumsum(sizes) - sizes)[filled]
        total[filled] = np.add.reduceat(textarrays.mix(hashes + np.uint64(5)), heads)
    return textarrays.mix(total + sizes.astype(np.uint64)).astype(np.int64)


def _classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per size class: smallest size, number of parts that sets are cut into, and spare parts.

    Similar sets lie in the same class or in neighbouring ones. They agree in
    more parts than there are spare ones.
    """
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    largest = np.array(lows[1:]) - 1
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = np.where(differing > 0, 1 + differing // 16, 0)
    return np.array(lows[:-1]), differing + 1 + spare, spare


def cell_keys(
    owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Owner text and key of every cell that a text belongs to."""
    lows, parts, spare = _classes(percent)
    own = np.searchsorted(lows, np.maximum(sizes, 1), side="right") - 1
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owners, keys = [], []
    for step in (0, 1):
        size_class = own + step
        count = parts[size_class]
        # With one part, only equal sets are similar, and those are one already.
        used = count[owner] > 1
        text, shingle = owner[used], hashes[used]
        part = ((textarrays.mix(shingle) >> np.uint64(32)) * count[text].astype(np.uint64)) >> np.uint64(32)
        place = (np.cumsum(count) - count)[text] + part.astype(np.int64)
        order = np.argsort(place, kind="stable")
        heads = np.flatnonzero(np.append(True, np.diff(place[order]) != 0)[: len(order)])
        if not len(heads):
            continue
        holder, at = text[order][heads], part[order][heads]
        content = np.add.reduceat(textarrays.mix(shingle[order] + np.uint64(9)), heads)
        salt = size_class[holder].astype(np.uint64) << np.uint64(40)
        owners.append(holder)
        keys.append(textarrays.mix(content ^ textarrays.mix(salt + at)))
        # The equal parts may be empty in both texts. Texts with more empty parts than spare ones therefore
        # also meet by their smallest hashes, of which similar sets share at least one.
        empty = count - np.bincount(holder, minlength=len(sizes)) > spare[size_class]
        prefix = sizes - (sizes * percent + 99) // 100 + 1
        first = used & empty[owner] & (rank < prefix[owner])
        owners.append(owner[first])
        keys.append(textarrays.mix(hashes[first] + (size_class[owner[first]].astype(np.uint64) << np.uint64(32))))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def count_vectors(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Number of shingles per text and group."""
    group = (hashes >> np.uint64(57)).astype(np.int64)
    return np.bincount(owner * GROUPS + group, minlength=texts * GROUPS).reshape(texts, GROUPS)


def similar_points(
    cells: np.ndarray, counts: np.ndarray, patterns: FittedPatterns, components: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of points of one cell that may be similar and lie in different components, and their highest similarity.

    ``cells`` must be sorted. Builds one tree per cell and walks all of them
    together from the roots, in portions of bounded size.
    """
    levels = []
    cell, top, size = cells, counts, counts.sum(axis=1)
    low, high = components, components
    while True:
        heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        width = np.diff(np.append(heads, len(cell)))
        within = np.arange(len(cell)) - np.repeat(heads, width)
        levels.append((top, size, low, high))
        if width.max() == 1:
            break
        heads = np.flatnonzero(within % FANOUT == 0)
        levels[-1] += (heads, np.diff(np.append(heads, len(cell))))
        top, size = np.maximum.reduceat(top, heads), np.minimum.reduceat(size, heads)
        low, high = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
        cell = cell[heads]
    roots = np.arange(len(cell))
    work = [(len(levels) - 1, roots, roots)]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    first, second = (x.ravel() for x in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
    while work:
        level, a, b = work.pop()
        if len(a) > PORTION:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        top, size, low, high = levels[level][:4]
        keep = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[keep], b[keep]
        # Similar sets share at least percent / (100 + percent) of their sizes' sum.
        shared = np.minimum(top[a], top[b]).sum(axis=1)
        keep = (100 + percent) * shared >= percent * (size[a] + size[b])
        a, b = a[keep], b[keep]
        if level == 0:
            a, b = a[a != b], b[a != b]
            highest = patterns.highest_similarity(a, b, size[a] + size[b])
            keep = highest >= percent / 100 - 1e-9
            found.append((a[keep], b[keep], highest[keep]))
        elif len(a):
            heads, width = levels[level - 1][4:]
            left = (heads[a][:, None] + first).ravel()
            right = (heads[b][:, None] + second).ravel()
            real = ((first < width[a][:, None]) & (second < width[b][:, None])).ravel() & (left <= right)
            work.append((level - 1, left[real], right[real]))
    return tuple(np.concatenate(f) for f in zip(*found))


def _likely_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is among ``ids``, and the few whose id has the same mark as one of those.

    The marks go to all tasks that read texts. So a join by id that follows
    doesn't move every text to find the few that are wanted.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bucket, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marked = ids.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
    marked = marked.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    is_marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), F.pmod(bit, F.lit(8)).cast("int")) == 1
    return texts.join(F.broadcast(marked), (bucket == F.col("_bucket")) & is_marked, "left_semi")


def _full_sets(set_ids: DataFrame, sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The shingles of the sets named, from one text of each."""

    def work(block: TextBlock) -> list:
        owner, hashes = shingle_sets(block, width)
        sizes = np.bincount(owner, minlength=len(block))
        edges = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return [_set_ids(owner, hashes, sizes), pa.ListArray.from_arrays(edges, hashes.astype(np.int64))]

    wanted = sets.select("set_id", "doc_id").join(set_ids.distinct(), "set_id").withColumnRenamed("set_id", "wanted")
    wanted = materialize(wanted, "wanted-texts")
    # Repeated rows go while they lie together by id.
    chosen = wanted.join(_likely_texts(texts, wanted), "doc_id").dropDuplicates(["doc_id", "wanted", "text"])
    full = textarrays.map_texts(chosen.select("wanted", "text"), "text", work, "set_id long, shingles array<long>")
    # An id may come with several texts, of which only some have the set.
    return materialize(full.where("set_id = wanted").drop("wanted"), "compared-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    """The ids of all sets in pairs."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar, by their shingles, each once."""
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    sizes = F.size("shingles_a") + F.size("shingles_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return joined.where((100 + percent) * shared >= percent * sizes).select("a", "b").distinct()


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that the bit patterns of their sets don't rule out."""

    def work(batches):
        for rows in batches:
            if len(rows):
                patterns = FittedPatterns([*rows["pattern_a"], *rows["pattern_b"]])
                first = np.arange(len(rows))
                highest = patterns.highest_similarity(first, first + len(rows), (rows["size_a"] + rows["size_b"]).to_numpy())
                yield rows.loc[highest >= percent / 100 - 1e-9, ["a", "b"]]

    for side in ("a", "b"):
        short = sets.select(
            F.col("set_id").alias(side), F.col("pattern").alias(f"pattern_{side}"), F.col("n_shingles").alias(f"size_{side}")
        )
        pairs = pairs.join(short, side)
    return pairs.mapInPandas(work, "a long, b long")


def _compared(
    documents: DataFrame, id_column: str, text_column: str, width: int, percent: int, parts: int | None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, int]:
    """The texts, the set of each, the cells where different sets meet, a sketch of those that do, and the number of parts.

    A sketch is what the search needs of a set: its size, counts and pattern.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def describe(block: TextBlock) -> list:
        owner, hashes = shingle_sets(block, width)
        sizes = np.bincount(owner, minlength=len(block))
        counts = count_vectors(owner, hashes, len(block)).astype("<u4")
        return [
            sizes,
            _set_ids(owner, hashes, sizes),
            pa.array([narrow(row, 4) for row in counts], pa.binary()),
            pa.array(fitted_patterns(owner, hashes, sizes), pa.binary()),
        ]

    described = materialize(
        textarrays.map_texts(texts, "text", describe, "n_shingles long, set_id long, counts binary, pattern binary"), "sets"
    )

    def deal(batches):
        for batch in batches:
            for block in textarrays.blocks(batch.column("text")):
                owner, hashes = shingle_sets(block, width)
                sizes = np.bincount(owner, minlength=len(block))
                set_ids = _set_ids(owner, hashes, sizes)
                first = np.zeros(len(block), dtype=bool)
                first[np.unique(set_ids, return_index=True)[1]] = True
                kept = first[owner]
                holder, keys = cell_keys(owner[kept], hashes[kept], np.where(first, sizes, 0), percent)
                part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(part * np.uint64(len(block)) + holder.astype(np.uint64))
                edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
                rows = []
                for p in np.flatnonzero(np.diff(edges)):
                    at = order[edges[p] : edges[p + 1]]
                    texts, times = np.unique(holder[at], return_counts=True)
                    rows.append((int(p), narrow(keys[at], 6), set_ids[texts].tobytes(), narrow(times, 4)))
                kinds = [pa.int32(), *[pa.binary()] * 3]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "keys", "set_ids", "times"]
                )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        cell = np.concatenate([widen(k, 6) for k in rows["keys"]]).astype(np.int64)
        set_ids = np.concatenate(
            [np.repeat(np.frombuffer(s, np.int64), widen(t, 4).astype(np.int64)) for s, t in zip(rows["set_ids"], rows["times"])]
        )
        order = np.argsort(cell)
        same = cell[order][1:] == cell[order][:-1]
        shared = np.zeros(len(cell), dtype=bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        at = np.flatnonzero(shared)
        at = at[np.lexsort((set_ids[at], cell[at]))]
        cell, set_id = cell[at], set_ids[at]
        once = np.append(True, (cell[1:] != cell[:-1]) | (set_id[1:] != set_id[:-1]))[: len(cell)]
        cell, set_id = cell[once], set_id[once]
        heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
        width = np.diff(np.append(heads, len(cell)))
        hub = np.repeat(set_id[heads], width)
        # The part is the other half of a cell's name.
        found = pd.DataFrame({"cell": cell * parts + int(rows["part"].iloc[0]), "set_id": set_id, "hub": hub})
        return found[np.repeat(width, width) > 1]

    dealt = texts.mapInArrow(deal, "part int, keys binary, set_ids binary, times binary")
    cells = materialize(
        dealt.groupBy("part").applyInPandas(meet, "cell long, set_id long, hub long"), "similarity-cells"
    )

    # One text stands for all texts with the same set.
    sketches = (
        described.where("doc_id is not null")
        .join(cells.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "counts", "pattern")))
    )
    return texts, described, cells, materialize(sketches, "sketches"), parts


def _search(percent: int, best_only: bool):
    """Finds pairs between the components of a part's cells: all, or the best one of every component.

    With the best ones come the sets of all pairs, cell by cell, as rows that
    have only ``a`` and ``cell``: no other set can be in a pair later.
    """

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "n_shingles", "set_id"])
        counts = np.stack([widen(c, 4) for c in rows["counts"]]).astype(np.int32)
        patterns = FittedPatterns(rows["pattern"].tolist())
        component, ids = rows["component"].to_numpy(), rows["set_id"].to_numpy()
        cell = rows["cell"].to_numpy()
        a, b, highest = similar_points(cell, counts, patterns, component, percent)
        pairs = pd.DataFrame(
            {
                "a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]),
                "one": np.minimum(component[a], component[b]), "other": np.maximum(component[a], component[b]),
                "highest": highest, "cell": cell[a],
            }
        ).sort_values(["highest", "a", "b"], ascending=[False, True, True])
        if best_only:
            paired = np.unique(np.concatenate([a, b]))
            ends = pd.DataFrame({"a": ids[paired], "cell": cell[paired]})
            return pd.concat([best_of_each(pairs).astype({"b": "Int64", "one": "Int64", "other": "Int64"}), ends])[list(pairs)]
        return pairs.drop_duplicates(["a", "b"])

    return work


def best_of_each(pairs: pd.DataFrame) -> pd.DataFrame:
    """Of pairs sorted from best to worst, the first in which each component (``one`` or ``other``) stands."""
    sides = np.stack([pairs["one"].to_numpy(), pairs["other"].to_numpy()], axis=1).ravel()
    first = ~pd.Series(sides).duplicated().to_numpy()
    return pairs[first.reshape(-1, 2).any(axis=1)]


def best_pairs(found: DataFrame) -> DataFrame:
    """Of what several tasks found with ``best_only``, the best pair of every component."""
    sides = found.select(F.explode(F.array("one", "other")).alias("component"), F.struct("highest", "a", "b").alias("pair"))
    return sides.groupBy("component").agg(F.max("pair").alias("pair")).select("pair.*")


def link_similar(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    parts: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All links between texts of similarity ``percent`` or more, as members and links of sets.

    The first table has a row per input row: the id, ``n_shingles`` and
    ``set_id``, which texts with the same shingles share. The second has every
    pair of different sets that are similar, once: ``a`` and ``b``, the smaller
    id first. Two texts link if their sets do, or if they share one that isn't
    empty. The links of a group may grow with the square of its different sets.
    Arguments are those of ``group_similar``.
    """
    texts, described, cells, sketches, parts = _compared(documents, id_column, text_column, width, percent, parts)
    # Every set is a component of its own, so that no pair is left out.
    points = cells.select("cell", "set_id", F.col("set_id").alias("component")).join(sketches.drop("doc_id"), "set_id")
    pairs = (
        points.withColumn("part", F.pmod(F.hash("cell"), F.lit(parts)))
        .groupBy("part")
        .applyInPandas(_search(percent, best_only=False), _PAIRS)
        .select("a", "b")
        .distinct()
    )
    pairs = materialize(pairs, "pairs")
    sets = _full_sets(_ends(pairs), sketches, texts, width)
    members = described.select(F.col("doc_id").alias(id_column), "n_shingles", "set_id")
    return members, materialize(_verified(pairs, sets, percent), "all-links")


def group_similar(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    parts: int | None = None,
) -> DataFrame:
    """Groups of texts that links of similarity ``percent`` or more connect.

    Two texts link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, computed exactly. Returns one row
    per input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached over links. Null, empty and blank texts have no
    shingles and stay alone. Repeated rows link with each other. Other columns
    are left out.

    ``parts`` sets how many parts the exchange of cells has; a task holds one
    part. It defaults to the session's number of shuffle partitions.
    """
    texts, described, cells, sketches, parts = _compared(documents, id_column, text_column, width, percent, parts)
    spokes = cells.where("hub <> set_id").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    spokes = materialize(_possible(spokes, sketches, percent), "pairs")
    links = materialize(_verified(spokes, _full_sets(_ends(spokes), sketches, texts, width), percent), "links")
    labels = connected_components(links)
    sets = None

    def verified_between(labels: DataFrame, best_only: bool) -> DataFrame:
        nonlocal cells, sets
        points = (
            cells.select("cell", "set_id")
            .join(labels.withColumnRenamed("item", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id"))
        )
        mixed = points.groupBy("cell").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
        points = points.join(mixed.where("_low <> _high").select("cell"), "cell").join(sketches.drop("doc_id"), "set_id")
        part = F.pmod(F.hash("cell"), F.lit(parts))
        pairs = points.withColumn("part", part).groupBy("part").applyInPandas(_search(percent, best_only), _PAIRS)
        if best_only:
            # Components only grow, so later searches need no set that is in no pair now.
            found = materialize(pairs, "candidates")
            cells = found.where("b is null").select("cell", F.col("a").alias("set_id"))
            if sets is None:
                sets = _full_sets(cells.select("set_id"), sketches, texts, width)
            pairs = best_pairs(found.where("b is not null"))
        return _verified(pairs.select("a", "b").distinct(), sets, percent)

    labels = join_components(links, labels, verified_between)
    labels = labels.withColumnRenamed("item", "set_id")

    grouped = described.join(labels, "set_id", "left").withColumn(
        "_group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    )
    # A group may hold much of the corpus, so its smallest id is sent to several tasks that share its rows.
    smallest = (
        grouped.where("_group is not null")
        .groupBy("_group")
        .agg(F.min("doc_id").alias("_smallest"), F.count(F.lit(1)).alias("_rows"))
        .where("_rows > 1")
        .select("_group", "_smallest", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    )
    grouped = grouped.withColumn("_share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    return grouped.join(smallest, ["_group", "_share"], "left").select(
        F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id")
    )
