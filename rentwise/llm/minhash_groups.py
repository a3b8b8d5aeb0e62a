"""Near copies among texts by b-bit MinHash, confirmed on their full sets.

A text is the set of its word n-grams (shingles). Under one hash order, two sets
have the same smallest shingle with a probability of their Jaccard similarity.
Bands of four such minima send similar texts to common buckets. Of each minimum
only the two lowest bits are kept, packed into a signature; the share of equal
entries, corrected for those equal by chance, estimates the similarity of any
two texts in a bucket. Pairs whose estimate leaves room for a link, and whose sets
don't differ in too many items by a second pattern of bits, are compared on
their full sets, so links are exact.

Texts with equal sets count as one. A group of near copies isn't compared pair by
pair: first every text is compared with the most similar text that leads one of
its buckets, and from then on only texts that no link connects yet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.components import connected_components, join_components
from rentwise.llm.parity import bit_patterns, highest_similarity
from rentwise.llm.similar_texts import best_of_each, best_pairs, shingle_sets
from rentwise.llm.textarrays import TextBlock
from rentwise.workspace import materialize

MINIMA = 256
KEPT_BITS = 2
BANDS = 28
BAND_MINIMA = 4
#: Standard deviations that an estimate may fall below the threshold. One link in about a million falls further.
SLACK = 5
#: Texts of a bucket that a task compares with as many others; larger buckets are cut.
BUCKET_ROWS = 2048
#: Pairs of signatures that are compared at a time.
PORTION = 1 << 16
#: Tasks that share the rows of one group when they learn its smallest id.
SHARES = 16

_ORDERS = textarrays.mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_EQUAL = np.array([sum(not byte >> i & 3 for i in range(0, 8, KEPT_BITS)) for byte in range(256)], dtype=np.uint8)


def smallest_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set and hash order, the smallest hash of its shingles; sets must not be empty."""
    heads = np.cumsum(sizes) - sizes
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * order, heads) for order in _ORDERS], axis=1)


def pack_signatures(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima, four to a byte."""
    low = (minima & 3).astype(np.uint8).reshape(len(minima), -1, 4)
    return low[:, :, 0] | low[:, :, 1] << 2 | low[:, :, 2] << 4 | low[:, :, 3] << 6


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that pairs of signatures suggest, corrected for entries equal by chance."""
    equal = _EQUAL[a ^ b].sum(axis=-1, dtype=np.int32) / MINIMA
    chance = 1 / (1 << KEPT_BITS)
    return (equal - chance) / (1 - chance)


def lowest_estimate(percent: int) -> float:
    """The estimate below which two sets can be taken to be less similar than ``percent``."""
    chance = 1 / (1 << KEPT_BITS)
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - SLACK * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id per text that depends on its set of shingles alone; 0 for empty sets."""
    ids = np.zeros(len(sizes), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        heads = (np.cumsum(sizes) - sizes)[filled]
        ids[filled] = textarrays.mix(np.add.reduceat(textarrays.mix(hashes + np.uint64(7)), heads))
    return ids


def _described(texts: DataFrame, width: int) -> DataFrame:
    """Every text with the size and id of its set, its signature and the keys of its buckets."""

    def work(block: TextBlock) -> list:
        owner, hashes = shingle_sets(block, width)
        sizes = np.bincount(owner, minlength=len(block))
        filled = np.flatnonzero(sizes)
        signatures, keys = [None] * len(block), [None] * len(block)
        patterns = pa.array([p.tobytes() for p in bit_patterns(owner, hashes, len(block))], pa.binary())
        if len(filled):
            minima = smallest_hashes(hashes, sizes[filled])
            bands = minima[:, : BANDS * BAND_MINIMA].astype(np.uint64).reshape(len(filled), BANDS, BAND_MINIMA)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
            for i in range(BAND_MINIMA):
                key = textarrays.mix(key + bands[:, :, i])
            for at, signature, row in zip(filled, pack_signatures(minima), key.astype(np.int64)):
                signatures[at], keys[at] = signature.tobytes(), row
        set_ids = _set_ids(hashes, sizes).astype(np.int64)
        return [sizes, set_ids, pa.array(signatures, pa.binary()), patterns, pa.array(keys, pa.list_(pa.int64()))]

    added = "n_shingles long, set_id long, signature binary, pattern binary, buckets array<long>"
    return textarrays.map_texts(texts, "text", work, added)


def _leaders(least: float):
    """Of the leaders of a text's buckets, the one most similar to it by estimate."""

    def work(batches):
        for rows in batches:
            own, lead = (np.stack([np.frombuffer(s, np.uint8) for s in rows[c]]) for c in ("signature", "leading"))
            rows["estimate"] = estimated_similarity(own, lead)
            yield rows.loc[rows["estimate"] >= least, ["a", "b", "estimate"]]

    return work


def _search(percent: int, best_only: bool):
    """Pairs of one bucket, or of two parts of it, that may be similar and lie in different components."""
    least = lowest_estimate(percent)

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows["bucket"] = rows.groupby(["bucket", "low", "high"]).ngroup()
        rows["size"] = rows.groupby(["bucket", "component"])["set_id"].transform("size")
        # Each component is compared with the larger ones after it, so the largest never with itself.
        rows = rows.sort_values(["bucket", "size", "component"])
        bucket, component, ids, part = (rows[c].to_numpy() for c in ("bucket", "component", "set_id", "slice"))
        whole = (rows["low"] == rows["high"]).to_numpy()
        signatures = np.stack([np.frombuffer(s, np.uint8) for s in rows["signature"]])
        patterns = np.stack([np.frombuffer(p, np.uint8) for p in rows["pattern"]])
        sizes = rows["n_shingles"].to_numpy()
        last = np.append((bucket[1:] != bucket[:-1]) | (component[1:] != component[:-1]), True)
        others = np.flatnonzero(last)[np.cumsum(last) - last] + 1
        partners = np.searchsorted(bucket, bucket, side="right") - others
        found = []
        start, before = 0, np.append(0, np.cumsum(partners))
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(before, before[start] + PORTION, side="right")) - 1)
            a = np.repeat(np.arange(start, end), partners[start:end])
            b = others[a] + np.arange(len(a)) - (before[a] - before[start])
            fresh = whole[a] | (part[a] != part[b])
            a, b = a[fresh], b[fresh]
            near = estimated_similarity(signatures[a], signatures[b]) >= least
            a, b = a[near], b[near]
            highest = highest_similarity(patterns[a], patterns[b], sizes[a] + sizes[b])
            near = highest >= percent / 100 - 1e-9
            found.append((a[near], b[near], highest[near]))
            start = end
        a, b, highest = (np.concatenate(f) for f in zip(*found))
        pairs = pd.DataFrame(
            {
                "a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]),
                "one": np.minimum(component[a], component[b]), "other": np.maximum(component[a], component[b]),
                "highest": highest,
            }
        ).sort_values(["highest", "a", "b"], ascending=[False, True, True])
        if best_only:
            return best_of_each(pairs)
        return pairs.drop_duplicates(["a", "b"])

    return work


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b")
    return pairs.where((100 + percent) * shared >= percent * both).select("a", "b")


def _shingles(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The full sets that ``wanted`` (``doc_id``, ``set_id``) names, each once."""

    def work(block: TextBlock) -> list:
        owner, hashes = shingle_sets(block, width)
        sizes = np.bincount(owner, minlength=len(block))
        edges = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return [_set_ids(hashes, sizes).astype(np.int64), pa.ListArray.from_arrays(edges, hashes.astype(np.int64))]

    chosen = wanted.join(texts, "doc_id").withColumnRenamed("set_id", "wanted")
    sets = textarrays.map_texts(chosen, "text", work, "set_id long, shingles array<long>")
    # An id may come with several texts, of which only some have the set.
    sets = sets.where("set_id = wanted").select("set_id", "shingles").dropDuplicates(["set_id"])
    return materialize(sets, "sets")


def _between(entries: DataFrame, labels: DataFrame, signatures: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """Pairs of sets that share a bucket, may be similar and lie in different components."""
    spark = entries.sparkSession
    points = entries.join(labels.withColumnRenamed("item", "set_id"), "set_id", "left")
    points = points.select("bucket", "rows", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed = points.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    points = points.join(mixed.where("_low <> _high").select("bucket"), "bucket").join(signatures, "set_id")
    slices = F.ceil(F.col("rows") / BUCKET_ROWS).cast("int")
    points = points.withColumn("slice", F.pmod(F.xxhash64("set_id"), slices).cast("int"))
    points = points.withColumn("_other", F.explode(F.sequence(F.lit(0), slices - 1)))
    points = points.withColumn("low", F.least("slice", "_other")).withColumn("high", F.greatest("slice", "_other"))
    share = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    found = points.drop("rows", "_other").groupBy(share.alias("share")).applyInPandas(
        _search(percent, best_only), "a long, b long, one long, other long, highest double"
    )
    return (best_pairs(found) if best_only else found).select("a", "b").distinct()


def _with_smallest(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Every text with the smallest id of its group."""
    grouped = described.select("doc_id", "n_shingles", "set_id").join(labels.withColumnRenamed("item", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    # A group may hold much of the corpus, so its smallest id is sent to several tasks that share its rows.
    smallest = (
        grouped.where("group is not null").groupBy("group")
        .agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
        .select("group", "smallest", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    )
    grouped = grouped.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    found = grouped.join(smallest, ["group", "share"], "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def group_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that links of Jaccard similarity ``percent`` / 100 or more connect.

    Reads ``doc_id`` and ``text``; other columns are left out. Returns a row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is the row's own). A text of fewer
    than ``width`` words has one shingle, all its words. Null, empty and blank
    texts have none and stay alone. Repeated rows link with each other.

    Every link is confirmed exactly. Two texts of the least similarity that
    links share no bucket with a probability of ``(1 - (percent / 100) ** 4) ** 28``,
    about one in a billion at 85 percent and one in a million at 80.
    """
    texts = documents.select("doc_id", "text")
    described = materialize(_described(texts, width), "signatures")
    least = lowest_estimate(percent)

    filled = described.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.first(F.struct("signature", "pattern", "n_shingles", "buckets")).alias("set")).select("set_id", "set.*")
    entries = sets.select("set_id", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    entries = materialize(entries.join(shared, "bucket"), "buckets")
    signatures = sets.select("set_id", "signature", "pattern", "n_shingles").join(entries.select("set_id").distinct(), "set_id")
    signatures = materialize(signatures, "signatures")

    led = entries.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    led = led.join(signatures.select(F.col("set_id").alias("a"), "signature"), "a")
    led = led.join(signatures.select(F.col("set_id").alias("b"), F.col("signature").alias("leading")), "b")
    led = led.mapInPandas(_leaders(least), "a long, b long, estimate double")
    led = led.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    led = materialize(led, "pairs")

    wanted = filled.join(entries.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = _shingles(wanted, texts, width)
    links = materialize(_confirmed(led.select("a", "b"), sets, percent), "links")
    labels = connected_components(links)
    def confirmed_between(labels: DataFrame, best_only: bool) -> DataFrame:
        return _confirmed(_between(entries, labels, signatures, percent, best_only), sets, percent)

    return _with_smallest(described, join_components(links, labels, confirmed_between))
