"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentwise.llm import minhash_groups, parity

_random = random.Random(4)


def _edited(words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[_random.randrange(len(words))] = f"e{_random.randrange(1000)}"
    return " ".join(words)


def _rows() -> list[tuple]:
    """Made-up texts: exact copies, chains of near copies around the threshold, and odd ones."""
    rows = [None, "", " \n", "one", "One", "two words", "é" * 9000]
    for length in (12, 60, 300, 2000):
        words = [f"w{_random.randrange(500)}" for _ in range(length)]
        rows += [" ".join(words)] * 3 + [" ".join(words).upper()]
        rows += [_edited(words, _random.randrange(1, 2 + length // 20)) for _ in range(25)]
    return [(i, t) for i, t in enumerate(rows)] + [(3, "one"), (3, "another text with this id")]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows, sets = _rows(), []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    expected = sorted((r[0], len(s), smallest[g], r[0] == smallest[g]) for r, s, g in zip(rows, sets, group))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bucket", F.lit(1)).withColumn("set_id", F.lit("x"))
    found = minhash_groups.group_near_copies(frame, percent=percent)
    assert sorted(map(tuple, found.collect())) == expected
    assert minhash_groups.group_near_copies(frame.where("false")).count() == 0


def test_estimates_are_close_to_the_similarity():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 3000).astype(np.uint64)
    for shared in (0, 500, 900, 1000):
        both = np.concatenate([hashes[:1000], hashes[1000 - shared : 2000 - shared]])
        a, b = minhash_groups.pack_signatures(minhash_groups.smallest_hashes(both, np.array([1000, 1000])))
        assert abs(minhash_groups.estimated_similarity(a, b) - shared / (2000 - shared)) < 0.15


def test_parts_of_a_large_bucket_meet_once():
    signatures = np.random.default_rng(3).integers(0, 256, (6, 64)).astype(np.uint8)
    signatures[:] = signatures[0]
    points = pd.DataFrame({"set_id": range(6), "component": [0, 0, 1, 2, 3, 3], "slice": [0, 1, 0, 1, 0, 1]})
    points["signature"] = [s.tobytes() for s in signatures]
    points["pattern"], points["n_shingles"] = bytes(128), 50
    tasks = [points.assign(bucket=7, low=low, high=high) for low, high in [(0, 0), (0, 1), (1, 1)]]
    tasks = [t[(t["slice"] == t["low"]) | (t["slice"] == t["high"])] for t in tasks]
    found = minhash_groups._search(80, best_only=False)(pd.concat(tasks))
    assert sorted(zip(found["a"], found["b"])) == [
        (a, b) for a in range(6) for b in range(a + 1, 6) if (a, b) not in [(0, 1), (4, 5)]
    ]


def test_bit_patterns_never_rule_out_a_link():
    numbers = np.random.default_rng(5)
    for size in (1, 40, 3000, 40000):
        hashes = numbers.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        for shared in {0, size // 2, size * 9 // 10, size}:
            both = np.concatenate([hashes[:size], hashes[size - shared : 2 * size - shared]])
            a, b = parity.bit_patterns(np.repeat([0, 1], size), both, 2)
            highest = parity.highest_similarity(a[None], b[None], np.array([2 * size]))[0]
            assert highest >= shared / (2 * size - shared)
            assert size > 100 or highest < shared / (2 * size - shared) + 0.1


def test_fitted_patterns_tell_large_sets_apart():
    numbers = np.random.default_rng(6)
    sizes = np.array([1, 900, 1024, 1025, 5000, 40000])
    for size in sizes:
        for other in sizes:
            hashes = numbers.integers(0, 1 << 63, size + other).astype(np.uint64)
            for shared in {0, min(size, other) * 9 // 10, min(size, other)}:
                both = np.concatenate([hashes[:size], hashes[size - shared : size + other - shared]])
                owner = np.repeat([0, 1], [size, other])
                patterns = parity.FittedPatterns(parity.fitted_patterns(owner, both, np.array([size, other])))
                highest = patterns.highest_similarity(np.array([0]), np.array([1]), np.array([size + other]))[0]
                assert highest >= shared / (size + other - shared)
                # Sets of very different sizes are ruled out by these alone.
                assert shared or max(size, other) > 1.25 * min(size, other) or highest < 0.7
