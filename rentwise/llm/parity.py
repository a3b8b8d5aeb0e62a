"""An upper bound on the similarity of two sets from short bit patterns.

Every item of a set flips one of ``BITS`` bits, chosen by its hash. Items that
two sets share flip the same bits in both, so at most the items that only one
of them has make their patterns differ. The number of differing bits is
therefore never more than the number of such items, and close to it as long as
that is small beside ``BITS``.

``BITS`` suit sets of some hundred items. ``fitted_patterns`` gives larger sets
longer patterns, so that these tell unrelated sets of any size apart, and
``FittedPatterns`` compares them.
"""

from __future__ import annotations

import numpy as np

from rentwise.llm import textarrays

BITS = 1024


def bit_patterns(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """The pattern of every set, a row of bytes each; ``owner`` names the set of each hash."""
    patterns = np.zeros((texts, BITS // 8), dtype=np.uint8)
    bit = textarrays.mix(hashes ^ np.uint64(BITS)) % np.uint64(BITS)
    flips = np.left_shift(np.uint8(1), (bit & np.uint64(7)).astype(np.uint8))
    np.bitwise_xor.at(patterns.reshape(-1), owner * (BITS // 8) + (bit >> np.uint64(3)).astype(np.int64), flips)
    return patterns


def highest_similarity(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest Jaccard similarity that pairs of patterns allow; ``sizes`` are the sums of both sets' sizes."""
    differing = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=-1, dtype=np.int64)
    return (sizes - differing) / (sizes + differing)


def fitted_patterns(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The pattern of every set, of ``BITS`` times the power of two that gives each of its ``sizes`` items a bit."""
    sizes = np.maximum(sizes, 1)
    bits = BITS << np.ceil(np.log2(np.maximum(sizes / BITS, 1))).astype(np.int64)
    edges = np.append(0, np.cumsum(bits // 8))
    bit = (textarrays.mix(hashes ^ np.uint64(BITS)) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    patterns = np.zeros(edges[-1], dtype=np.uint8)
    np.bitwise_xor.at(patterns, edges[owner] + (bit >> 3), np.left_shift(np.uint8(1), (bit & 7).astype(np.uint8)))
    return [patterns[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]


class FittedPatterns:
    """Patterns of several lengths, to be compared by their positions.

    The two halves of a pattern, laid over each other, are the pattern of half
    the length. Two sets are compared at the length of the shorter pattern.
    """

    #: Bytes of patterns that are compared at a time.
    PORTION = 1 << 24

    def __init__(self, patterns: list[bytes]):
        self._lengths = np.array([len(p) for p in patterns], dtype=np.int64)
        self._rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        length = int(self._lengths.max(initial=BITS // 8))
        longer = np.zeros((0, length * 2), np.uint8)
        at = np.zeros(0, np.int64)
        while length >= BITS // 8:
            own = np.flatnonzero(self._lengths == length)
            same = np.frombuffer(b"".join(patterns[i] for i in own), np.uint8).reshape(-1, length)
            longer = np.concatenate([longer[:, :length] ^ longer[:, length:], same])
            at = np.concatenate([at, own])
            row = np.zeros(len(patterns), np.int64)
            row[at] = np.arange(len(at))
            self._rows[length] = row, longer
            length //= 2

    def highest_similarity(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The largest Jaccard similarity that the pairs' patterns allow; ``sizes`` are the sums of both sets' sizes."""
        highest = np.zeros(len(a))
        shorter = np.minimum(self._lengths[a], self._lengths[b])
        for length in np.unique(shorter).tolist():
            row, patterns = self._rows[length]
            pairs = np.flatnonzero(shorter == length)
            step = max(1, self.PORTION // length)
            for at in (pairs[i : i + step] for i in range(0, len(pairs), step)):
                highest[at] = highest_similarity(patterns[row[a[at]]], patterns[row[b[at]]], sizes[at])
        return highest
