"""Language identification by bit-sliced Bloom filters of letter n-grams.

All languages share one array of cells. A cell holds a bit per language, and an
n-gram of a language sets that language's bit in the cells that its hashes
name. Reading those cells and joining them with AND gives, in one look-up, the
set of all languages that contain the n-gram. A text's n-grams are counted per
language, the counts are corrected for the filter's false positives, and the
language with the largest count wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.textarrays import TextBlock
from rentwise.workspace import materialize

UNDETERMINED = "und"
WIDTH = 3

_PLANE = [chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(0x10000)]
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _PLANE], dtype=np.uint32)
_IS_LETTER = np.array([c.isalpha() for c in _PLANE], dtype=bool)


def letter_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Owner text and 64-bit code of every n-gram of lower-case letters.

    Every run of other characters counts as one word edge, which takes part in
    n-grams at either end but never in the middle.
    """
    points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.bounds]
    small = np.minimum(points, 0xFFFF)
    letters = _IS_LETTER[small]
    high = np.flatnonzero(points > 0xFFFF)
    if len(high):
        kinds, at = np.unique(points[high], return_inverse=True)
        letters[high] = np.array([chr(k).isalpha() for k in kinds])[at]
    points = np.where(points > 0xFFFF, points, _LOWER[small]) * letters
    # Every text is led and followed by an edge, so that its shortest words have n-grams.
    points = np.insert(points, first, 0)
    edges = first + np.arange(len(first))
    owner = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(points))))
    keep = points > 0
    keep[1:] |= (points[:-1] > 0) | (owner[1:] != owner[:-1])
    points, owner = points[keep], owner[keep]
    if len(points) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = np.zeros(len(points) - WIDTH + 1, dtype=np.uint64)
    for i in range(WIDTH):
        codes = codes * np.uint64(1 << 21) + points[i : i + len(codes)]
    usable = np.ones(len(codes), dtype=bool)
    for i in range(1, WIDTH - 1):
        usable &= points[i : i + len(codes)] > 0
    return owner[1 : len(codes) + 1][usable], codes[usable]


@dataclass
class LanguageFilters:
    """Bit-sliced Bloom filters of several languages in one array of cells."""

    languages: list[str]
    cells: np.ndarray  # (cells, bytes of the language mask)
    hashes: int
    false_rates: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray], cell_bits: int = 20, hashes: int = 2):
        """``members`` holds the n-gram codes of each language."""
        cells = np.zeros((1 << cell_bits, (len(languages) + 7) // 8 or 1), dtype=np.uint8)
        rates = np.zeros(len(languages))
        for i, codes in enumerate(members):
            for at in _cells_of(codes, hashes, len(cells)):
                cells[at, i // 8] |= np.uint8(1 << (i % 8))
            rates[i] = (cells[:, i // 8] >> (i % 8) & 1).mean() ** hashes
        return cls(languages, cells, hashes, rates)

    def shares(self, owner: np.ndarray, codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams per text, and the share of them in each language without false positives."""
        masks = np.full((len(codes), self.cells.shape[1]), 255, dtype=np.uint8)
        for at in _cells_of(codes, self.hashes, len(self.cells)):
            masks &= self.cells[at]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        total = np.bincount(owner, minlength=texts)
        counts = np.hstack(
            [
                np.bincount(owner * 256 + masks[:, i], minlength=texts * 256).reshape(texts, 256) @ bits
                for i in range(masks.shape[1])
            ]
        )[:, : len(self.languages)]
        seen = counts / np.maximum(total, 1)[:, None]
        return total, np.clip((seen - self.false_rates) / np.maximum(1 - self.false_rates, 1e-9), 0, 1)

    def predict(self, block: TextBlock) -> list:
        """Language and score of every text of a block."""
        if not self.languages:
            return [pa.array([UNDETERMINED] * len(block)), np.zeros(len(block))]
        total, shares = self.shares(*letter_grams(block), len(block))
        best = shares.argmax(axis=1)
        names = np.array(self.languages, dtype=object)[best]
        names[total == 0] = UNDETERMINED
        return [pa.array(names, pa.string()), np.where(total > 0, shares[np.arange(len(best)), best], 0.0)]


def _cells_of(codes: np.ndarray, hashes: int, cells: int):
    mixed = textarrays.mix(codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    for i in range(hashes):
        yield ((mixed >> np.uint64(32 * (i % 2))) + np.uint64(i // 2) * mixed) & np.uint64(cells - 1)


def learn_filters(
    labelled: DataFrame,
    texts_per_language: int = 3000,
    min_share: float = 1e-5,
    min_relative_share: float = 0.05,
) -> LanguageFilters:
    """Learn filters from rows with ``doc_id``, ``text`` and ``lang``.

    Uses about ``texts_per_language`` texts of each language, chosen by a hash
    of their id. An n-gram belongs to a language if it makes up ``min_share``
    of the language's n-grams and ``min_relative_share`` of its share where it
    is most common; so a language has at most ``1 / min_share`` n-grams, which
    bounds what the driver collects and the tasks receive. Rows without a text
    or a language teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    # Of a written table Spark knows the size: it broadcasts it, and whole texts needn't gather by language.
    sizes = materialize(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows")), "language-sizes")
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 20)) / (1 << 20)
    chosen = rows.join(sizes, "lang").where(draw * F.col("_rows") < texts_per_language).select("lang", "text")

    def count(batches):
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for block in textarrays.blocks(batch.column("text")):
                owner, codes = letter_grams(block)
                part = np.array(names[block.first_row : block.first_row + len(block)], dtype=object)
                for name in set(part):
                    found, times = np.unique(codes[np.isin(owner, np.flatnonzero(part == name))], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), found.astype(np.int64), times],
                        ["lang", "gram", "times"],
                    )

    grams = chosen.mapInArrow(count, "lang string, gram long, times long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    totals = grams.groupBy("lang").agg(F.sum("times").alias("total"))
    shares = grams.join(totals, "lang").select("lang", "gram", (F.col("times") / F.col("total")).alias("share"))
    shares = shares.where(F.col("share") >= min_share)
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    members = (
        shares.join(top, "gram")
        .where(F.col("share") >= min_relative_share * F.col("top"))
        .select("lang", "gram")
        .toPandas()
    )
    languages = sorted(members["lang"].unique())
    return LanguageFilters.build(
        languages, [members.loc[members["lang"] == x, "gram"].to_numpy().astype(np.uint64) for x in languages]
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` in place of their text.

    The score is the share of the text's letter n-grams that the language
    contains. A text that is null or has no letter is ``und`` with score 0. Of
    equally good languages, the first in alphabetical order is taken.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    return textarrays.map_texts(
        documents, text_column, lambda block: shared.value.predict(block), "lang_pred string, score double"
    )
