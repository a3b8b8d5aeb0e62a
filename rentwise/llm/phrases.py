"""Phrases whose words occur together more often than apart, mined per language from suffix subtrees.

Every word of a text starts a suffix, cut off after three words or at the next
punctuation mark. The suffixes form one tree, in which the count of a phrase is
the total of the leaves below it. The tree is never built whole: suffixes are
dealt into groups by their first word, so that a group fits in a task's memory
and holds complete subtrees. A common first word, or one with too many suffixes
for a group, is extended to the whole suffix, and the phrases below it are
counted by plain sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.textarrays import TextBlock
from rentwise.workspace import materialize

#: Words numbered at a time; a number takes 21 bits, of which the highest means no word.
STRETCH = 1 << 19
_BITS = 21
_NONE = (1 << _BITS) - 1
_BLOCK_BYTES = 4 << 20
#: Copies of the table of single words, for joins in which a common word has very many partners.
SHARES = 16

#: A first word with more than this part of all suffixes is extended, whatever fits in a group.
COMMON = 500

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True

_FOREST = "lang string, first string, rests string, times array<int>, leaves int, words long"


def _suffixes(block: TextBlock) -> Iterator[list[pa.Array]]:
    """Distinct suffixes under each first word: the word, the rests (one a line) and how often each occurs."""
    data = textarrays.lowered(block.data)
    inside = ~_GAP[data]
    starts, ends = block.runs(inside)
    piece = np.searchsorted(block.runs(~_BREAK[data])[0], starts, side="right")
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    for at in range(0, len(words), STRETCH):
        coded = words.slice(at, STRETCH + 2).dictionary_encode()
        count = min(STRETCH, len(words) - at)
        numbers = np.concatenate([coded.indices.to_numpy().astype(np.int64), [_NONE, _NONE]])
        pieces = np.concatenate([piece[at : at + STRETCH + 2], [-1, -1]])
        suffix = numbers[:count]
        for step in (1, 2):
            same = pieces[step : count + step] == pieces[:count]
            suffix = suffix << _BITS | np.where(same, numbers[step : count + step], _NONE)
        suffix, times = np.unique(suffix, return_counts=True)
        first = suffix >> 2 * _BITS
        heads = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        second, third = (
            coded.dictionary.take(pa.array(n, pa.int64(), mask=n == _NONE))
            for n in (suffix >> _BITS & _NONE, suffix & _NONE)
        )
        rests = pc.binary_join_element_wise(second.fill_null(""), third, " ", null_handling="skip")
        edges = np.append(heads, len(suffix)).astype(np.int32)
        yield [
            coded.dictionary.take(pa.array(first[heads])),
            pc.binary_join(pa.ListArray.from_arrays(edges, rests), "\n"),
            pa.ListArray.from_arrays(edges, times.astype(np.int32)),
            pa.array(np.diff(edges)),
            pa.array(np.add.reduceat(times, heads)),
        ]


def _forest(texts: DataFrame) -> DataFrame:
    """Suffixes of all texts, put together by first word within every block of text."""
    names = [f.split()[0] for f in _FOREST.split(", ")]

    def work(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                for block in textarrays.blocks(rows.column("text"), _BLOCK_BYTES):
                    for columns in _suffixes(block):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(columns[0])), *columns], names)

    return texts.mapInArrow(work, _FOREST)


def _grow(min_count: int):
    """Counts of all frequent phrases in the subtrees of one group."""

    def work(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        roots = pc.binary_join_element_wise(group.column("lang"), group.column("first"), "\n")
        roots = roots.combine_chunks().dictionary_encode()
        split = pc.split_pattern(group.column("rests"), "\n").combine_chunks()
        leaves = pa.table(
            {
                "root": roots.indices.take(pc.list_parent_indices(split)),
                "rest": split.flatten(),
                "n": pc.cast(group.column("times").combine_chunks().flatten(), pa.int64()),
            }
        )
        leaves = leaves.group_by(["root", "rest"]).aggregate([("n", "sum")]).rename_columns(["root", "rest", "n"])
        second = pc.list_element(pc.split_pattern(leaves.column("rest"), " ", max_splits=1), 0)
        # A suffix of two words is also a node of that depth, so its leaf isn't counted twice.
        triples = leaves.filter(pc.match_substring(leaves.column("rest"), " "))
        pairs = leaves.set_column(1, "rest", second).group_by(["root", "rest"]).aggregate([("n", "sum")])
        pairs = pairs.rename_columns(["root", "rest", "n"])
        singles = pairs.group_by(["root"]).aggregate([("n", "sum")]).rename_columns(["root", "n"])
        pairs = pairs.filter(pc.not_equal(pairs.column("rest"), ""))
        singles = pa.table([singles.column("root"), pa.nulls(len(singles), pa.string()), singles.column("n")], triples.schema.names)
        nodes = pa.concat_tables([singles, pairs, triples])
        nodes = nodes.filter(pc.greater_equal(nodes.column("n"), min_count)).combine_chunks()
        named = pc.split_pattern(roots.dictionary.take(nodes.column("root").combine_chunks()), "\n")
        phrase = pc.binary_join_element_wise(
            pc.list_element(named, 1), nodes.column("rest").combine_chunks(), " ", null_handling="skip"
        )
        return pa.table([pc.list_element(named, 0), phrase, nodes.column("n")], ["lang", "phrase", "n"])

    return work


def count_phrases(forest: DataFrame, roots: DataFrame, min_count: int, group_leaves: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of one to three words that occur ``min_count`` times or more.

    ``roots`` has the first words of ``forest`` with their ``leaves``.
    """
    total = roots.agg(F.sum("leaves")).first()[0] or 0
    groups = 2 * total // group_leaves + 1
    # Common words are extended at every size, so that no task depends on them. There are at most COMMON words or
    # 2 * total / group_leaves, whichever is more. They are written first, so that Spark knows their size.
    most = min(total // COMMON, group_leaves // 2)
    large = roots.groupBy("lang", "first").agg(F.sum("leaves").alias("_leaves")).where(F.col("_leaves") > most)
    marked = forest.join(materialize(large, "large-roots"), ["lang", "first"], "left")
    small = marked.where("_leaves is null").select(
        F.pmod(F.xxhash64("lang", "first"), F.lit(groups)).alias("share"), "lang", "first", "rests", "times"
    )
    small = small.groupBy("share").applyInArrow(_grow(min_count), "lang string, phrase string, n long")

    suffixes = marked.where("_leaves is not null").select(
        "lang", "first", F.explode(F.arrays_zip(F.split("rests", "\n").alias("rest"), F.col("times").alias("n"))).alias("s")
    )
    rest = F.col("s.rest")
    above = F.array_distinct(F.array(F.lit(""), F.substring_index(rest, " ", 1), rest))
    summed = suffixes.select("lang", "first", F.explode(above).alias("rest"), F.col("s.n").alias("n"))
    summed = summed.groupBy("lang", "first", "rest").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    phrase = F.when(F.col("rest") == "", F.col("first")).otherwise(F.concat_ws(" ", "first", "rest"))
    return small.union(summed.select("lang", phrase.alias("phrase"), "n"))


def _looked_up(phrases: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """``phrases`` with the count of the phrase in the column ``part`` as ``name``; null where that is null."""
    known = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name), "share")
    return phrases.join(known, ["lang", part, "share"], "left")


def score_phrases(counts: DataFrame, cover_percent: int) -> DataFrame:
    """Candidates of ``counts`` that no longer one covers, with their weakest cut."""
    spaces = F.size(F.split("phrase", " ")) - 1
    counts = counts.withColumn("spaces", spaces)
    # A common word is part of very many phrases, so its count is sent to several tasks that share them.
    copies = F.when(F.col("spaces") == 0, F.lit(SHARES - 1)).otherwise(0)
    known = counts.withColumn("share", F.explode(F.sequence(F.lit(0), copies)))
    triple = F.col("spaces") == 2
    found = counts.where("spaces > 0").select(
        "lang", "phrase", F.col("n").alias("a"),
        F.substring_index("phrase", " ", 1).alias("first"),
        F.substring_index("phrase", " ", -1).alias("last"),
        F.when(triple, F.substring_index("phrase", " ", 2)).alias("start"),
        F.when(triple, F.substring_index("phrase", " ", -2)).alias("end"),
    )
    longer = (
        found.where("start is not null")
        .select("lang", F.explode(F.array("start", "end")).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    )
    found = found.join(longer, ["lang", "phrase"], "left")
    found = found.where(F.coalesce(100 * F.col("covered") < cover_percent * F.col("a"), F.lit(True))).drop("covered")
    found = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)).cast("int"))
    found = _looked_up(_looked_up(found, known, "first", "n_first"), known, "last", "n_last")
    found = found.withColumn("share", F.lit(0))
    found = _looked_up(_looked_up(found, known, "start", "n_start"), known, "end", "n_end")

    def score(left: str, right: str) -> Column:
        """Millionths of a² / (left right), rounded down; decimals hold the products of counts up to 10^16."""
        a, l, r = (f"CAST({name} AS DECIMAL(18, 0))" for name in ("a", left, right))
        return F.expr(f"{a} * {a} * 1000000 DIV ({l} * {r})")

    early = F.struct(score("n_first", "coalesce(n_end, n_last)").alias("score"), F.col("n_first").alias("l"), F.coalesce("n_end", "n_last").alias("r"))
    late = F.struct(score("n_start", "n_last").alias("score"), F.col("n_start").alias("l"), F.col("n_last").alias("r"))
    found = found.select("lang", "phrase", "a", early.alias("early"), late.alias("late"))
    weakest = F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early"))
    return found.select("lang", "phrase", "a", weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every language; each share of a language is cut to as many first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    within = F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))
    first = scored.withColumn("rank", within).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top)


def mine_phrases(
    documents: DataFrame,
    min_count: int = 10,
    cover_percent: int = 50,
    top: int = 2000,
    group_leaves: int = 1 << 20,
) -> DataFrame:
    """The ``top`` phrases of two or three words per language, by how firmly their words hold together.

    Reads ``text`` and ``lang`` (null: ``und``) of ``documents``. A to Z count as
    small letters; phrases don't reach over ``.,;:!?`` or line ends. Of the
    phrases that occur ``min_count`` times or more (``a``), those go that lie
    in a longer one with ``cover_percent`` of their occurrences. The others are cut
    in two where the parts, with counts ``l`` and ``r``, hold together least:
    ``score`` is 1,000,000 a² / (l r), rounded down. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``; ties go to the greater ``a``, then to the phrase that comes
    first. Null and empty texts have no words. Repeated rows count each.

    A task holds up to about ``group_leaves`` different suffixes.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # Suffixes take more room than the texts, so they are found again where they are needed, not written.
    forest = _forest(texts)
    roots = materialize(forest.select("lang", "first", "leaves", "words"), "roots")
    counts = materialize(count_phrases(forest, roots, min_count, group_leaves), "phrases")
    words = roots.groupBy("lang").agg(F.sum("words").alias("n"))
    best = _best(score_phrases(counts, cover_percent), top).join(words, "lang")
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
