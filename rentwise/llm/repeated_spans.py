"""Removal of byte strings that an earlier document already holds.

This is the suffix-array way of removing repeats, with a sort that stops early:
only the first ``LENGTH`` bytes of a suffix matter, so suffixes are dealt into
ever finer groups, most significant digits first, and whoever is alone in a
group leaves at once. Three digits suffice:

1. the anchor, a run of ``ANCHOR`` bytes. Every window of ``LENGTH`` bytes
   names one of its runs as anchor by its bytes alone (the run with the least
   hash), so equal windows have equal anchors, and the windows that share an
   anchor travel as one record;
2. all the bytes of those windows together. Records that agree here hold the
   same windows, and all but those of the first document are repeats;
3. single windows, only for records whose anchor recurs in other surroundings,
   such as the ends of a copied passage.

Each digit is a hash-partitioned exchange of packed arrays. A group is sorted,
never compared pair by pair, so thousands of copies cost no more than as many
different texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from rentwise.llm import textarrays
from rentwise.llm.textarrays import TextBlock, narrow, widen
from rentwise.workspace import materialize

LENGTH = 50
ANCHOR = 24
_REACH = LENGTH - ANCHOR + 1
_FACTORS = textarrays.mix(np.arange(11, 19, dtype=np.uint64)) | np.uint64(1)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8 + LENGTH, np.uint8)])
    return np.ndarray(shape=(len(data) + LENGTH,), dtype="<u8", buffer=padded, strides=(1,))


def _digest(eights: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each position of ``at`` on."""
    total = np.zeros(len(at), dtype=np.uint64)
    for i, offset in enumerate([*range(0, length - 8, 8), length - 8]):
        total = textarrays.mix(total + eights[at + offset] * _FACTORS[i])
    return total


def anchored_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows grouped by anchor: anchor hash, hash of the run, first and last window start."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = block.data
    count = len(data) - LENGTH + 1
    if count <= 0:
        return none
    eights = _eights(data)
    runs = count + _REACH - 1
    least = eights[:runs] * _FACTORS[0]
    least ^= eights[8 : runs + 8] * _FACTORS[1]
    least ^= eights[16 : runs + 16] * _FACTORS[2]
    least ^= least >> np.uint64(29)
    least *= _FACTORS[3]
    # High half: the hash that chooses the anchor; low half: its position, so that the first of equals wins.
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(runs, dtype=np.uint64)
    width = 1
    while width * 2 <= _REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < _REACH:
        least = np.minimum(least[: -(_REACH - width)], least[_REACH - width :])
    anchor = (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(block.bounds[1:], np.diff(block.bounds))[:count]
    inside = np.flatnonzero(np.arange(count) + LENGTH <= ends)
    if not len(inside):
        return none
    anchor = anchor[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)
    heads = np.flatnonzero(new)
    first, last = inside[heads], inside[np.append(heads[1:], len(inside)) - 1]
    whole = textarrays.mix(_digest(eights, first, LENGTH) + np.uint64(3) * _digest(eights, last, LENGTH))
    whole += ((last - first) * 64 + anchor[heads] - first).astype(np.uint64)
    return _digest(eights, anchor[heads], ANCHOR), textarrays.mix(whole), first, last


#: Packed columns of an exchange and their bytes per record.
_FIELDS = {"key": 6, "whole": 5, "start": 4, "more": 1}


def _pack(batch_names, parts: int, hashes, columns: dict[str, np.ndarray], owner, doc_ids, marks) -> pa.RecordBatch:
    """One row per part of the exchange, with the records whose hash falls there."""
    part = ((hashes >> np.uint64(48)) * np.uint64(parts)) >> np.uint64(16)
    order = np.argsort(part.astype(np.uint32), kind="stable")
    heads = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    rows: dict[str, list] = {name: [] for name in batch_names}
    for p in np.flatnonzero(np.diff(heads)):
        at = order[heads[p] : heads[p + 1]]
        texts, times = np.unique(owner[at], return_counts=True)
        rows["part"].append(int(p))
        rows["doc_ids"].append(narrow(doc_ids[texts], 8))
        rows["marks"].append(narrow(marks[texts], 4))
        rows["times"].append(narrow(times, 4))
        for name, values in columns.items():
            rows[name].append(narrow(values[at], _FIELDS[name]))
    kinds = [pa.int32()] + [pa.binary()] * (len(batch_names) - 1)
    return pa.RecordBatch.from_arrays([pa.array(rows[n], k) for n, k in zip(batch_names, kinds)], batch_names)


def _unpack(rows: pd.DataFrame, names: list[str]) -> list[np.ndarray]:
    """Document id, mark and the named columns of all records of one part."""
    ids, marks = [], []
    for doc_ids, mark, times in zip(rows["doc_ids"], rows["marks"], rows["times"]):
        times = widen(times, 4).astype(np.int64)
        ids.append(np.repeat(widen(doc_ids, 8).astype(np.int64), times))
        marks.append(np.repeat(widen(mark, 4).astype(np.uint32).view(np.int32), times))
    columns = [np.concatenate([widen(x, _FIELDS[name]) for x in rows[name]]) for name in names]
    return [np.concatenate(ids), np.concatenate(marks), *columns]


def _spans_per_text(doc_ids, marks, starts, lengths, sure) -> pd.DataFrame:
    """One row per document with its spans, packed as 32-bit starts and lengths."""
    order = np.lexsort((starts, sure, marks, doc_ids))
    doc_ids, marks, sure = doc_ids[order], marks[order], sure[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (doc_ids[1:] != doc_ids[:-1]) | (marks[1:] != marks[:-1]) | (sure[1:] != sure[:-1])
    heads = np.flatnonzero(new)
    pairs = np.stack([starts[order], lengths[order]], axis=1).astype("<i4")
    spans = [pairs[a:b].tobytes() for a, b in zip(heads, np.append(heads[1:], len(order)))]
    return pd.DataFrame({"doc_id": doc_ids[heads], "mark": marks[heads], "sure": sure[heads], "spans": spans})


_SPANS = "doc_id long, mark int, sure boolean, spans binary"


def _compare_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs that an earlier document holds whole (sure), and runs to look at window by window."""
    doc_ids, marks, key, whole, start, more = _unpack(rows, ["key", "whole", "start", "more"])
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    shared = np.zeros(len(key), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    at = np.flatnonzero(shared)
    at = at[np.lexsort((doc_ids[at], whole[at], key[at]))]
    key, whole, doc_ids = key[at], whole[at], doc_ids[at]
    if not len(at):
        return _spans_per_text(*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    new_key = np.append(True, key[1:] != key[:-1])
    new_class = new_key | np.append(True, whole[1:] != whole[:-1])
    first_doc = doc_ids[np.flatnonzero(new_class)][np.cumsum(new_class) - 1]
    sure = doc_ids > first_doc
    # Within an anchor, the first documents of its classes differ: their windows may still agree in part.
    groups = np.flatnonzero(new_key)
    several = np.minimum.reduceat(first_doc, groups) < np.maximum.reduceat(first_doc, groups)
    keep = sure | several[np.cumsum(new_key) - 1]
    starts, more = start[at][keep].astype(np.int64), more[at][keep].astype(np.int64)
    return _spans_per_text(doc_ids[keep], marks[at][keep], starts, more + LENGTH, sure[keep])


def _compare_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Single windows that an earlier document holds too."""
    doc_ids, marks, key, whole, start = _unpack(rows, ["key", "whole", "start"])
    order = np.lexsort((doc_ids, whole, key))
    key, whole, doc_ids = key[order], whole[order], doc_ids[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])
    later = doc_ids > doc_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    starts = start[order][later].astype(np.int64)
    count = len(starts)
    return _spans_per_text(
        doc_ids[later], marks[order][later], starts, np.full(count, LENGTH), np.ones(count, dtype=bool)
    )


def _join_spans(spans: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs that the spans cover, in order."""
    pairs = np.frombuffer(b"".join(spans or []), "<i4").reshape(-1, 2).astype(np.int64)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    if not len(pairs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.maximum.accumulate(pairs[:, 0] + pairs[:, 1])
    heads = np.flatnonzero(np.append(True, pairs[1:, 0] > ends[:-1]))
    return pairs[heads, 0], ends[np.append(heads[1:], len(ends)) - 1]


def _texts(batches, *names):
    """Every row's named values with its text's bytes."""
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in names]
        for block in textarrays.blocks(batch.column("text")):
            for i in range(len(block)):
                data = block.data[block.bounds[i] : block.bounds[i + 1]]
                yield data, *(c[block.first_row + i] for c in columns)


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: tuple[str, ...] = (),
    as_text: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Every document with the bytes removed that repeat an earlier document.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in
    a document with a smaller id. Strings are judged on the input, not on what
    is left. Returns one row per input row: the id, ``n_bytes``,
    ``removed_starts`` and ``removed_ends`` (the maximal removed runs) and
    ``kept`` (the remaining bytes, or with ``as_text`` the whole characters among
    them). Null texts are empty; texts shorter than
    ``LENGTH`` stay whole; rows that share an id never remove each other's
    text; rows without an id stay whole. Of the other columns, those named in
    ``carry`` follow the id.

    ``parts`` sets how many parts the exchanges have; a task holds one part,
    so it should grow with the corpus. It defaults to the session's number of
    shuffle partitions.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.struct(F.lit(0).alias("_none"), *carry).alias("carried"),
    ).withColumn("mark", F.hash("text"))
    added = ["n_bytes", "removed_starts", "removed_ends", "kept"]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string() if as_text else pa.binary()]
    result = StructType(
        [*texts.select("doc_id", "carried").schema.fields]
        + [StructField(n, from_arrow_type(k)) for n, k in zip(added, kinds)]
    )
    run_names = ["part", "doc_ids", "marks", "times", "key", "whole", "start", "more"]
    window_names = run_names[:-1]

    def pack_runs(batches):
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            doc_ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
            for block in textarrays.blocks(batch.column("text")):
                key, whole, first, last = anchored_runs(block)
                owner = block.owner(first)
                columns = {"key": key, "whole": whole, "start": first - block.bounds[owner], "more": last - first}
                rows = slice(block.first_row, block.first_row + len(block))
                yield _pack(run_names, parts, key, columns, owner, doc_ids[rows], marks[rows])

    def pack_windows(batches):
        held: list[tuple] = []

        def packed():
            doc_ids, marks, hashes, starts = zip(*held)
            owner = np.repeat(np.arange(len(held)), [len(h) for h in hashes])
            key = np.concatenate(hashes)
            columns = {"key": key, "whole": textarrays.mix(key), "start": np.concatenate(starts)}
            return _pack(window_names, parts, key, columns, owner, np.array(doc_ids), np.array(marks))

        for data, doc_id, mark, spans in _texts(batches, "doc_id", "mark", "spans"):
            if spans:
                pairs = np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2)
                counts = pairs[:, 1] - LENGTH + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.repeat(pairs[:, 0], counts) + within
                held.append((doc_id, mark, _digest(_eights(data), starts, LENGTH), starts))
                if sum(len(h[2]) for h in held[-1000:]) > 1 << 20 or len(held) >= 1000:
                    yield packed()
                    held = []
        if held:
            yield packed()

    def schema(names):
        return ", ".join(f"{n} {'int' if n == 'part' else 'binary'}" for n in names)

    runs = texts.mapInArrow(pack_runs, schema(run_names))
    found = materialize(runs.groupBy("part").applyInPandas(_compare_runs, _SPANS), "repeated-runs")

    def joined(spans: DataFrame) -> DataFrame:
        # Both joins read the texts by the same exchange, which Spark then makes once.
        per_text = spans.groupBy("doc_id", "mark").agg(F.collect_list("spans").alias("spans"))
        return texts.join(per_text.hint("merge"), ["doc_id", "mark"], "left")

    windows = joined(found.where("not sure")).mapInArrow(pack_windows, schema(window_names))
    late = windows.groupBy("part").applyInPandas(_compare_windows, _SPANS)

    def cut(batches):
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for block in textarrays.blocks(batch.column("text")):
                rows = []
                for i in range(len(block)):
                    data = block.data[block.bounds[i] : block.bounds[i + 1]]
                    starts, ends = _join_spans(spans[block.first_row + i])
                    edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
                    kept = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
                    rows.append([len(data), starts, ends, kept.decode("utf-8", "ignore") if as_text else kept])
                columns = [batch.column(c).slice(block.first_row, len(block)) for c in ("doc_id", "carried")]
                columns += [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in result.fields])

    return (
        joined(found.where("sure").unionByName(late))
        .mapInArrow(cut, result)
        .select(F.col("doc_id").alias(id_column), *(F.col("carried")[c].alias(c) for c in carry), *added)
    )
