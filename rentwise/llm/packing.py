"""Best-fit packing of token sequences, with a proof of how good it is.

Documents are cut into pieces no longer than a sequence, and the pieces are
dealt to parts. Every part is packed by best-fit decreasing, and dual-feasible
functions give a number of sequences that no packing of the part can stay
below. A part that needs no more is certified and done. The others keep their
full sequences and exchange the rest, which is dealt and packed anew together.

Only the lengths travel while places are sought. The token ids stay in a
written table until every piece has its place, and are then joined to sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.textarrays import narrow, widen
from rentwise.llm.word_tokens import word_tokens
from rentwise.workspace import materialize

_PIECES = {
    "doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "row": pa.int64(), "packed_ids": pa.binary(),
}
_PLACES = ("doc_id", "piece", "start", "length", "offset")
#: Sequences that are put together at a time.
_PORTION = 1000


def cut_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of every document's ids, which ``end_id`` follows.

    Only documents of more than ``capacity`` ids are cut, into pieces of that
    length and a last one. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``row`` (a number of its own for every piece, repeated
    documents included) and ``packed_ids``, the compressed ids. Null and empty
    texts have one piece, the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def work(batches) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition.value)
        codec = pa.Codec("zstd", compression_level=1)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, ids, edges in encoder.encode(batch.column("text"), end_id):
                rows = []
                for doc_id, begin, stop in zip(doc_ids[first:], edges[:-1].tolist(), edges[1:].tolist()):
                    for piece, at in enumerate(range(begin, stop, capacity)):
                        part = ids[at : min(at + capacity, stop)]
                        packed = codec.compress(narrow(part, 4), asbytes=True)
                        rows.append((doc_id, piece, at - begin, len(part), zlib.crc32(part), row, packed))
                        row += 1
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), _PIECES.values())]
                yield pa.RecordBatch.from_arrays(columns, list(_PIECES))

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids_crc32 long, row long, packed_ids binary"
    )


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can stay below.

    The largest bound of two families of dual-feasible functions: one rounds
    sizes in favour of items just above a fraction of the bin, the other counts
    items that leave no room for others and forgets those small enough to fill.
    """
    if not len(lengths):
        return 0
    sizes, times = np.unique(lengths, return_counts=True)
    best = -(-int((sizes * times).sum()) // capacity)
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        # Both branches are scaled by capacity * k to stay whole.
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((value * times).sum()) // (capacity * k)))
    for small in np.unique(np.minimum(sizes, capacity - sizes)):
        if 0 < small <= capacity // 2:
            value = np.where(sizes > capacity - small, capacity, np.where(sizes >= small, sizes, 0))
            best = max(best, -(-int((value * times).sum()) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item by best-fit decreasing; ties go to the earlier item."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by their free room
    rooms = 0  # bit r is set if a bin has room r
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        left = room - length
        if left:
            open_bins[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, rounds: int = 3, part_rows: int = 50_000) -> DataFrame:
    """``pieces`` (with ``length``) with a ``sequence_id`` and their ``offset`` there.

    Parts hold about ``part_rows`` pieces, however many there are. After
    ``rounds`` exchanges, or once every part is certified, the packing stands.
    An exchange that doesn't save a sequence is not taken. ``certified`` tells
    whether a piece's part was proven to need all its sequences.
    """
    columns = pieces.columns
    # The number of a row depends on how the input was read; the packing must not.
    content = [c for c in columns if c != "row"]
    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint,certified:boolean,open:boolean"

    def pack_parts(rows: DataFrame, turn: int) -> DataFrame:
        parts = max(1, -(-rows.count() // part_rows))

        def work(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            part = part[columns].sort_values(columns, ignore_index=True)
            lengths = part["length"].to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            used = int(bins.max()) + 1
            certified = used <= fewest_bins(lengths, capacity)
            full = np.bincount(bins, weights=lengths) == capacity
            return part.assign(
                sequence_id=(turn << 56) + (int(key[0]) << 32) + bins,
                offset=offsets,
                certified=certified,
                open=~full[bins] & (not certified),
            )

        dealt = rows.withColumn("_part", F.pmod(F.hash(*content, F.lit(turn)), F.lit(parts)))
        return materialize(dealt.groupBy("_part").applyInPandas(work, schema), "packed")

    packed = pack_parts(pieces, 0)
    done = packed.where("not open")
    rest = packed.where("open")
    for turn in range(1, rounds + 1):
        before = rest.select("sequence_id").distinct().count()
        if not before:
            break
        again = pack_parts(rest.select(*columns), turn)
        if again.select("sequence_id").distinct().count() >= before:
            break
        done, rest = done.union(again.where("not open")), again.where("open")
    return done.union(rest).drop("open")


def pack_sequences(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Sequences of up to ``capacity`` token ids that hold all ``documents`` (``doc_id``, ``text``).

    Returns ``sequence_id``, ``certified``, ``ids`` (little-endian unsigned
    32-bit numbers) and ``pieces``: in order, the ``doc_id``, ``piece``,
    ``start`` in the document, ``length`` and ``offset`` in the sequence of all
    that it holds. ``end_id`` follows every document.
    """
    pieces = materialize(cut_pieces(documents, tokenizer_file, end_id, capacity), "pieces")
    placed = pack(pieces.drop("packed_ids"), capacity)

    def work(batches) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for first in range(0, batch.num_rows, _PORTION):
                portion = batch.slice(first, _PORTION)
                held = portion.column("held")
                flat = held.flatten()
                lengths = flat.field("length").to_pylist()
                parts = [
                    widen(codec.decompress(packed.as_buffer(), 4 * length, asbytes=True), 4).astype("<u4").tobytes()
                    for packed, length in zip(flat.field("packed_ids"), lengths)
                ]
                edges = np.append(0, np.cumsum(held.value_lengths().to_numpy())).astype(np.int32)
                ids = [b"".join(parts[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                places = pa.StructArray.from_arrays([flat.field(name) for name in _PLACES], list(_PLACES))
                yield pa.RecordBatch.from_arrays(
                    [
                        portion.column("sequence_id"), portion.column("certified"), pa.array(ids, pa.binary()),
                        pa.ListArray.from_arrays(edges, places),
                    ],
                    ["sequence_id", "certified", "ids", "pieces"],
                )

    held = F.struct("offset", "doc_id", "piece", "start", "length", "packed_ids")
    return (
        placed.join(pieces.select("row", "packed_ids"), "row")
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.first("certified").alias("certified"), F.sort_array(F.collect_list(held)).alias("held"))
        .mapInArrow(
            work,
            "sequence_id long, certified boolean, ids binary, "
            "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>",
        )
    )
