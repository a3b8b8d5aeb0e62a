"""Whole columns of text as flat byte arrays, for vectorised work inside Spark tasks.

Arrow hands a task its strings as one buffer of UTF-8 bytes with offsets.
``blocks`` cuts that buffer into pieces of bounded size, each holding whole
texts, so that the working arrays stay small whatever the batch size. Spans of
bytes (words, lines, windows) are hashed to 64 bits by prefix sums, so no
Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = max(length, BLOCK_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


@dataclass
class TextBlock:
    """Some consecutive texts of a batch; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(total[self.bounds])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes that are not white space."""
        return self.runs(~IS_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every non-empty line, without its line feed."""
        return self.runs(self.data != 0x0A)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every longest run of ``inside`` bytes; no run crosses texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        first = inside & edge[:-1]
        first[1:] |= inside[1:] & ~inside[:-1]
        last = inside & edge[1:]
        last[:-1] |= inside[:-1] & ~inside[1:]
        return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` that depend on those bytes alone."""
    values = _BYTE_VALUES[data]
    values *= _power_table(_BASE, len(data) + 1)[: len(data)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    found = sums[ends]
    found -= sums[starts]
    found *= _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """A copy with A to Z in lower case; other bytes stay."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive items, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mix(total)


def narrow(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each number, byte by byte, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def widen(packed: bytes, size: int) -> np.ndarray:
    """The numbers that ``narrow`` packed."""
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    wide = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    wide[:, :size] = planes.T
    return wide.view("<u8").ravel()


def gather(values: np.ndarray, edges: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of ``values`` one after the other, and the edges between them."""
    lengths = np.diff(edges)[chosen]
    ends = np.append(0, np.cumsum(lengths))
    places = np.arange(ends[-1]) + np.repeat(edges[:-1][chosen] - ends[:-1], lengths)
    return values[places], ends


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Whole texts of an Arrow string column, about ``max_bytes`` at a time; null is empty.

    A longer text makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        after = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        after = min(max(after, first + 1), len(column))
        yield TextBlock(first, raw[offsets[first] : offsets[after]], offsets[first : after + 1] - offsets[first])
        first = after


def map_texts(frame, text: str, work, schema: str):
    """Run ``work(block)`` over every text of ``frame`` in Arrow batches.

    ``work`` returns one array (or list) per added column, in the order of
    ``schema``, with one value per text of the block. The result has the other
    columns of ``frame`` followed by those.
    """
    kept = [f for f in frame.schema.fields if f.name != text]
    names = [f.name for f in kept]
    from pyspark.sql.types import StructType, _parse_datatype_string

    added = _parse_datatype_string(schema)
    result = StructType(kept + added.fields)

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(text)):
                rows = [batch.column(n).slice(block.first_row, len(block)) for n in names]
                rows += [a if isinstance(a, pa.Array) else pa.array(a) for a in work(block)]
                yield pa.RecordBatch.from_arrays(rows, names + added.names)

    return frame.mapInArrow(run, result)
