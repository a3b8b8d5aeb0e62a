"""Token ids of a corpus in compressed shards that can be read at any place.

Documents are stored in ascending order of their id, as one long sequence of
token ids cut into shards. Each shard is compressed by Re-Pair: the most
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again, and the replaced pairs are the rules of a grammar. Tokens and rules
together fit 16 bits. A shard also keeps how many tokens every rule stands for
and where every thousandth symbol begins, so that a reader can expand any
stretch of tokens without the rest.

A shard is a row of a Parquet table, which works on every store that Spark can
write to and commits or repeats tasks whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.textarrays import gather
from rentwise.llm.word_tokens import word_tokens

SYMBOLS = 1 << 16
STRIDE = 1024
_BUCKET_BITS = 20


def _frequent_pairs(pairs: np.ndarray, least: int, most: int) -> np.ndarray:
    """Up to ``most`` pairs that occur ``least`` times or more, the most frequent first."""
    found, times = np.unique(pairs, return_counts=True)
    found, times = found[times >= least], times[times >= least]
    return found[np.argsort(-times, kind="stable")[:most]]


def compress(ids: np.ndarray, tokens: int, rounds: int = 4, least: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules of a grammar that stands for ``ids``, all below ``tokens``.

    Rule ``i`` replaces a pair of symbols by the symbol ``tokens + i``. Each
    round replaces all pairs that occur ``least`` times or more, as long as
    symbols are left.
    """
    symbols = ids.astype(np.uint32)
    rules = np.zeros((0, 2), dtype=np.uint32)
    for _ in range(rounds):
        room = SYMBOLS - tokens - len(rules)
        if len(symbols) < 2 or room <= 0:
            break
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        chosen = _frequent_pairs(pairs, least, room)
        if not len(chosen):
            break
        # One pair per bucket, the most frequent one; the others wait for the next round.
        place = (chosen * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
        chosen = chosen[np.sort(np.unique(place, return_index=True)[1])]
        place = (chosen * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
        wanted = np.zeros(1 << _BUCKET_BITS, dtype=np.uint32)
        symbol = np.zeros(1 << _BUCKET_BITS, dtype=np.uint32)
        wanted[place] = chosen
        symbol[place] = tokens + len(rules) + np.arange(len(chosen), dtype=np.uint32)
        bucket = (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
        at = np.flatnonzero(wanted[bucket] == pairs)
        at = at[symbol[bucket[at]] > 0]
        # Where such pairs overlap, every other one is replaced, from the left.
        heads = np.append(True, np.diff(at) > 1)
        within = np.arange(len(at)) - np.flatnonzero(heads)[np.cumsum(heads) - 1]
        at = at[within % 2 == 0]
        symbols[at] = symbol[bucket[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1)])
    return symbols.astype("<u2"), rules.astype("<u2")


def rule_lengths(rules: np.ndarray, tokens: int) -> np.ndarray:
    """How many tokens each rule stands for."""
    lengths = np.ones(tokens + len(rules), dtype=np.int64)
    pairs = rules.astype(np.int64)
    while True:  # one pass per level of the grammar
        better = lengths[pairs].sum(axis=1) if len(pairs) else lengths[tokens:]
        if np.array_equal(better, lengths[tokens:]):
            return lengths[tokens:]
        lengths[tokens:] = better


def _replace_rules(symbols: np.ndarray, rules: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids that ``symbols`` stand for, and the edges between those of each symbol."""
    ids, edges = symbols.astype(np.int64), np.arange(len(symbols) + 1)
    while True:  # one pass per level of the grammar
        replaced = ids >= tokens
        if not replaced.any():
            return ids.astype("<u4"), edges
        at = np.arange(len(ids) + 1) + np.append(0, np.cumsum(replaced))
        longer = np.empty(at[-1], dtype=np.int64)
        longer[at[:-1]] = ids
        pairs = rules[ids[replaced] - tokens]
        places = at[:-1][replaced]
        longer[places], longer[places + 1] = pairs[:, 0], pairs[:, 1]
        ids, edges = longer, at[edges]


def expand(symbols: np.ndarray, rules: np.ndarray, tokens: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    # Every symbol of the grammar is expanded once, then copied to where it stands.
    ids, edges = _replace_rules(np.arange(tokens + len(rules)), rules, tokens)
    return gather(ids, edges, symbols)[0]


def read_stretch(shard: dict, start: int, count: int) -> np.ndarray:
    """Token ids ``start`` to ``start + count`` of one shard, expanding only the symbols around them."""
    symbols = np.frombuffer(shard["symbols"], "<u2")
    rules = np.frombuffer(shard["rules"], "<u2").reshape(-1, 2)
    jumps = np.frombuffer(shard["jumps"], "<u4")
    tokens = shard["tokens"]
    first = max(int(np.searchsorted(jumps, start, side="right")) - 1, 0)
    after = int(np.searchsorted(jumps, start + count, side="left"))
    ids = expand(symbols[first * STRIDE : after * STRIDE], rules, tokens)
    skipped = start - (int(jumps[first]) if len(jumps) else 0)
    return ids[skipped : skipped + count]


_SHARD = {
    "range": pa.int32(), "before": pa.int64(), "n_tokens": pa.int64(), "tokens": pa.int32(), "doc_ids": pa.binary(),
    "lengths": pa.binary(), "symbols": pa.binary(), "rules": pa.binary(), "rule_lengths": pa.binary(), "jumps": pa.binary(),
}
_SHARD_SCHEMA = (
    "range int, before long, n_tokens long, tokens int, doc_ids binary, lengths binary, symbols binary, rules binary, "
    "rule_lengths binary, jumps binary"
)


def _shard(before: int, doc_ids: list[int], texts: list[np.ndarray], tokens: int) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    symbols, rules = compress(ids, tokens)
    lengths = rule_lengths(rules, tokens)
    width = np.append(np.ones(tokens, dtype=np.int64), lengths)[symbols]
    jumps = (np.cumsum(width) - width)[::STRIDE]
    row = [
        TaskContext.get().partitionId(), before, len(ids), tokens, np.array(doc_ids, "<i8").tobytes(),
        np.array([len(t) for t in texts], "<u4").tobytes(), symbols.tobytes(), rules.tobytes(),
        lengths.astype("<u4").tobytes(), jumps.astype("<u4").tobytes(),
    ]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, _SHARD.values())], list(_SHARD))


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 1 << 20
) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write their ids to ``path``.

    ``end_id`` follows every document. Null and empty texts have that id alone.
    Repeated rows are stored each. A shard ends with the document that fills
    it. Ids must stay below 65,536. Other columns are left out. Rows without a
    ``doc_id`` are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def work(batches) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition.value)
        tokens = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        before, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            rows = batch.column("doc_id").to_pylist()
            for first, ids, edges in encoder.encode(batch.column("text"), end_id):
                for doc_id, start, stop in zip(rows[first:], edges[:-1].tolist(), edges[1:].tolist()):
                    doc_ids.append(doc_id)
                    texts.append(ids[start:stop])
                    size += stop - start
                    if size >= shard_tokens:
                        yield _shard(before, doc_ids, texts, tokens)
                        before, size, doc_ids, texts = before + size, 0, [], []
        if doc_ids:
            yield _shard(before, doc_ids, texts, tokens)

    ordered = documents.where("doc_id is not null").select("doc_id", "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(work, _SHARD_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    shards = spark.read.parquet(path)
    # One number per range, that is per task that wrote; within a range, shards know their place.
    totals = sorted(tuple(r) for r in shards.groupBy("range").agg(F.sum("n_tokens")).collect())
    range_starts, total = {}, 0
    for number, tokens in totals:
        range_starts[number] = total
        total += tokens

    def work(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = expand(
                    np.frombuffer(row["symbols"], "<u2"), np.frombuffer(row["rules"], "<u2").reshape(-1, 2), row["tokens"]
                )
                ends = np.cumsum(np.frombuffer(row["lengths"], "<u4"), dtype=np.int64)
                starts = np.append(0, ends[:-1])
                data = pa.Array.from_buffers(
                    pa.binary(), len(ends),
                    [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids.tobytes())],
                )
                columns = [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["before"] + range_starts[row["range"]]), data]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    kept = shards.select("range", "before", "tokens", "doc_ids", "lengths", "symbols", "rules")
    return kept.mapInArrow(work, "doc_id long, start long, ids binary")
