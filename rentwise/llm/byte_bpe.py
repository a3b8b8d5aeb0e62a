"""Byte-level BPE ids of whole texts, encoding every distinct word of the corpus once.

Texts are cut into pre-tokens (words with their leading space, numbers, marks,
white space). A block of texts keeps its pre-tokens as positions into a list of
distinct words. Only those lists are shuffled: each word goes to the part of
its hash, where it is encoded once for all blocks that hold it, and its ids go
back to the blocks, which put them in the places of the word. A frequent word
so travels once per block, not once per occurrence.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.textarrays import gather

#: How the vocabulary expects texts to be cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_CHARACTERS = 16 << 20


class _Vocabulary(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The vocabulary: token bytes and their ids, one base64 token and its id per line."""
    with open(ranks_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _squeeze(values: np.ndarray, size: int) -> bytes:
    """Numbers below 256 ** ``size``, byte by byte and compressed, behind their count."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :size].T).tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueeze(packed: bytes, size: int) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    planes = pa.decompress(packed[4:], count * size, codec="zstd", asbytes=True)
    wide = np.zeros((count, 4), dtype=np.uint8)
    wide[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, count).T
    return wide.view("<u4").ravel()


_BLOCK_SCHEMA = "key long, block long, doc_ids binary, counts binary, codes binary, words binary"
_BLOCK_TYPES = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
_BLOCK_NAMES = ["key", "block", "doc_ids", "counts", "codes", "words"]


def _block_rows(block: int, doc_ids: list[int], codes: list[np.ndarray], words: _Vocabulary, parts: int):
    """One row with the block's positions, and one with its distinct words for every part.

    The key says where a row goes: positions to their block, words to their part.
    """
    sequence = np.concatenate(codes)
    order = np.argsort(-np.bincount(sequence, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), dtype=np.int64)
    rank[order] = np.arange(len(words))  # frequent words get small numbers, which compress well
    counts = np.array([len(c) for c in codes])
    rows = [[block, block, np.array(doc_ids, "<i8").tobytes(), _squeeze(counts, 4), _squeeze(rank[sequence], 4), None]]
    spelled = [w.encode() for w in words]
    hashes = pd.util.hash_array(np.array(spelled, dtype=object), categorize=False)
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    by_part = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[by_part], np.arange(parts + 1, dtype=np.uint64))
    for p in np.flatnonzero(np.diff(edges)):
        at = by_part[edges[p] : edges[p + 1]]
        chosen = [spelled[i] for i in at]
        letters = b"".join(chosen)
        packed = len(letters).to_bytes(4, "little") + pa.compress(letters, codec="zstd", asbytes=True)
        rows.append([int(p), block, None, _squeeze(np.array([len(w) for w in chosen]), 4), _squeeze(rank[at], 4), packed])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK_TYPES)], _BLOCK_NAMES)


def encode(documents: DataFrame, ranks: dict[bytes, int], parts: int | None = None) -> DataFrame:
    """Ids of every whole text of ``documents`` (``doc_id``, ``text``), as little-endian 32-bit numbers.

    Strings that look like special tokens are ordinary text. Null and empty
    texts have no ids. Returns ``doc_id`` and ``ids``, one row per input row;
    rows without a ``doc_id`` are left out, and so are other columns. ``parts``
    sets how many parts the words are dealt to; it defaults to the session's
    number of shuffle partitions.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)

    def cut(batches):
        pattern = regex.compile(PATTERN)
        block, size = (TaskContext.get().partitionId() + 1) << 32, 0  # above all part numbers
        doc_ids, codes, words = [], [], _Vocabulary()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                doc_ids.append(doc_id)
                codes.append(np.array(list(map(words.__getitem__, pattern.findall(text))), dtype=np.int64))
                size += len(text)
                if size >= _BLOCK_CHARACTERS:
                    yield _block_rows(block, doc_ids, codes, words, parts)
                    block, size = block + 1, 0
                    doc_ids, codes, words = [], [], _Vocabulary()
        if doc_ids:
            yield _block_rows(block, doc_ids, codes, words, parts)

    def encode_words(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["words"].notna()]
        coder = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        counts, ids = [], []
        for lengths, words in zip(rows["counts"], rows["words"]):
            letters = pa.decompress(words[4:], int.from_bytes(words[:4], "little"), codec="zstd", asbytes=True)
            ends = np.cumsum(_unsqueeze(lengths, 4), dtype=np.int64).tolist()
            found = []
            for start, end in zip([0, *ends], ends):
                word = letters[start:end]
                if word not in known:
                    known[word] = coder.encode_ordinary(word.decode())
                found.append(known[word])
            counts.append(_squeeze(np.array([len(f) for f in found]), 4))
            ids.append(_squeeze(np.array([i for f in found for i in f]), 4))
        return rows.assign(key=rows["block"], counts=counts, words=ids)

    def place(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        texts = texts[texts["words"].isna()]
        if texts.empty:
            return pd.DataFrame({"doc_id": [], "ids": []})
        texts = texts.iloc[0]
        doc_ids = np.frombuffer(texts["doc_ids"], "<i8")
        edges = np.append(0, np.cumsum(_unsqueeze(texts["counts"], 4), dtype=np.int64))
        ids, ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        if len(words):
            numbers = np.concatenate([_unsqueeze(c, 4) for c in words["codes"]])
            counts = np.concatenate([_unsqueeze(c, 4) for c in words["counts"]]).astype(np.int64)
            where = np.empty(len(numbers), dtype=np.int64)
            where[numbers] = np.arange(len(numbers))
            values = np.concatenate([_unsqueeze(w, 4) for w in words["words"]])
            ids, ends = gather(values, np.append(0, np.cumsum(counts)), where[_unsqueeze(texts["codes"], 4)])
        cuts = ends[edges]
        return pd.DataFrame({"doc_id": doc_ids, "ids": [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # Both uses read one exchange, in which every row already is where its key belongs.
    dealt = texts.mapInArrow(cut, _BLOCK_SCHEMA).repartition(parts, "key")
    words = dealt.groupBy("key").applyInPandas(encode_words, _BLOCK_SCHEMA)
    return dealt.groupBy("key").cogroup(words.groupBy("key")).applyInPandas(place, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` bytes and digests of ids and bytes.

    Every id is looked up in the table of token bytes, which has one row per
    token of the vocabulary. ``ids_sha256`` is taken of the decimal ids with a
    space between them, ``decoded_sha256`` of the bytes.
    """
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    numbers = [b"%d " % i for i in range(len(tokens))]
    tables = [(np.frombuffer(b"".join(t), np.uint8), np.append(0, np.cumsum([len(x) for x in t]))) for t in (tokens, numbers)]
    shared = encoded.sparkSession.sparkContext.broadcast(tables)

    def work(batches):
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded", "decoded_sha256"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(ids.as_py(), "<u4")
                decoded, spelled = (gather(*table, ids)[0].tobytes() for table in shared.value)
                digests = [hashlib.sha256(x).hexdigest() for x in (spelled[:-1], decoded)]
                rows.append((doc_id, len(ids), digests[0], decoded, digests[1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return encoded.mapInArrow(
        work, "doc_id long, n_tokens long, ids_sha256 string, decoded binary, decoded_sha256 string"
    )
