"""Token ids of whole texts by a word tokenizer of the ``tokenizers`` library.

For a tokenizer that drops white space, the ids of a text are the ids of its
words one after the other. A block of texts is cut into words and marks at
once, and the library encodes each different one when it is first met. Later
blocks look it up. What was encoded is kept in flat Arrow and NumPy arrays, which
take a fraction of the memory of Python strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rentwise.llm.textarrays import TextBlock, blocks, gather

#: Pieces of these characters are already in normal form, whatever stands around them.
_PLAIN = regex.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")

#: Texts whose ids are put together at a time.
_PORTION = 500

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    """What a byte of UTF-8 is to the tokenizer; of two-byte letters, the first byte tells.

    ``_OTHER`` are bytes of characters that may change with what stands beside them.
    """
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[[*b"0123456789"]] = _DIGIT
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = _LETTER
    kinds[[*b"<'"]] = _OTHER  # special tokens and contractions
    kinds[[*b" \n"]] = _SPACE
    return kinds


_KINDS = _byte_kinds()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _byte_letters() -> dict[int, str]:
    """The letters that stand for single bytes in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes blocks of texts and keeps the ids of up to about ``max_pieces`` pieces of text."""

    def __init__(self, definition: str, max_pieces: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.max_pieces = max_pieces
        self.letters = _byte_letters()
        self.pattern = self._piece_pattern(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    @staticmethod
    def _piece_pattern(definition: dict) -> regex.Pattern | None:
        """The pattern that cuts words into pieces, if lower case and pieces are all there is to prepare."""
        normal = (definition.get("normalizer") or {}).get("normalizers", [])
        steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if [n["type"] for n in normal] != ["NFC", "Replace", "Lowercase"]:
            return None
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]:
            return None
        return regex.compile(steps[0]["pattern"]["Regex"])

    def _encode_piece(self, piece: str) -> list[int]:
        """The library's ids of one word or part of a word."""
        tokenize = self.tokenizer.model.tokenize
        if self.pattern and piece.isascii() and piece.isalpha():
            return [token.id for token in tokenize(piece.lower())]
        if self.pattern and _PLAIN.fullmatch(piece):
            parts = self.pattern.findall(piece.lower())
            return [t.id for p in parts for t in tokenize(p.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _cut(self, block: TextBlock) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts one after the other, and how many there are before each text.

        Runs of letters, runs of marks and single digits are pieces. A word with
        any other character stays whole.
        """
        data = block.data
        kinds = _KINDS[data]
        after = np.flatnonzero(data[:-1] == 0xC3) + 1
        kinds[after] = np.where(np.isin(data[after], (0x97, 0xB7)), _OTHER, _LETTER)  # × and ÷ are no letters
        filled = kinds != _SPACE
        fresh = np.zeros(len(data) + 1, dtype=bool)  # the first byte of a text or after a space
        fresh[block.bounds] = True
        fresh[1:] |= ~filled
        fresh = fresh[:-1]
        starts = fresh.copy()
        data = _LOWER[data]
        if self.pattern:
            starts[1:] |= kinds[1:] != kinds[:-1]
            starts |= kinds == _DIGIT
            whole = kinds == _OTHER
        else:
            whole = filled
        if whole.any():
            words = np.flatnonzero(fresh)
            ends = np.append(words[1:], len(data))
            holding = np.unique(np.searchsorted(words, np.flatnonzero(whole), side="right") - 1)
            change = np.zeros(len(data) + 1, dtype=np.int8)
            change[words[holding]] += 1
            change[ends[holding]] -= 1
            inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            starts[inside] = fresh[inside]
            data[inside] = block.data[inside]
        starts &= filled
        letters = data[filled]
        offsets = np.append(np.flatnonzero(starts[filled]), len(letters)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))
        return pieces, np.searchsorted(np.flatnonzero(starts), block.bounds)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of different ``pieces`` are kept; those not met before are encoded first."""
        if len(self.known) + len(pieces) > self.max_pieces:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.known) + np.arange(len(new))
        found = [self._encode_piece(piece) for piece in new.to_numpy(zero_copy_only=False).tolist()]
        lengths = np.array([len(ids) for ids in found], np.int32)
        self.ids = np.append(self.ids, np.array([i for ids in found for i in ids], np.uint32))
        self.edges = np.append(self.edges, self.edges[-1] + np.cumsum(lengths, dtype=np.int32))
        self.known = pa.concat_arrays([self.known, new])
        return places

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of whole texts, each followed by ``end_id``; null is empty.

        Yields blocks of texts: the row of the first one, the ids of all as
        little-endian unsigned 32-bit numbers, and the edges between texts.
        """
        for block in blocks(texts, max_bytes=8 << 20):
            pieces, before = self._cut(block)
            coded = pieces.dictionary_encode()
            places = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
            for first in range(0, len(block), _PORTION):
                inside = before[first : first + _PORTION + 1]
                ids, ends = gather(self.ids, self.edges, places[inside[0] : inside[-1]])
                edges = ends[inside - inside[0]]
                ids = np.insert(ids, edges[1:], end_id).astype("<u4", copy=False)
                yield block.first_row + first, ids, edges + np.arange(len(edges))


_ready: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """The encoder of this Python process, which later tasks of the process use again."""
    key = hash(definition)
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordTokens(definition)
    return _ready[key]
