"""Line-first cleaning: judge every line by itself, then the document by what it lost.

A line fails if it is navigation (link separators between its words), loud
(capitals, exclamation or symbol characters throughout), stuttering (words
equal to the word before), boilerplate (a known legal or site phrase), without
any letter, or equal to an earlier line. A document is kept if enough of its
words stand in lines that pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.textarrays import TextBlock

#: Phrases of site furniture and licence notices, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here",
    "licensed under the",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules, as shares of 1."""

    max_separators: float = 0.2  # link separators among the words of a line
    max_symbols: float = 0.1  # symbol characters among the characters of its words
    max_exclamations: float = 0.1  # exclamation marks among those characters
    max_capitals: float = 0.6  # capitals among its ASCII letters, in lines of 5 words or more
    max_stutter: float = 0.3  # words equal to the word before
    max_lost_words: float = 0.5  # words of a document that stand in failed lines
    window: int = 8  # words of a window that counts as repeated
    min_words: int = 20
    max_repeated_percent: int = 30


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _table("#*$%&|<>")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
_LETTER[0x80:] = True
_ASCII_LETTER = _LETTER.copy()
_ASCII_LETTER[0x80:] = False
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())


def _later_copies(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks items equal to an earlier item of the same text."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    copies = np.zeros(len(hashes), dtype=bool)
    copies[order[1:][same]] = True  # lexsort is stable: the first of equal items comes first
    return copies


def _repeated_words(owner: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks words inside a window of ``width`` words that its text holds twice or more."""
    windows = textarrays.combine(hashes, width)
    marked = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(windows):
        at = np.flatnonzero(owner[: len(windows)] == owner[width - 1 :])
        order = at[np.lexsort((windows[at], owner[at]))]
        same = (owner[order][1:] == owner[order][:-1]) & (windows[order][1:] == windows[order][:-1])
        twice = np.zeros(len(order), dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        np.add.at(marked, order[twice], 1)
        np.subtract.at(marked, order[twice] + width, 1)
    return np.cumsum(marked[:-1]) > 0


def _lines_with_phrases(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Lines that hold a boilerplate phrase. Texts stand side by side, so a match may begin in one and end in the next."""
    lines = []
    match = _BOILERPLATE.search(data)
    while match:
        line = int(np.searchsorted(starts, match.start(), side="right")) - 1
        within = match.end() <= ends[line]
        if within:
            lines.append(line)
        match = _BOILERPLATE.search(data, match.end() if within else match.start() + 1)
    return lines


def _line_failures(block: TextBlock, rules: LineRules, words, word_hashes, lines) -> tuple[np.ndarray, np.ndarray]:
    """Per line, whether it fails, and per word, its line."""
    starts, ends = lines
    data = block.data
    line_of = np.searchsorted(starts, words[0], side="right") - 1

    def per_line(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[ends] - total[starts]

    def words_per_line(marks: np.ndarray) -> np.ndarray:
        return np.bincount(line_of[marks], minlength=len(starts))

    n_words = np.bincount(line_of, minlength=len(starts))
    visible = per_line(~textarrays.IS_SPACE[data])
    short = words[1] - words[0] == 1
    separators = words_per_line(short & np.isin(data[words[0]], list(b"|>")))
    stutters = np.zeros(len(line_of), dtype=bool)
    stutters[1:] = (word_hashes[1:] == word_hashes[:-1]) & (line_of[1:] == line_of[:-1])
    fails = separators > rules.max_separators * n_words
    fails |= per_line(_SYMBOL[data]) > rules.max_symbols * visible
    fails |= (per_line(data == 0x21) > rules.max_exclamations * visible) & (n_words >= 5)
    fails |= (per_line(_UPPER[data]) > rules.max_capitals * per_line(_ASCII_LETTER[data])) & (n_words >= 5)
    fails |= words_per_line(stutters) > rules.max_stutter * n_words
    fails |= per_line(_LETTER[data]) == 0
    fails[_lines_with_phrases(textarrays.lowered(data).tobytes(), starts, ends)] = True
    return fails, line_of


def judge_block(block: TextBlock, rules: LineRules, with_text: bool) -> list:
    """The columns that ``clean_lines`` adds, for the texts of one block."""
    count = len(block)
    data = block.data
    words = block.words()
    owner = block.owner(words[0])
    hashes = textarrays.span_hashes(data, *words)
    lines = block.lines()
    line_owner = block.owner(lines[0])
    line_hashes = textarrays.span_hashes(data, *lines)
    n_words = np.bincount(owner, minlength=count)
    n_repeated = np.bincount(owner[_repeated_words(owner, hashes, rules.window)], minlength=count)
    fails, line_of = _line_failures(block, rules, words, hashes, lines)
    has_word = np.bincount(line_of, minlength=len(lines[0])) > 0
    copies = _later_copies(line_owner, line_hashes) & has_word
    fails |= copies
    lost = np.bincount(owner[fails[line_of]], minlength=count)
    base_failed = (n_words < rules.min_words) | (100 * n_repeated > rules.max_repeated_percent * n_words)
    columns = [
        n_words,
        block.count(_STARTS_CHARACTER[data] & ~textarrays.IS_SPACE[data]),
        block.count(_SYMBOL[data]),
        np.bincount(line_owner[copies], minlength=count),
        n_repeated,
        base_failed,
        ~base_failed & (lost <= rules.max_lost_words * n_words),
    ]
    if with_text:
        kept: list[list[bytes]] = [[] for _ in range(count)]
        raw = data.tobytes()
        for text, start, end in zip(line_owner[~fails], lines[0][~fails], lines[1][~fails]):
            kept[text].append(raw[start:end])
        columns.append(pa.array([b"\n".join(k).decode() for k in kept], pa.string()))
    return columns


def clean_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: LineRules = LineRules(),
    with_text: bool = True,
) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in windows that occur twice or more),
    ``base_failed`` (too short or too repetitive), ``kept`` and, unless
    ``with_text`` is false, ``clean_text``: the lines that pass. A null text
    counts as empty, and an empty text fails. Other columns are left out;
    repeated rows are judged each by itself.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean" + (", clean_text string" if with_text else "")
    )
    narrow = documents.select(F.col(id_column), F.col(text_column).alias("_text"))
    return textarrays.map_texts(narrow, "_text", lambda block: judge_block(block, rules, with_text), schema)
