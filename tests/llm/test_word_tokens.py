"""Blocks of texts are encoded as the library encodes each text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from rentwise.llm import token_store
from rentwise.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _encode(coder: WordTokens, texts: list[str | None]) -> list[list[int]]:
    found = []
    for first, ids, edges in coder.encode(pa.array(texts, pa.string()), end_id=7):
        assert first == len(found)
        found += [ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]
    return found


@pytest.mark.parametrize("max_pieces", [10, 1_000_000])
def test_any_characters_give_the_ids_of_the_library(definition, max_pieces):
    # Texts made up for the test, of characters that change with what stands beside them.
    signs = [*"abAB019 \n\t.,'<>|ÀÉéß×÷ÿĀΑΣσς中́  \r\x0bİ!?", "<|endoftext|>", "'s", "'LL", "don't ", "  "]
    dice = random.Random(5)
    texts = [None, "", " ", "\n", *("".join(dice.choices(signs, k=dice.randint(0, 30))) for _ in range(3000))]
    coder = WordTokens(definition, max_pieces)
    expected = [[*coder.tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]
    assert _encode(coder, texts[:1500]) + _encode(coder, texts[1500:]) == expected


def test_a_word_is_kept_once_whatever_its_case_and_marks(definition):
    coder = WordTokens(definition)
    _encode(coder, ["Rent, rent! RENT? (rent)", "rent."])
    assert sorted(coder.known.to_pylist()) == sorted(["rent", ",", "!", "?", "(", ")", "."])


def test_repeated_ids_are_restored_from_rules_of_rules():
    dice = np.random.default_rng(3)
    ids = np.concatenate([np.tile(np.arange(40), 60), np.zeros(101, int), dice.integers(0, 50, 3000)]).astype("<u4")
    symbols, rules = token_store.compress(ids, tokens=50)
    assert (rules >= 50).any() and len(symbols) < len(ids) / 2 + 3000
    assert np.array_equal(token_store.expand(symbols, rules, 50), ids)
