"""Mined phrases against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rentwise.llm import phrases

_random = random.Random(8)
_WORDS = ["the", "The", "of", "house", "Ünder", "rent", "10", "a", "lake\t", "big,", "x.", "y\n", "日本", "\x1c", "end\r\n"]


def _text(count: int) -> str:
    return " ".join(_random.choice(_WORDS) for _ in range(count))


#: Made-up texts: null, empty, short, long and repeated ones, and a phrase that is always the same.
ROWS = [(i, None if i % 5 == 0 else f"l{i % 2}", _text(_random.randrange(200))) for i in range(60)]
ROWS += [(90, "l1", None), (91, "l1", ""), (92, "l3", " ,\n. "), (93, "l1", _text(20_000)), (94, "l1", "New York City, " * 12)] * 2


def _expected(min_count: int, top: int) -> set[tuple]:
    counts, words_of = defaultdict(Counter), Counter()
    for _, lang, text in ROWS:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", small):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    expected = set()
    for lang, count in counts.items():
        covers = Counter()
        for phrase, a in count.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    covers[part] = max(covers[part], a)
        found = []
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= min_count and 100 * covers[phrase] < 50 * a:
                cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return expected


@pytest.mark.parametrize(("min_count", "top", "group_leaves"), [(10, 2000, 1 << 20), (2, 50, 300)])
def test_phrases_are_counted_scored_and_ranked(spark, min_count, top, group_leaves):
    frame = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").repartition(3)
    frame = frame.withColumn("phrase", F.lit("x")).withColumn("n", F.lit(1))
    found = phrases.mine_phrases(frame, min_count=min_count, top=top, group_leaves=group_leaves).collect()
    assert len(found) > 20 and {tuple(r) for r in found} == _expected(min_count, top)
    assert phrases.mine_phrases(frame.where("false")).count() == 0


def test_scores_are_exact_where_products_pass_64_bits(spark):
    many = 3_000_000_000_000_001
    counts = [("l", "a", many), ("l", "b", many + 7), ("l", "a b", many - 1)]
    scored = phrases.score_phrases(spark.createDataFrame(counts, "lang string, phrase string, n long"), 50).first()
    assert scored.score == 10**6 * (many - 1) ** 2 // (many * (many + 7))
