"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is described by simple measures
of its bytes and words and encoded by a small neural layer; gated attention
weighs the passages, and the weighted sum of their codes gives the document's
score. Labels exist for documents only, so training learns by itself which
passages tell a good document from a bad one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import textarrays
from rentwise.llm.textarrays import TextBlock

PASSAGE_WORDS = 64
MEASURES = 12


def _range_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_UPPER = _range_table((0x41, 0x5A))
_LOWER = _range_table((0x61, 0x7A))
_DIGIT = _range_table((0x30, 0x39))
_OTHER = _range_table((0x80, 0xFF))
_STOP = np.isin(np.arange(256), list(b".,;:?"))
_MARK = ~(_UPPER | _LOWER | _DIGIT | _OTHER | _STOP | textarrays.IS_SPACE)


def passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Owner text and measures of every passage; a text without words has one, of zeros."""
    data = block.data
    starts, ends = block.words()
    owner = block.owner(starts)
    per_text = np.bincount(owner, minlength=len(block))
    within = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    heads = np.flatnonzero(within % PASSAGE_WORDS == 0)
    bags = owner[heads]
    measures = np.zeros((len(heads), MEASURES), dtype=np.float32)
    if len(heads):
        hashes = textarrays.span_hashes(data, starts, ends)
        tails = np.append(heads[1:], len(starts)) - 1
        words = (tails - heads + 1).astype(np.float32)
        first, last = starts[heads], ends[tails]

        def share(table: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            return (total[last] - total[first]) / (last - first)

        passage = np.repeat(np.arange(len(heads)), tails - heads + 1)
        again = np.zeros(len(starts))
        again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
        order = np.lexsort((hashes, passage))
        copy = np.zeros(len(starts))
        copy[1:] = (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
        length = (ends - starts).astype(np.float32)
        for i, values in enumerate(
            [
                *(share(t) for t in (_UPPER, _LOWER, _DIGIT, _OTHER, _STOP, _MARK)),
                np.log1p(words) / 4,
                np.add.reduceat(length, heads) / words / 10,
                np.add.reduceat((length == 1).astype(float), heads) / words,
                np.add.reduceat(again, heads) / words,
                np.add.reduceat(copy, heads) / words,
                np.add.reduceat(_MARK[data[ends - 1]].astype(float), heads) / words,
            ]
        ):
            measures[:, i] = values
    empty = np.flatnonzero(per_text == 0)
    bags = np.concatenate([bags, empty])
    measures = np.concatenate([measures, np.zeros((len(empty), MEASURES), np.float32)])
    order = np.argsort(bags, kind="stable")
    return bags[order], measures[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sums(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, heads, axis=0)


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, measures: np.ndarray, hidden: int = 16, seed: int = 7) -> AttentionModel:
        random = np.random.default_rng(seed)
        shapes = {
            "encode": (MEASURES, hidden), "encode_bias": (hidden,),
            "attend": (hidden, hidden), "gate": (hidden, hidden), "focus": (hidden,),
            "score": (hidden,), "score_bias": (1,),
        }
        weights = {k: random.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shapes.items()}
        return cls(measures.mean(axis=0), measures.std(axis=0) + 0.01, weights)

    def forward(self, bags: np.ndarray, measures: np.ndarray) -> dict[str, np.ndarray]:
        """All values on the way to the scores; ``bags`` must be sorted."""
        w = self.weights
        heads = np.flatnonzero(np.diff(bags, prepend=-1))
        sizes = np.diff(np.append(heads, len(bags)))
        x = np.clip((measures - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        attend, gate = np.tanh(code @ w["attend"]), _sigmoid(code @ w["gate"])
        focus = (attend * gate) @ w["focus"]
        power = np.exp(focus - np.repeat(np.maximum.reduceat(focus, heads), sizes))
        share = power / np.repeat(_sums(power, heads), sizes)
        pooled = _sums(share[:, None] * code, heads)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return locals()

    def gradients(self, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss, given ``forward``'s values and score minus label."""
        w, sizes, code, share = self.weights, f["sizes"], f["code"], f["share"]
        pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        pull = (pooled * code).sum(axis=1)
        focus = share * (pull - np.repeat(_sums(share * pull, f["heads"]), sizes))
        inner = focus[:, None] * w["focus"]
        attend = inner * f["gate"] * (1 - f["attend"] ** 2)
        gate = inner * f["attend"] * f["gate"] * (1 - f["gate"])
        back = share[:, None] * pooled + attend @ w["attend"].T + gate @ w["gate"].T
        back *= 1 - code**2
        return {
            "encode": f["x"].T @ back, "encode_bias": back.sum(axis=0),
            "attend": code.T @ attend, "gate": code.T @ gate,
            "focus": (f["attend"] * f["gate"]).T @ focus,
            "score": f["pooled"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def fit(self, bags: np.ndarray, measures: np.ndarray, labels: np.ndarray, steps: int = 250) -> AttentionModel:
        """Full-batch Adam; ``labels`` holds 0 or 1 per bag."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            f = self.forward(bags, measures)
            for k, g in self.gradients(f, (f["score"] - labels) / len(labels)).items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = self.weights[k] - rate
        return self


def learn_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 3000) -> AttentionModel:
    """Fit the model on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Labels that are null or
    contradict each other are left out. Only the passage measures of the chosen
    documents reach the driver.
    """
    agreed = (
        labels.where("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_high"))
        .where("quality = _high")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .select("doc_id", "quality")
    )
    chosen = documents.select("doc_id", "text").join(F.broadcast(agreed), "doc_id").select("quality", "text")

    def measure(block: TextBlock) -> list:
        bags, found = passages(block)
        heads = np.searchsorted(bags, np.arange(len(block) + 1))
        return [pa.array([found[a:b].tobytes() for a, b in zip(heads[:-1], heads[1:])], pa.binary())]

    rows = textarrays.map_texts(chosen, "text", measure, "measures binary").limit(2 * max_documents).toPandas()
    if rows.empty:
        return AttentionModel.start(np.zeros((1, MEASURES)))
    rows = rows.sort_values(["quality", "measures"])  # the same model whatever the order of the rows
    found = [np.frombuffer(m, np.float32).reshape(-1, MEASURES) for m in rows["measures"]]
    bags = np.repeat(np.arange(len(found)), [len(m) for m in found])
    measures = np.concatenate(found).astype(np.float64)
    return AttentionModel.start(measures).fit(bags, measures, rows["quality"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) in place of their text.

    Null and empty texts get the score of a document without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(block: TextBlock) -> list:
        return [shared.value.forward(*passages(block))["score"]]

    return textarrays.map_texts(documents, text_column, work, "score double")
