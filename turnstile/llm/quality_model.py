"""Text quality by a support vector machine over n-grams scaled by naive Bayes ratios.

A text is the set of its hashed byte n-grams, each scaled by how much commoner it is
in good than in bad texts. A linear model is fitted to labelled texts by dual
coordinate descent on the hinge loss, and its margin is turned into a probability.
Scoring is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import id_remainder, table

BUCKETS = 1 << 15
#: Most labelled texts that the model is fitted to, chosen by a hash of their ids.
SAMPLE = 6_000


def grams(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of the text's distinct byte 4-grams, and of its doubled words, in order."""
    raw = (text or "").encode()
    data = np.frombuffer(b" " + raw + b"   ", np.uint8).astype(np.uint32)
    hashed = (data[:-3] * 0x9E3779B1 + data[1:-2] * 0x85EBCA6B + data[2:-1] * 0xC2B2AE35 + data[3:] * 0x27D4EB2F)
    seen = np.zeros(buckets, bool)
    seen[(hashed ^ hashed >> 15) % np.uint32(buckets - 8)] = True
    words = raw.split()
    doubled = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    seen[buckets - 8:] = doubled > np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6])
    return np.flatnonzero(seen)


class Model:
    """Weights by bucket, an offset, and the slope and offset of the margin's log odds."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 12, cost: float = 1.0, buckets: int = BUCKETS):
        good, bad = np.ones(buckets), np.ones(buckets)
        for found, label in zip(texts, labels):
            (good if label else bad)[found] += 1
        self.ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
        signs, order = np.where(labels > 0, 1.0, -1.0), np.random.default_rng(7)
        fold = order.random(len(texts)) < 0.25
        if len(set(signs[~fold])) < 2 or len(set(signs[fold])) < 2:
            fold[:] = False
        self.weights, self.offset = self.descend(texts, signs, np.flatnonzero(~fold), order, rounds, cost)
        held = np.flatnonzero(fold) if fold.any() else np.arange(len(texts))
        self.slope, self.shift = self.calibrated(np.array([self.margin(texts[i]) for i in held]), labels[held])

    def descend(self, texts, signs, rows, order, rounds, cost) -> tuple[np.ndarray, float]:
        """Dual coordinate descent for the hinge loss; every text has unit length, the offset is a constant feature."""
        weights, offset, alpha = np.zeros(len(self.ratios)), 0.0, np.zeros(len(texts))
        scaled = {i: self.scaled(texts[i]) for i in rows}
        share = {s: len(rows) / max(1, 2 * (signs[rows] == s).sum()) for s in (1.0, -1.0)}
        for _ in range(rounds):
            for i in order.permutation(rows):
                values, found = scaled[i], texts[i]
                slack = signs[i] * (values @ weights[found] + offset) - 1
                new = min(max(alpha[i] - slack / 2, 0.0), cost * share[signs[i]])
                step = (new - alpha[i]) * signs[i]
                if step:
                    weights[found] += step * values
                    offset += step
                    alpha[i] = new
        return weights * self.ratios, offset

    def scaled(self, found: np.ndarray) -> np.ndarray:
        values = self.ratios[found]
        return values / max(1e-9, np.sqrt(values @ values))

    def margin(self, found: np.ndarray) -> float:
        values = self.ratios[found]
        return float(self.weights[found].sum() / max(1e-9, np.sqrt(values @ values)) + self.offset)

    @staticmethod
    def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Logistic fit of labels to margins by Newton's method, with smoothed targets."""
        n_good = labels.sum()
        target = np.where(labels > 0, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2))
        x, fit = np.stack((margins, np.ones(len(margins))), 1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            fit += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * fit)
        return max(0.0, float(fit[0])), float(fit[1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams(text)) + self.shift, -30, 30))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Text and label of at most ``limit`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> Model:
    """Fit the model to labelled rows. Without labels of both kinds every text scores near their share."""
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([grams(t.as_py()).astype("<u2").tobytes() for t in batch], pa.binary())

    rows = labelled_sample(docs, labels, label, sample).select(F.arrow_udf(features, "binary")("text").alias("grams"), "label").collect()
    rows.sort(key=lambda r: (bytes(r.grams), r.label))
    return Model([np.frombuffer(r.grams, "<u2") for r in rows], np.array([r.label for r in rows], int))


def quality_score(text: Column, model: Model) -> Column:
    """Probability that a text is good; null and empty texts are scored like any other."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_quality_scores(spark, folder: str) -> DataFrame:
    """Quality of every whole document, learned from the labelled ones; one id in five is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
