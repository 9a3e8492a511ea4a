"""A quality classifier: logistic regression on hashed word n-grams.

Words are runs of letters, runs of digits and single signs, so both
vocabulary and layout debris become features. Every word and every pair of
neighbouring words is hashed to one of 2^18 features; all pairs of a word
with itself share one, since stutter is a fault whatever the word. A
document's feature values are the square roots of their counts, scaled to
length one, so long and short texts weigh alike. Weights are learned with per-coordinate
follow-the-regularised-leader updates, whose L1 term keeps the model
sparse. Scoring is a sparse dot product.

Null texts count as empty; an empty text has no features and scores by the
intercept alone.
"""

from __future__ import annotations

import re
from itertools import cycle, islice
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.texts import map_texts, read

BITS = 18
# On UTF-8 bytes; every byte beyond ASCII counts as a letter.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[!-/:-@\[-`{-~]")


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, ascending, and their values."""
    words = np.fromiter(map(crc32, WORD.findall(text.encode())), dtype=np.uint32)
    first, second = words[:-1], words[1:]
    pairs = np.where(first == second, np.uint32(1), first * np.uint32(0x9E3779B1) + second)
    numbers = np.concatenate([words, pairs]) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
    index, counts = np.unique(numbers, return_counts=True)
    values = np.sqrt(counts)
    return index.astype(np.int32), (values / max(np.sqrt(counts.sum()), 1.0)).astype(np.float32)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


class FollowTheLeader:
    """FTRL-proximal logistic regression (McMahan et al. 2013); the last weight is the intercept."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, index=slice(None)) -> np.ndarray:
        z = self.z[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[index])) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        index, values = np.append(index, 1 << BITS), np.append(values, 1.0)
        w = self.weights(index)
        g = (sigmoid(w @ values) - label) * values
        sigma = (np.sqrt(self.n[index] + g * g) - np.sqrt(self.n[index])) / self.alpha
        self.z[index] += g - sigma * w
        self.n[index] += g * g


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_rows: int = 12_000,
    updates: int = 36_000,
) -> np.ndarray:
    """Weights learned from at most ``most_rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes, the same in
    every run. Ids or labels that are null are left out, and an id with
    contradicting labels counts as the worse one. Features are computed on
    the executors; only the sample's sparse vectors reach the driver, which
    goes through them again and again until it has made ``updates`` updates.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    chosen = (
        known.groupBy(F.col(id_column).alias("__id")).agg(F.min(label).alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id").limit(most_rows)
    )
    texts = docs.select(F.col(id_column).alias("__id"), F.col(text).alias("__text"))
    rows = texts.join(F.broadcast(chosen), "__id").dropDuplicates(["__id"])

    def vectors(batch: list[str]):
        made = [features(t) for t in batch]
        return [[i.tobytes() for i, _ in made], [v.tobytes() for _, v in made]]

    sample = map_texts(rows, ["__id", "__label"], "__text", "i binary, v binary", vectors).toPandas()
    sample = sample.sort_values("__id", key=lambda ids: ids.map(lambda x: crc32(str(x).encode()))).reset_index(drop=True)
    model = FollowTheLeader()
    rows = [
        (np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), int(y))
        for i, v, y in zip(sample["i"], sample["v"], sample["__label"], strict=True)
    ]
    for index, values, y in islice(cycle(rows), updates):
        model.learn(index, values, y)
    return model.weights().astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str], text: str = "text", name: str = "score") -> DataFrame:
    """``keep`` columns of every row and, as ``name``, the probability of label 1."""

    def run(texts: list[str]):
        out = []
        for t in texts:
            index, values = features(t)
            out.append(sigmoid(weights[index] @ values + weights[-1]))
        return [out]

    return map_texts(docs, keep, text, f"{name} double", run)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, base_dir: str) -> np.ndarray:
    """Weights learned from the folder's labelled documents that are not held out."""
    labels = read(spark, base_dir, "labels").where(~held_out())
    return train(read(spark, base_dir, "documents"), labels)


def quality_of_documents(spark: SparkSession, base_dir: str, least_score: float = 0.3) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from ``least_score`` on."""
    scored = score(read(spark, base_dir, "documents"), train_on_folder(spark, base_dir), ["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least_score).cast("int").alias("predicted")
    )
