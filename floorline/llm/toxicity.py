"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight for every known term of a text and, for every pair of them, the product
of two short vectors. Terms that are harmless alone can so be toxic together. Terms are CRC-32
hashes of lower-cased letter runs, each counted once a text, so a long text needs no scaling.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import broadcast_if_small, held_out, table

ColumnOrName = Column | str

LETTERS = re.compile(r"[^\W\d_]+")
#: At most this many labelled documents are fitted on, those with the lowest hashes of their ids.
TRAINING_ROWS = 20_000
#: Terms kept by the model: those that tell the classes apart most, by chi-square, and beyond what
#: chance gives among so many terms.
MODEL_TERMS = 4096
#: Length of the interaction vectors.
FACTORS = 4
#: A document is toxic from this score on.
THRESHOLD = 0.3


def term_hashes(text: str | None) -> set[int]:
    """The distinct hashed terms of a text."""
    return {zlib.crc32(w.encode()) for w in set(LETTERS.findall((text or "").lower()))}


@dataclass
class FactorizationMachine:
    """``bias`` + sum of ``weights`` + sum over pairs of the products of their ``factors``."""

    bias: float
    terms: dict[int, int]
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        get = self.terms.get
        rows = [i for i in map(get, term_hashes(text)) if i is not None]
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.weights[rows].sum()) + pairs, -30, 30))))


def fit(terms: list[np.ndarray], toxic: np.ndarray, steps: int = 250, rate: float = 0.05, decay: float = 1e-3) -> FactorizationMachine:
    """Fits by full-batch Adam on the logistic loss; without both classes, a constant score."""
    toxic = np.asarray(toxic, dtype=np.float64)
    base = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(base / (1 - base)))
    doc = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    flat = np.concatenate([np.asarray(t, dtype=np.int64) for t in terms]) if terms else np.zeros(0, np.int64)
    known, column = np.unique(flat, return_inverse=True)
    seen, bad = np.bincount(column, minlength=len(known)), np.bincount(column, toxic[doc], minlength=len(known))
    expected = seen * base
    gain = (bad - expected) ** 2 / np.maximum(expected * (1 - base), 1e-9)
    telling = np.flatnonzero(gain > 4 * np.log(len(known) + 1))
    best = np.sort(telling[np.argsort(-gain[telling], kind="stable")[:MODEL_TERMS]])
    place = np.full(len(known), -1)
    place[best] = np.arange(len(best))
    keep = place[column] >= 0
    doc, column, n = doc[keep], place[column][keep], len(best)
    parameters = [np.array([bias]), np.zeros(n), np.random.default_rng(0).normal(0, 0.02, (n, FACTORS))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    sums = lambda index, values, size: np.stack([np.bincount(index, c, minlength=size) for c in values.T], axis=1)
    for step in range(1, steps + 1 if n and 0 < toxic.sum() < len(toxic) else 1):
        b, w, v = parameters
        own = v[column]
        total = sums(doc, own, len(toxic))
        pairs = 0.5 * ((total**2).sum(1) - np.bincount(doc, (own**2).sum(1), minlength=len(toxic)))
        z = b[0] + np.bincount(doc, w[column], minlength=len(toxic)) + pairs
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / len(toxic)
        g = error[doc]
        gradients = [
            np.array([error.sum()]),
            np.bincount(column, g, minlength=n) + decay * w / n,
            sums(column, g[:, None] * (total[doc] - own), n) + decay * v / n,
        ]
        for p, grad, (m, s) in zip(parameters, gradients, moments, strict=True):
            m += 0.1 * (grad - m)
            s += 0.001 * (grad**2 - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    b, w, v = parameters
    return FactorizationMachine(float(b[0]), {int(t): i for i, t in enumerate(known[best])}, w, v)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """A model of ``labels.toxic`` from at most ``max_rows`` labelled documents outside the held-out fold.

    Rows without id or label are passed over. A document with several labels is toxic if one is.
    Only hashed terms reach the driver, not texts.
    """

    @F.arrow_udf("array<long>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(term_hashes(t)) for t in texts.to_pylist()], pa.list_(pa.int64()))

    chosen = (
        labels.where(~held_out(F.col("doc_id"), 4) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(broadcast_if_small(chosen), "doc_id").select("doc_id", "label", terms("text").alias("terms")).toArrow()
    lists = rows["terms"].combine_chunks()
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    return fit([values[ends[i] : ends[i + 1]] for i in order], rows["label"].to_numpy()[order])


def scorer(spark: SparkSession, model: FactorizationMachine) -> Callable[[ColumnOrName], Column]:
    """A function from a text column to its score, from 0 to 1.

    NULL and empty texts have no terms and get the score of the bias alone.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold`` by a model fitted to their labels."""
    score = scorer(docs.sparkSession, train(docs, labels))
    return docs.where(score("text") < threshold)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document; a quarter of them was never trained on."""
    docs = table(spark, root, "documents")
    score = scorer(spark, train(docs, table(spark, root, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
