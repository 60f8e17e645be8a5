"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word forwards and backwards and gives every byte position
a probability for each language. A document's probabilities are the mean over all positions of
all its words. As a word is a sequence of its own, equal words have equal outputs: each different
word runs through the network once per worker, and its sums are reused wherever it stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import held_out, table

#: Runs of letters; they may hold signs such as "½", which are no letters but count as word characters.
LETTERS = re.compile(r"[^\W\d_]+")
#: Answer for texts without a letter.
UNDETERMINED = "und"
#: At most this many documents are learned from, and this many different words of them.
TRAINING_ROWS, TRAINING_WORDS = 4000, 80_000
#: Longer words are read in pieces of so many bytes.
PIECE = 24
#: Words whose sums a worker remembers before it starts anew.
REMEMBERED = 200_000


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of a text that hold a letter."""
    return [w for w in LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """One gated recurrent layer; ``inputs`` holds each byte's contribution, biases included."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.inputs = rng.normal(0, 0.3, (256, 3 * hidden))
        self.gates = rng.normal(0, hidden**-0.5, (hidden, 2 * hidden))
        self.candidate = rng.normal(0, hidden**-0.5, (hidden, hidden))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.candidate]

    def run(self, x: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States after each byte of equally long words ``x`` (words, bytes): (bytes, words, hidden)."""
        size = len(self.candidate)
        h = np.zeros((len(x), size), dtype=self.inputs.dtype)
        out = np.empty((x.shape[1], *h.shape), dtype=h.dtype)
        for t in range(x.shape[1]):
            given = self.inputs[x[:, t]]
            zr = sigmoid(given[:, : 2 * size] + h @ self.gates)
            z, r = zr[:, :size], zr[:, size:]
            memory = h @ self.candidate
            n = np.tanh(given[:, 2 * size :] + r * memory)
            if steps is not None:
                steps.append((h, z, r, memory, n))
            h = n + z * (h - n)
            out[t] = h
        return out

    def back(self, x: np.ndarray, steps: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters by backpropagation through time, given those of the states."""
        gates, candidate = np.zeros_like(self.gates), np.zeros_like(self.candidate)
        given = np.empty((x.shape[1], len(x), self.inputs.shape[1]))
        dh = np.zeros(wanted.shape[1:])
        for t in reversed(range(x.shape[1])):
            h, z, r, memory, n = steps[t]
            dh = dh + wanted[t]
            dn = dh * (1 - z) * (1 - n**2)
            dzr = np.concatenate([dh * (h - n) * z * (1 - z), dn * memory * r * (1 - r)], axis=1)
            gates += h.T @ dzr
            candidate += h.T @ (dn * r)
            given[t] = np.concatenate([dzr, dn], axis=1)
            dh = dh * z + dzr @ self.gates.T + (dn * r) @ self.candidate.T
        inputs = np.zeros_like(self.inputs)
        flat, order = x.T.ravel(), np.argsort(x.T.ravel(), kind="stable")
        found, first = np.unique(flat[order], return_index=True)
        inputs[found] = np.add.reduceat(given.reshape(len(flat), -1)[order], first)
        return [inputs, gates, candidate]


class ByteTagger:
    """The two directions and the layer that turns their states into language probabilities."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, hidden), Direction(rng, hidden)
        self.out = rng.normal(0, 0.1, (2 * hidden + 1, len(languages)))
        self.known: dict[str, int] = {}
        self.sums = np.zeros((0, len(languages)))

    def parameters(self) -> list[np.ndarray]:
        return [*self.forward.parameters(), *self.backward.parameters(), self.out]

    def positions(self, x: np.ndarray, trace: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and probabilities at every byte: (bytes, words, 2 * hidden + 1), (bytes, words, languages)."""
        ahead = self.forward.run(x, trace and trace[0])
        behind = self.backward.run(x[:, ::-1], trace and trace[1])[::-1]
        states = np.concatenate([ahead, behind, np.ones_like(ahead[:, :, :1])], axis=2)
        logits = states @ self.out
        p = np.exp(logits - logits.max(2, keepdims=True))
        return states, p / p.sum(2, keepdims=True)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions of words ``x`` in languages ``y``, and its gradients."""
        trace: tuple[list, list] = ([], [])
        states, p = self.positions(x, trace)
        words = np.arange(len(y))
        loss = -float(np.log(p[:, words, y] + 1e-12).mean())
        d = p.copy()
        d[:, words, y] -= 1
        d /= d.shape[0] * d.shape[1]
        wanted, hidden = d @ self.out.T, len(self.forward.candidate)
        out = np.einsum("twh,twl->hl", states, d)
        ahead = self.forward.back(x, trace[0], wanted[:, :, :hidden])
        behind = self.backward.back(x[:, ::-1], trace[1], wanted[::-1, :, hidden : 2 * hidden])
        return loss, [*ahead, *behind, out]

    def learn(self, words: list[str], y: np.ndarray, weight: np.ndarray, steps: int = 700, batch: int = 384, rate: float = 0.01) -> None:
        """Adam on batches of equally long word pieces, drawn by ``weight``."""
        rng = np.random.default_rng(1)
        pieces = [(p, label, w) for word, label, w in zip(words, y, weight, strict=True) for p in cut(word)]
        by_size: dict[int, list] = {}
        for piece in pieces:
            by_size.setdefault(len(piece[0]), []).append(piece)
        groups = [
            (np.array([np.frombuffer(p, np.uint8) for p, _, _ in g]), np.array([c for _, c, _ in g]), np.cumsum([w for _, _, w in g]))
            for _, g in sorted(by_size.items())
        ]
        share = np.array([total[-1] for _, _, total in groups])
        parameters = self.parameters()
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
        for step in range(1, steps + 1):
            x, labels, total = groups[rng.choice(len(groups), p=share / share.sum())]
            rows = np.searchsorted(total, rng.random(batch) * total[-1], side="right").clip(max=len(x) - 1)
            _, gradients = self.gradients(x[rows], labels[rows])
            pace = rate * min(1.0, 2 - 2 * step / (steps + 1))
            for p, g, (m, s) in zip(parameters, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def lighten(self) -> None:
        """Single precision is enough for tagging."""
        for layer in (self.forward, self.backward):
            layer.inputs, layer.gates, layer.candidate = (p.astype(np.float32) for p in layer.parameters())
        self.out = self.out.astype(np.float32)

    def remember(self, words: list[str]) -> None:
        """Runs words through the network and keeps the sums of their positions' probabilities."""
        pieces = [(piece, i) for i, word in enumerate(words) for piece in cut(word)]
        pieces.sort(key=lambda p: len(p[0]))
        sizes = np.array([len(p) for p, _ in pieces])
        sums = np.zeros((len(words), len(self.languages)))
        for size in np.unique(sizes):
            first, last = np.searchsorted(sizes, [size, size + 1])
            for start in range(first, last, 2048):
                part = pieces[start : min(last, start + 2048)]
                x = np.frombuffer(b"".join(p for p, _ in part), np.uint8).reshape(len(part), size)
                np.add.at(sums, [i for _, i in part], self.positions(x)[1].sum(0))
        self.known.update(zip(words, range(len(self.sums), len(self.sums) + len(words)), strict=True))
        self.sums = np.concatenate([self.sums, sums])

    def tag(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its pooled probability."""
        counted = [Counter(words_of(t)) for t in texts]
        words = {w for c in counted for w in c}
        if len(self.known) > REMEMBERED:
            self.known, self.sums = {}, self.sums[:0]
        if self.languages and (new := [w for w in words if w not in self.known]):
            self.remember(new)
        answers = []
        for counts in counted:
            if not counts or not self.languages:
                answers.append((UNDETERMINED, 0.0))
                continue
            pooled = np.fromiter(counts.values(), float, len(counts)) @ self.sums[[self.known[w] for w in counts]]
            best = int(pooled.argmax())
            answers.append((self.languages[best], float(pooled[best] / pooled.sum())))
        return answers


def cut(word: str) -> list[bytes]:
    """The UTF-8 bytes of a word in pieces of at most PIECE."""
    data = word.encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS, max_words: int = TRAINING_WORDS) -> ByteTagger:
    """A network fitted to the words of at most ``max_rows`` documents outside the held-out fold.

    Rows without id, text or language are passed over. Of the sampled documents' different words
    ``max_words`` are used, each weighing as the root of its count. Both samples are those with the
    lowest hashes, so reruns agree. Only words reach the driver. Without any row, the network
    knows no language and every text is undetermined.
    """
    known = docs.where(~held_out(F.col("doc_id"), 4) & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    counts = (
        known.join(chosen, known["doc_id"] == chosen["id"], "left_semi")
        .select("lang", F.explode(words("text")).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
        .orderBy(F.xxhash64("lang", "word"), "lang", "word").limit(max_words)
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    network = ByteTagger(languages)
    if len(languages) > 1:
        network.learn(list(counts["word"]), np.searchsorted(languages, counts["lang"]), np.sqrt(counts["n"].to_numpy(float)))
    network.lighten()
    return network


def tagger(spark: SparkSession, network: ByteTagger) -> Callable[[Column | str], Column]:
    """A function from a text column to ``struct<lang, score>``."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("lang string, score double")
    def tag(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        for start in range(0, len(texts), 256):
            found += shared.value.tag(texts[start : start + 256].to_pylist())
        return pa.array([{"lang": lang, "score": score} for lang, score in found], pa.struct({"lang": pa.string(), "score": pa.float64()}))

    return tag


def drop_unidentified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is told with a pooled probability of ``least`` or more.

    Texts without letters go, and such as no language of the corpus explains.
    """
    tag = tagger(docs.sparkSession, train(docs))
    return docs.where(tag("text")["score"] >= least)


def run_language_tags(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them was never trained on."""
    docs = table(spark, root, "documents")
    tag = tagger(spark, train(docs))
    return docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), tag("text").alias("tag")).select(
        "doc_id", "held_out", F.col("tag.lang").alias("lang_pred"), "tag.score"
    )
