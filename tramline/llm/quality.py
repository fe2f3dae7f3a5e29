"""Quality scores of documents from pooled random-indexing vectors and a small network.

Every word of the vocabulary gets a vector that adds up the sparse random index
vectors of the words around it.  A document is the mean and the spread of its
words' vectors.  A two-layer network turns that into a probability, calibrated
by a temperature on documents it was not fitted on.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.labelled import fold, labelled_texts
from tramline.llm.memo import Memo
from tramline.sources.tables import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
DIMENSIONS = 48
WINDOW = 2


def shape(token: str) -> str:
    """The kind of a token, which stands for words outside the vocabulary."""
    if token.isalpha():
        return "<upper>" if token.isupper() and len(token) > 1 else "<title>" if token[0].isupper() else "<lower>"
    return "<number>" if token.isdigit() else "<mixed>" if token[0].isalnum() else "<marks>"


SHAPES = ["<upper>", "<title>", "<lower>", "<number>", "<mixed>", "<marks>"]


class Pooler:
    """Numbers the tokens of a text and pools their vectors."""

    def __init__(self, vocabulary: list[str], vectors: np.ndarray | None = None):
        self.numbers = {t: i for i, t in enumerate(vocabulary)}
        self.vectors = vectors
        self.ids = Memo(self._number, 300_000)

    def _number(self, token: str) -> int:
        found = self.numbers.get(token)
        return self.numbers[shape(token)] if found is None else found

    def tokens(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, TOKEN.findall(text)), np.int32)

    def pool(self, text: str | None) -> np.ndarray:
        """Mean and standard deviation of the text's word vectors, and two measures of repetition.

        These are the share of tokens that also stand two places on, and how far a
        few words make up the text.  All are zero without words.
        """
        words = TOKEN.findall(text or "")
        if not words:
            return np.zeros(2 * self.vectors.shape[1] + 2, np.float32)
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int32)
        again = sum(map(eq, words, words[2:])) / len(words)
        used, counts = np.unique(ids, return_counts=True)
        vectors, weights = self.vectors[used], (counts / len(ids)).astype(np.float32)
        mean = weights @ vectors
        spread = np.sqrt(np.maximum(weights @ vectors ** 2 - mean ** 2, 0))
        return np.concatenate([mean, spread, [again, np.sqrt(weights @ weights)]]).astype(np.float32)


def index_vectors(vocabulary: list[str]) -> np.ndarray:
    """Sparse random vectors, four entries of +1 or -1 each, that depend on the word alone."""
    out = np.zeros((len(vocabulary), DIMENSIONS), np.float32)
    for row, word in zip(out, vocabulary):
        rng = np.random.default_rng(zlib.crc32(word.encode("utf-8", "replace")))
        row[rng.choice(DIMENSIONS, 4, replace=False)] = rng.choice([-1.0, 1.0], 4)
    return out


def learn_vectors(sample: DataFrame, max_words: int = 12_000) -> tuple[list[str], np.ndarray]:
    """Vocabulary and word vectors of a bounded sample of texts.

    The vocabulary is the ``max_words`` tokens found in most texts, and the token
    shapes.  Each of a few tasks adds up the contexts in its share of the sample,
    so what reaches the driver is bounded by the size of the vocabulary.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update(set(TOKEN.findall(text)))
            yield pd.DataFrame({"token": list(counts.keys()), "n": list(counts.values())})

    common = (sample.mapInPandas(counted, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .where("n >= 3").orderBy(F.desc("n"), "token").limit(max_words).collect())
    vocabulary = SHAPES + [r["token"] for r in common if r["token"] not in SHAPES]
    index = index_vectors(vocabulary)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooler, total = Pooler(vocabulary), np.zeros(index.shape, np.float32)
        for batch in batches:
            ids = [pooler.tokens(t) for t in batch["text"]]
            pairs = np.concatenate([np.int64(len(vocabulary)) * i[a:len(i) - b] + i[b:len(i) - a]
                                    for i in ids for a, b in [(0, k) for k in range(1, WINDOW + 1)]
                                    if len(i) > b] or [np.zeros(0, np.int64)])
            found, counts = np.unique(pairs, return_counts=True)
            left, right = np.divmod(found, len(vocabulary))
            for words, near in ((left, right), (right, left)):
                order = np.argsort(words, kind="stable")
                starts = np.flatnonzero(np.diff(words[order], prepend=-1))
                for k in range(0, len(starts), 1000):
                    part = order[starts[k]:starts[k + 1000] if k + 1000 < len(starts) else None]
                    sums = np.add.reduceat(index[near[part]] * counts[part, None], starts[k:k + 1000] - starts[k])
                    total[words[order[starts[k:k + 1000]]]] += sums
        yield pd.DataFrame({"total": [total.tobytes()]})

    vectors = np.zeros(index.shape, np.float32)
    for row in sample.repartition(6).mapInPandas(contexts, "total binary").toLocalIterator():
        vectors += np.frombuffer(row["total"], np.float32).reshape(index.shape)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vocabulary, (vectors + index / 2).astype(np.float32)


@dataclass
class Network:
    """Two layers from pooled vectors to a probability, with a calibration temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh(self._inputs(x) @ self.hidden)
        return np.hstack([inner, np.ones((len(x), 1))]) @ self.output

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.centre) / self.scale, np.ones((len(x), 1))])

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, width: int = 24, epochs: int = 40, seed: int = 1) -> Network:
        """Fit by Adam on four fifths of the rows and calibrate on the others."""
        rng = np.random.default_rng(seed)
        x, y = x.astype(float), y.astype(float)
        net = cls(x.mean(0), x.std(0) + 1e-3, rng.normal(0, 0.1, (x.shape[1] + 1, width)), np.zeros(width + 1))
        order = rng.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        inputs = net._inputs(x)
        steps = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.hidden, net.output)]
        t = 0
        for _ in range(max(epochs, 4000 // max(1, len(used) // 64))):
            rng.shuffle(used)
            for k in range(0, len(used), 64):
                rows, t = used[k:k + 64], t + 1
                inner = np.hstack([np.tanh(inputs[rows] @ net.hidden), np.ones((len(rows), 1))])
                wrong = (1 / (1 + np.exp(-np.clip(inner @ net.output, -50, 50))) - y[rows]) / len(rows)
                back = np.outer(wrong, net.output[:-1]) * (1 - inner[:, :-1] ** 2)
                slopes = (inputs[rows].T @ back + 1e-4 * net.hidden, inner.T @ wrong + 1e-4 * net.output)
                for values, slope, (first, second) in zip((net.hidden, net.output), slopes, steps):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope ** 2 - second)
                    values -= 0.003 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
        if len(held):
            logits, sign = net.logits(x[held]), 2 * y[held] - 1
            net.temperature = min(np.geomspace(0.5, 8, 25),
                                  key=lambda t: np.logaddexp(0, -sign * logits / t).mean())
        return net


@dataclass
class QualityModel:
    """What scoring needs: vocabulary, word vectors and network, or a constant where labels are all alike."""

    vocabulary: list[str]
    vectors: np.ndarray
    network: Network | None
    constant: float = 0.5


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit the model on a bounded sample of (text, label) rows, label 1 being good."""
    vocabulary, vectors = learn_vectors(sample)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooler = Pooler(vocabulary, vectors)
        for batch in batches:
            yield pd.DataFrame({"x": [pooler.pool(t).tobytes() for t in batch["text"]],
                                "y": (batch["label"] > 0).astype("int32")})

    rows = sample.mapInPandas(pooled, "x binary, y int").orderBy("x", "y").collect()
    y = np.array([r["y"] for r in rows])
    if len(set(y.tolist())) < 2:
        return QualityModel(vocabulary, vectors, None, float(y.mean()) if len(y) else 0.5)
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(len(rows), -1)
    return QualityModel(vocabulary, vectors, Network.fit(x, y))


def quality_score(spark: SparkSession, model: QualityModel):
    """Column function from text to the probability of good quality; NULL and empty texts get one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        pooler = Pooler(model.vocabulary, model.vectors)
        for batch in texts:
            if model.network is None or not len(batch):
                yield pd.Series(np.full(len(batch), model.constant))
            else:
                yield pd.Series(model.network.probability(np.stack([pooler.pool(t) for t in batch])))

    return score


def quality_sample(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """Labelled texts to fit on: none from the held-out third of keys, ``max_rows`` at most."""
    labels = labels.where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return labelled_texts(documents, labels, max_rows)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (score >= ``threshold``)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(quality_sample(documents, read_table(spark, data_dir, "labels")))
    return (documents.select("doc_id", (fold(3) == 1).alias("held_out"),
                             quality_score(spark, model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
