"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a word's vector from those of the two words before it, by one
matrix per position, and scores every word by its product with the prediction.
It is trained by noise-contrastive estimation: telling a text's words from words
drawn by frequency, so training never sums over the vocabulary.  Scoring does,
for all contexts of many texts at once, and so gives probabilities that add up
to one.

The network knows the most frequent words.  It gives all others one probability,
which is shared out by their counts in the whole training text.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table

#: Words that the network knows by themselves, and the size of their vectors.
NETWORK_WORDS, DIMENSIONS = 1000, 32
#: Words that make up at least this share of the training text are sent to every task: 500,000 at most.
FREQUENT_SHARE = 2e-6
#: Numbers of the end of a text and of all words that the network does not know.
END, OTHER = 0, 1
#: Tokens taken up at a time, tokens per training step, and noise words per step.
CHUNK, STEP, NOISE = 100_000, 2048, 64
#: Documents of the first training round, which gives all tasks a common start.
FIRST_DOCUMENTS = 2000
#: Rows of the parameters that one task averages.
ROWS = 64
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class LogBilinear:
    """Vectors of words as context and as target, a bias per word, and a matrix per context position."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    positions: np.ndarray

    @staticmethod
    def start(share: np.ndarray) -> LogBilinear:
        """A model that ignores the context and gives every word its ``share``."""
        rng = np.random.default_rng(0)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return LogBilinear(draw(len(share), DIMENSIONS), draw(len(share), DIMENSIONS), np.log(share).astype(np.float32),
                           np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2))

    def rows(self) -> np.ndarray:
        """All parameters as one matrix."""
        return np.vstack([self.context, self.target, self.positions.reshape(-1, DIMENSIONS),
                          np.resize(self.bias, (-(-len(self.bias) // DIMENSIONS), DIMENSIONS))])

    @staticmethod
    def of_rows(rows: np.ndarray, words: int) -> LogBilinear:
        context, target, positions, bias = np.split(rows, [words, 2 * words, 2 * words + 2 * DIMENSIONS])
        return LogBilinear(context, target, bias.reshape(-1)[:words], positions.reshape(2, DIMENSIONS, DIMENSIONS))

    def log10_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Of every token of texts in a row, each closed by END, given the two before it in its text."""
        before = contexts(tokens)
        seen, at = np.unique(before[0] * len(self.bias) + before[1], return_inverse=True)
        last, second = np.divmod(seen, len(self.bias))
        predicted = (self.context @ self.positions[0])[last] + (self.context @ self.positions[1])[second]
        total = np.empty(len(seen), np.float32)
        for k in range(0, len(seen), STEP):
            scores = predicted[k:k + STEP] @ self.target.T + self.bias
            top = scores.max(axis=1, keepdims=True)
            total[k:k + STEP] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        scores = np.einsum("ij,ij->i", predicted[at], self.target[tokens]) + self.bias[tokens]
        return (scores - total[at]) / math.log(10)


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The last and the second last token before each one; END stands before the start of a text."""
    last = np.concatenate([[END], tokens[:-1]])
    second = np.concatenate([[END], last[:-1]])
    return np.stack([last, np.where(last == END, END, second)])


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row of ``rows`` to the row of ``total`` that ``at`` names."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    total[at[starts]] += np.add.reduceat(rows[order], starts)


class Trainer:
    """Noise-contrastive training with step sizes that shrink per parameter as its gradients add up."""

    def __init__(self, model: LogBilinear, share: np.ndarray, rate: float = 0.1, noise_per_word: float = 20.0):
        self.model, self.share, self.rate, self.ratio = model, share, rate, noise_per_word
        self.rng = np.random.default_rng(1)
        self.parts = [model.context, model.target, model.bias, model.positions]
        self.squares = [np.full(p.shape, 1e-6, np.float32) for p in self.parts]
        self.bounds = np.cumsum(share)
        self.offset = np.log(noise_per_word * share).astype(np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        """One pass over texts in a row, in steps of tokens drawn from all of them."""
        before, tokens = contexts(tokens).astype(np.int16), tokens.astype(np.int16)  # short numbers sort fast
        order = self.rng.permutation(len(tokens))
        for k in range(0, len(order), STEP):
            at = order[k:k + STEP]
            self._step(before[:, at], tokens[at])

    def _step(self, before: np.ndarray, words: np.ndarray) -> None:
        m, size = self.model, len(words)
        noise = np.minimum(np.searchsorted(self.bounds, self.rng.random(NOISE)), len(self.share) - 1)
        predicted = (m.context @ m.positions[0])[before[0]] + (m.context @ m.positions[1])[before[1]]
        wanted = m.target[words]
        sigmoid = lambda x: np.tanh(x / 2) / 2 + np.float32(0.5)
        real = 1 - sigmoid(np.einsum("ij,ij->i", predicted, wanted) + (m.bias - self.offset)[words])
        drawn = -sigmoid(predicted @ m.target[noise].T + m.bias[noise] - self.offset[noise]) * np.float32(self.ratio / NOISE)
        slope = real[:, None] * wanted + drawn @ m.target[noise]
        gradients = [np.zeros_like(p) for p in self.parts]
        for w, matrix, change in zip(before, m.positions, gradients[3]):
            slopes = np.zeros_like(m.context)
            _add_rows(slopes, w, slope)
            gradients[0] += slopes @ matrix.T
            change += m.context.T @ slopes
        _add_rows(gradients[1], words, real[:, None] * predicted)
        np.add.at(gradients[1], noise, drawn.T @ predicted)
        gradients[2] += np.bincount(words, real, len(m.bias)) + np.bincount(noise, drawn.sum(axis=0), len(m.bias))
        for part, square, gradient in zip(self.parts, self.squares, gradients):
            gradient /= size
            square += gradient ** 2
            part += self.rate * gradient / np.sqrt(square)


class Vocabulary:
    """Numbers of frequent words: END, OTHER, then words by falling count, of which the network knows the first.

    ``texts`` texts hold ``total`` words, ``distinct`` of them different.
    """

    def __init__(self, words: list[bytes], counts: list[int], texts: int, total: int, distinct: int):
        own = min(len(words), NETWORK_WORDS)
        self.numbers = {b"": END} | {word: i for i, word in enumerate(words, OTHER + 1)}
        self.known, self.texts = own + OTHER + 1, texts
        self.train_tokens = total + texts
        #: What a word's count plus a half is divided by, among all tokens and among those outside the network.
        #: Both leave room for one word that was never seen.
        self.size = self.train_tokens + 0.5 * (distinct + (texts > 0) + 1)
        others = total - sum(counts[:own])
        self.others = others + 0.5 * (distinct - own + 1)
        self.logs = np.log10(np.array([texts, 0, *counts]) + 0.5)
        share = np.array([texts, others, *counts[:own]]) + 0.5
        self.share = share / share.sum()

    def read(self, texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Tokens of texts in a row, their numbers (-1 for rare words), and how many each text has.

        An empty token ends every text.  Case and white space are those of ASCII, as bytes have them.
        """
        tokens, lengths = [], []
        for text in texts:
            words = (text or b"").lower().split()
            tokens += words
            tokens.append(b"")
            lengths.append(len(words) + 1)
        numbers = np.fromiter(map(self.numbers.get, tokens, itertools.repeat(-1)), np.int64, len(tokens))
        return tokens, numbers, np.array(lengths, np.int64)

    def for_network(self, numbers: np.ndarray) -> np.ndarray:
        return np.where((numbers < 0) | (numbers >= self.known), OTHER, numbers)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in a column ``text``; words are counted first and put in lower case then."""
    words = texts.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.translate("word", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, texts: int) -> Vocabulary:
    """The words that make up at least FREQUENT_SHARE of all, whose number that share bounds, and totals over all words."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("n") >= total * FREQUENT_SHARE).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Vocabulary([w.encode() for w in top["word"]], top["n"].tolist(), texts, total, distinct)


def _chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Parts of batches that hold a bounded amount of text, or one longer text."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or b"")
            if size > 6 * CHUNK or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def _trained(texts: DataFrame, spark: SparkSession, vocabulary: Vocabulary, model: LogBilinear) -> LogBilinear:
    """Train in every task over its share of the texts, from the same start, and average by tokens read."""
    shared = spark.sparkContext.broadcast((vocabulary, model.rows()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows = shared.value
        mine = LogBilinear.of_rows(rows.copy(), words.known)
        trainer, seen = Trainer(mine, words.share), 0
        for _, part in _chunks(batches, "text"):
            numbers = words.for_network(words.read(part)[1])
            trainer.learn(numbers)
            seen += len(numbers)
        if seen:
            blocks = [block.tobytes() for block in np.split(mine.rows(), range(ROWS, len(rows), ROWS))]
            yield pa.RecordBatch.from_pydict({"block": [*range(len(blocks))], "seen": [seen] * len(blocks), "rows": blocks})

    def average(parts: pd.DataFrame) -> pd.DataFrame:
        weight = parts["seen"] / parts["seen"].sum()
        rows = sum(w * np.frombuffer(r, np.float32) for w, r in zip(weight, parts["rows"]))
        return pd.DataFrame({"block": parts["block"].iloc[:1], "rows": rows.astype(np.float32).tobytes()})

    found = (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(learn, "block long, seen long, rows binary")
             .groupBy("block").applyInPandas(average, "block long, rows binary").collect())
    if not found:
        return model
    rows = np.frombuffer(b"".join(r["rows"] for r in sorted(found)), np.float32).reshape(-1, DIMENSIONS)
    return LogBilinear.of_rows(rows, vocabulary.known)


def fit(texts: DataFrame, spark: SparkSession, vocabulary: Vocabulary) -> LogBilinear:
    """Train on all texts once, after a first round on about FIRST_DOCUMENTS of them in a single task."""
    model = LogBilinear.start(vocabulary.share)
    if vocabulary.texts > FIRST_DOCUMENTS:
        some = texts.sample(FIRST_DOCUMENTS / vocabulary.texts, seed=0).repartition(1)
        model = _trained(some, spark, vocabulary, model)
    return _trained(texts, spark, vocabulary, model)


def log_probabilities(texts: DataFrame, spark: SparkSession, vocabulary: Vocabulary, model: LogBilinear,
                      counts: DataFrame) -> DataFrame:
    """Score every row of (doc_id, text).

    Returns doc_id, n_tokens, n_known (tokens that the counted texts hold),
    base_score, the sum of the tokens' log10 shares of all counted tokens, each
    count raised by a half, and score, the model's log10 probability of the text.
    NULL texts count as empty: they hold the end of a text alone.

    Rare words are looked up by a join, so no task holds the whole vocabulary.
    """
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        for batch, part in _chunks(batches, "text"):
            tokens, numbers, lengths = words.read(part)
            inputs, rare = words.for_network(numbers), numbers < 0
            logs = np.where(rare, 0, words.logs[numbers])
            model_logs = network.log10_probabilities(inputs) + np.where(inputs == OTHER, logs - math.log10(words.others), 0)
            edges = np.concatenate([[0], np.cumsum(lengths)])
            total = lambda values: pa.array(np.add.reduceat(values, edges[:-1]))
            known = total((~rare & ((numbers != END) | (words.texts > 0))).astype(np.int64))
            places = pa.array(np.concatenate([[0], np.cumsum(rare)])[edges].astype(np.int32))
            found = pa.ListArray.from_arrays(places, pa.array([*itertools.compress(tokens, rare)], pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), known, total(logs), total(model_logs), found],
                ["doc_id", "n_tokens", "known", "logs", "model_logs", "rare"])

    path, kind = run_dir(spark, "language_model"), texts.schema["doc_id"].dataType.simpleString()
    (texts.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(score, f"doc_id {kind}, n_tokens long, known long, logs double, model_logs double, rare array<binary>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scored = spark.read.parquet(path)
    rare = (scored.select("row", F.explode(F.col("rare").cast("array<string>")).alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("logs") + more - F.col("n_tokens") * math.log10(vocabulary.size)).alias("base_score"),
        (F.col("model_logs") + more).alias("score"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole document by a model of four fifths of them.

    Returns doc_id, held_out (whether the model never saw it), n_tokens, n_known,
    train_tokens, and the scores by frequency alone and by the model.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    seen = documents.where(~held_out).select("text")
    path = run_dir(spark, "word_counts")
    word_counts(seen).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary = frequent_words(counts, seen.count())
    scored = log_probabilities(documents, spark, vocabulary, fit(seen, spark, vocabulary), counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
