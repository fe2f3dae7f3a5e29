"""Language identification by unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a published vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm; a text's is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.labelled import fold, labelled_texts
from tramline.llm.memo import Memo
from tramline.plans.storage import checkpoint_root
from tramline.sources.tables import read_table

#: Runs of letters; longer ones are taken in parts, which keeps products of probabilities in range.
WORD = re.compile(r"[^\W\d_]{1,32}")
LETTER = regex.compile(r"\p{L}")  # Python's own pattern above also takes numerals such as ½
START = "▁"
LONGEST = 12
UNKNOWN = "und"


def default_pieces() -> str:
    """Path of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def letter_pieces(model_file: str) -> frozenset[str]:
    """The vocabulary's lower-case pieces of letters, with their word-start marks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return frozenset(p for p in pieces if p.removeprefix(START).isalpha() and len(p) <= LONGEST)


def cuts(word: str, pieces) -> list[tuple[int, int, str]]:
    """(start, end, piece) of every piece in the word, ordered by end; single letters always count."""
    marked = START + word
    return [(i, j, marked[i:j]) for j in range(1, len(marked) + 1) for i in range(max(0, j - LONGEST), j)
            if j - i == 1 or marked[i:j] in pieces]


@dataclass
class LanguageModel:
    """Languages, the log of their shares, and per piece one probability for each of them."""

    languages: list[str]
    priors: np.ndarray
    chances: dict[str, tuple[float, ...]]
    floor: tuple[float, ...]

    def word(self, word: str) -> np.ndarray:
        """Log probability of the word in each language."""
        found = [(i, j, self.chances.get(piece, self.floor)) for i, j, piece in cuts(word, self.chances)]
        out = []
        for k in range(len(self.languages)):
            forward = [1.0] + [0.0] * (len(word) + 1)
            for i, j, chance in found:
                forward[j] += forward[i] * chance[k]
            out.append(forward[-1])
        return np.log(np.maximum(out, 1e-300))


class LanguageScorer:
    """Predicts languages, keeping the scores of words it has met in one table."""

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        self.model = model
        self.limit = limit
        self._reset()

    def _reset(self) -> None:
        self.table = np.zeros((4096, len(self.model.languages)))
        self.rows = Memo(self._row, self.limit + 1)

    def _row(self, word: str) -> int:
        row = len(self.rows)
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.word(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without letters."""
        words = WORD.findall((text or "").lower())
        if not self.model.languages or not LETTER.search(text or ""):
            return UNKNOWN, 0.0
        total = self.model.priors.copy()
        for k in range(0, len(words), 50_000):
            if len(self.rows) + 50_000 > self.limit:
                self._reset()
            rows = np.fromiter(map(self.rows.__getitem__, words[k:k + 50_000]), np.int64)
            total += self.table[rows].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def learn_languages(sample: DataFrame, pieces: frozenset[str], rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities from a bounded sample of (text, label) rows, the label being a language.

    Words are counted per language; expectation maximisation then shares each
    word's count among its segmentations.  Every round is one pass over the word
    counts, and what reaches the driver is bounded by pieces times languages.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                counts.update((label, w) for w in WORD.findall(text.lower()))
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["label", "word", "n"])

    shares = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    languages = sorted(shares)
    words = (sample.mapInPandas(counted, "label string, word string, n long")
             .groupBy("label", "word").agg(F.sum("n").alias("n")).checkpoint())
    chances: dict[str, dict[str, float]] = {}
    for _ in range(rounds):
        known = chances

        def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                totals: dict[tuple[str, str], float] = defaultdict(float)
                for label, word, n in zip(batch["label"], batch["word"], batch["n"]):
                    of = known.get(label)
                    found = [(i, j, piece, of.get(piece, 1e-7) if of else 1e-3)
                             for i, j, piece in cuts(word, pieces)]
                    forward = [1.0] + [0.0] * (len(word) + 1)
                    for i, j, _, chance in found:
                        forward[j] += forward[i] * chance
                    back = [0.0] * (len(word) + 1) + [1.0]
                    for i, j, _, chance in reversed(found):
                        back[i] += back[j] * chance
                    if forward[-1] > 0:
                        for i, j, piece, chance in found:
                            totals[label, piece] += n * forward[i] * chance * back[j] / forward[-1]
                yield pd.DataFrame([(*k, n) for k, n in totals.items()], columns=["label", "piece", "n"])

        chances = {language: {} for language in languages}
        for r in (words.mapInPandas(expected, "label string, piece string, n double")
                  .groupBy("label", "piece").agg(F.sum("n").alias("n")).toLocalIterator()):
            chances[r["label"]][r["piece"]] = r["n"]
        for of in chances.values():
            total = sum(of.values()) + len(pieces) / 10
            for piece in of:
                of[piece] = (of[piece] + 0.1) / total
            of[""] = 0.1 / total
    floor = tuple(chances[x].get("", 1e-7) for x in languages)
    table = {p: tuple(chances[x].get(p, low) for x, low in zip(languages, floor))
             for p in sorted({p for of in chances.values() for p in of if p})}
    counts = np.array([shares[x] for x in languages], float)
    return LanguageModel(languages, np.log(counts / max(1.0, counts.sum())), table, floor)


def predicted_language(context: SparkContext, model: LanguageModel):
    """Column function from text to (lang_pred, score)."""
    shared = context.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for batch in texts:
            yield pd.DataFrame([scorer.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict


def document_languages(spark: SparkSession, data_dir: str, pieces: str | None = None,
                       max_sample: int = 6000) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score.

    Pieces are weighted on at most ``max_sample`` documents of known language
    outside the held-out fifth of keys; every whole text is then judged.
    """
    documents = read_table(spark, data_dir, "documents")
    known = documents.where(fold(5) != 0).select("doc_id", F.col("lang").alias("label"))
    checkpoint_root(spark)
    model = learn_languages(labelled_texts(documents, known, max_sample), letter_pieces(pieces or default_pieces()))
    return (documents.select("doc_id", (fold(5) == 0).alias("held_out"),
                             predicted_language(spark.sparkContext, model)("text").alias("p"))
            .select("doc_id", "held_out", "p.*"))
