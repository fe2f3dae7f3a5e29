"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word stems that labelled documents show to be
toxic.  Texts are matched by a Levenshtein automaton intersected with the
lexicon's trie, so a term is found within one or two edits.  The words around
each hit then separate abuse from quotation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.labelled import fold, labelled_texts
from tramline.llm.memo import Memo
from tramline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
#: Words that report speech or name a word, by which a term is mentioned rather than used.
REPORTING = frozenset("said says wrote called quoted term word dit écrit appelé mot "
                      "sagte schrieb nannte wort dijo escribió llamó palabra".split())
#: Second-person words, by which a term is aimed at the reader.
ADDRESSING = frozenset("you your youre vous toi votre dich dein euch usted ustedes tú".split())
QUOTES = "\"“”„«»"


@dataclass(frozen=True)
class Term:
    """A toxic word, or with ``stem`` the start of toxic words; weights are chances that a document is toxic."""

    text: str
    stem: bool
    weight: float
    near_weight: float = 0.0

    @property
    def edits(self) -> int:
        """Edits within which the term is still recognised."""
        return 0 if len(self.text) < 5 or not self.near_weight else 1 if len(self.text) < 9 else 2


class LexiconAutomaton:
    """Deterministic automaton of all words within the allowed edits of any term.

    A state is a set of (trie node, edits so far).  States and transitions are
    made when a text first needs them and then reused, so reading a word costs
    one lookup per letter and stops at the first letter that fits no term.
    """

    MAX_STATES = 200_000

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.reach = [0]
        for k, term in enumerate(terms):
            node = 0
            self.reach[0] = max(self.reach[0], term.edits)
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], term.edits)
            self.ends[node].append(k)
        self._reset()

    def _reset(self) -> None:
        self.states: list[dict[int, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.words: list[tuple] = []
        self.stems: list[tuple] = []
        self._number({0: 0})

    def _number(self, state: dict[int, int]) -> int:
        """The state's number, after adding what skipping letters of a term reaches; -1 if none fits."""
        todo = list(state)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = state[node] + 1
                if edits <= self.reach[child] and edits < state.get(child, 99):
                    state[child] = edits
                    todo.append(child)
        if not state:
            return -1
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            found = [(k, edits) for node, edits in state.items() for k in self.ends[node]
                     if edits <= self.terms[k].edits]
            self.words.append(tuple(x for x in found if not self.terms[x[0]].stem))
            self.stems.append(tuple(x for x in found if self.terms[x[0]].stem))
        return self.numbers[key]

    def _move(self, number: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[number].items():
            for read, child in self.children[node].items():
                cost = edits + (read != letter)
                if cost <= self.reach[child]:
                    after[child] = min(cost, after.get(child, 99))
            if edits + 1 <= self.reach[node]:
                after[node] = min(edits + 1, after.get(node, 99))
        self.moves[number][letter] = target = self._number(after)
        return target

    def find(self, word: str) -> dict[int, int]:
        """Terms that the word fits, with their edits."""
        if len(self.states) > self.MAX_STATES:
            self._reset()
        state, found = 0, []
        for letter in word:
            target = self.moves[state].get(letter)
            state = self._move(state, letter) if target is None else target
            if state < 0:
                break
            found += self.stems[state]
        else:
            found += self.words[state]
        out: dict[int, int] = {}
        for k, edits in found:
            out[k] = min(edits, out.get(k, 99))
        return out


def context_factor(text: str, start: int, end: int) -> float:
    """How far a term at [start, end) is used as abuse: 1, or less where it is only quoted.

    A term counts as quoted between quotation marks or shortly after a word that
    reports speech, unless words around it address the reader.
    """
    before, after = text[max(0, start - 60):start], text[end:end + 60]
    words = WORD.findall(before.lower())[-6:]
    marked = any(q in before[-25:] for q in QUOTES) and any(q in after[:25] for q in QUOTES)
    if not marked and not REPORTING.intersection(words):
        return 1.0
    return 1.0 if ADDRESSING.intersection(words + WORD.findall(after.lower())[:6]) else 0.25


class ToxicityScorer:
    """Scores texts by the chance that at least one of the terms found makes them toxic."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.found = Memo(LexiconAutomaton(terms).find, limit=200_000)

    def hits(self, text: str) -> dict[str, dict[int, int]]:
        """The text's distinct words that fit a term, each with the terms and their edits."""
        found = self.found
        return {word: hit for word in set(WORD.findall(text.lower())) if (hit := found[word])}

    def score(self, text: str | None) -> float:
        hits = self.hits(text) if text else {}
        if not hits:
            return 0.0
        clean, best = 1.0, {}
        for at in WORD.finditer(text):
            for k, edits in hits.get(at[0].lower(), {}).items():
                term = self.terms[k]
                weight = term.near_weight if edits else term.weight
                if weight > best.get(k, 0.0):
                    best[k] = max(best.get(k, 0.0), weight * context_factor(text, *at.span()))
        for weight in best.values():
            clean *= 1.0 - weight
        return 1.0 - clean


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each word and stem (written with a final ``*``), by label, added up per batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"]):
            words = set(WORD.findall(text.lower()))
            counts[int(label > 0)].update(
                words.union(w[:n] + "*" for w in words for n in STEM_LENGTHS if n < len(w)))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms],
                            "toxic": [counts[1][t] for t in terms]})


def _general_terms(found: dict[str, tuple[int, float]]) -> dict[str, tuple[int, float]]:
    """Leave one of the terms that cover the same words.

    A stem goes if a longer term covers nearly all of its documents, and a longer
    term goes if a stem covers clearly more.
    """
    kept = {}
    for term, (n, weight) in sorted(found.items(), key=lambda x: (len(x[0].rstrip("*")), x[0])):
        body = term.rstrip("*")
        if term.endswith("*") and any(o != term and o.startswith(body) and m >= 0.9 * n
                                      and len(o.rstrip("*")) >= len(body) and not (o == body)
                                      for o, (m, _) in found.items()):
            continue
        if any(body.startswith(o[:-1]) and o != term for o in kept if o.endswith("*")):
            continue
        kept[term] = (n, weight)
    return kept


def learn_terms(sample: DataFrame, max_terms: int = 2000, min_weight: float = 0.8,
                min_evidence: float = 14.0) -> list[Term]:
    """Learn the lexicon from a bounded sample of (text, label) rows, label 1 being toxic.

    A word or stem enters if documents that hold it are toxic with a chance of at
    least ``min_weight`` and the log-likelihood gain over the base rate reaches
    ``min_evidence``, which chance does not reach even over a million terms.  At
    most ``max_terms`` terms come to the driver.  The weight of a near match is
    learned too, from documents that hold no exact term: spellings that clean
    documents use are no misspellings.  Without toxic or without clean rows the
    lexicon is empty.
    """
    sizes = {int(r[0]): r[1] for r in sample.groupBy((F.col("label") > 0).cast("int")).count().collect()}
    if len(sizes) < 2:
        return []
    base = sizes[1] / (sizes[0] + sizes[1])
    weight = (F.col("toxic") + base) / (F.col("toxic") + F.col("clean") + 1)
    gain = (F.col("toxic") * F.log(weight / base) + F.col("clean") * F.log((1 - weight) / (1 - base)))
    rows = (sample.mapInPandas(_term_counts, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("weight", weight).withColumn("gain", gain)
            .where((F.col("weight") >= min_weight) & (F.col("gain") >= min_evidence))
            .orderBy(F.desc("gain"), "term").limit(max_terms).collect())
    found = _general_terms({r["term"]: (r["toxic"], r["weight"]) for r in rows})
    terms = [Term(t.rstrip("*"), t.endswith("*"), w, near_weight=0.5) for t, (_, w) in found.items()]

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(terms)
        for batch in batches:
            out = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                hits = list(scorer.hits(text).values())
                if all(edits for found in hits for edits in found.values()):
                    out.update({(k, int(label > 0)) for found in hits for k in found})
            yield pd.DataFrame([(k, label, n) for (k, label), n in out.items()],
                               columns=["term", "label", "n"])

    counts = Counter()
    for r in (sample.mapInPandas(near, "term int, label int, n long")
              .groupBy("term", "label").agg(F.sum("n").alias("n")).collect()):
        counts[r["term"], r["label"]] = r["n"]
    out = []
    for k, t in enumerate(terms):
        chance = (counts[k, 1] + 1) / (counts[k, 0] + counts[k, 1] + 2)
        out.append(Term(t.text, t.stem, t.weight, t.weight * chance if chance >= 0.4 else 0.0))
    return out


def toxicity_score(terms: list[Term]):
    """Column function from text to a toxicity score in [0, 1]; NULL and empty texts score 0."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(terms)
        for batch in texts:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return score


def document_toxicity(spark: SparkSession, data_dir: str, max_sample: int = 20_000,
                      threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (score >= ``threshold``).

    Terms are learned from at most ``max_sample`` labelled documents outside the
    held-out quarter of keys; every whole text is scored.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold(4) != 2)
    terms = learn_terms(labelled_texts(documents, labels.select("doc_id", F.col("toxic").alias("label")),
                                       max_sample))
    return (documents.select("doc_id", (fold(4) == 2).alias("held_out"),
                             toxicity_score(terms)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
