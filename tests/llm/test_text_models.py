"""Toxicity, quality and language models on texts that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tramline.llm.language_id import document_languages
from tramline.llm.quality import document_quality
from tramline.llm.toxicity import LexiconAutomaton, Term, ToxicityScorer, document_toxicity

TOXIC = ["blockhead", "numbskull"]  # made up for the tests


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_allows():
    rng = random.Random(1)
    terms = [Term(w, False, 0.9, 0.5) for w in ["abcab", "bacab", "abcabcabc", "cab"]]
    automaton = LexiconAutomaton(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        want = {k: edits(word, t.text) for k, t in enumerate(terms) if edits(word, t.text) <= t.edits}
        assert automaton.find(word) == want


def test_quoted_terms_weigh_less_than_abuse():
    scorer = ToxicityScorer([Term("blockhead", False, 0.95, 0.5)])
    assert scorer.score("what a blockhead") > 0.9
    assert scorer.score("what a blokchead") > 0.4
    assert scorer.score('they called it a "blockhead" in the report') < 0.3
    assert scorer.score("they said you are a blockhead") > 0.9
    assert scorer.score(None) == scorer.score("") == 0.0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents in two invented languages, some toxic, some junk, with odd rows and odd columns."""
    rng = random.Random(2)
    roots = {"xx": ["lorem", "ipsu", "dolo", "sitam"], "yy": ["kratz", "wegen", "schof", "bruck"]}
    docs, labels = [], []
    for i in range(400):
        lang = "xx" if i % 2 else "yy"
        words = [rng.choice(roots[lang]) + rng.choice("aeiou") for _ in range(60)]
        if i % 5 == 0:
            words[7:7] = [rng.choice(TOXIC)] * 2
        if i % 7 == 0:
            words = ["###" if k % 2 else w for k, w in enumerate(words)]
        docs.append((i, " ".join(words), lang, 1))
        labels.append((i, int(i % 7 != 0), int(i % 5 == 0)))
    docs += [(1000, None, "xx", 1), (1001, "", None, None), (1002, "123 ... 456", "yy", 1), (1003, "a" * 50_000, None, 1),
             (1004, "½ ² ①", "xx", 1)]
    labels += [(1000, None, None), (1001, 1, 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, score int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job, label", [(document_toxicity, "toxic"), (document_quality, "quality")])
def test_held_out_labels_are_predicted(spark, corpus, job, label):
    result = job(spark, corpus)
    assert result.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{corpus}/labels.parquet").where(F.col("doc_id") < 400)
    rows = result.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 60
    assert sum(r["predicted"] == r[label] for r in rows) >= 0.97 * len(rows)
    scores = [r["score"] for r in result.collect()]
    assert len(scores) == 405 and all(0 <= s <= 1 for s in scores)


def test_languages_are_predicted(spark, corpus):
    rows = {r["doc_id"]: r for r in document_languages(spark, corpus).collect()}
    assert len(rows) == 405
    assert [rows[i]["lang_pred"] for i in (1000, 1001, 1002, 1004)] == ["und"] * 4
    assert all(rows[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in range(400))


def test_models_accept_empty_tables(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (document_toxicity, document_quality, document_languages):
        assert job(spark, str(tmp_path)).count() == 0
