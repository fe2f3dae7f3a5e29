"""Near-duplicate texts and vectors, and repeated text, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tramline.llm import near_duplicates, repeated_text, vector_duplicates
from tramline.llm.near_duplicates import near_duplicate_groups
from tramline.llm.repeated_text import document_repeats
from tramline.llm.suffix_array import repeated_windows, suffix_order
from tramline.llm.vector_duplicates import similar_vectors
from tramline.operators.components import connected_components


def smallest_reachable(nodes, links):
    above = {n: n for n in nodes}

    def root(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    nodes = list(range(1200))
    random.Random(3).shuffle(nodes)
    links = list(zip(nodes[:1100], nodes[1:1101])) + [(nodes[1150], nodes[1150]), (nodes[1160], nodes[1161])]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "src long, dst long"), spark).collect()}
    want = smallest_reachable(nodes, links)
    assert got == {n: want[n] for n in nodes[:1101] + nodes[1160:1162]}


@pytest.fixture(scope="module")
def documents():
    """Made-up texts with families of edited copies, exact copies, shared passages and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=120))
    docs = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy) + (f"\n{passage} " if family % 3 == 0 else ""))
    docs += [None, "", " \t\n", "One two", "one TWO", "É a b c d", "é a b c d", "For " * 900, "x" * 1500, "yx" + "x" * 700, docs[0]]
    return [(i * 3 % 1009, text) for i, text in enumerate(docs)]


@pytest.mark.parametrize("block_rows", [1500, 7])
def test_near_duplicates_match_brute_force(spark, documents, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    sets = {}
    for i, text in documents:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, key int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(frame, spark).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles the others share 82 and 78.
    docs = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[-82:]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_near_duplicates(spark, frame, "").collect()) == [1, 3]


def test_suffix_order_matches_sorting():
    rng = random.Random(5)
    for _ in range(1500):
        symbols = [rng.randrange(1, rng.choice([3, 6])) for _ in range(rng.randrange(25))] + [0]
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_windows_match_counting():
    rng = random.Random(6)
    for _ in range(1500):
        width, letters = rng.choice([4, 9]), rng.choice([b"ab ", b"a ", b"ab\n  c", b"abc"])
        texts = [bytes(rng.choices(letters, k=rng.randrange(40))) for _ in range(rng.randrange(1, 6))]
        seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
        assert [h.tolist() for h in repeated_windows(texts, width)] == [
            [seen[t[i:i + width]] > 1 for i in range(len(t) - width + 1)] for t in texts]


def test_crowded_sections_give_the_same_stretches(documents, monkeypatch):
    texts = [t.encode() for _, t in documents if t and len(t) >= 400]
    rows = pd.DataFrame({"gram": 1, "content": range(len(texts)), "bytes": texts})
    want = repeated_text._repeated(rows)
    monkeypatch.setattr(repeated_text, "LOT_BYTES", 1000)
    assert len(want) and repeated_text._repeated(rows).equals(want)


def test_no_task_compares_a_crowd_of_sections(spark, documents, monkeypatch):
    frame = spark.createDataFrame(documents, "doc_id long, text string")

    def spans():
        rows = repeated_text.repeated_spans(frame, spark).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("s"))
        return {r["doc_id"]: repeated_text.merged(r["s"]) for r in rows.collect()}

    want, compare = spans(), repeated_text._repeated

    def compare_few(rows):
        assert rows["bytes"].map(len).groupby(rows["gram"]).sum().max() <= 3000
        return compare(rows)

    monkeypatch.setattr(repeated_text, "CROWD_BYTES", 3000, raising=False)
    monkeypatch.setattr(repeated_text, "_repeated", compare_few)
    assert want and spans() == want


def test_repeated_text_matches_counting(spark, documents, tmp_path):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    raw = {i: (t or "").encode() for i, t in documents}
    seen = Counter(t[i:i + 400] for t in raw.values() for i in range(len(t) - 399))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in document_repeats(spark, str(tmp_path)).collect()}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, int)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = 1
        assert got[i] == (len(text), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
    assert len(got) == len(raw)


@pytest.mark.parametrize("task_rows", [2000, 40])
def test_similar_vectors_match_brute_force(spark, monkeypatch, task_rows):
    monkeypatch.setattr(vector_duplicates, "TASK_ROWS", task_rows)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(9, 12))
    rows = [(i * 5 % 1009, [float(x) for x in np.float32(centres[i % 9] + rng.normal(size=12) * rng.choice([0.05, 0.15, 0.3]))])
            for i in range(250)]
    rows.append((2000, rows[3][1]))
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    ids = [i for i, _ in rows]
    want = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close)) if a < b])
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(3000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(frame, spark).collect()}
    assert got == {i: (int(close[k].sum()) - 1, want[i]) for k, i in enumerate(ids)} | {3000 + k: (0, 3000 + k) for k in range(6)}


def test_empty_tables_give_empty_results(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), spark).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), spark).count() == 0
