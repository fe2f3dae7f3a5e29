"""Counts and frequency scores against a plain recount; model scores as probabilities and on held-out text."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tramline.llm import language_model as lm

SCHEMA = "doc_id long, text string, word string, n long"
END = object()


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lower), END]


def _held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def brute_force(rows):
    """doc_id -> held_out, n_tokens, n_known, train_tokens and base_score."""
    counts = Counter(t for doc_id, text, *_ in rows if not _held_out(doc_id) for t in _tokens(text))
    total = sum(counts.values())
    share = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    return {doc_id: (_held_out(doc_id), len(_tokens(text)), sum(counts[t] > 0 for t in _tokens(text)), total,
                     sum(map(share, _tokens(text)))) for doc_id, text, *_ in rows}


def _check(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in lm.document_log_probabilities(spark, str(tmp_path)).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    for doc_id, row in want.items():
        assert got[doc_id][:4] == row[:4]
        assert got[doc_id][4] == pytest.approx(row[4])
    return got


@pytest.mark.parametrize("share", [lm.FREQUENT_SHARE, 0.01])
def test_frequencies_equal_a_recount(spark, tmp_path, monkeypatch, share):
    # with the larger share most words are rare, and are looked up by the join
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    rng = np.random.default_rng(5)
    words = ["the", "The", "É", "é", "a\x1fb", "x\xa0y", "ǅ", "end.", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \t\r\n", "unseen " * 5000, "same text", "same text",
             *(" ".join(words[int(300 * u ** 3)] for u in rng.random(40)) for _ in range(120))]
    got = _check(spark, tmp_path, [(2 ** 60 + i, t, "clash", 1) for i, t in enumerate(texts)])
    assert all(math.isfinite(r[5]) and r[5] <= 0 for r in got.values())


def test_probabilities_of_all_words_add_up_to_one():
    words = [b"a", b"b", b"c"]
    vocabulary = lm.Vocabulary(words, [50, 30, 20], 10, 100, 3)
    model = lm.LogBilinear.start(vocabulary.share)
    tokens = vocabulary.for_network(vocabulary.read([b"a b a b c a b"] * 500)[1])
    lm.Trainer(model, vocabulary.share).learn(tokens)
    for a, b in itertools.product(range(len(vocabulary.share)), repeat=2):
        total = sum(10 ** model.log10_probabilities(np.array([a, b, w]))[2] for w in range(len(vocabulary.share)))
        assert total == pytest.approx(1, abs=1e-4)


def test_context_tells_more_than_frequency(spark, tmp_path):
    rng = np.random.default_rng(7)
    follow = {w: [f"{w}{c}" for c in "xyz"] for w in "abcdefgh"}  # made-up pairs: a word tells what comes next
    rows = []
    for i in range(800):
        text = []
        for w in rng.choice([*follow], 60):
            text += [w, rng.choice(follow[w])]
        rows.append((i, " ".join(text), "", 0))
    got = _check(spark, tmp_path, rows)
    gain = [r[5] - r[4] for r in got.values() if r[0]]
    assert np.mean(gain) > 15 and min(gain) > 0


@pytest.mark.parametrize("rows", [[], [(i, "only held out", "", 0) for i in range(40) if _held_out(i)]])
def test_nothing_to_learn_from(spark, tmp_path, rows):
    got = _check(spark, tmp_path, rows)
    assert all(math.isfinite(r[5]) for r in got.values())
