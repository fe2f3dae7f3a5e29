"""The alignment of two tokenizations against a plain walk over both libraries' tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tramline.llm.bpe import byte_letters
from tramline.llm.token_alignment import aligned_tokens, default_vocabularies, document_alignment
from tramline.sources.tables import read_table

SCHEMA = "doc_id long, text string, links string, n_a int"


def brute_force(rows):
    """doc_id -> the alignment's columns, for pairs (doc_id, text)."""
    path_a, path_b = default_vocabularies()
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(byte_letters())}
    found = {}
    for doc_id, text in rows:
        raw, tokens, ends = (" " + (text or "")).encode(), [], []
        for ids, raws in (
                (x := a.encode(raw.decode(), add_special_tokens=False).ids,
                 [bytes(letters[c] for c in a.id_to_token(i)) for i in x]),
                (y := b.encode(text or ""),
                 [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i in y for p in [b.id_to_piece(i)]])):
            tokens.append(ids if text and b"".join(raws) == raw else None)
            at, places = 0, {}
            for k, r in enumerate(raws):
                at += len(r)
                places[at] = k
            ends.append(places)
        groups, links, i, j = [], [], 0, 0
        if None not in tokens:
            for end in sorted(ends[0].keys() & ends[1].keys()):
                k, m = ends[0][end] + 1, ends[1][end] + 1
                groups.append(",".join(map(str, tokens[0][i:k])) + "|" + ",".join(map(str, tokens[1][j:m])))
                links.append((tokens[0][k - 1], tokens[1][m - 1]))
                i, j = k, m
        sizes = (0, 0) if None in tokens else (len(tokens[0]), len(tokens[1]))
        found[doc_id] = (*sizes, ";".join(groups), links)
    counts = Counter(link for *_, links in found.values() for link in links)
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(n, top.get(y, 0))
    return {k: (n_a, n_b, len(links), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
                hashlib.sha256(groups.encode()).hexdigest() if groups else "") for k, (n_a, n_b, groups, links) in found.items()}


def test_equals_a_plain_walk(spark, tmp_path):
    texts = [None, "", " ", "\n", "The tokens of both models.", "The tokens of both models.", "  two  spaces ", "a▁b", "▁",
             "<|endoftext|> <s> </s> <0x41>", "naïve façade 漢字かな 😀‍", "tab\tand\r\nlines\n\n\n  end", "\x00 nul",
             "nfc é ﬁ", "x" * 30_000, "unbrokenly concatenated wordsandmore " * 3000, "don't WE'LL 12345 ½"]
    rows = [(2 ** 60 + i, t, "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    want = brute_force([r[:2] for r in rows])
    assert got == want
    assert want[2 ** 60 + 7][:2] == (0, 0)  # a space mark inside a text cannot be told from a space


def test_stored_documents(spark, data_root):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/odd", "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, f"{data_root}/odd").collect()}
    assert got == brute_force(rows)


def test_groups_as_text(spark):
    docs = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    row = aligned_tokens(docs, spark, *default_vocabularies()).first()
    ends = [tuple(int(side.split(",")[-1]) for side in group.split("|")) for group in row.groups.split(";")]
    assert row.links == Counter(a << 32 | b for a, b in ends)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).collect() == []
