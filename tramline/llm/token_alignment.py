"""Alignment of two tokenizations of the same text, to carry token-level data from one model to another.

A byte-level and a piece vocabulary cut a text at different places.  Where both
have a token end, the tokens before it cover the same bytes and form a group.
Texts are tokenized whole; then shared ends that stand before a space-marked
token of both cut them into short windows of token ids.  The same windows recur
all over a corpus, so their alignments are remembered by their ids.

The two tokens that end a group are linked.  How often a corpus links two ids
tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.bpe import byte_letters
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text aligned at a time, which bounds a task's memory; a longer text is still aligned whole.
SLICE_CHARS = 500_000


class ByteLevelTokens:
    """Ids of a byte-level vocabulary file in JSON, and the bytes of each; special tokens are left out."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes = dict(zip(ranks.values(), ranks))
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]


class PieceTokens:
    """Ids of a sentencepiece model, and the bytes of each, with U+2581 as a space."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = {i: self._bytes(i) for i in range(self.model.get_piece_size())}

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(list(texts), num_threads=1)]


class _Side:
    """The tokens of several texts in a row under one tokenizer."""

    def __init__(self, found: list[np.ndarray], sizes: np.ndarray):
        self.counts = np.array([len(ids) for ids in found], np.int64)
        self.numbers = np.concatenate([np.zeros(0, np.uint32), *found])
        self.edges = np.concatenate([[0], np.cumsum(self.counts)])
        self.offsets = np.concatenate([[0], np.cumsum(sizes[self.numbers])])

    def text_bytes(self) -> np.ndarray:
        return np.diff(self.offsets[self.edges])


class Aligner:
    """Groups and links of texts under two tokenizers, ``a`` for the text after a space and ``b`` for the text alone."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens, memo_windows: int = 150_000):
        self.a, self.b, self.memo_windows = a, b, memo_windows
        self.bytes = [[side.bytes.get(i, b"") for i in range(max(side.bytes) + 1)] for side in (a, b)]
        self.first_b, self.span = map(len, self.bytes)
        self.sizes = [np.array([*map(len, table)]) for table in self.bytes]
        self.marked = [np.array([raw[:1] == b" " for raw in table]) for table in self.bytes]
        #: Every id as text, followed by each of the marks that can stand after it.
        self.names = [f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"]
        self.windows: dict[bytes, tuple[str, bytes] | None] = {}

    def _mixed(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
               last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens of both sides when every group's tokens of side ``a`` stand before those of ``b``.

        ``group_a`` and ``group_b`` number the group of each token; ``last_a`` and
        ``last_b`` are the indices of each group's last tokens.
        """
        return (np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a], np.arange(len(b)) + last_a[group_b] + 1)

    def _learn(self, windows: list[bytes]) -> None:
        """Align windows and remember them: groups as text, each before a semicolon, and links as ``a * span + b``.

        A window whose two sides differ in their bytes is remembered as None.
        """
        ids = np.frombuffer(b"".join(windows), np.int32)
        of_b = ids >= self.first_b
        sides = [ids[~of_b].astype(np.int64), ids[of_b].astype(np.int64) - self.first_b]
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, sides)]
        shared = []
        for mine, others in (ends, ends[::-1]):
            there = np.zeros(max(mine[-1], others[-1]) + 1, bool)
            there[others] = True
            shared.append(there[mine])
        lasts = [*map(np.flatnonzero, shared)]
        at_a, at_b = self._mixed(*sides, *(np.cumsum(hit) - hit for hit in shared), *lasts)
        marks = np.empty(len(ids), np.int64)
        marks[at_a], marks[at_b] = sides[0] * 3 + shared[0], sides[1] * 3 + 2 * shared[1]
        texts = [*map(self.names.__getitem__, marks.tolist())]
        links = (sides[0][lasts[0]] * self.span + sides[1][lasts[1]]).tobytes()
        raw = [[*map(table.__getitem__, side.tolist())] for table, side in zip(self.bytes, sides)]
        same = b"".join(raw[0]) == b"".join(raw[1])
        edges = np.cumsum([0] + [len(w) // 4 for w in windows])
        edges_b = np.concatenate([[0], np.cumsum(of_b)])[edges]
        edges_a = edges - edges_b
        rows = np.stack([edges, edges_a, edges_b, np.searchsorted(lasts[0], edges_a) * 8]).T.tolist()
        for window, (i, a, b, g), (end, end_a, end_b, end_g) in zip(windows, rows, rows[1:]):
            good = same or b"".join(raw[0][a:end_a]) == b"".join(raw[1][b:end_b])
            self.windows[window] = ("".join(texts[i:end]), links[g:end_g]) if good else None

    def _windows(self, a: _Side, b: _Side) -> tuple[list[bytes], np.ndarray]:
        """The ids of each window, and the index of its first token of side ``a``.

        A window begins where space-marked tokens of both sides start at the same
        byte.  Its ids are packed as 32-bit integers, those of ``b`` after those of
        ``a`` and numbered on from them, so that equal windows are equal bytes.
        """
        places = [np.flatnonzero(marked[side.numbers]) for side, marked in zip((a, b), self.marked)]
        starts = [side.offsets[at] for side, at in zip((a, b), places)]
        cuts, groups = [], []
        for side, at, mine, others in zip((a, b), places, starts, starts[::-1]):
            there = np.zeros(side.offsets[-1] + 1, bool)
            there[others] = True
            cuts.append(at[there[mine]])
            first = np.zeros(len(side.numbers), np.int64)
            first[cuts[-1]] = 1
            groups.append(np.cumsum(first) - 1)
        lasts = [np.append(cut[1:], len(side.numbers)) - 1 for cut, side in zip(cuts, (a, b))]
        ids = np.empty(len(a.numbers) + len(b.numbers), np.int32)
        at_a, at_b = self._mixed(a.numbers, b.numbers, *groups, *lasts)
        ids[at_a], ids[at_b] = a.numbers, b.numbers + self.first_b
        packed, edges = ids.tobytes(), (4 * np.append(cuts[0] + cuts[1], len(ids))).tolist()
        return [packed[i:j] for i, j in zip(edges, edges[1:])], cuts[0]

    def align(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Align texts; returns n_a, n_b and groups per text, then (text, a, b) of every distinct link and their counts.

        Nothing is found in texts that are NULL or empty, or whose tokens do not give the text back.
        """
        n_a, n_b, groups = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [""] * len(texts)
        places = np.array([k for k, text in enumerate(texts) if text], np.int64)
        found_a = self.a.encode([" " + texts[k] for k in places])
        found_b = self.b.encode([texts[k] for k in places])
        a, b = _Side(found_a, self.sizes[0]), _Side(found_b, self.sizes[1])
        equal = np.flatnonzero(a.text_bytes() == b.text_bytes())
        if len(equal) < len(places):  # texts of other lengths would shift those after them
            places = places[equal]
            a = _Side([found_a[k] for k in equal], self.sizes[0])
            b = _Side([found_b[k] for k in equal], self.sizes[1])
        links, owners = [], []
        if len(places):
            keys, firsts = self._windows(a, b)
            new = set(keys) - self.windows.keys()
            if len(new) + len(self.windows) > self.memo_windows:
                self.windows.clear()
                new = set(keys)
            if new:
                self._learn([*new])
            windows = [*map(self.windows.__getitem__, keys)]
            # every text starts with a space-marked token on both sides, so no window spans two texts
            edges = np.searchsorted(firsts, a.edges).tolist()
            for at, (k, start, end) in enumerate(zip(places.tolist(), edges, edges[1:])):
                mine = windows[start:end]
                if None in mine:
                    continue
                n_a[k], n_b[k] = a.counts[at], b.counts[at]
                groups[k] = "".join([g for g, _ in mine])[:-1]
                links.append(b"".join([found for _, found in mine]))
                owners.append((k, len(links[-1]) // 8))
        owner = np.repeat(*np.array(owners, np.int64).reshape(-1, 2).T)
        width = self.span * self.first_b
        distinct, times = np.unique(owner * width + np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return n_a, n_b, groups, np.stack([distinct // width, distinct % width // self.span, distinct % self.span]), times


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def aligned_tokens(documents: DataFrame, spark: SparkSession, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every document's two tokenizations, one row per row of (doc_id, text).

    ``byte_level`` and ``pieces`` are the paths of a byte-level vocabulary in JSON
    and of a sentencepiece model.  Returns doc_id, n_a, n_b, groups (text such as
    ``a1,a2|b1;a3|b2,b3``) and links, a map from ``a << 32 | b`` to the number of
    times that the document links the two ids.  Texts without an alignment have
    zeros, '' and an empty map.
    """
    for path in (byte_level, pieces):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_level, pieces)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(SparkFiles.get(names[0])), PieceTokens(SparkFiles.get(names[1])))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in _slices(texts):
                n_a, n_b, groups, (owner, a, b), times = aligner.align(texts[start:end])
                offsets = np.searchsorted(owner, np.arange(end - start + 1)).astype(np.int32)
                links = pa.MapArray.from_arrays(pa.array(offsets), pa.array(a << 32 | b), pa.array(times.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(n_a), pa.array(n_b), pa.array(groups), links],
                    ["doc_id", "n_a", "n_b", "groups", "links"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, groups string, links map<long,int>")


def link_counts(links: DataFrame) -> DataFrame:
    """How often a corpus holds each link, and whether no other link of its ``b`` id is more frequent.

    Of two linked tokens one ends with the other's bytes, as both end together.
    So there are at most as many links as the two vocabularies have bytes,
    whatever the size of the corpus.
    """
    counts = links.select(F.explode("links").alias("link", "times")).groupBy("link").agg(F.sum("times").alias("n"))
    id_b = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(id_b.alias("b")).agg(F.max("n").alias("highest"))
    return counts.join(highest, id_b == F.col("b")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def with_support(aligned: DataFrame, spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Replace the links of every row by figures, given the ``link_counts`` of a corpus.

    n_links counts a document's links, n_best those that are the most frequent of
    their ``b`` id, and count_sum adds up the counts of all.  The table of counts
    reaches every task, being bounded by the size of the vocabularies.
    """
    table = counts.orderBy("link").toPandas()
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("link", "n", "best")))
    figures = ["n_links", "n_best", "count_sum"]
    others = [f for f in aligned.schema if f.name != "links"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            links = batch.column("links")
            times, at = links.items.to_numpy().astype(np.int64), np.searchsorted(known, links.keys.to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[links.offsets.to_numpy()])
                    for x in (times, times * best[at], times * n[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *map(pa.array, sums)],
                                             [*(f.name for f in others), *figures])

    columns = [f"{f.name} {f.dataType.simpleString()}" for f in others] + [f"{name} long" for name in figures]
    return aligned.mapInArrow(weigh, ", ".join(columns))


def default_vocabularies() -> tuple[str, str]:
    """Paths of the byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def document_alignment(spark: SparkSession, data_dir: str, vocabularies: tuple[str, str] | None = None) -> DataFrame:
    """Align both tokenizations of every whole document, and weigh its links by the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the most
    frequent of their piece), count_sum (the corpus-wide counts of its links) and
    the digest of its groups.  Alignments are written once and read twice, for
    the counts and for the result.
    """
    path = run_dir(spark, "token_alignment")
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), spark, *(vocabularies or default_vocabularies()))
    (aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
     .drop("groups").write.parquet(path))
    stored = spark.read.parquet(path)
    return with_support(stored, spark, link_counts(stored)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
