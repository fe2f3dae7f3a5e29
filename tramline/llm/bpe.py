"""Byte-pair encoding and decoding with a published vocabulary file.

Merges are applied by a priority queue of merge ranks over a doubly linked list
of symbols; a queue entry whose symbols have since changed is skipped.  Decoding
puts the vocabulary strings together.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.memo import Memo
from tramline.sources.tables import read_table

#: White space as the vocabulary's pattern has it: the separators U+001C to U+001F are symbols.
SPACE = r"\t-\r \x85\p{Zs}\p{Zl}\p{Zp}"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
WORD_END = "</w>"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class BytePairCodec:
    """Encodes texts to token ids and back, with a vocabulary of lower-case words ending in ``</w>``.

    Texts are put in NFC and lower case, and white space only separates pieces.
    The names of special tokens are recognised in a text as those tokens.
    """

    def __init__(self, vocabulary: str, memo_pieces: int = 700_000):
        """``vocabulary`` is the text of a tokenizer file in JSON."""
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.markers = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.strings = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for string, i in [*ids.items(), *self.special.items()]:
            self.strings[i] = string
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a << 32) + b: rank for rank, (a, b, _) in enumerate(self.rules)}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + WORD_END] for c in letters]
        self.pieces = Memo(self._piece, memo_pieces)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a piece's symbols, lowest rank first and leftmost among equals.

        A queue entry holds the rank of a merge above the position of its left symbol.
        """
        ranks, rules, n = self.ranks, self.rules, len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = []
        for i in range(n - 1):
            rank = ranks.get((symbols[i] << 32) + symbols[i + 1])
            if rank is not None:
                queue.append((rank << 32) + i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            a, b, made = rules[entry >> 32]
            j = after[i]
            if j < 0 or symbols[i] != a or symbols[j] != b:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                rank = ranks.get((made << 32) + symbols[k])
                if rank is not None:
                    heapq.heappush(queue, (rank << 32) + i)
            h = before[i]
            if h >= 0:
                rank = ranks.get((symbols[h] << 32) + made)
                if rank is not None:
                    heapq.heappush(queue, (rank << 32) + h)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = self.merge([*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]])
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers; none for NULL."""
        found = []
        for part in self.markers.split(text or "") if self.markers else [text or ""]:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.pieces.__getitem__, PIECES.findall(plain))
        return np.frombuffer(b"".join(found), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings of the ids, separated by spaces."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def default_vocabulary() -> str:
    """Path of the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shipped(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _codec(name: str) -> BytePairCodec:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairCodec(file.read())


def token_ids(spark: SparkSession, vocabulary: str | None = None):
    """Column function from text to its token ids, an array of integers; NULL texts give an empty one."""
    name = _shipped(spark, vocabulary or default_vocabulary())

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(name)
        for batch in texts:
            yield pd.Series([codec.encode(text).view(np.int32) for text in batch], dtype=object)

    return encode


def tokenized_digests(spark: SparkSession, vocabulary: str | None = None):
    """Column function from text to (n_tokens, ids_sha256, decoded_sha256), for checks of a whole corpus.

    The digests cover the ids as little-endian 32-bit integers and the decoded
    text in UTF-8, so two tokenizations can be compared without storing either.
    """
    name = _shipped(spark, vocabulary or default_vocabulary())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(name)
        for batch in texts:
            rows = []
            for text in batch:
                ids = codec.encode(text)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every whole document: doc_id, n_tokens and the digests of ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", tokenized_digests(spark, vocabulary)("text").alias("t")).select("doc_id", "t.*")
