"""Near-duplicate documents by MinHash bands, odd sketches and exact checks.

A document is its set of word shingles.  MinHash bands bring similar sets
together; the same MinHash samples, folded into a bitmap of parities (an odd
sketch), estimate how similar two sets are from the bits in which they differ.
Only pairs that the sketches leave possible are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.forest import Forest
from tramline.operators.components import connected_components
from tramline.plans.storage import checkpoint_root
from tramline.sources.tables import read_table

WORDS = 5
#: 25 bands of 5 samples miss a pair of similarity 0.85 once in two million, and one of 0.8 once in 20,000.
BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: Bytes of text that one comparison task takes from each of its two sides.
BLOCK_BYTES = 6_000_000
BLOCK_ROWS = 1500

_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _rng.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, A to Z in lower case.

    Words are separated by ASCII white space.  With fewer than five words the
    whole sequence is the only shingle; without words there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += mixed(hashes[k:len(words) - size + 1 + k] + PLACES[k]) * PLACES[k]
    return np.unique(mixed(total))


def samples(hashes: np.ndarray) -> np.ndarray:
    """MinHash samples of a set: per factor the least product."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[k:k + 1024, None] * FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(least: np.ndarray) -> bytes:
    """Bitmap in which every sample flips the bit that its value and position name."""
    bits = np.bincount((mixed(least + FACTORS) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def most_differing_bits(similarity: float) -> int:
    """Differing sketch bits that pairs of at least this similarity stay within.

    The expected number for samples that differ by 0.2 more than expected, which
    is over four standard deviations beyond the mean.
    """
    flips = 2 * SAMPLES * min(1.0, 1 - similarity + 0.2)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips))


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document the size and key of its set, its length, bands and sketch."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            hashes = shingles(text)
            if len(hashes):
                least = samples(hashes)
                bands = mixed((least.reshape(BANDS, ROWS) * PLACES).sum(axis=1) + FACTORS[:BANDS]).view(np.int64)
                rows.append((doc, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), len(text), bands,
                             odd_sketch(least)))
            else:
                rows.append((doc, 0, None, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "key", "size", "bands", "sketch"])


def _linked(percent: int):
    """Function that confirms links between the rows of a comparison task and returns a tree of them."""
    limit = most_differing_bits(percent / 100)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "rep"], ignore_index=True)
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        cluster, left, right = (rows[c].to_numpy() for c in ("cluster", "in_left", "in_right"))
        sets: dict[int, np.ndarray] = {}
        forest, found = Forest(len(rows)), []
        ends = np.searchsorted(cluster, cluster, side="right")

        def full(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingles(rows["text"][i])
            return sets[i]

        for i in range(len(rows)):
            others = np.arange(i + 1, ends[i])
            others = others[(left[i] & right[others]) | (right[i] & left[others])]
            bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
            near = others[bits <= limit]
            for j in near[np.argsort(bits[bits <= limit], kind="stable")].tolist():
                if forest.root(i) != forest.root(j):
                    a, b = full(i), full(j)
                    if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                        shared = len(np.intersect1d(a, b, assume_unique=True))
                        if 100 * shared >= percent * (len(a) + len(b) - shared):
                            forest.join(i, j)
                            found.append((rows["rep"][i], rows["rep"][j]))
        return pd.DataFrame(found, columns=["src", "dst"]).astype("int64")

    return links


def near_duplicate_groups(documents: DataFrame, spark: SparkSession, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) that chains of near-duplicate pairs connect.

    Two documents are linked if their shingle sets share at least ``percent`` of
    their union.  Returns doc_id, n_shingles and component_id, the smallest
    doc_id of the group; documents without words stand alone.

    Equal sets are compared once.  Sets that share a band form candidate
    clusters; a large cluster is cut into blocks and every pair of blocks is
    compared in a task of its own, so tasks stay small and no pair is left out.
    A task returns a tree of confirmed links, never all pairs.
    """
    checkpoint_root(spark)
    signed = documents.select("doc_id", "text").mapInPandas(
        _signed, "doc_id long, n_shingles long, key binary, size long, bands array<long>, sketch binary").checkpoint()
    sets = (signed.where(F.col("key").isNotNull())
            .groupBy("key").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    firsts = signed.join(sets.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select(F.col("doc_id").alias("src"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("src").alias("dst"), F.max("src").alias("last")).where("dst < last")
    clusters = connected_components(banded.join(shared, "band").select("src", "dst"), spark)

    members = (clusters.withColumnRenamed("component", "cluster")
               .join(firsts.select(F.col("doc_id").alias("node"), "size", "sketch"), "node").checkpoint())
    blocks = F.greatest(F.ceil(F.sum("size") / BLOCK_BYTES), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS))
    sizes = members.groupBy("cluster").agg(blocks.cast("int").alias("blocks"))
    total = sizes.agg(F.sum("blocks")).first()[0] or 1
    placed = (members.join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(8 * (1 + total // 400))))
                          .otherwise(F.xxhash64("cluster", "lo", "hi")))
              .select("task", "cluster", F.col("node").alias("rep"), "sketch",
                      (F.col("block") == F.col("lo")).alias("in_left"), (F.col("block") == F.col("hi")).alias("in_right")))
    texts = documents.select(F.col("doc_id").alias("rep"), "text")
    links = placed.join(texts, "rep").groupBy("task").applyInPandas(_linked(percent), "src long, dst long")
    groups = connected_components(links, spark)

    rep = F.coalesce("rep", "doc_id")
    return (signed.select("doc_id", "n_shingles", "key")
            .join(sets.where("copies > 1").select("key", "rep"), "key", "left")
            .select("doc_id", "n_shingles", rep.alias("node"))
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, and kept for one of each group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), spark)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
