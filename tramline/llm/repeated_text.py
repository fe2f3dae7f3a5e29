"""Removal of long byte strings that occur more than once in a corpus.

Windows of a fixed width are shared out by their minimizer, the least hash of a
shorter string inside: equal windows have the same one, so they meet in one task.
There a suffix array over the differing contexts shows which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.suffix_array import repeated_windows
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table

WIDTH = 400
#: Bytes of the strings whose hashes are compared within a window.
GRAM = 100
#: Longer texts are read in parts of at most so many bytes; a position fits in the low bits of a hash.
PART = 1 << 19
#: Bytes of sections that one suffix array covers, about.
LOT_BYTES = 1_000_000
#: Bytes of sections of one minimizer that one task takes; the windows of more are counted by all tasks together.
CROWD_BYTES = 8_000_000
MASK = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of the hash's base and of its inverse."""
    values = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
    raised = lambda x: np.cumprod(np.full(PART + WIDTH + 1, x, np.uint64))
    return values, raised(BASE), raised(pow(BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values, from running minima of blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def shared_out(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Sections of a text: per section its minimizer, a hash of its bytes, its start and its end.

    Every window of the text lies whole in exactly one section, the one of its minimizer.
    """
    values, powers, inverse = _powers()
    for begin in range(0, len(text) - WIDTH + 1, PART):
        raw = np.frombuffer(text, np.uint8, min(len(text) - begin, PART + WIDTH - 1), begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[raw] * powers[:len(raw)])])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(raw) - GRAM + 1])
        at = _least((grams & ~MASK) | np.arange(len(grams), dtype=np.uint64), WIDTH - GRAM + 1) & MASK
        starts = np.flatnonzero(np.diff(at.astype(np.int64), prepend=-1))
        ends = np.append(starts[1:], len(at)) + WIDTH - 1
        content = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        yield grams[at[starts].astype(np.int64)].view(np.int64), content.view(np.int64), starts + begin, ends + begin


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            out = [(np.full(len(g), doc), g, c, s, e) for doc, text in zip(batch["doc_id"][k:k + 500], batch["text"][k:k + 500])
                   for g, c, s, e in shared_out(_raw(text))]
            if out:
                yield pd.DataFrame(dict(zip(["doc_id", "gram", "content", "start", "end"], map(np.concatenate, zip(*out)))))


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted sections of each document."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw = _raw(text)
            yield pd.DataFrame([(w["gram"], w["content"], raw[w["start"]:w["end"]]) for w in wanted],
                               columns=["gram", "content", "bytes"])


def _window_hashes(text: bytes) -> np.ndarray:
    values, powers, inverse = _powers()
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(values[np.frombuffer(text, np.uint8)] * powers[:len(text)]))
    return (sums[WIDTH:] - sums[:-WIDTH]) * inverse[:len(text) - WIDTH + 1]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and place of every window of the wanted sections."""
    for part in _cut_out(batches):
        for gram, content, text in part.itertuples(index=False):
            hashes = _window_hashes(text).view(np.int64)
            yield pd.DataFrame({"gram": gram, "content": content, "at": np.arange(len(hashes)), "hash": hashes})


def _stretches(hit: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that the windows marked in ``hit`` cover."""
    starts = np.flatnonzero(hit)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > WIDTH)
    return [(a, b + WIDTH) for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist())]


def _without_singles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of sections of ``size`` bytes whose windows repeat but for those at ``singles``."""
    for batch in batches:
        out = []
        for gram, content, size, singles in batch[["gram", "content", "size", "singles"]].itertuples(index=False):
            hit = np.ones(size - WIDTH + 1, bool)
            if singles is not None:
                hit[np.asarray(singles, np.int64)] = False
            out += [(gram, content, a, b) for a, b in _stretches(hit)]
        yield pd.DataFrame(out, columns=["gram", "content", "low", "high"]).astype("int64")


def _repeated_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """What ``repeated_windows`` returns, from 64-bit hashes of all windows."""
    hashes = [_window_hashes(text) for text in texts]
    _, where, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    return np.split(counts[where] > 1, np.cumsum([len(h) for h in hashes])[:-1])


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of each section that repeated windows cover, as offsets.

    Sections are sorted in lots that keep those of one minimizer together.  Where
    these alone are too many for a suffix array in memory, as around a passage
    that very many documents share, hashes of the windows decide.
    """
    rows = rows.sort_values("gram", ignore_index=True)
    sizes = rows["bytes"].map(len)
    crowded = sizes.groupby(rows["gram"]).transform("sum") > LOT_BYTES
    lot = (sizes.cumsum() // LOT_BYTES).groupby(rows["gram"]).transform("first")
    out = []
    for (large, _), part in rows.groupby([crowded, lot.where(~crowded, rows["gram"])]):
        texts = part["bytes"].tolist()
        for gram, content, hit in zip(part["gram"], part["content"],
                                      _repeated_hashes(texts) if large else repeated_windows(texts, WIDTH)):
            out += [(gram, content, a, b) for a, b in _stretches(hit)]
    return pd.DataFrame(out, columns=["gram", "content", "low", "high"]).astype("int64")


def _written(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """The rows written to the shared folder as Parquet and read back, which is smaller than a checkpoint."""
    folder = run_dir(spark, "repeated_text")
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def repeated_spans(documents: DataFrame, spark: SparkSession, task_sections: int = 4000) -> DataFrame:
    """Byte spans of the texts of (doc_id, text) that repeated windows cover: doc_id, low and high.

    Spans may overlap.  Sections that only occur in one form are settled by
    counting; the texts of the others are fetched once per form and compared.
    Where the forms of one minimizer are too many for a task, Spark counts the
    hashes of their windows, and those that occur once are taken out.
    """
    sections = _written(documents.select("doc_id", "text").mapInPandas(
        _sections, "doc_id long, gram long, content long, start int, end int"), spark)
    forms = (sections.groupBy("gram", "content")
             .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "end")).alias("first")))
    grams = (forms.groupBy("gram").agg(F.count(F.lit(1)).alias("forms"), F.sum("copies").alias("all"),
                                      F.sum(F.col("first.end") - F.col("first.start")).alias("bytes"))
             .where("all > 1"))
    known = _written(forms.join(grams, "gram").drop("all"), spark)
    several = known.where("forms > 1")
    few, crowded = several.where(F.col("bytes") <= CROWD_BYTES), several.where(F.col("bytes") > CROWD_BYTES)

    def texts(forms: DataFrame) -> DataFrame:
        wanted = (forms.select(F.col("first.doc_id").alias("doc_id"),
                               F.struct("gram", "content", "first.start", "first.end").alias("w"))
                  .groupBy("doc_id").agg(F.collect_list("w").alias("wanted")))
        return documents.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted")

    tasks = 1 + few.count() // task_sections
    single = (texts(few).mapInPandas(_cut_out, "gram long, content long, bytes binary")
              .groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks))).applyInPandas(
                  _repeated, "gram long, content long, low long, high long"))
    if not crowded.isEmpty():
        singles = (texts(crowded).mapInPandas(_windows, "gram long, content long, at int, hash long")
                   .groupBy("gram", "hash").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("content"), F.min("at").alias("at"))
                   .where("n = 1").groupBy("gram", "content").agg(F.collect_list("at").alias("singles")))
        single = single.unionByName(
            crowded.select("gram", "content", (F.col("first.end") - F.col("first.start")).alias("size"))
            .join(singles, ["gram", "content"], "left")
            .mapInPandas(_without_singles, "gram long, content long, low long, high long"))
    whole = known.where("copies > 1").select("gram", "content", F.lit(0).cast("long").alias("low"),
                                             (F.col("first.end") - F.col("first.start")).cast("long").alias("high"))
    return (sections.join(whole.unionByName(single), ["gram", "content"])
            .select("doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))


def merged(spans: list) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def without_repeats():
    """Column function from text and its repeated spans to sizes and a digest of what is left.

    What is left may end inside a character, so it is bytes; ``kept`` holds them.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw, gone = _raw(text), merged(found if found is not None else [])
            edges = [0, *(x for span in gone for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(raw), len(raw) - len(kept), len(gone), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated text: sizes in bytes, removed spans and the SHA-256 of what is left."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = (repeated_spans(documents, spark).groupBy("doc_id")
             .agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    return (documents.join(spans, "doc_id", "left").select("doc_id", without_repeats()("text", "spans").alias("r"))
            .select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256")))
