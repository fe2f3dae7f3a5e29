"""Folds of a table and bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, key: str = "doc_id") -> Column:
    """Fold number of a row: the CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents.

    ``labels`` holds (doc_id, label); rows with a NULL label or text are left
    out.  When there are more labelled rows than the bound, those with the
    smallest hash of their key are taken, so a rerun takes the same ones.  The
    chosen keys are few by that bound and are broadcast: no text is shuffled.
    """
    chosen = (labels.where(F.col("label").isNotNull())
              .select(F.col("doc_id").alias("_key"), F.col("label").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    return (documents.where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("_key"))
            .select("text", F.col("_label").alias("label")))
