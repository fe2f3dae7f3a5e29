"""Cleaning a document corpus for training, stage by stage.

Every stage takes the documents that its predecessor kept and the folder of
stored tables.  Its result is written before the next stage reads it, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.bpe import token_ids
from tramline.llm.decontamination import item_indexes, leaked_items
from tramline.llm.near_duplicates import near_duplicate_groups
from tramline.llm.quality import fit_quality, quality_sample, quality_score
from tramline.llm.secret_scan import without_secrets
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at 0.5 or more; empty ones are judged like others."""
    model = fit_quality(quality_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(quality_score(spark, model)("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest key, of every group whose shingles overlap by 80% or more."""
    groups = near_duplicate_groups(docs, spark, percent=80)
    repeated = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_repeated"))
    return docs.join(repeated, F.col("doc_id") == F.col("_repeated"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no test item."""
    for index in item_indexes(read_table(spark, sf_dir, "benchmark")):
        docs = docs.where(F.size(leaked_items(spark.sparkContext, index)("text")) == 0)
    return docs


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, with its length brought up to date."""
    clean = docs.withColumn("text", without_secrets()("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return clean


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and their number."""
    return (docs.select("doc_id", token_ids(spark)("text").alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last one's result."""
    docs, root = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
