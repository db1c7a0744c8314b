"""From raw documents to token ids: the steps that clean a training corpus, in order.

``run(spark, data_dir)`` applies all stages to the ``documents`` table of a folder; each
stage is written as Parquet before the next one reads it, so a lost executor costs one
stage at most.  A stage takes ``(spark, docs, data_dir)`` and, but for the last, returns
the columns that it got.

Documents without text pass every stage.  Rows that share a ``doc_id`` are kept or
dropped together as near copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import boilerplate, byte_bpe, decontamination, near_duplicates, toxicity
from skyledger.session import checkpoint_root, run_folder
from skyledger.sources.tables import table_path

#: Least toxicity score of a document that is rejected.
TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by what the ``labels`` table marks."""
    checkpoint_root(spark)
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity.scored(model, F.col("text"), spark) < TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that recur across sources; those with nothing else go."""
    checkpoint_root(spark)
    cleaned = boilerplate.remove_boilerplate(docs, site="source", removed="\0lines")
    cleaned = cleaned.where((F.col("\0lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(F.col("\0lines") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    checkpoint_root(spark)
    found = near_duplicates.near_duplicates(docs, words=5, percent=80)
    return docs.join(found.where("id <> component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")), found="\0found")
    return found.where(F.size("\0found.hits") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level token ids of each document, and whether they decode to its exact text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.round_trip(docs, ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
