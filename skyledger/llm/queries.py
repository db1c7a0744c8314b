"""Corpus preparation jobs over the tables of one data folder.

Each takes ``(spark, data_dir)``, applies one operator to its whole table and returns
a row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import boilerplate, byte_bpe, decontamination, exact_copies, id_files, language, near_duplicates, secrets, toxicity, vector_graph
from skyledger.session import checkpoint_root, run_folder
from skyledger.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """A fixed, even split of documents into ``divisor`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the training."""
    documents = _read(spark, data_dir, "documents")
    model = language.train(documents.where(_remainder(5) != 0))
    found = documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), language.predicted(model, F.col("text"), spark).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to new files, and account for them from the files."""
    path = run_folder(spark, "token_ids")
    documents = _read(spark, data_dir, "documents")
    id_files.write_ids(documents, path, _tokenizer_file("word_bpe_49k.json"), end_id=1)
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    documents, benchmark = _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")
    found = decontamination.find_items(documents.select("doc_id", "text"), benchmark)
    hit = decontamination.hit_words(F.col("found.hits"))
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), "found.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out of the training."""
    checkpoint_root(spark)
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = toxicity.train(documents.where(_remainder(3) != 1), labels.where(_remainder(3) != 1))
    scores = toxicity.scored(model, F.col("text"), spark)
    return documents.select("doc_id", (_remainder(3) == 1).alias("held_out"), scores.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the bytes that they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(_read(spark, data_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; each document counts as a repository of its source."""
    checkpoint_root(spark)
    found = secrets.find_secrets(_read(spark, data_dir, "documents").select("doc_id", "source", "text"), "doc_id", "source")
    by_form = F.filter("secrets", lambda s: s.kind < secrets.KINDS.index("random"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(secrets.spans_text(by_form), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    checkpoint_root(spark)
    found = near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), words=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    found = exact_copies.exact_copies(_read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("keep").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("id") == F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across sources."""
    checkpoint_root(spark)
    return boilerplate.remove_boilerplate(_read(spark, data_dir, "documents").select("doc_id", "text", "source"), site="source").drop("source")


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    checkpoint_root(spark)
    found = vector_graph.link_vectors(_read(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
