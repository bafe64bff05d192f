"""Jobs over a folder of text tables: documents, embeddings, pages, benchmark and labels.

Each job takes (spark, folder) and applies one operator of this package to
whole tables. Tokenizer files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, language_model, multi_index, nearest, ngram_join, packing, quality, token_files, toxicity, url_rules, warc
from cartwheel.session import new_run_dir

#: Hosts and paths that the crawl allows or blocks.
URL_RULES = """
VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(count: int) -> Column:
    """Whether a document belongs to the held-out one of `count` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count == 2


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return ngram_join.join_similar(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents, by a checksum of their id, is never trained on."""
    documents, labels, held_out = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(4)
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens, with a checksum per piece."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that the archives hold."""
    manifest = warc.write_warc(_table(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.read_warc(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to plane files and list what the files hold, with a checksum per document."""
    manifest = token_files.write_token_files(_table(spark, tables_dir, "documents"), new_run_dir(spark, "token-ids"), _tokenizer_path())
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES}")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return decontamination.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; a quarter of the labels, by a checksum of the doc_id, is never trained on."""
    documents, labels, held_out = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _fold(4)
    model = quality.fit_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label that are nearly equal (cosine of 0.93 or more), and which one of each to keep."""
    return multi_index.group_near_vectors(_table(spark, tables_dir, "embeddings"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that never saw a seventh of the documents."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), ~_fold(7))
