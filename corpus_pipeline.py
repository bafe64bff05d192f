"""From raw documents to packed training sequences, stage by stage.

`STAGES` lists the stages in order. Each takes (spark, docs, folder of tables)
and returns a DataFrame; its result is written as Parquet and read again as the
next stage's documents, so a failed run can resume from the last written
stage. All stages but the last return the columns that they were given.

    spark-submit corpus_pipeline.py /mnt/shared/tables /mnt/shared/sequences
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.decontamination import drop_contaminated
from cartwheel.llm.ngram_join import join_similar
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.quality import fit_quality, quality_score
from cartwheel.llm.toxicity import fit_toxicity, toxicity_score
from cartwheel.session import new_run_dir

TOXIC_FROM = 0.3
POOR_BELOW = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones among them, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not clearly junk to the quality classifiers. The low limit keeps what is merely short or unusual."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model) >= POOR_BELOW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones.

    Documents are told apart by id and text, so different texts under one id
    all count, and so do texts without an id.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = join_similar(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of at most 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. Without labelled documents, none count as toxic or junk."""
    tables_dir, out = tables_dir.rstrip("/"), new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
