"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  Its result is
written as Parquet and read again for the next stage, so a lost executor
repeats one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import storage
from claimflow.llm import decontamination, jaccard_join, language_id, packing, queries, secret_scan
from claimflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises."""
    model = language_id.train_language_model(docs.where(~queries.held_out()))
    rejected = language_id.language_column(model, F.col("text"))["rejected"]
    return docs.withColumn("_rejected", rejected).where("not _rejected").drop("_rejected")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    marked = decontamination.mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where("not contaminated").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    folder = storage.new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
