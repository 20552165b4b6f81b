"""Clean a document table and turn it into tokens, in five stages.

Each stage takes the documents that the one before kept, and its result is written as Parquet and
read again, so a failed run can be followed stage by stage and no plan grows with the pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm import bpe, overlap, personal, quality, simhash
from mediaflow.session import new_run_dir
from mediaflow.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that resemble labelled documents of low quality."""
    return quality.drop_low_quality(docs, quality.learned_model(spark, sf_dir, docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return overlap.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    redacted = docs.withColumn("text", personal.redact(F.col("text"), personal.train_field()))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoded = bpe.encode_and_decode(docs, bpe.read_ranks())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes to the session's shared folder."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
