"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.llm.blocks import through_table
from movewise.llm.decontamination import drop_leaks
from movewise.llm.line_templates import drop_template_lines
from movewise.llm.piece_sampling import encode_documents
from movewise.llm.quality_rules import keep_good_texts
from movewise.llm.shingle_join import keep_one_of_each


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return keep_good_texts(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines from the texts, and count their characters anew."""
    return drop_template_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark table."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", good_texts),
    ("template_lines", clean_lines),
    ("near_duplicates", single_documents),
    ("benchmark_leaks", clean_of_benchmarks),
    ("sampled_pieces", training_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document of ``sf_dir`` that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = through_table(stage(spark, docs, sf_dir))
    return docs
