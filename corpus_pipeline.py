"""From raw documents to training data, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.benchmark_overlap import remove_overlap
from lapsewatch.llm.near_duplicates import NearDuplicates
from lapsewatch.llm.quality_rules import measured, verdict
from lapsewatch.llm.secrets import mask_secrets
from lapsewatch.llm.sentencepiece_codec import encode_pieces
from lapsewatch.session import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return verdict(write_table(measured(docs), spark, "pipeline_quality")).filter("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays: five-word shingles, similarity of 80 % or more."""
    return NearDuplicates(width=5, percent=80).distinct_documents(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of the benchmark are cut out of the texts that contain them."""
    return _with_length(remove_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets give way to a mark that names their kind."""
    return _with_length(mask_secrets(docs))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become SentencePiece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", mask_credentials),
    ("SentencePiece encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), spark, f"corpus_pipeline/stage_{number}")
    return docs
