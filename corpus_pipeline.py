"""From raw documents to token shards: the stages that prepare a training corpus, in order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hornero.llm.decontamination import drop_leaks
from hornero.llm.mixing import mix_documents
from hornero.llm.quality import keep_good
from hornero.llm.simhash import keep_one
from hornero.llm.tables import read_table
from hornero.llm.tokens import tokenize_documents
from hornero.session import scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return keep_one(spark, docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mix_documents(spark, docs)


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token sequences in training order."""
    return tokenize_documents(spark, docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("token output", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each reads what the one before wrote."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
