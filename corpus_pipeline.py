"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import packing, secrets, simhash, templates, toxicity
from marquee.llm.shared import without, written
from marquee.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.7, learned from the labels table."""
    scores = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_copies(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    items = read_table(spark, tables_dir, "benchmark")
    return without(docs, templates.find_benchmark_items(docs, items))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("secrets", redact_secrets),
          ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes what it kept for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
