"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all rows that the one before it kept.
All but the last return the columns of documents. `run` writes the result of every stage to
the shared folder before the next one reads it, so that a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstat.llm import jobs
from parcelstat.llm.mixing import mixed_documents
from parcelstat.llm.near_dedup import distinct_documents
from parcelstat.llm.packing import packed, token_pieces
from parcelstat.llm.quality_classifier import good_documents
from parcelstat.llm.quality_rules import passing_documents
from parcelstat.llm.storage import stored


def drop_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the adaptive thresholds."""
    return passing_documents(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier scores 0.7 or more. It learns from the labels in `data_dir`."""
    return good_documents(docs, jobs.quality_model(spark, data_dir), least=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike to 0.8 or more."""
    return distinct_documents(docs, shingle=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources at weights 5, 2, 1 takes them."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.0, most=3)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece and its place in sequences of 2048."""
    return packed(token_pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
