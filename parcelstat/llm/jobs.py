"""The corpus operators applied to a folder of tables, each with production settings.

Every function takes the session and the folder, reads whole tables and returns one row per
document, page or piece, with keys and figures instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.llm.html_text import page_texts
from parcelstat.llm.jaccard_join import linked_documents
from parcelstat.llm.language_id import fit_languages, predicted_languages
from parcelstat.llm.mixing import mixed_sources
from parcelstat.llm.near_dedup import near_duplicates
from parcelstat.llm.packing import packed, token_pieces
from parcelstat.llm.quality_classifier import NeighbourModel, fit_neighbours, quality_scores
from parcelstat.llm.quality_rules import quality_verdicts
from parcelstat.llm.sampling import in_held_out_quarter
from parcelstat.llm.search import top_documents
from parcelstat.llm.storage import new_folder, stored
from parcelstat.llm.url_filter import judged_addresses
from parcelstat.llm.warc import capture_index, captures, read_records, write_captures


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, for sources weighted 5, 2, 1 in turn."""
    return mixed_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.0, most=3)


def quality_model(spark: SparkSession, data_dir: str) -> NeighbourModel | None:
    """The quality classifier, fitted on labelled documents outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return fit_neighbours(docs, labels.where(~in_held_out_quarter(F.col("id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; predicted is 1 from a score of 0.7."""
    scores = quality_scores(_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scores.select("doc_id", in_held_out_quarter(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    found = predicted_languages(docs, fit_languages(docs.where(~in_held_out_quarter(F.col("doc_id")))))
    return found.select("doc_id", in_held_out_quarter(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles and a similarity of 0.8."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, percent=80)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 2048 tokens."""
    return packed(token_pieces(_table(spark, data_dir, "documents"), tokenizer_file(), window=2048, end_id=1, with_ids=False), window=2048)


LISTED_ADDRESSES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the listed or the mined rules block each page's address."""
    return judged_addresses(_table(spark, data_dir, "pages"), LISTED_ADDRESSES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder, read them back and list the captures."""
    path = new_folder(spark, "warc")
    write_captures(_table(spark, data_dir, "pages"), path, least_bytes=1000)
    return capture_index(stored(captures(read_records(spark, path, with_payload=False)), "captures"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 20."""
    docs = _table(spark, data_dir, "documents")
    return top_documents(docs, docs.where("doc_id % 20 = 0"), k=10)


def linked_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85 per cent, by an exact join."""
    return linked_documents(_table(spark, data_dir, "documents"), shingle=4, percent=85)
