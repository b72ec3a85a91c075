"""The text operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse.llm.bloom_language_model import score_texts
from weekpulse.llm.centroid_clusters import cluster_vectors
from weekpulse.llm.common import id_remainder
from weekpulse.llm.decontamination import judge_contamination
from weekpulse.llm.host_quality import apply_host_quality
from weekpulse.llm.language_id import identify_languages
from weekpulse.llm.licence_scan import report_licences
from weekpulse.llm.packing import pack_documents
from weekpulse.llm.repeated_passages import repeated_passages
from weekpulse.llm.secret_ledger import report_secrets
from weekpulse.llm.simhash import near_duplicate_groups
from weekpulse.llm.source_divergence import source_divergence
from weekpulse.llm.text_quality import judge_quality
from weekpulse.llm.toxicity import score_toxicity
from weekpulse.session import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Writing-rule measures of every document and the verdict of its own rules and its host."""
    return apply_host_quality(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, folder))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens found in every document."""
    return report_secrets(_documents(spark, folder), new_run_dir(spark, "secret-ledger"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and whether it is contaminated."""
    return judge_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from two thirds of the labelled documents."""
    return identify_languages(_documents(spark, folder), id_remainder("doc_id", 3) == 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document reads, learned from four fifths of the labelled documents."""
    return score_toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"),
                          id_remainder("doc_id", 5) == 0)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of every document under a model of the documents labelled as good."""
    return judge_quality(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, by the word and word-pair counts of four fifths of the documents."""
    return score_texts(_documents(spark, folder), id_remainder("doc_id", 5) == 1)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(_documents(spark, folder))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence(_documents(spark, folder))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return report_licences(_documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, and how far it lies from its centroid."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
