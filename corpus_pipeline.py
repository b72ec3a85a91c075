"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the stage before it kept.  Between stages
the documents are written as Parquet below the session's shared folder, so a
stopped or damaged stage starts again from files.

Rows are judged one by one, also where ids are repeated or missing.  A document
without words is dropped by the quality stage; all other columns pass through
unchanged, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read
from weekpulse.llm.decontamination import judge_contamination
from weekpulse.llm.packing import pack_documents
from weekpulse.llm.secret_ledger import mask_secrets
from weekpulse.llm.simhash import near_duplicate_groups
from weekpulse.llm.text_quality import judge_quality
from weekpulse.session import new_run_dir


def _row_key() -> Column:
    """Id and content as one text, so that rows with the same id, or with none, are judged by what they say."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text", "lang", F.isnull("lang"))))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose row key is not among the doc_id of ``rejected``, which is written first so that its size is known to the join."""
    rejected = write_and_read(rejected.select(F.col("doc_id").alias("rejected_key")), "rejected")
    return docs.join(rejected, _row_key() == rejected["rejected_key"], "left_anti")


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the documents labelled as good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    # The other columns travel in one, so that their names cannot clash; no row has to be found again by a join.
    others = F.struct(*(name for name in docs.columns if name != "text")).alias("others_of_row")
    judged = judge_quality(docs.select("doc_id", "text", "lang", others), good, carried=["text", "others_of_row"])
    return judged.where("kept").select(*(F.col("text") if name == "text" else F.col("others_of_row")[name].alias(name) for name in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: one with the smallest id, or with none if no row has an id."""
    # Whole rows may be repeated, so each gets a number, under a name that no column has; once written, it stays the same.
    number = "row".ljust(1 + max(map(len, docs.columns)), "_")
    rows = write_and_read(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text")).withColumnRenamed("doc_id", number)
    members = write_and_read(groups.select(number, "component_id").join(rows.select(number, "doc_id"), number), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{number}")
    dropped = write_and_read(members.join(kept, number, "left_anti").select(number), "near-duplicates")
    return rows.join(dropped, number, "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, judge_contamination(docs.select(_row_key().alias("doc_id"), "text"), benchmark).where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    masked = mask_secrets(docs, new_run_dir(spark, "secret-ledger"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_readable),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the place of every kept piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, sf_dir), f"after-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
