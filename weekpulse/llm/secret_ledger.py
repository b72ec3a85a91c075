"""Secrets in texts, found once per distinct text and kept in a ledger.

Each version of a document is a blob, addressed by the SHA-256 of its text.  The
ledger is a Parquet table with one row per blob and rule version that has been
scanned.  A run scans only blobs the ledger lacks under the current rules, adds
them, and joins the findings back to every document that holds the blob, so
copies and unchanged documents cost a hash, not a scan.

Defined results: a null text counts as empty and has no findings; an empty table
gives an empty result; repeated rows each get their findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))

# Kind, pattern, the group that holds the secret, and its least length.  The
# first three are the base rules; ``RULE_VERSION`` changes with any change here.
RULES = (
    ("assign", re.compile(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("key_block", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 0),
    ("url_login", re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"), 0, 0),
    ("signed_token", re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"), 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = "1"

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob binary, spans {SPANS}, rule_version string"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in code points, by start, then in the order of ``RULES``."""
    found = [(match.start(), order, kind, match.end())
             for order, (kind, pattern, group, least) in enumerate(RULES)
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text.as_py())] for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["blob"], pa.array(spans, kind)], names=["blob", "spans"])


def blob_of(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def read_ledger(docs: DataFrame, ledger: str, rule_version: str) -> DataFrame:
    """The ledger's blobs and spans under one rule version; empty before the first run."""
    spark = docs.sparkSession
    try:
        table = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], LEDGER)
    return table.where(F.col("rule_version") == rule_version).select("blob", "spans")


def scan_unseen(docs: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> None:
    """Scan each blob of ``docs`` that the ledger lacks under ``rule_version`` and append it.

    Texts are grouped by blob before they are shuffled, so a text with many
    copies travels once per task, and the ledger is looked up in place.
    """
    blobs = docs.select(blob_of("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = (blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
              .join(read_ledger(docs, ledger, rule_version), "blob", "left_anti"))
    (unseen.mapInArrow(_scan, f"blob binary, spans {SPANS}")
     .withColumn("rule_version", F.lit(rule_version)).write.mode("append").parquet(ledger))


def secrets_of(docs: DataFrame, ledger: str, columns: list[str], rule_version: str = RULE_VERSION) -> DataFrame:
    """For every row its ``columns`` as the struct ``doc`` and the ``spans`` found in its text; scans what the ledger lacks first.

    Most texts hold no secret, so the findings are written apart: their size is
    then known to the join, which need not shuffle the rows while they are few.
    """
    scan_unseen(docs, ledger, rule_version)
    # Two runs at once may both have added a blob.
    found = write_and_read(read_ledger(docs, ledger, rule_version).where(F.size("spans") > 0).dropDuplicates(["blob"]), "found-secrets")
    return (docs.select(F.struct(*columns).alias("doc"), blob_of("text").alias("blob")).join(found, "blob", "left")
            .select("doc", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def spans_as_text(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def report_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document the number of findings of each base kind, their digest and all spans."""
    found = secrets_of(docs, ledger, ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc.doc_id", *map(count, BASE_KINDS), F.sha2(spans_as_text(base), 256).alias("base_sha256"),
                        spans_as_text("spans").alias("spans"))


def without_spans(text: str, spans: str) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``[SECRET]``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(found: Column, span: Column) -> Column:
        clean = F.substring(text, found.at + 1, span.start - found.at)
        done = F.when(span.start >= found.at, F.concat(found.done, clean, F.lit("[SECRET]"))).otherwise(found.done)
        return F.struct(done.alias("done"), F.greatest(found.at, span.end).alias("at"))

    return F.aggregate(spans, start, replace, lambda found: F.concat(found.done, F.substring(text, found.at + 1, F.length(text))))


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]``; texts without secrets are untouched."""
    masked = F.when(F.size("spans") > 0, without_spans("doc.text", "spans")).otherwise(F.col("doc.text"))
    return secrets_of(docs, ledger, docs.columns).select(
        *((masked if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns))
