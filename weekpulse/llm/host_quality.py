"""Quality rules per document and per host.

Every document is measured against a few writing rules.  The failures are
added up per host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior estimated from the data, and a host whose shrunk rate
passes the limit takes all its documents with it: a site that mostly serves
junk is not worth keeping for the few pages that slip through the rules.

Defined results: a null text has no words and fails; a document without a host
is judged by its own rules only; an empty table gives an empty result; repeated
rows are measured and returned once each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import find_words, write_and_read

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rules whose failures count against a host, as SQL over the measures.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "copied_lines": "n_dup_lines > 10 AND 20 * n_dup_lines > n_words",
}
BASE_RULES = ("short", "repetitive")


def count_repeat_words(words: list[str]) -> int:
    """Words that lie in a 3-word window found twice or more in the text, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of one text."""
    text = text or ""
    words = find_words(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines,
            count_repeat_words(words))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure_text(text.as_py()) for text in batch["text"]]
        columns = list(zip(*rows)) if rows else [[] for _ in MEASURES]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], *(pa.array(c, pa.int64()) for c in columns)],
            names=["doc_id", "host", *MEASURES])


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row of measures per document."""
    chosen = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    key = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(_measure, f"doc_id {key}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES))


def beta_prior(hosts: DataFrame, rule: str, strongest: float = 10_000.0) -> tuple[float, float]:
    """The beta prior of a rule's failure rate over hosts, by the method of moments.

    The spread of the hosts' observed rates, less what sampling alone would
    give, is the spread of the true rates.  Hosts that hardly differ give a
    strong prior, at most worth ``strongest`` documents.
    """
    total = hosts.agg(F.sum(rule), F.sum("documents")).first()
    if not total[1]:
        return 1.0, 1.0
    mean = min(max(total[0] / total[1], 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    spread = hosts.agg(F.avg(F.pow(F.col(rule) / F.col("documents") - mean, F.lit(2)) - noise / F.col("documents"))).first()[0]
    strength = min(max(noise / spread - 1, 1.0), strongest) if spread > 0 else strongest
    return mean * strength, (1 - mean) * strength


def judge_hosts(measures: DataFrame, limit: float) -> DataFrame:
    """Per host: documents, the highest shrunk failure rate over the rules, and whether it passes the limit."""
    hosts = write_and_read(
        measures.where("host IS NOT NULL").groupBy("host").agg(
            F.count("*").alias("documents"), *(F.count_if(F.expr(failed)).alias(rule) for rule, failed in RULES.items())),
        "host-failures")
    rates = []
    for rule in RULES:
        failures, passes = beta_prior(hosts, rule)
        rates.append((F.col(rule) + failures) / (F.col("documents") + failures + passes))
    judged = hosts.select("host", F.col("documents").alias("host_documents"), F.greatest(*rates).alias("host_failure_rate"))
    return judged.withColumn("host_rejected", F.col("host_failure_rate") > limit)


def apply_host_quality(docs: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` says that the document itself breaks a base rule; ``kept``
    is false for those and for every document of a host whose shrunk failure
    rate is over ``limit``.
    """
    measures = write_and_read(measure_documents(docs, host), "quality-measures")
    base_failed = F.expr(" OR ".join(f"({RULES[rule]})" for rule in BASE_RULES))
    return (measures.join(judge_hosts(measures, limit), "host", "left")
            .select("doc_id", *MEASURES, base_failed.alias("base_failed"),
                    (~base_failed & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
                    "host", "host_failure_rate"))
