"""Text quality by perplexity under a model of trusted text.

Two thirds of all trusted texts, chosen by a hash of the id, train a model of word
pairs; none of them is left out.  Their counts are sharded by hash: each shard is built
in its own task as a Bloom filter of count levels, some ten bits an entry, and a text's
words and pairs are joined with the broadcast shards where the text is read.
Junk - symbol runs, shouting, repeated or listed words - is made of
sequences that trusted text does not have, so its perplexity is high.  A text is
kept unless its perplexity passes the limit of its language, a high quantile of
all trusted texts that did not train the model.  Where these are too few to show
that quantile, the way from the worst of them is bridged as in a normal distribution.

Short texts vary more, so the mean log probability of a text is drawn towards
its language's mean as if the text had ``PRIOR_WORDS`` more words.

Defined results: a text without words is not kept; a text whose language is null
or has no trusted text cannot be judged and is kept, with a null perplexity;
repeated rows are judged once each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpulse.llm.bloom_language_model import SEGMENT_CHARACTERS, count_corpus, join_levels, model_scores, read_levels
from weekpulse.llm.common import write_and_read
from weekpulse.operators.broadcast import broadcast_if_small

PRIOR_WORDS = 50


def _word_scores(docs: DataFrame, training: DataFrame, carried: list[str], broadcast_bytes: int, smoothing: float) -> DataFrame:
    """Per document its n_words and log_sum, the log probability of all its words and its end."""
    segments = 1 + (training.agg(F.sum(F.length("text"))).first()[0] or 0) // SEGMENT_CHARACTERS
    counted = count_corpus(training, segments, lower_case=False)
    tokens = F.aggregate("counts", F.lit(0).cast("long"), lambda so_far, count: so_far + count)
    corpus = write_and_read(counted.select("segment", "filter", F.size("words").alias("distinct"), tokens.alias("tokens")), "trusted-counts")
    total = corpus.agg(F.coalesce(F.sum("tokens") + 0.5 * F.sum("distinct"), F.lit(0.0)) + 0.5).first()[0]
    log_total, kept = math.log10(total), ["doc_id", "lang", *carried]
    texts, sent = join_levels(docs.select(*dict.fromkeys([*kept, "text"]), F.lit(None).cast("binary").alias("levels")),
                              corpus, segments, broadcast_bytes, lower_case=False)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stream, levels in read_levels(batches, sent, lower_case=False):
            sums = math.log(10) * model_scores(stream, levels, log_total, smoothing)
            yield pa.RecordBatch.from_arrays([*(rows[name] for name in kept), pa.array(stream.lengths - 1), pa.array(sums)],
                                             names=[*kept, "n_words", "log_sum"])

    schema = T.StructType([*(docs.schema[name] for name in kept), T.StructField("n_words", T.LongType()), T.StructField("log_sum", T.DoubleType())])
    return write_and_read(texts.mapInArrow(score, schema), "word-scores")


def _trains(doc_id: str = "doc_id") -> Column:
    """Whether a trusted text trains the model; the others show the limit."""
    return F.pmod(F.xxhash64(doc_id, F.lit(2)), F.lit(3)) != 0


def _training_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Two thirds of all trusted texts that have words and a language."""
    return (docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("lang").isNotNull() & _trains()).select("doc_id", "text", "lang")
            .join(broadcast_if_small(trusted), "doc_id", "left_semi"))


def _of_language(values: dict[str, float]) -> Column:
    """The value of a row's language; null if it has none."""
    known = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*known)[F.col("lang")] if known else F.lit(None).cast("double")


def _missing_deviations(texts: int, quantile: float) -> float:
    """How many standard deviations the worst of ``texts`` normal values falls short of the quantile; 0 if they are enough to show it."""
    normal = NormalDist()
    return max(0.0, normal.inv_cdf(quantile) - normal.inv_cdf(texts / (texts + 1)))


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999, carried: list[str] | None = None,
                  broadcast_bytes: int = 256 << 20, smoothing: float = 1000.0) -> DataFrame:
    """Per document its words, perplexity, the limit of its language and whether it is kept.

    ``trusted`` holds the ``doc_id`` of the documents known to be good; ``carried``
    names further columns of ``docs`` that the result keeps.
    """
    carried = carried or []
    trusted = write_and_read(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct(), "trusted-ids")
    scores = _word_scores(docs, _training_texts(docs, trusted), carried, broadcast_bytes, smoothing)

    unseen = scores.where((F.col("n_words") > 0) & F.col("lang").isNotNull() & ~_trains()).join(trusted, "doc_id", "left_semi")
    means = {row["lang"]: row["mean"] for row in unseen.groupBy("lang").agg((F.sum("log_sum") / F.sum("n_words")).alias("mean")).collect()}
    loss = -(F.col("log_sum") + PRIOR_WORDS * _of_language(means)) / (F.col("n_words") + PRIOR_WORDS)
    spread = unseen.groupBy("lang").agg(F.count("*").alias("texts"), F.percentile_approx(loss, quantile, 100_000).alias("least"),
                                        F.stddev_pop(loss).alias("deviation")).collect()
    limits = {row["lang"]: math.exp(row["least"] + _missing_deviations(row["texts"], quantile) * row["deviation"]) for row in spread}
    return (scores.withColumns({"perplexity": F.when(F.col("n_words") > 0, F.exp(loss)), "perplexity_limit": _of_language(limits)})
            .select("doc_id", "lang", "n_words", "perplexity", "perplexity_limit",
                    ((F.col("n_words") > 0) & F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True))).alias("kept"), *carried))
