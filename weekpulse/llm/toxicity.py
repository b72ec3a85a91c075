"""Toxic texts, told by which of two zstandard dictionaries compresses them better.

One dictionary is trained on ordinary text, the other on toxic text.  Toxic text
is mostly made of ordinary words too, so both dictionaries hold the same common
words in the same places, and the toxic one also holds every word that toxic
texts have more often than chance explains.  Each window of a text is compressed with
both; where the toxic dictionary saves bytes, the window reads like toxic text.
A logistic curve, fitted on labelled texts, turns a text's savings into a score.

Defined results: a null or empty text saves nothing and gets the score of such a
text; without labels of both kinds every score is 0; repeated rows are scored
once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # A negative level stores literals as they are, so savings are not blurred by
    # letter statistics; the large hash table remembers every dictionary word.
    settings = zstandard.ZstdCompressionParameters.from_level(
        -1, min_match=5, hash_log=16, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def savings(text: str | None, toxic: bytes, ordinary: bytes) -> tuple[float, float, float]:
    """Bytes the toxic dictionary saves: in the best window, in the mean of the best three, and in the mean window."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    with_toxic, with_ordinary = _compressor(toxic).compress, _compressor(ordinary).compress
    windows = (b" ".join(words[at:at + WINDOW_WORDS]) for at in range(0, len(words), WINDOW_WORDS))
    saved = sorted((len(with_ordinary(w)) - len(with_toxic(w)) for w in windows), reverse=True) or [0]
    return float(saved[0]), sum(saved[:3]) / 3, sum(saved) / len(saved)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_toxic: int, most_ordinary: int) -> tuple[DataFrame, dict[int, int]]:
    """Distinct labelled texts, about so many of each kind, and the number of labels of each kind."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    most = F.when(F.col("toxic") == 1, most_toxic / max(sizes.get(1, 0), 1)).otherwise(most_ordinary / max(sizes.get(0, 0), 1))
    # At most the two bounds of ids, so this side is always small enough to broadcast.
    chosen = F.broadcast(labels.where(chance < most))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").dropDuplicates(["text", "toxic"]), sizes


def train_dictionaries(sample: DataFrame, common_words: int = 3000, least_texts: int = 5) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary from texts with a ``toxic`` label.

    A word is toxic if it occurs in ``least_texts`` toxic texts and in more of them
    than a word spread evenly over all texts would.  The test (Chernoff's bound of
    the binomial tail) is so strict that chance adds less than one word in all.  It
    looks at counts, so with more labels the words of smaller languages pass too.
    """
    texts = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    words = (sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .where("length(word) BETWEEN 1 AND 64").groupBy("word")
             .agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_ordinary"))
             .persist())
    common = words.where("in_ordinary > 0").orderBy(F.desc("in_ordinary"), "word").limit(common_words).collect()
    toxic_share = texts.get(1, 1) / (texts.get(1, 1) + texts.get(0, 1))
    toxic, ordinary = F.col("in_toxic"), F.col("in_ordinary")
    surprise = (toxic * F.log(toxic / ((toxic + ordinary) * toxic_share))
                + F.when(ordinary > 0, ordinary * F.log(ordinary / ((toxic + ordinary) * (1 - toxic_share)))).otherwise(0.0))
    typical = (words.where((toxic >= least_texts) & (toxic > (toxic + ordinary) * toxic_share) & (surprise > float(np.log(max(words.count(), 1)))))
               .orderBy(F.desc("in_toxic"), "word").collect())
    words.unpersist()
    # Later content wins in a dictionary, so the most frequent words come last.
    join = lambda rows: " ".join(["", *(row["word"] for row in reversed(rows)), ""]).encode()
    special, shared = join(typical), join(common)
    return special + shared, bytes(len(special)) + shared


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last one is the constant) by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share - labels) + ridge * weights
        step = np.linalg.solve((inputs * (share * (1 - share))[:, None]).T @ inputs + ridge * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def measure_savings(docs: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """``docs`` with its text replaced by the three ``savings``."""
    shared = docs.sparkSession.sparkContext.broadcast((toxic, ordinary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(savings(text.as_py(), *shared.value) for text in batch["text"]))) or [[]] * 3
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *(pa.array(c, pa.float64()) for c in found)],
                                             names=[*kept, "best", "best_three", "mean"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(measure, f"{kept}, best double, best_three double, mean double")


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column,
                   most_toxic: int = 4000, most_ordinary: int = 16000) -> DataFrame:
    """Learn from the labels of rows that are not ``held_out`` and score the text of all rows."""
    sample, sizes = labelled_sample(docs, labels.where(~held_out), most_toxic, most_ordinary)
    sample = sample.persist()
    scored = docs.select("doc_id", held_out.alias("held_out"), "text")
    dictionaries = train_dictionaries(sample)
    known = measure_savings(sample.select("toxic", "text"), *dictionaries).toPandas()
    sample.unpersist()
    if known["toxic"].nunique() < 2:
        return scored.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    weights = fit_logistic(known[["best", "best_three", "mean"]].to_numpy(), known["toxic"].to_numpy())
    # The sample holds more toxic texts than the corpus; the constant makes up for it.
    seen = known["toxic"].value_counts()
    constant = weights[3] + np.log(sizes[1] / seen[1]) - np.log(sizes[0] / seen[0])
    total = sum((F.col(name) * float(weight) for name, weight in zip(("best", "best_three", "mean"), weights)), F.lit(float(constant)))
    score = 1 / (1 + F.exp(-total))
    return (measure_savings(scored, *dictionaries)
            .select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")))
