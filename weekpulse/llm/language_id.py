"""Language identification by character language models.

For each language an interpolated Kneser-Ney model of letter sequences is
trained on a bounded sample of labelled texts (``docs_per_language``, chosen by
a hash of the id).  The models are stored together: per order one sorted array of
sequence hashes with a column of log probabilities for each language.  A text
gets the language with the lowest cross-entropy per character.  A cross-entropy
above what nearly all texts of that language show marks the text as ``rejected``.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
so is every text if nothing could be learned; repeated rows are judged once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.kneser_ney import ESTIMATES, BackoffModels, estimate

ORDER = 4
UNKNOWN = "und"
CHUNK = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as code points, every run of other characters as one blank, with blanks around."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([np.full(ORDER - 1, 32), codes[keep], [32]]).astype(np.uint64)


class CharacterModels(BackoffModels):
    """One model of letter sequences per language."""

    def cross_entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character under each language, and the number of characters scored (0 without letters)."""
        total, scored = np.zeros(len(self.names)), 0
        for start in range(0, len(text), CHUNK):
            codes = letter_codes(text[start:start + CHUNK])
            if (codes != 32).any():
                found = self.log_probabilities(codes)
                total += found.sum(axis=0, dtype=float)
                scored += len(found)
        return -total / max(scored, 1), scored


def sample_by_language(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """About ``docs_per_language`` rows of each language, chosen by a hash of the id."""
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("rows") < docs_per_language)


def train_models(labelled: DataFrame, docs_per_language: int = 300) -> tuple[CharacterModels, np.ndarray] | None:
    """Models and rejection limits learned from rows with text and lang; None if there are no such rows.

    Each language trains in its own task.  Four fifths of the sample train; the
    rest sets the limit, a little above the highest cross-entropy seen there.
    """
    def train(language: pd.DataFrame) -> pd.DataFrame:
        return estimate(list(map(letter_codes, language["text"])), ORDER).assign(lang=language["lang"].iloc[0])

    sample = (sample_by_language(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"),
                                 docs_per_language)
              .withColumn("checks", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0).persist())
    rows = sample.where(~F.col("checks")).groupBy("lang").applyInPandas(
        train, f"{ESTIMATES}, lang string").toPandas()
    if rows.empty:
        return None
    models = CharacterModels({name: table for name, table in rows.groupby("lang")}, ORDER)
    limits = np.full(len(models.names), np.inf)
    checked = (predict(sample.where("checks"), models, limits).where("lang = lang_pred")
               .groupBy("lang").agg(F.max("cross_entropy").alias("highest")).collect())
    for row in checked:
        limits[models.names.index(row["lang"])] = 1.1 * row["highest"]
    sample.unpersist()
    return models, limits


def predict(docs: DataFrame, models: CharacterModels | None, limits: np.ndarray | None) -> DataFrame:
    """``docs`` without its text, with lang_pred, score, cross_entropy and rejected.

    The score is the language's share of the likelihood among all languages for
    50 characters of this text, so long texts do not all come out as certain.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, limits))

    def judge(text: str | None) -> tuple[str, float, float | None, bool]:
        models, limits = shared.value
        entropy, scored = models.cross_entropy(text) if models and text else (None, 0)
        if not scored:
            return UNKNOWN, 0.0, None, True
        best = int(entropy.argmin())
        share = 1 / np.exp(min(scored, 50) * (entropy[best] - entropy)).sum()
        return models.names[best], float(share), float(entropy[best]), bool(entropy[best] > limits[best])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(judge(text.as_py()) for text in batch["text"]))) or [[]] * 4
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept),
                 *(pa.array(c, t) for c, t in zip(found, (pa.string(), pa.float64(), pa.float64(), pa.bool_())))],
                names=[*kept, "lang_pred", "score", "cross_entropy", "rejected"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(score, f"{kept}, lang_pred string, score double, cross_entropy double, rejected boolean")


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labelled rows that are not ``held_out`` and predict the language of all rows."""
    learned = train_models(docs.where(~held_out)) or (None, None)
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), *learned)
