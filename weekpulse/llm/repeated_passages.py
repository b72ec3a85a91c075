"""Passages that stand in more than one document, word for word.

A suffix array over all texts would hold every word position.  This one is
sparse: it keeps only suffixes that start where the text itself selects them.
Of every 26 neighbouring positions the one whose next 25 words have the lowest
hash is kept, so two copies of a passage of 50 words keep the same places in it.

Kept suffixes are ordered by the hash of their first 25 words, which brings
equal ones together.  Every repeated window of 50 words starts at most 25 words
before a kept suffix found in two documents, so those windows are compared.  Most
need no comparing: each suffix also carries the hash of all words up to 50 past
the next one, and where two documents share it, they share the windows between.
Overlapping and touching windows form a passage.  Spark's partial aggregation does
the comparing, so a passage shared by a third of all documents is no harder than
any other.

Defined results: null texts and texts under 50 words have no passages; a passage
repeated only within its own document is not reported; rows that share an id
count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm.common import find_words, write_and_read

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1_000_000)
def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def word_hashes(text: str | None) -> np.ndarray:
    words = find_words(text or "")
    return np.fromiter(map(_word_hash, words), U64, len(words))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, U64)
    factors[0] = 1
    return np.cumprod(factors, dtype=U64)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words of each span, from running sums of a polynomial modulo 2**64."""
    powers, inverse = _powers(BASE, len(words)), _powers(pow(BASE, -1, 1 << 64), len(words))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(words * powers, dtype=U64)])
    found = (sums[ends] - sums[starts]) * inverse[starts]
    found = (found ^ (found >> U64(32))) * U64(BASE)
    return found ^ (found >> U64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on."""
    if len(words) < length:
        return np.empty(0, U64)
    starts = np.arange(len(words) - length + 1)
    return span_hashes(words, starts, starts + length)


def selected_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that have the lowest hash of some ``width`` neighbouring ones."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    chosen = [np.unique(np.lib.stride_tricks.sliding_window_view(hashes[at:at + 65536 + width - 1], width).argmin(axis=1)
                        + np.arange(min(65536, len(hashes) - width + 1 - at))) + at
              for at in range(0, len(hashes) - width + 1, 65536)]
    return np.unique(np.concatenate(chosen))


def _rows(found: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = [np.concatenate([row[n] for row in found]) if found else [] for n in range(len(schema))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], names=[n for n, _ in schema])


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """The kept suffixes: doc_id, position, and two hashes.

    ``head`` is of the first ``min_words // 2`` words, ``stretch`` of all words up
    to ``min_words`` past the next kept suffix, or 0 if the text ends before.
    """
    head, width = min_words // 2, min_words - min_words // 2 + 1
    schema = [("doc_id", pa.int64()), ("position", pa.int32()), ("head", pa.int64()), ("stretch", pa.int64())]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = word_hashes(text.as_py())
                hashes = window_hashes(words, head)
                places = selected_positions(hashes, width)
                ends = places[1:] + min_words
                ends = ends[ends <= len(words)]
                stretches = np.zeros(len(places), U64)
                stretches[:len(ends)] = span_hashes(words, places[:len(ends)], ends) if len(ends) else 0
                found.append((np.full(len(places), doc_id), places, hashes[places].view(np.int64), stretches.view(np.int64)))
            yield _rows(found, schema)

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(keep, "doc_id long, position int, head long, stretch long")


def in_several_documents(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` occurs under more than one doc_id."""
    shared = write_and_read(rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                            .where("first <> last").select(key), f"shared-{key}")
    return rows.join(shared, key, "left_semi")


def windows_near(places: np.ndarray, shared: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of a document are repeated, or may be.

    ``places`` are its repeated suffixes, ``shared`` those whose stretch is repeated
    too.  Returns the first and last starts of windows known to be repeated, and the
    starts of the other windows up to ``width - 1`` words before a place.
    """
    places, shared = np.unique(places), np.unique(shared)
    following = places[np.minimum(np.searchsorted(places, shared, side="right"), len(places) - 1)]
    first, last = np.setdiff1d(shared, following), np.setdiff1d(following, shared)
    starts = np.unique(places[:, None] - np.arange(width))
    inside = np.searchsorted(first, starts, side="right") > np.searchsorted(last, starts, side="left")
    return first, last, starts[~inside & (starts >= 0)]


def merge_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Passages made of overlapping or touching windows, given by their first and last starts."""
    before = Window.partitionBy("doc_id").orderBy("start", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)) + min_words
    return (windows.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), (F.max("last") + min_words).alias("end_word"))
            .select("doc_id", "start_word", "end_word"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document and passage of ``min_words`` or more that another document also has.

    ``start_word`` and ``end_word`` (exclusive) count the document's words.
    """
    width = min_words - min_words // 2 + 1
    schema = [("doc_id", pa.int64()), ("start", pa.int32()), ("last", pa.int32()), ("window", pa.int64())]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, places, shared in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"].to_pylist(),
                                                    batch["shared"].to_pylist()):
                hashes = window_hashes(word_hashes(text.as_py()), min_words)
                first, last, starts = windows_near(np.array(places), np.array(shared, np.int64), width)
                starts = starts[starts < len(hashes)]
                found.append((np.full(len(first) + len(starts), doc_id), np.concatenate([first, starts]), np.concatenate([last, starts]),
                              np.concatenate([np.zeros(len(first), U64), hashes[starts]]).view(np.int64)))
            yield _rows(found, schema)

    suffixes = write_and_read(sparse_suffixes(docs, min_words), "sparse-suffixes")
    repeated = write_and_read(in_several_documents(suffixes, "head").select("doc_id", "position", "stretch"), "repeated-suffixes")
    shared = in_several_documents(repeated.where("stretch <> 0"), "stretch").select("doc_id", F.col("position").alias("shared"))
    places = (repeated.select("doc_id", "position").unionByName(shared, allowMissingColumns=True)
              .groupBy("doc_id").agg(F.collect_list("position").alias("places"), F.collect_list("shared").alias("shared")))
    windows = write_and_read(
        docs.select("doc_id", "text").join(places, "doc_id")
        .mapInArrow(extend, "doc_id long, start int, last int, window long"), "passage-windows")
    # A row with one start is a window to compare; the others are known to be repeated.
    compared = in_several_documents(windows.where("start = last"), "window")
    return merge_windows(compared.unionByName(windows.where("start < last")).select("doc_id", "start", "last"), min_words)
