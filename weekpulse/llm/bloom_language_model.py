"""Language-model scores from a log-frequency Bloom filter of corpus counts.

Word pairs of the training texts are counted over the whole corpus.  A count is
quantised to a level, and the pair is entered into a Bloom filter once for every
level up to its own.  The filter goes to all workers, which read a count back by
asking for one level after another until the filter says no.

The filter holds every pair and grows with the corpus.  It is built in segments of
the hash range.  While all segments fit ``broadcast_bytes``, they are broadcast
together and the texts are read once.  Otherwise they are broadcast in groups, one
after the other, and each pass adds the levels that its group knows; the scores are
the same.

A pair's probability is its count smoothed with the probability of the word alone,
both quantised.  ``base_score`` uses exact word counts: the most frequent words are
broadcast, and the texts' other words are joined with the counts by shuffling.

Defined results: a null or empty text is one end token; repeated rows are scored
once each; without training texts every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read

END = 0
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024, 4096, 16384, 65536, 1 << 20])
COUNT_OF_LEVEL = np.concatenate([[0], LEVELS])
PROBES = 4
BITS_PER_ENTRY = 10
SLICE = 1000
MOST_COUNTED = 2_000_000
SEGMENT_CHARACTERS = 16_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
U64 = np.uint64


class TokenStream(NamedTuple):
    """The tokens of several texts: the hashes of the distinct ones, and which of them stands at each place.

    Every text is closed by the end token, which is also what stands before the
    next text's first word.
    """
    distinct: np.ndarray
    at: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def read_tokens(texts: pa.Array, lower_case: bool = True) -> TokenStream:
    texts = texts.fill_null("")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower_case else texts)
    coded = words.flatten().dictionary_encode()
    hashes = [xxhash.xxh64_intdigest(word) | 1 for word in coded.dictionary.cast(pa.binary()).to_pylist()]
    named = np.flatnonzero(pc.not_equal(words.flatten(), "").to_numpy(zero_copy_only=False))
    text = pc.list_parent_indices(words).to_numpy()[named]
    lengths = np.bincount(text, minlength=len(texts)) + 1
    at = np.zeros(lengths.sum(), int)
    at[np.arange(len(named)) + text] = coded.indices.to_numpy()[named] + 1
    return TokenStream(np.array([END, *hashes], U64), at, lengths)


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> U64(31))) * MIX
    return values ^ (values >> U64(29))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash per token: of the token before it (the end token at the start) and itself."""
    before = np.concatenate([np.array([END], U64), tokens[:-1]])
    return scramble(before * U64(3) + scramble(tokens + MIX))


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    return (scramble(grams) % U64(segments)).astype(int)


def _probe(grams: np.ndarray, level: int, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence's level stands in a filter of so many 64-bit words: the word, and its bits in it."""
    drawn = scramble(grams + U64((level + 1) * int(MIX) & 0xFFFFFFFFFFFFFFFF))
    bits = U64(1) << (drawn & U64(63))
    for _ in range(PROBES - 1):
        drawn = drawn >> U64(6)
        bits |= U64(1) << (drawn & U64(63))
    return (drawn >> U64(6)) % words, bits


def build_segment(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Bloom filter of the sequences' levels; all bits of an entry lie in one 64-bit word."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, U64)
    for level in range(int(levels.max(initial=0))):
        np.bitwise_or.at(words, *_probe(grams[levels > level], level, U64(len(words))))
    return words.tobytes()


def narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest signed type that holds them all; most sequences occur once or twice."""
    most = counts.max(initial=0)
    return counts.astype(next(kind for kind in (np.int8, np.int16, np.int32, np.int64) if most <= np.iinfo(kind).max))


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its counts."""
    joined = np.concatenate([np.empty(0, U64), *keys])
    order = np.argsort(joined)
    joined = joined[order]
    amounts = np.concatenate([np.empty(0, np.int8), *counts])[order]
    del order
    starts = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]])[:len(joined)])
    return joined[starts], narrow(np.add.reduceat(amounts, starts, dtype=np.int64)) if len(starts) else amounts


def _unpack(parts: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The keys and counts of packed rows; a row's counts are as wide as its largest needs."""
    keys = [np.frombuffer(x, U64) for x in parts["hashes"]]
    return keys, [np.frombuffer(x, f"i{len(x) // len(known)}") for x, known in zip(parts["counts"], keys)]


def _by_segment(kind: int, keys: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    """One row per segment: its keys and counts as packed arrays.  Kind 0 is words, kind 1 pairs."""
    segment = segment_of(keys if kind else scramble(keys), segments)
    order = np.argsort(segment, kind="stable")
    ends = np.searchsorted(segment[order], np.arange(segments + 1))
    held = [(n, order[low:high]) for n, (low, high) in enumerate(zip(ends, ends[1:])) if high > low]
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in held], pa.int32()), pa.array([kind] * len(held), pa.int32()),
         pa.array([keys[part].tobytes() for _, part in held], pa.binary()),
         pa.array([narrow(counts[part]).tobytes() for _, part in held], pa.binary())],
        names=["segment", "kind", "hashes", "counts"])


def count_corpus(training: DataFrame, segments: int, lower_case: bool = True) -> DataFrame:
    """One row per segment of the hash range: its filter, and its words' hashes and exact counts.

    A task adds up what it counts before anything is shuffled, and sends each
    segment's counts as two packed arrays.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ([], [])
        for rows in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            stream = read_tokens(rows["text"], lower_case)
            pairs, times = np.unique(pair_hashes(stream.distinct[stream.at]), return_counts=True)
            found[0].append((stream.distinct, narrow(np.bincount(stream.at, minlength=len(stream.distinct)))))
            found[1].append((pairs, narrow(times)))
            for kind, parts in enumerate(found):
                if sum(len(keys) for keys, _ in parts) > MOST_COUNTED:
                    merged = merge_counts(*zip(*parts))
                    parts[:] = [merged]
                    if 2 * len(merged[0]) > MOST_COUNTED:
                        yield _by_segment(kind, *merged, segments)
                        parts.clear()
        for kind, parts in enumerate(found):
            if parts:
                yield _by_segment(kind, *merge_counts(*zip(*parts)), segments)

    def build(parts: pd.DataFrame) -> pd.DataFrame:
        words, pairs = (merge_counts(*_unpack(parts[parts["kind"] == kind])) for kind in (0, 1))
        grams, counts = np.concatenate([pairs[0], scramble(words[0])]), np.concatenate([pairs[1], words[1]])
        occurring = words[1] > 0
        return pd.DataFrame({"segment": [int(parts["segment"].iloc[0])], "filter": [build_segment(grams, counts)],
                             "words": [words[0][occurring].view(np.int64)], "counts": [words[1][occurring].astype(np.int64)]})

    return (training.select("text").mapInArrow(count, "segment int, kind int, hashes binary, counts binary")
            .groupBy("segment").applyInPandas(build, "segment int, filter binary, words array<long>, counts array<long>"))


class LevelFilter:
    """The filters of some of the segments."""

    def __init__(self, filters: dict[int, bytes], segments: int):
        held = list(filters)
        self.sizes, self.starts = np.zeros(segments, U64), np.zeros(segments, U64)
        self.sizes[held] = [len(f) // 8 for f in filters.values()]
        self.starts[held] = np.cumsum(self.sizes[held]) - self.sizes[held]
        self.words = np.concatenate([np.empty(0, U64), *(np.frombuffer(f, U64) for f in filters.values())])

    def levels_of(self, grams: np.ndarray) -> np.ndarray:
        """The level of each sequence, by probing level after level; 0 for those of other segments."""
        segment = segment_of(grams, len(self.sizes))
        reached, left = np.zeros(len(grams), np.uint8), np.flatnonzero(self.sizes[segment])
        grams, starts, sizes = grams[left], self.starts[segment[left]], self.sizes[segment[left]]
        for level in range(len(LEVELS)):
            word, bits = _probe(grams, level, sizes)
            held = np.flatnonzero(self.words[starts + word] & bits == bits)
            if not len(held):
                break
            left, grams, starts, sizes = left[held], grams[held], starts[held], sizes[held]
            reached[left] += 1
        return reached

    def read(self, stream: TokenStream) -> np.ndarray:
        """Two rows of levels: of the word at each place, and of the pair that ends there."""
        return np.stack([self.levels_of(scramble(stream.distinct))[stream.at], self.levels_of(pair_hashes(stream.distinct[stream.at]))])


def model_scores(stream: TokenStream, levels: np.ndarray, log_total: float, smoothing: float) -> np.ndarray:
    """The log10 probability of each text."""
    counts, pairs = COUNT_OF_LEVEL[levels]
    before = np.concatenate([counts[-1:], counts[:-1]])
    alone = (counts + 0.5) / 10 ** log_total
    return np.add.reduceat(np.log10((np.minimum(pairs, before) + smoothing * alone) / (before + smoothing)), stream.starts)


def _groups(corpus: DataFrame, broadcast_bytes: int) -> list[list[int]]:
    """The segments in groups whose filters take at most ``broadcast_bytes``; a larger one is a group of its own."""
    groups, size = [[]], 0
    for row in corpus.select("segment", F.length("filter").alias("bytes")).orderBy("segment").collect():
        if groups[-1] and size + row["bytes"] > broadcast_bytes:
            groups.append([])
            size = 0
        groups[-1].append(row["segment"])
        size += row["bytes"]
    return groups


def read_levels(batches: Iterator[pa.RecordBatch], filters: Broadcast[LevelFilter],
                lower_case: bool = True) -> Iterator[tuple[pa.RecordBatch, TokenStream, np.ndarray]]:
    """A few rows at a time, with their tokens and the levels known to these filters and the ones before."""
    for rows in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
        stream = read_tokens(rows["text"], lower_case)
        levels = filters.value.read(stream)
        if rows["levels"].null_count == 0:  # from the groups before
            earlier = np.frombuffer(b"".join(rows["levels"].to_pylist()), np.uint8).reshape(-1, 2).T
            levels = np.maximum(levels, earlier)
        yield rows, stream, levels


def join_levels(texts: DataFrame, corpus: DataFrame, segments: int, broadcast_bytes: int, lower_case: bool = True) -> tuple[DataFrame, Broadcast[LevelFilter]]:
    """``texts`` (text, levels and others) with the levels from all groups of filters but the last, and that last group, broadcast."""
    def look_up(filters):
        def add_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, stream, levels in read_levels(batches, filters, lower_case):
                parts = np.split(np.ascontiguousarray(levels.T), stream.starts[1:])
                yield rows.set_column(rows.schema.get_field_index("levels"), "levels", pa.array([part.tobytes() for part in parts], pa.binary()))
        return add_levels

    groups = _groups(corpus, broadcast_bytes)
    for n, group in enumerate(groups, 1):
        filters = corpus.where(F.col("segment").isin(group)).select("segment", "filter").toLocalIterator()
        sent = texts.sparkSession.sparkContext.broadcast(LevelFilter({row["segment"]: bytes(row["filter"]) for row in filters}, segments))
        if n < len(groups):
            texts = write_and_read(texts.mapInArrow(look_up(sent), texts.schema), "text-levels")
    return texts, sent


def score_texts(docs: DataFrame, held_out: Column, broadcast_bytes: int = 256 << 20, frequent_words: int = 300_000,
                smoothing: float = 1000.0, segment_characters: int = SEGMENT_CHARACTERS) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score the text of all rows.

    ``base_score`` is the log10 probability of the words alone, from exact
    counts; ``score`` is the log10 probability by word pairs.
    """
    context = docs.sparkSession.sparkContext
    segments = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // segment_characters
    corpus = write_and_read(count_corpus(docs.where(~held_out), segments), "corpus-counts")
    words = corpus.select(F.explode(F.arrays_zip("words", "counts")).alias("entry")).select(
        F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    rare = 0
    if distinct > frequent_words:
        rare = words.agg(F.percentile_approx("count", F.lit(1 - frequent_words / distinct), F.lit(100_000))).first()[0]
    frequent = words.where(F.col("count") > rare).toPandas().astype("int64")
    order = np.argsort(hashes := np.append(frequent["word"].to_numpy().view(U64), U64(2)))  # 2 is no word's hash
    known = context.broadcast((hashes[order], np.append(frequent["count"].to_numpy(), 0)[order]))
    log_total = float(np.log10(total + 0.5 * (distinct + 1)))

    def score(filters):
        def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, counts = known.value
            for rows, stream, levels in read_levels(batches, filters):
                place = np.minimum(np.searchsorted(hashes, stream.distinct), len(hashes) - 1)
                is_frequent = (hashes[place] == stream.distinct)
                base = np.where(is_frequent, np.log10(counts[place] + 0.5), 0)[stream.at]
                held = is_frequent[stream.at]
                found, sums = (np.add.reduceat(values, stream.starts) for values in (held.astype(int), base))
                ends = np.concatenate([[0], np.cumsum(stream.lengths - found)]).astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(stream.distinct[stream.at[~held]].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(rows[n] for n in ("row", "doc_id", "held_out")), pa.array(stream.lengths), pa.array(found), pa.array(sums),
                     pa.array(model_scores(stream, levels, log_total, smoothing)), others],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "base", "score", "others"])
        return add_scores

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text",
                        F.lit(None).cast("binary").alias("levels"))
    texts, sent = join_levels(texts, corpus, segments, broadcast_bytes)
    scored = write_and_read(texts.mapInArrow(
        score(sent), f"row long, doc_id {key}, held_out boolean, n_tokens long, n_frequent long, base double, score double, others array<long>"),
        "text-scores")
    others = (scored.select("row", F.explode("others").alias("word")).join(words.where(F.col("count") <= rare), "word", "left")
              .groupBy("row").agg(F.count("count").alias("known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rest")))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * log_total).alias("base_score"), "score")
