"""Documents that contain passages of a benchmark.

A benchmark item is cut into windows of 13 words (a shorter item is one window);
a document word is hit if it lies inside any occurrence of a window.  Everything
runs on built-in functions.

Comparing every window of every document would hash each word 13 times.  Any 13
consecutive words contain a whole block of 7 words that starts at a multiple of
7, so a document is first cut into such blocks, which are looked up in the
broadcast set of all 7-word runs of the benchmark.  Only around a block that is
found are the document's windows formed and compared in full.

Defined results: a null text has no words and is clean; benchmark items without
words match nothing, and without an id they hit words but are not counted; every
row is judged by itself, repeated rows too; an empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read

WINDOW = 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, in their own case."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), "")


def _joined(words: str, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _numbers(end: Column) -> Column:
    """0 up to, but not including, ``end``; empty if ``end`` is not positive."""
    return F.when(end > 0, F.sequence(F.lit(0), (end - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def _block_size(length: int) -> int:
    """The largest block of which ``length`` consecutive words always hold a whole aligned one."""
    return (length + 1) // 2


def _block_key(words: str, start: Column, size: int) -> Column:
    # Lower-casing all letters here only adds candidates; windows are compared exactly.
    return F.xxhash64(F.lit(size), F.lower(_joined(words, start, size)))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window (lower-cased text, its words and length) with the items it comes from."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    return (items.where(F.size("words") > 0)
            .select("item", "words", length.alias("length"),
                    F.explode(_numbers(F.size("words") - length + 1)).alias("start"))
            .select("item", "length", _lower_ascii(_joined("words", F.col("start"), F.col("length"))).alias("window"))
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def _keys_of_windows(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Keys of the blocks at every place of every window."""
    words = windows.withColumn("words", F.split("window", " "))
    keys = None
    for length in lengths:
        size = _block_size(length)
        places = F.transform(_numbers(F.lit(length - size + 1)), lambda at: _block_key("words", at, size))
        found = words.where(F.col("length") == length).select(F.explode(places).alias("key"))
        keys = found if keys is None else keys.unionAll(found)
    return keys


def _aligned_blocks(size: int) -> Column:
    """The blocks of a document that start at multiples of ``size``."""
    return F.transform(_numbers(F.floor(F.size("words") / size)), lambda n: F.struct(
        F.lit(size).alias("size"), (n * size).alias("at"), _block_key("words", n * size, size).alias("key")))


def _windows_around_block(length: int) -> Column:
    """The windows of ``length`` words that hold the whole of a known ``block``."""
    size = _block_size(length)
    starts = F.sequence(F.greatest(F.lit(0), F.col("block.at") - (length - size)), F.col("block.at"))
    windows = F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.lit(length).alias("length"), _lower_ascii(_joined("words", at, length)).alias("window")))
    return F.when(F.col("known") & (F.col("block.size") == size), windows).otherwise(
        F.array().cast("array<struct<at:int,length:int,window:string>>"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _broadcast_if_within(table: DataFrame, size: int, limit: int) -> DataFrame:
    return F.broadcast(table) if size <= limit else table


def _known_blocks(texts: DataFrame, cut: Column, block_set: DataFrame) -> DataFrame:
    """The blocks of each text that a large benchmark holds, at least one row for each text.

    Only block keys travel to the benchmark's; the words, written once so that
    their row numbers hold, meet the blocks found.
    """
    texts = write_and_read(texts, "document-words")
    found = (texts.select("row", F.explode(cut).alias("block")).withColumn("key", F.col("block.key"))
             .join(block_set, "key").groupBy("row").agg(F.collect_list("block").alias("blocks")))
    return (texts.join(found, "row", "left").select("doc_id", "row", "words", F.explode_outer("blocks").alias("block"))
            .withColumn("known", F.col("block").isNotNull()))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Per document its words, those inside a benchmark window, and the items these windows come from.

    The benchmark's windows are broadcast while they take at most
    ``broadcast_bytes``; a larger benchmark is joined by shuffling, with the
    same result.
    """
    windows = write_and_read(benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = windows.groupBy("length").agg(F.sum(F.length("window") + 64).alias("bytes")).collect()
    lengths = sorted(row["length"] for row in sizes) or [window]
    total = sum(row["bytes"] for row in sizes)
    blocks = sorted({_block_size(length) for length in lengths})

    block_set = _keys_of_windows(windows, lengths).distinct().withColumn("known", F.lit(True))

    cut = F.concat(*map(_aligned_blocks, blocks))
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of("text").alias("words"))
    if window * total <= broadcast_bytes:
        # One row per block; the first row of a document also carries its word count.
        found = (texts.select("doc_id", "row", "words", F.posexplode_outer(cut).alias("n", "block"))
                 .select("*", F.col("block.key").alias("key"))
                 .join(F.broadcast(block_set), "key", "left")
                 .where("known OR coalesce(n, 0) = 0"))
    else:
        found = _known_blocks(texts, cut, block_set)

    around = F.concat(*map(_windows_around_block, lengths))
    occurrences = (found.select("doc_id", "row", F.size("words").alias("n_words"), F.explode_outer(around).alias("tried"))
                   .select("doc_id", "row", "n_words", "tried.at", "tried.length", "tried.window")
                   .join(_broadcast_if_within(windows, total, broadcast_bytes), ["window", "length"], "left"))
    hit = F.when(F.col("items").isNotNull(), F.sequence("at", F.col("at") + F.col("length") - 1))
    per_document = occurrences.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set(hit).alias("hits"), F.collect_set("items").alias("items"))
    return per_document.select(
        "doc_id", "n_words", F.size(F.array_distinct(F.flatten("hits"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts, a digest of the items found, and whether a twentieth or more of the words are benchmark text."""
    return find_benchmark_words(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
