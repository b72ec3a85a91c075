"""How the sources of a language differ in their use of terms.

A group is one source of one language.  Each group, and each language as a
whole, gives every term of the language a share: its smoothed part of all term
occurrences, in billionths.  Two groups differ by the sum of (p - q)^2 / q over
all terms; a term sets a group apart from its language by the same measure.

Tasks count the terms of what they read before anything is shuffled.  The counts
end as one row per language and term, with its count in each source.  A group's most telling terms are found by dominance: a
term that stands more often in the group, less often in the language and earlier
in order is never worse, whatever the totals.  So every task keeps only the terms
that fewer than k others dominate, and only those are ranked exactly.

Defined results: a null text, language or source counts as empty text; repeated
rows count as often as they stand there; a group without terms differs from the
others by the shares alone; a language without kept terms has differences of 0;
an empty table gives an empty report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP_TERM = ["lang", "source", "term"]
SLICE = 5000
MOST_COUNTED = 1_500_000
CELLS = 2_000_000


def groups_of(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")


def _count_slice(rows: pa.RecordBatch) -> pa.Table:
    words = pc.split_pattern_regex(pc.ascii_lower(rows["text"].fill_null("")), BETWEEN_TERMS)
    terms = words.flatten().dictionary_encode()
    held = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
    counts = (pa.table({"lang": rows["lang"].take(held["row"]), "source": rows["source"].take(held["row"]), "term": held["term"],
                        "count": held["count_all"]})
              .group_by(GROUP_TERM).aggregate([("count", "sum"), ("count", "count")]).rename_columns([*GROUP_TERM, "count", "docs"]))
    named = counts.set_column(2, "term", terms.dictionary.take(counts["term"]))
    return named.filter(pc.not_equal(named["term"], ""))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts, added up over all that it reads and sent on whenever many terms have come together."""
    found: list[pa.Table] = []

    def added_up() -> pa.Table:
        return (pa.concat_tables(found).group_by(GROUP_TERM).aggregate([("count", "sum"), ("docs", "sum")])
                .rename_columns([*GROUP_TERM, "count", "docs"]))

    for rows in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
        found.append(_count_slice(rows))
        if sum(part.num_rows for part in found) > MOST_COUNTED:
            yield from added_up().to_batches(max_chunksize=50_000)
            found.clear()
    if found:
        yield from added_up().to_batches(max_chunksize=50_000)


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """The terms of each language that stand in enough of its documents, with their count in each source.

    A single shuffle brings a term's counts together; both sums are taken from it.
    """
    counts = groups_of(docs).mapInArrow(_count, "lang string, source string, term string, count long, docs long")
    return (counts.repartition("lang", "term").groupBy(*GROUP_TERM).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"),
                                         F.collect_list(F.struct("source", "count")).alias("sources"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def shares(counts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """1 + floor(1,000,000,000 * (count + 1) / size), by long division in thousands so that nothing overflows."""
    whole, rest = np.divmod((counts + 1) * 1000, size)
    for _ in range(2):
        more, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + more
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def skyband(own: np.ndarray, total: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    One term dominates another if its count in the group is no lower, its count
    in the language no higher, and it comes earlier in order.
    """
    if not len(terms):
        return np.empty(0, int)
    place = np.empty(len(terms), np.int32)
    place[np.argsort(terms)] = np.arange(len(terms))
    order = np.lexsort((place, total, -own))
    # Of terms with equal counts, only the first k can stay.
    starts = np.flatnonzero(np.diff(own[order], prepend=-1) | np.diff(total[order], prepend=-1))
    order = order[np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)])) < k]
    level = np.unique(total, return_inverse=True)[1].astype(np.int32)
    kept = np.empty(0, int)
    # What dominates a term comes before it in this order.
    for block in (order[at:at + 128] for at in range(0, len(order), 128)):
        before = np.concatenate([kept, block])
        dominates = (level[before] <= level[block, None]) & (place[before] < place[block, None])
        dominates[:, len(kept):] &= np.tri(len(block), k=-1, dtype=bool)
        kept = np.concatenate([kept, block[np.count_nonzero(dominates, axis=1) < k]])
    return kept


class GroupSizes:
    """The groups of one language: their sources, sizes (occurrences plus terms) and the size of the language."""

    def __init__(self, rows: pd.DataFrame):
        terms = int(rows["terms"].iloc[0])
        self.sources = pa.array(rows["source"])
        self.sizes = rows["size"].to_numpy(np.int64) + terms
        self.whole = int(rows["size"].sum()) + terms


def _by_language(batches: Iterator[pa.RecordBatch], languages: dict[str, GroupSizes]) -> Iterator[tuple]:
    """Blocks of one language's terms: (language, terms, their totals, a row of counts per term)."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows, groups = batch.filter(pc.equal(batch["lang"], lang)), languages[lang]
            step = max(1, CELLS // len(groups.sizes))
            for part in (rows.slice(at, step) for at in range(0, rows.num_rows, step)):
                held = part["sources"].flatten()
                counts = np.zeros((part.num_rows, len(groups.sizes)), np.int64)
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["sources"]).to_numpy())
                counts[row, pc.index_in(held.field("source"), groups.sources).to_numpy()] = held.field("count").to_numpy()
                yield lang, part["term"].to_numpy(zero_copy_only=False), part["total"].to_numpy(), counts


def compare_groups(batches: Iterator[pa.RecordBatch], languages: dict[str, GroupSizes], k: int) -> Iterator[pa.RecordBatch]:
    """One task's part of the differences between groups, and its candidates for their most telling terms."""
    apart: dict[str, np.ndarray] = {}
    telling: dict[tuple[str, int], list[np.ndarray]] = {}
    pruned: dict[tuple[str, int], int] = {}
    for lang, terms, total, counts in _by_language(batches, languages):
        groups = languages[lang]
        p, q = shares(counts, groups.sizes), shares(total, groups.whole)
        sums = apart.setdefault(lang, np.zeros((len(groups.sizes),) * 2, np.int64))
        for n in range(len(groups.sizes)):
            sums[n] += divergence(p[:, n:n + 1], p).sum(axis=0)
            held = np.flatnonzero((counts[:, n] > 0) & (p[:, n] > q))
            new = [counts[held, n], total[held], terms[held]]
            pool = [np.concatenate(both) for both in zip(telling[lang, n], new)] if (lang, n) in telling else new
            if len(pool[0]) > 2 * pruned.get((lang, n), 0) + 50 * k:
                best = skyband(*pool, k)
                pool, pruned[lang, n] = [column[best] for column in pool], len(best)
            telling[lang, n] = pool

    for lang, sums in apart.items():
        sources = languages[lang].sources
        for n, source in enumerate(sources.to_pylist()):
            yield _report(lang, source, "pair", sources, sums[n])
            own, total, terms = telling[lang, n]
            best = skyband(own, total, terms, k)
            p, q = shares(own[best], languages[lang].sizes[n]), shares(total[best], languages[lang].whole)
            yield _report(lang, source, "term", pa.array(terms[best], pa.string()), divergence(p, q))


def _report(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([value] * len(items), pa.string()) for value in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = 3, k: int = 200) -> DataFrame:
    """Per group the difference to every other source of its language, and its ``k`` most telling terms, ranked.

    The size of every group, one number, goes to all workers.  It is small beside
    the report, which has a row for each pair of sources of a language.
    """
    kept = write_and_read(kept_terms(docs, least_documents), "kept-terms")
    groups = write_and_read(groups_of(docs).select("lang", "source").distinct(), "term-groups")
    occurring = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", F.col("s.source").alias("source")).agg(
        F.sum("s.count").alias("size"))
    sizes = (groups.join(occurring, ["lang", "source"], "left").fillna(0, "size")
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang").toPandas())
    languages = {lang: GroupSizes(rows) for lang, rows in sizes.groupby("lang")}

    found = write_and_read(kept.mapInArrow(lambda batches: compare_groups(batches, languages, k),
                                           "lang string, source string, part string, item string, value long"), "group-differences")
    # Every pair has a row, also in a language without kept terms.
    pairs = (groups.join(groups.withColumnRenamed("source", "item"), "lang")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
             .unionByName(found.where("part = 'pair'")).where("source <> item")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(terms)
