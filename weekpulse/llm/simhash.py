"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's 64-bit fingerprint has each bit that most of its word shingles'
hashes have.  Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Only distinct fingerprints are compared.  The index has two layers above them:

* Roots are masked bit patterns.  The 64 bits are cut into five blocks; two
  fingerprints that differ in at most two bits agree on three whole blocks, so
  they meet under at least one of the ten masks that keep three blocks.  Spark
  groups the fingerprints by mask and pattern.
* Under a root, fingerprints are sorted by Gray rank, where neighbours share
  most bits, and cut into runs.  A run's node holds the bits all its members
  share.  A search adds up the differences to that pattern and skips the whole
  run once they pass the limit.

Defined results: null and empty texts have fingerprint zero and link like any
other; repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import find_words, lower_ascii, write_and_read
from weekpulse.llm.components import connected_components

SEED = 42
RUN = 32


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words."""
    words = find_words(lower_ascii(text or ""))
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(" ".join(words), SEED)
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hash_texts, "doc_id bigint, fingerprint bigint")


def block_masks(bits: int) -> list[int]:
    """Masks (as signed longs) such that fingerprints differing in ``bits`` bits agree under at least one.

    The fingerprint is cut into ``bits + 3`` blocks, of which each mask keeps three.
    """
    edges = [64 * i // (bits + 3) for i in range(bits + 4)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in map(sum, combinations(blocks, 3))]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the order of the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_group(prints: np.ndarray, bits: int) -> np.ndarray:
    """For each distinct fingerprint the position of the first member of its linked set."""
    order = np.argsort(gray_rank(prints), kind="stable")
    sorted_prints = prints[order]
    starts = np.arange(0, len(prints), RUN)
    shared = np.bitwise_and.reduceat(sorted_prints, starts)
    mask = ~(np.bitwise_or.reduceat(sorted_prints, starts) ^ shared)
    group = np.full(len(prints), -1)
    for first in range(len(prints)):
        if group[first] >= 0:
            continue
        group[first] = first
        waiting = [first]
        while waiting:
            probe = sorted_prints[waiting.pop()]
            near = np.flatnonzero(np.bitwise_count((probe ^ shared) & mask) <= bits)
            members = (near[:, None] * RUN + np.arange(RUN)).ravel()
            members = members[members < len(prints)]
            members = members[group[members] < 0]
            members = members[np.bitwise_count(sorted_prints[members] ^ probe) <= bits]
            group[members] = first
            waiting.extend(members.tolist())
    found = np.empty(len(prints), np.int64)
    found[order] = order[group]
    return found


def link_fingerprints(distinct: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between ids of fingerprints (columns fingerprint, id) that connect all within ``bits`` bits.

    A linked set under a root gives one link per member, not all its pairs.  The
    members of a root are distinct fingerprints that share most of their bits,
    so their number stays bounded however many documents there are.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch["members"]:
                prints = np.asarray(members.values.field("fingerprint")).view(np.uint64)
                ids = np.asarray(members.values.field("id"))
                if len(ids) == 2:
                    first = [0, 0 if int(prints[0] ^ prints[1]).bit_count() <= bits else 1]
                else:
                    first = link_group(prints, bits)
                linked = np.flatnonzero(first != np.arange(len(ids)))
                a.append(ids[linked])
                b.append(ids[np.asarray(first)[linked]])
            none = [np.empty(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x + none)) for x in (a, b)], names=["a", "b"])

    roots = F.explode(F.array(*(F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("pattern"))
                                for n, mask in enumerate(block_masks(bits)))))
    return (distinct.select("fingerprint", "id", roots.alias("root"))
            .groupBy("root").agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
            .where(F.size("members") > 1).select("members").mapInArrow(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and ``component_id``, the smallest doc_id it is linked to."""
    prints = write_and_read(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.where("id IS NOT NULL"), bits))
    of_print = write_and_read(distinct.join(groups, "id", "left")
                              .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "groups")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
