"""Packing tokenized documents into training sequences of fixed length.

Documents are tokenized, closed with an end token and, only if longer than a
sequence, cut into pieces.  Pieces are packed by best-two-fit: each sequence is
filled greedily with the longest piece that still fits; then its smallest piece
is exchanged for two unpacked pieces that fill the widened gap more tightly.

Pieces are dealt into shards of bounded size by a hash, and each shard packs its
own pieces, so work and memory per task stay the same at any corpus size; the
price is about one partly filled sequence per shard.

Defined results: a null or empty text is a piece of one end token; every row is
packed, repeated rows once each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import write_and_read

END_TOKEN = 1


class ChunkIds(dict):
    """Token ids (little-endian 32-bit bytes) of text chunks that hold no blank, kept for the next use.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are its chunks' ids in order.  Plain words go straight to the vocabulary
    model and closing punctuation is looked up apart, which is many times faster
    than running whole texts through the tokenizer and gives the same ids.
    """

    def __init__(self, tokenizer_file: str, most: int = 200_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        # Lower-casing İ leaves a mark behind its i, which the tokenizer joins with punctuation.
        if len(chunk) > 1 and chunk[-1] in ".,!?;:" and chunk[-2] != "İ" and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif chunk.isalpha() and max(chunk) < "ɐ" and (word := chunk.lower()).isalpha():
            if word != chunk:
                ids = self[word]
            else:
                if not word.isascii():
                    word = self.as_bytes(unicodedata.normalize("NFC", word))[0][0]
                ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _chunk_ids(tokenizer_file: str) -> ChunkIds:
    return ChunkIds(tokenizer_file)


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and the crc32 of their ids."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _chunk_ids(tokenizer_file).of_text
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = ids_of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select("doc_id", "text")
    key = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(cut, f"doc_id {key}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_two_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece lengths.

    The unpacked lengths are also kept as the set bits of one number, in which
    the longest length up to a gap is the highest bit below it.
    """
    left: dict[int, int] = defaultdict(int)
    for length in lengths:
        left[length] += 1
    present = sum(1 << length for length in left)

    def longest(gap: int) -> int:
        return (present & ((2 << gap) - 1)).bit_length() - 1 if gap > 0 else -1

    def take(length: int) -> None:
        nonlocal present
        left[length] -= 1
        if not left[length]:
            present ^= 1 << length

    def put_back(length: int) -> None:
        nonlocal present
        left[length] += 1
        present |= 1 << length

    sequences = []
    while present:
        held, gap = [], capacity
        while (length := longest(gap)) > 0:
            take(length)
            held.append(length)
            gap -= length
        while gap and present:
            smallest = min(held)
            room, best = gap + smallest, (smallest, 0, 0)
            first = longest(room - 1)
            while first > 0 and 2 * first >= best[0] and best[0] < room:
                take(first)
                second = longest(min(first, room - first))
                put_back(first)
                if second > 0 and first + second > best[0]:
                    best = (first + second, first, second)
                first = longest(first - 1)
            if not best[1]:
                break
            held.remove(smallest)
            for length in best[1:]:
                take(length)
                held.append(length)
            put_back(smallest)
            gap = room - best[0]
        sequences.append(held)
    return sequences


def pack_pieces(pieces: DataFrame, capacity: int, pieces_per_shard: int = 20_000) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``, the place in the sequence, without gaps."""
    shards = -(-pieces.count() // pieces_per_shard) or 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        number = int(shard["shard"].iloc[0])
        of_length = {length: list(rows) for length, rows in shard.groupby("length").indices.items()}
        rows, sequence_ids, offsets = [], [], []
        for n, held in enumerate(best_two_fit(shard["length"], capacity)):
            at = 0
            for length in held:
                rows.append(of_length[length].pop())
                sequence_ids.append((number << 32) + n)
                offsets.append(at)
                at += length
        placed = shard.drop(columns="shard").iloc[rows]
        return placed.assign(sequence_id=sequence_ids, offset=offsets)

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(pack, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096) -> DataFrame:
    """Tokenize and pack all documents; one row per piece with its place in a sequence."""
    pieces = write_and_read(tokenize_pieces(docs, tokenizer_file or default_tokenizer(), capacity), "pieces")
    return pack_pieces(pieces, capacity)
