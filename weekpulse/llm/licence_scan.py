"""Licence notices in texts, whole or in parts.

All notices are put into one automaton that knows every run of their words.  A
text is read through it word by word, which tells at each word how long a run of
notice words ends there, and where in the notices that run stands (the matching
statistics).  Long runs of the same notice that follow each other are chained,
over small gaps where words were changed, and a chain that covers most of a
notice is a finding.  Phrases that name a licence are notices of their own, and
count wherever they stand.

Defined results: a null text is an empty one, and without findings; repeated rows
are scanned once each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.llm.common import lower_ascii
from weekpulse.llm.licence_notices import NOTICES, PHRASES

find_notice_words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
SLICE = 1000


class Span(NamedTuple):
    """Words ``first`` to ``last`` of a text hold the share ``covered`` of a notice's words."""
    label: str
    first: int
    last: int
    covered: float


class RunAutomaton:
    """Suffix automaton of several word sequences.

    A state stands for runs of words that end at the same places of the
    sequences; ``ends`` holds these places as (sequence, words before the end).
    """

    def __init__(self, sequences: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, end))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _add(self, length: int, link: int, following: dict[str, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: str) -> int:
        """The state reached from ``state`` by ``word``, holding no run longer than by one word."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def read(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run of sequence words that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenceScanner:
    """Finds phrases and notices in the words of a text."""

    def __init__(self, notices: dict[str, list[str]], phrases: dict[str, str], least_run: int, most_gap: int, least_covered: float):
        self.least_run, self.most_gap, self.least_covered = least_run, most_gap, least_covered
        self.notices = [(label, len(words)) for label, texts in notices.items() for text in texts
                        if (words := find_notice_words(lower_ascii(text)))]
        named = [(label, find_notice_words(lower_ascii(phrase))) for phrase, label in phrases.items()]
        self.runs = RunAutomaton([find_notice_words(lower_ascii(text)) for texts in notices.values() for text in texts
                                  if find_notice_words(lower_ascii(text))] + [words for _, words in named])
        self.known = {word: True for following in self.runs.next for word in following}
        self.shortest = min([least_run, *(len(words) for _, words in named)])
        # The phrases that end where a run ends: those of its own state and of all shorter runs'.
        own = {}
        for label, words in named:
            *_, (state, length) = self.runs.read(words)
            own.setdefault(state, []).append((label, length))
        self.phrases: list[list[tuple[str, int]]] = []
        for state in range(len(self.runs.link)):
            found = []
            while state > 0:
                found += own.get(state, [])
                state = self.runs.link[state]
            self.phrases.append(found)

    def scan(self, words: list[str]) -> tuple[list[tuple[int, str]], list[Span]]:
        """The places (first word and label) of the phrases, and the notices found."""
        known = np.fromiter((word in self.known for word in words), bool, len(words))
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        places, runs = [], []
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if stop - start < self.shortest:
                continue
            before = (0, 0)
            for at, (state, length) in enumerate(self.runs.read(words[start:stop]), start):
                places += [(at + 1 - size, label) for label, size in self.phrases[state] if length >= size]
                if length <= before[1] and before[1] >= self.least_run:
                    runs.append((at, *before))
                before = state, length
            if before[1] >= self.least_run:
                runs.append((stop, *before))
        return places, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[Span]:
        """Join runs (end in the text, state, length) that stand in the order of a notice, and keep chains that cover most of it."""
        spans: list[Span] = []
        open_chains: dict[int, tuple[int, int, int, int]] = {}

        def close(number: int) -> None:
            first, last, _, covered = open_chains.pop(number)
            label, size = self.notices[number]
            if covered >= self.least_covered * size:
                spans.append(Span(label, first, last, covered / size))

        for end, state, length in runs:
            ends: dict[int, list[int]] = {}
            for number, place in self.runs.ends[state]:
                if number < len(self.notices):
                    ends.setdefault(number, []).append(place)
            for number, places in ends.items():
                first, last, reached, covered = open_chains.get(number, (0, -self.most_gap - 2, 0, 0))
                further = [place for place in places if place > reached]
                if number in open_chains and not (further and end - length - last - 1 <= self.most_gap):
                    close(number)
                    first, reached, covered, further = end - length, 0, 0, places
                elif number not in open_chains:
                    first = end - length
                place = min(further)
                open_chains[number] = (first, end - 1, place, covered + min(length, place - reached))
        for number in list(open_chains):
            close(number)
        return sorted(set(spans), key=lambda span: (span.first, span.last, span.label))


def scan_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  least_run: int = 3, most_gap: int = 5, least_covered: float = 0.8) -> DataFrame:
    """Per document its number of words, the places of licence phrases, and the notices found.

    Runs of ``least_run`` words or more are chained over gaps of up to
    ``most_gap`` words; a notice is found where they cover ``least_covered`` of it.
    """
    scanner = LicenceScanner(notices, phrases, least_run, most_gap, least_covered)
    places = pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))
    spans = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            sizes, found = [], []
            for text in rows["text"]:
                words = find_notice_words(lower_ascii(text.as_py() or ""))
                sizes.append(len(words))
                found.append(scanner.scan(words))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array([[{"first": at, "label": label} for at, label in place] for place, _ in found], places),
                 pa.array([[span._asdict() for span in span_list] for _, span_list in found], spans)],
                names=["doc_id", "n_words", "phrases", "notices"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, n_words long, phrases array<struct<first:long,label:string>>, "
              "notices array<struct<label:string,first:long,last:long,covered:double>>")


def report_licences(docs: DataFrame) -> DataFrame:
    """Counts and places of licence phrases, the labels found, and how much of a notice the text holds at most."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.size("phrases") > 0
    return scan_licences(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("notices.covered"), F.lit(0.0)))).alias("score"),
        "notices")
