"""Source differences, licence notices and clusters against plain searches, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from weekpulse.llm.centroid_clusters import cluster_vectors
from weekpulse.llm.licence_scan import RunAutomaton, report_licences
from weekpulse.llm.source_divergence import shares, skyband, source_divergence

DOCS = "doc_id long, text string, lang string, source string, value string"


def plain_divergence(docs, least=3, k=200):
    """The report from its definition, in whole numbers."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    rows = []
    for lang in documents.keys() | {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {source: counts for (l, source), counts in groups.items() if l == lang}
        whole = sum(own.values(), Counter())

        def share(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        p, q = {source: share(counts) for source, counts in own.items()}, share(whole)
        differ = lambda a, b: (a - b) ** 2 // b
        for a in own:
            pairs = [(b, sum(differ(p[a][t], p[b][t]) for t in kept)) for b in own if b != a]
            terms = [(t, differ(p[a][t], q[t])) for t in kept if own[a][t] and p[a][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, k)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                rows += [(lang, a, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(rows)


def report_rows(df):
    return sorted(tuple(row) for row in df.select("lang", "source", "part", "item", "value", "rank").collect())


def test_source_differences_match_their_definition(spark):
    rng = np.random.default_rng(3)
    words = [a + b for a in ("ka", "Ñu", "lo", "中", "x") for b in ("ra", "z", "é", "mi", "TO", "𝄞")]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60), p=np.arange(1, 31) / 465)), ("en", "de")[i % 2], f"s{i % 5 * (i % 3)}", "clash")
            for i in range(150)]
    docs += [(1, None, None, None, ""), (1, "", "en", "silent", ""), (1, "12 34", None, "silent", ""), (2, "alone", "fr", "only", ""),
             docs[0], docs[0], (3, "kara " * 20_000, "en", "s0", "")]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    assert report_rows(source_divergence(frame)) == plain_divergence(docs)
    assert report_rows(source_divergence(frame, k=4)) == plain_divergence(docs, k=4)
    assert source_divergence(frame.limit(0)).count() == 0


def test_shares_do_not_overflow():
    assert shares(np.array([10**13]), 3 * 10**13).tolist() == [1 + 10**9 * (10**13 + 1) // (3 * 10**13)]


def test_skyband_keeps_terms_with_few_dominators():
    rng = np.random.default_rng(5)
    own, total = rng.integers(1, 8, 400), rng.integers(8, 16, 400)
    terms = np.array([f"t{n:03}" for n in rng.permutation(400)], object)
    for k in (1, 3, 50):
        dominators = [sum((own >= own[i]) & (total <= total[i]) & (terms < terms[i])) for i in range(400)]
        assert sorted(skyband(own, total, terms, k)) == [i for i in range(400) if dominators[i] < k]


def test_automaton_knows_the_longest_run_at_every_word():
    rng = np.random.default_rng(7)
    sequences = [rng.choice(list("abc"), n).tolist() for n in (1, 2, 9, 14, 20)]
    text = rng.choice(list("abcd"), 300).tolist()
    runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    automaton = RunAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.read(text), 1):
        assert length == max((n for n in range(1, min(end, 20) + 1) if tuple(text[end - n:end]) in runs), default=0)
        run = text[end - length:end]
        assert automaton.ends[state] == {(n, e) for n, s in enumerate(sequences) for e in range(length, len(s) + 1)
                                         if length and s[e - length:e] == run}


def test_licence_phrases_and_notices(spark):
    filler = "plain words of a story that goes on "
    texts = {
        1: "Some code. Released under the MIT License.", 2: "all rights reserved ALL RIGHTS RESERVED, cc by", 3: None, 4: "", 5: filler * 5000,
        6: filler + "Permission is hereby granted, free of cost, to any person obtaining a copy of this software and its associated "
           "documentation files (the 'Software'), to deal in the Software without restriction", 7: "released under the old bridge", 8: "cc",
        9: "Licensed under CC BY-NC 4.0.", 10: "a gnu general public license version"}
    docs = spark.createDataFrame([(*item, "clash") for item in texts.items()] + [(1, texts[1], "")], "doc_id long, text string, label string")
    rows = report_licences(docs).collect()
    got = {row["doc_id"]: row for row in rows}
    assert len(rows) == 11
    assert {i: row["labels"] for i, row in got.items()} == {1: "mit", 2: "cc-by,reserved", 3: "", 4: "", 5: "", 6: "mit", 7: "", 8: "", 9: "cc-by,cc-by-nc", 10: "gpl"}
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["last_word"], got[2]["base_labels"]) == (3, 0, 6, "cc-by,reserved")
    assert (got[10]["first_word"], got[1]["n_base"], got[1]["first_word"], got[5]["n_words"]) == (2, 0, None, 40_000)
    assert got[1]["score"] == 1 and 0.8 <= got[6]["score"] < 1 and got[7]["score"] == 0
    assert got[6]["notices"][0]["first"] == 8
    assert report_licences(docs.limit(0)).count() == 0


def plain_clusters(vectors, clusters, rounds):
    kept = [(i, [int(np.floor(np.float64(x) * 256)) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in order[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, at) in zip(kept, near) if at == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    near = assign()
    inertia = Counter()
    for d, n in near:
        inertia[n] += d
    return sorted((i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(kept, near))


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_match_plain_search(spark, clusters):
    rng = np.random.default_rng(9)
    vectors = [(i, rng.normal(i % 4, 0.3, 64).astype(np.float32).tolist()) for i in range(120)]
    vectors += [vectors[0], vectors[0], (200, [0.5] * 63), (201, None), (202, [None] + [0.1] * 63), (203, [float("nan")] * 64),
                (204, [float("-inf")] * 64), (205, [1000.25] * 64), (206, [])]
    frame = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, cluster int").repartition(3)
    assert sorted(tuple(row) for row in cluster_vectors(frame, clusters).collect()) == plain_clusters(vectors, clusters, 5)


def test_clusters_of_extreme_and_of_no_vectors(spark):
    frame = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<float>")
    assert cluster_vectors(frame, 1).count() == 3
    assert cluster_vectors(frame.limit(0)).count() == 0
