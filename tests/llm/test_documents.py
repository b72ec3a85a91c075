"""Document operators against plain versions that look at every case, on small made-up texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from weekpulse.llm import decontamination, host_quality, packing, secret_ledger, simhash
from weekpulse.session import new_run_dir

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau Éclair".split()
rng = np.random.default_rng(7)


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n)) if n else ""


# Made-up texts with the awkward cases: null, empty, blanks only, one word, copies, a very long one.
LONG = prose(30_000)
BASE = prose(200)
TEXTS = [None, "", " \t\n", "one", "one two", BASE, BASE, BASE.replace("alpha", "Alpha"), BASE + " extra", prose(60),
         "the same words again " * 30, "line a\nline a\n\n\nline b\nline a", "#### $$ <a> |x|", LONG, LONG + " end", "Ünï Σας ΟΔΟΣ ok."]


def documents(spark, texts=TEXTS):
    rows = [(i, t, f"host{i % 2}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string").repartition(3)


def by_id(df):
    rows = {}
    for row in df.collect():
        assert row["doc_id"] not in rows
        rows[row["doc_id"]] = row
    return rows


def test_measures_match_plain_counting(spark):
    got = by_id(host_quality.apply_host_quality(documents(spark)))
    assert set(got) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = (text or "").split("\n")
        copied = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copied, len(repeated))
        assert tuple(got[i][m] for m in host_quality.MEASURES) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_bad_host_takes_its_documents_with_it(spark):
    good, bad = prose(80), "no " * 5
    rows = [(i, bad if i % 40 else good, "junk.example") for i in range(400)] + \
           [(i, good if i % 40 else bad, f"site{i % 9}.example") for i in range(400, 1200)] + [(1200, good, "new.example")]
    got = by_id(host_quality.apply_host_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not any(got[i]["kept"] for i in range(400))
    assert got[401]["kept"] and got[1200]["kept"]


def test_secrets_match_patterns_and_keep_offsets(spark):
    # Credentials made up for the test.
    texts = ["é PassWord = 'abcdef1' token:x api_key=\"zzzzzz\"", "AKIA" + "A1" * 10 + " AKIASHORT", "0f" * 12 + "g" + "0f" * 11,
             "secret: aaaaaa=bbbb secret==== ſecret=abcdefg", None, "", "https://joe:pw@host.example/x " + "ab12" * 9]
    docs = documents(spark, texts + [texts[0]])
    got = by_id(secret_ledger.report_secrets(docs, new_run_dir(spark, "ledger")))
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts + [texts[0]]):
        text = text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert got[i]["n_assign"] == sum(s[2] == "assign" for s in spans)
        assert set(filter(None, listed.split(","))) <= set(got[i]["spans"].split(","))


def test_ledger_scans_each_blob_and_rule_version_once(spark):
    ledger = new_run_dir(spark, "ledger")
    secret_ledger.scan_unseen(documents(spark, ["a", "b", "a", None]), ledger)
    assert spark.read.parquet(ledger).count() == 3
    secret_ledger.scan_unseen(documents(spark, ["b", "c", "", "c"]), ledger)
    assert spark.read.parquet(ledger).count() == 4
    secret_ledger.scan_unseen(documents(spark, ["b"]), ledger, rule_version="next")
    assert spark.read.parquet(ledger).groupBy("rule_version").count().count() == 2


def test_masking_replaces_only_the_secrets(spark):
    # Made-up credentials; the last text holds two side by side, of which one is found by two rules.
    docs = documents(spark, ["é token=abcdef12 end", "clean", None, "𝒳 secret=" + "0f" * 12 + " AKIA" + "B2" * 10])
    got = by_id(secret_ledger.mask_secrets(docs, new_run_dir(spark, "ledger")))
    assert [got[i]["text"] for i in range(4)] == ["é [SECRET] end", "clean", None, "𝒳 [SECRET] [SECRET]"]
    assert list(got[0].asDict()) == docs.columns


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    got = by_id(simhash.near_duplicate_groups(documents(spark)))
    prints = [plain_fingerprint(t) for t in TEXTS]
    assert [got[i]["fingerprint"] for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(TEXTS))] == plain_groups(prints)


def plain_groups(prints):
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    a, b, c = prose(200), prose(200), prose(200)
    rows = [(4, a), (4, a), (None, a), (3, a), (3, a), (None, b), (None, b), (2, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (None, b), (2, c)])


def test_links_lose_nothing_among_chained_fingerprints(spark):
    prints = [int(p) for p in rng.integers(0, 1 << 63, 40)]
    for p in list(prints):
        for _ in range(12):  # chains of small changes
            for bit in rng.integers(0, 64, rng.integers(1, 4)):
                p ^= 1 << int(bit)
            prints.append(p)
    prints = sorted(set(prints))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "fingerprint long, id long"), 2).collect()
    want = plain_groups(prints)
    group = list(range(len(prints)))
    for a, b in links:
        assert want[a] == want[b]
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == want


def test_link_group_on_dense_neighbours():
    base = 0x0123456789ABCDEF
    prints = [base] + [base ^ 1 << b for b in range(64)] + [base ^ 3 << b ^ 5 << 40 for b in range(30)] + [~base & (1 << 64) - 1]
    prints = list(dict.fromkeys(prints))
    found = simhash.link_group(np.array(prints, np.uint64), 2)
    want = plain_groups(prints)
    assert len(set(zip(found.tolist(), want))) == len(set(want)) == len(set(found.tolist()))


def test_benchmark_hits_match_plain_search(spark):
    items = [prose(40), prose(13), prose(14), "Zwei kurze wörter", "single", "", None, "...", prose(5), "ÉCLAIR Kant éclair x"]
    items.append(items[1])
    texts = TEXTS + [prose(30) + ", " + items[0] + "! " + prose(9), items[1].upper(), prose(300) + " " + items[2], "Single words",
                     "zwei, KURZE wörter; zwei kurze wörter", items[8] + " " + items[8], items[0][10:], "Éclair kant éclair x éclair KANT éclair x"]
    bench = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, words int")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for limit in (64 << 20, 0):
        got = by_id(decontamination.find_benchmark_words(documents(spark, texts), bench, broadcast_bytes=limit))
        for i, text in enumerate(texts):
            words, hit, found = split(text), set(), set()
            for k, item in enumerate(map(split, items)):
                length = min(13, len(item))
                windows = {tuple(item[a:a + length]) for a in range(len(item) - length + 1)} if item else set()
                for a in range(len(words) - length + 1):
                    if tuple(words[a:a + length]) in windows:
                        hit |= set(range(a, a + length))
                        found.add(str(k))
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(words), len(hit), sorted(found)), i


def test_token_ids_are_the_tokenizers():
    from tokenizers import Tokenizer

    # Mixes of letters that change when lower-cased or composed, marks and punctuation.
    signs = list("aEzİıßÉeéñKÅ\u0301\u0307\u00ad") + list(".,!?;:'-(1") + ["ﬁ", "Σ", "中", " ", "\n"]
    texts = ["EVİ.", "EVİ", "İ,", "e\u0301."] + ["".join(rng.choice(signs, rng.integers(1, 9))) for _ in range(20_000)]
    ids_of = packing.ChunkIds(packing.default_tokenizer()).of_text
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids_of(text), "<u4").tolist() == encoded.ids, ascii(text)


def test_packing_keeps_every_token_and_wastes_little(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = TEXTS + ["it's we'll <|endoftext|> x<|ENDOFTEXT|>", "tab\there\x85next　wide \x1c", "naïve été İstanbul 123 a1b2 ½",
                     "don't!!! (why?) http://a.b/c"] + [prose(int(n)) for n in rng.integers(1, 400, 60)]
    capacity = 256
    rows = packing.pack_documents(documents(spark, texts), capacity=capacity).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(pieces) == len(rows)
    total = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part, row = ids[at:at + capacity], pieces.pop((i, piece))
            assert (row["start"], row["length"], row["ids_crc32"]) == (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            total += len(part)
    assert not pieces
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= capacity
    assert len({r["sequence_id"] for r in rows}) <= 1.01 * total / capacity + 1  # cut to the token there would be no waste


def test_second_fit_closes_the_gap():
    assert sorted(map(sorted, packing.best_two_fit([6, 3, 2, 2], 10))) == [[2, 2, 6], [3]]


@pytest.mark.parametrize("operator", [
    host_quality.apply_host_quality, packing.pack_documents, simhash.near_duplicate_groups,
    lambda docs: secret_ledger.report_secrets(docs, new_run_dir(docs.sparkSession, "ledger")),
    lambda docs: decontamination.judge_contamination(docs, docs.selectExpr("doc_id AS item_id", "text")),
])
def test_empty_table(spark, operator):
    assert operator(documents(spark).where("doc_id < 0")).count() == 0
