"""Trained text operators on held-out rows, and passages against a plain search, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekpulse.llm import bloom_language_model, language_id, repeated_passages, text_quality, toxicity
from weekpulse.llm.common import id_remainder

rng = np.random.default_rng(11)
NORTH = "the and of house river stone walking under winter light snow mountain".split()
SOUTH = "el la de casa río piedra caminando bajo invierno luz nieve montaña".split()


def prose(words, n):
    return " ".join(rng.choice(words, n))


def by_id(df):
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, prose((NORTH, SOUTH)[i % 2], 80), ("north", "south")[i % 2], "clash") for i in range(240)]
    rows += [(900, None, "north", ""), (901, "", None, ""), (902, "123 !!", "south", ""), (903, prose(NORTH, 20_000), None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_languages_of_unseen_texts(corpus):
    got = by_id(language_id.identify_languages(corpus, id_remainder("doc_id", 3) == 1))
    assert all(got[i]["lang_pred"] == ("north", "south")[i % 2] and 0.5 < got[i]["score"] <= 1 for i in range(240))
    assert [got[i]["lang_pred"] for i in range(900, 904)] == ["und", "und", "und", "north"]
    nothing = language_id.identify_languages(corpus.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {row["lang_pred"] for row in nothing.collect()} == {"und"}


def test_junk_reads_unlike_trusted_text(spark, corpus):
    junk = spark.createDataFrame([(1000, "### " * 60, "north", ""), (1001, prose([w.upper() + "!!" for w in NORTH], 90), "north", ""),
                                  (1002, prose(NORTH, 90), "west", "")], corpus.schema)
    got = by_id(text_quality.judge_quality(corpus.union(junk), corpus.where("doc_id < 200")))
    assert all(got[i]["kept"] for i in range(240)) and got[903]["kept"] and got[1002]["kept"]
    assert not any(got[i]["kept"] for i in (900, 901, 1000, 1001))


def test_all_trusted_texts_train_the_model_or_show_the_limit(spark):
    # Made-up texts, each with a word of its own, which shows whether the text was counted.
    docs = spark.createDataFrame([(i, f"{prose(NORTH, 8)} own{i}", "north") for i in range(3000)], "doc_id long, text string, lang string")
    trained = text_quality._training_texts(docs, docs.select("doc_id"))
    assert trained.count() == docs.where(text_quality._trains()).count() > 1900
    counts = bloom_language_model.count_corpus(trained, 3, lower_case=False).select(F.explode("counts").alias("n"))
    assert counts.where("n = 1").count() == trained.count()


def test_quality_by_parts_of_the_counts(corpus):
    columns = corpus.select("*", F.struct("score").alias("more"))
    whole = by_id(text_quality.judge_quality(columns, corpus.where("doc_id < 200"), carried=["more"]))
    assert whole[3]["more"]["score"] == "clash"
    segments = text_quality.SEGMENT_CHARACTERS
    text_quality.SEGMENT_CHARACTERS = 20_000
    try:
        parts = by_id(text_quality.judge_quality(columns, corpus.where("doc_id < 200"), carried=["more"], broadcast_bytes=1))
    finally:
        text_quality.SEGMENT_CHARACTERS = segments
    assert whole.keys() == parts.keys()
    assert all((parts[i]["perplexity"] or 0) == pytest.approx(row["perplexity"] or 0, rel=0.05) and parts[i]["kept"] == row["kept"] for i, row in whole.items())


def test_toxic_words_are_learned(spark):
    insults = ["blockhead", "nincompoop", "dunderhead"]
    vocabulary = ["".join(rng.choice(list("abcdefghilmnoprstu"), 7)) for _ in range(600)]
    toxic = lambda i: i % 3 == 0
    texts = [prose(vocabulary, 60) + (f" {rng.choice(insults)} " + prose(vocabulary, 20) if toxic(i) else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(400)], "doc_id long, toxic int")
    got = by_id(toxicity.score_toxicity(docs, labels, id_remainder("doc_id", 5) == 0))
    unseen = [got[i]["predicted"] == toxic(i) for i in range(400) if got[i]["held_out"]]
    assert len(unseen) > 50 and np.mean(unseen) > 0.95
    assert not got[400]["predicted"] and not got[401]["predicted"]
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.where("toxic = 2"), F.lit(False)).collect()} == {0.0}


def test_rare_toxic_words_need_no_fixed_share_of_toxic_texts(spark):
    # Made-up texts: one insult in 8 of 500 toxic texts, and a rare word that both kinds have equally often.
    vocabulary = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    texts = [(int(i < 500), prose(vocabulary, 12) + " dunderhead" * (i < 8) + " teapot" * (i % 60 == 0)) for i in range(2000)]
    toxic, ordinary = toxicity.train_dictionaries(spark.createDataFrame(texts, "toxic int, text string"))
    assert b" dunderhead " in toxic and b"dunderhead" not in ordinary
    assert toxic.count(b" teapot ") == ordinary.count(b" teapot ") == 1


@pytest.mark.parametrize("frequent_words", [300_000, 4])
def test_word_scores_are_exact_and_pairs_add_to_them(spark, frequent_words):
    texts = [" ".join(w for _ in range(30) for w in ("Alpha beta", "gamma delta")[rng.integers(2)].split()) for _ in range(40)]
    texts += [None, "", "unknown words", "Éa éa alpha"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = id_remainder("doc_id", 5) == 1
    got = by_id(bloom_language_model.score_texts(docs, held_out, frequent_words=frequent_words, smoothing=1.0))
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if not got[i]["held_out"] for w in t)
    total = counts.total()
    for i, words in enumerate(tokens):
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert got[i]["base_score"] == pytest.approx(want)
    assert all(got[i]["score"] > got[i]["base_score"] for i in range(40))


def test_filter_never_undercounts():
    grams = rng.integers(0, 1 << 63, 5000).astype(np.uint64)
    counts = rng.geometric(0.2, 5000)
    model = bloom_language_model.LevelFilter({0: bloom_language_model.build_segment(grams, counts)}, 1)
    read_counts = lambda grams: bloom_language_model.COUNT_OF_LEVEL[model.levels_of(grams)]
    levels = bloom_language_model.LEVELS
    floor = levels[np.searchsorted(levels, counts, side="right") - 1]
    read = read_counts(grams)
    assert (read >= floor).all() and (read == floor).mean() > 0.95
    assert (read_counts(rng.integers(0, 1 << 63, 5000).astype(np.uint64)) > 0).mean() < 0.05


def test_scores_do_not_depend_on_how_the_filter_is_sent(corpus):
    held_out = id_remainder("doc_id", 5) == 1
    whole, parts = (sorted(map(tuple, bloom_language_model.score_texts(corpus, held_out, broadcast_bytes=most, segment_characters=20_000).collect()))
                    for most in (1 << 28, 1500))
    assert whole == parts and len(whole) == 244


def test_passages_match_plain_search(spark):
    vocabulary = [f"w{i}" for i in range(500)]
    shared, short = prose(vocabulary, 50), prose(vocabulary, 49)
    texts = [prose(vocabulary, 90) for _ in range(6)]
    texts = [texts[0] + " " + shared + " " + texts[1], shared, texts[2] + " " + shared, texts[3] + " " + short, short + " " + texts[4],
             texts[5] + " x " + texts[5], prose(vocabulary, 400), None, "", texts[0] + " " + shared]
    # Long passages between common lines of 40 words, of which one copy has an edited word next to the passage.
    opening, closing = prose(vocabulary, 40), prose(vocabulary, 40)
    texts += [prose(vocabulary, 30) + " " + opening, closing + " " + prose(vocabulary, 30)]
    for passage in [prose(vocabulary, 358) for _ in range(8)]:
        texts += [f"{opening} {passage} {closing}", f"{opening.rsplit(' ', 1)[0]} x {passage} y {closing.split(' ', 1)[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got, passages = {}, repeated_passages.repeated_passages(docs).collect()
    for row in passages:
        got.setdefault(row["doc_id"], set()).update(range(row["start_word"], row["end_word"]))
    words = [(t or "").split() for t in texts]
    where = {}
    for i, text in enumerate(words):
        for k in range(len(text) - 49):
            where.setdefault(tuple(text[k:k + 50]), set()).add(i)
    want = {i: {k + j for k in range(len(t) - 49) if len(where[tuple(t[k:k + 50])]) > 1 for j in range(50)} for i, t in enumerate(words)}
    assert got == {i: hit for i, hit in want.items() if hit}
    assert len(passages) == sum(k - 1 not in hit for hit in want.values() for k in hit)


def test_empty_tables(corpus):
    none = corpus.where("doc_id < 0")
    assert language_id.identify_languages(none, F.lit(False)).count() == 0
    assert text_quality.judge_quality(none, none).count() == 0
    assert bloom_language_model.score_texts(none, F.lit(False)).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert toxicity.score_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")), F.lit(False)).count() == 0


def test_packed_counts_are_narrow_and_exact():
    keys = np.arange(1, 1001, dtype=np.uint64)
    once = bloom_language_model._by_segment(1, keys, np.ones(1000, np.int64), 4).to_pandas()
    assert once["counts"].map(len).sum() == 1000  # one byte a count
    large = np.where(keys == 7, 2**40, 100)
    rows = bloom_language_model._by_segment(1, keys, large, 4).to_pandas()
    merged, sums = bloom_language_model.merge_counts(*(a + b for a, b in zip(bloom_language_model._unpack(once), bloom_language_model._unpack(rows))))
    assert merged.tolist() == keys.tolist() and sums.tolist() == (large + 1).tolist()
    hundreds = np.full(1000, 100, np.int8)
    assert set(bloom_language_model.merge_counts([keys, keys], [hundreds, hundreds])[1].tolist()) == {200}
