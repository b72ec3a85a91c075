"""The pipeline's stages judge every row by itself, whatever its id, and pass all columns through."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from weekpulse.llm.secret_ledger import mask_secrets, scan_unseen
from weekpulse.session import new_run_dir

rng = np.random.default_rng(3)
WORDS = [a + b + c for a in "bdfg" for b in "aeiou" for c in ("l", "m", "nt", "rsk", "ta")]
SCHEMA = "doc_id long, text string, lang string, row_key string, rejected_key long, _row string"


def prose(n: int = 90) -> str:
    """Common words and, as in real texts, a few that stand nowhere else."""
    rare = [f"w{x}" for x in rng.integers(0, 1 << 40, rng.integers(0, 9))]
    return " ".join(rng.permutation([*rng.choice(WORDS, n), *rare]))


PASSAGE = prose(40)
JUNK = "### $$$ " * 60


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: 150 good documents, and good, junk and benchmark texts that share an id or have none."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(), "en") for i in range(150)]
    rows += [(700, JUNK, "en"), (700, prose(), "en"), (None, JUNK, "en"), (None, prose(), "en"), (None, prose(), None), (500, None, "en"), (501, " ", None),
             (8, f"{prose(30)} {PASSAGE}", "en"), (None, f"{PASSAGE} {prose(30)}", "en")]
    # A made-up password, to be masked.
    rows += [(600, prose() + " password = hunter2hunter2", "en"), (600, prose(), "en")]
    spark.createDataFrame([(*row, "clash", i, "clash") for i, row in enumerate(rows)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(150)] + [(None, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_stage_drops_junk_rows_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_readable(spark, docs, folder)
    assert kept.columns == docs.columns
    dropped = Counter(map(tuple, docs.collect())) - Counter(map(tuple, kept.collect()))
    assert {(row[0], row[1]) for row in dropped} == {(700, JUNK), (None, JUNK), (500, None), (501, " ")}


def test_benchmark_stage_drops_contaminated_rows_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    dropped = Counter(map(tuple, docs.collect())) - Counter(map(tuple, kept.collect()))
    assert sorted((row[0] or 0) for row in dropped) == [0, 8] and all(PASSAGE in row[1] for row in dropped)


def test_all_stages_in_a_row(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = Counter(row["doc_id"] for row in rows)
    # Gone: document 8 and one without an id (benchmark text), and rows without words or with junk.
    assert ids == Counter([i for i in range(150) if i != 8] + [8, None, None, 600, 600, 700])
    assert all(row["length"] > 0 for row in rows)


def test_stages_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_blob_added_twice_to_the_ledger_gives_one_row(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "password = hunter2hunter2")], "doc_id long, text string")
    ledger, other = new_run_dir(spark, "ledger"), new_run_dir(spark, "ledger")
    scan_unseen(docs, ledger)
    scan_unseen(docs, other)
    spark.read.parquet(other).write.mode("append").parquet(ledger)
    assert [tuple(row) for row in mask_secrets(docs, ledger).collect()] == [(1, "[SECRET]")]
