"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from weekpulse.__main__ import job_names, main

from paths import data_root


def test_list_names_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "campaign_kpi_report" in listed and "_kpi" not in listed


def test_job_result_written_as_parquet(spark, tmp_path):
    out = str(tmp_path / "digest")
    main(["channel_digest_history", os.path.join(data_root(), "sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["week", "metric", "side", "rank", "channel", "value"]
    assert written.count() > 0
