"""The command line: listing jobs and running one into a Parquet folder."""

from __future__ import annotations

import os

from forecourt.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 60
    assert all(line.split(": ", 1)[1] for line in lines)


def test_run_writes_the_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["run", "count_catalogue", "--base", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first()["n"] > 0
