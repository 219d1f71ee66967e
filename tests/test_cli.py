"""The command line lists the jobs and runs one."""

from __future__ import annotations

import csv
import glob
import os

from screenlytics.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"yearly_best_movies", "snapshot_latest_upsert", "costar_pagerank"} <= set(listed)


def test_runs_a_job_to_csv(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["yearly_movie_counts", sf0001, "--out", out]) == 0
    rows = []
    for part in glob.glob(os.path.join(out, "part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            rows += list(csv.DictReader(fh))
    assert rows and set(rows[0]) == {"startYear", "numMovies"}
