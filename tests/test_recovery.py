"""Outputs that survive reruns, folders of part files, long chains and broken tables."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_catalog, rows_of
from screenlytics import jobs
from screenlytics.catalog import load_catalog
from screenlytics.operators.graph import connected_components
from screenlytics.plans import feed, quality
from screenlytics.plans.batch import export_reports
from screenlytics.session import output_dir
from screenlytics.sources.sinks import CSV_READ_OPTIONS
from screenlytics.streaming.snapshots import ObservationHistory

STREAMS = ["snapshot_latest_upsert", "snapshot_daily_counts", "snapshot_dedupe", "late_arrival_audit", "hourly_feed_volume_windows", "observation_sessions", "snapshot_validation"]


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    spark.read.parquet(f"{sf0001}/rating_snapshots.parquet").repartition(3).write.parquet(f"{folder}/rating_snapshots.parquet")
    return str(folder)


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_a_feed_of_part_files_and_resume(spark, part_files, name):
    expected = getattr(feed, name.removesuffix("_upsert"))(load_catalog(spark, part_files))
    first = getattr(jobs, name)(spark, part_files)
    assert rows_of(first, *expected.columns) == rows_of(expected)
    assert rows_of(getattr(jobs, name)(spark, part_files), *expected.columns) == rows_of(expected)


def test_a_replayed_batch_leaves_the_history_unchanged(spark, sf0001, tmp_path):
    batch = load_catalog(spark, sf0001)["rating_snapshots"]
    job = ObservationHistory(spark, str(tmp_path))
    job._process(batch, 0)
    before = job.history.read().count()
    job._process(batch, 0)
    assert job.history.read().count() == before == batch.select("tconst", "snapshot_at").distinct().count()


def test_a_long_falling_chain_is_one_group(spark):
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = spark.createDataFrame(list(zip(nodes[1:], nodes)), "src string, dst string")
    found = connected_components(edges.select(F.col("src").alias("node")), edges)
    assert found.count() == 400
    assert rows_of(found.select("component").distinct()) == [("n0000",)]


def test_no_row_is_lost_in_quarantine(spark):
    credits = [
        ("t1", None, "p1", "actor", None, None),
        ("t2", 1, "p1", "actor", None, None),
        ("t2", 1, "p1", "actor", None, None),
        ("t2", 1, "p2", "actor", None, None),
    ]
    ratings = [("t1", 0.5, 10), ("t1", 7.5, 10), (None, 5.0, 1)]
    cat = make_catalog(spark, principals=credits, ratings=ratings)
    for table, rows, kept in (("principals", 4, 1), ("ratings", 3, 1)):
        clean, rejected = quality.quarantine_table(cat[table], table)
        assert clean.count() == kept
        assert clean.count() + rejected.agg(F.sum("copies")).first()[0] == rows
    assert rows_of(quality.quarantine_table(cat["ratings"], "ratings")[0]) == [("t1", 7.5, 10)]


def test_a_report_writes_its_rows_and_replaces_them(spark, sf0001):
    for _ in range(2):
        rows = jobs.genre_mean_ratings(spark, sf0001)
        stored = spark.read.options(**CSV_READ_OPTIONS).csv(output_dir(spark, "reports/genre_mean_ratings", sf0001))
        assert stored.count() == rows.count() > 0
        assert stored.columns == rows.columns


def test_an_unreadable_table_fails_only_its_reports(spark, sf0001, tmp_path):
    for name in ("titles", "ratings"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    (tmp_path / "episodes.parquet").write_text("made up for the test: not a Parquet file")
    reports = {"season": lambda cat: cat["episodes"].select("tconst"), "titles": lambda cat: cat["titles"].select("tconst")}
    done = export_reports(spark, load_catalog(spark, str(tmp_path)), str(tmp_path / "out"), reports)
    assert {r.report: r.status for r in done.collect()} == {"season": "failed", "titles": "written"}


def test_the_sources_own_file_names_load(spark, tmp_path):
    (tmp_path / "title.ratings.tsv").write_text("tconst\taverageRating\tnumVotes\ntt1\t7.5\t12\ntt2\t\\N\t3\n")
    assert rows_of(load_catalog(spark, str(tmp_path), fmt="tsv")["ratings"]) == [("tt1", 7.5, 12), ("tt2", None, 3)]


def test_sessions_split_just_over_seven_days(spark):
    start = dt.datetime(2026, 1, 1, 12)
    times = [start, start + dt.timedelta(days=7), start + dt.timedelta(days=14, microseconds=1)]
    cat = make_catalog(spark, rating_snapshots=[("t1", 7.0, 1, t, t) for t in times])
    assert [r[3] for r in rows_of(feed.observation_sessions(cat))] == [2, 1]


def test_quarantine_moves_only_rows_with_repeated_keys(spark, tmp_path):
    ratings = [(f"t{i}", 5.0, i) for i in range(50)] + [("t1", 6.0, 1), ("t1", 4.0, 1), ("t2", 5.0, 2), ("t3", 0.5, 1), (None, 5.0, 1)]
    cat = make_catalog(spark, ratings=ratings)
    quality._distinct_rows(cat["ratings"]).write.parquet(f"{tmp_path}/groups")
    groups = spark.read.parquet(f"{tmp_path}/groups")
    quality.repeated_keys(groups, "ratings").write.parquet(f"{tmp_path}/repeated")
    repeated = spark.read.parquet(f"{tmp_path}/repeated")
    assert rows_of(repeated) == [("t1",), ("t3",)]
    clean, rejected = quality.quarantine_table(cat["ratings"], "ratings", groups, repeated)
    assert rows_of(clean) == sorted([(f"t{i}", 5.0, i) for i in range(50) if i != 1] + [("t1", 4.0, 1)], key=repr)
    assert set(rows_of(rejected, "tconst", "averageRating", "rule", "copies")) == {
        (None, 5.0, "null_key", 1),
        ("t1", 5.0, "repeated_key", 1),
        ("t1", 6.0, "repeated_key", 1),
        ("t2", 5.0, "repeated_row", 1),
        ("t3", 0.5, "rating_out_of_range", 1),
    }
    assert rejected.count() == 5
    plan = clean.select("*")._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning")[1:]
    assert len(shuffled) == 1 and "LeftSemi" in shuffled[0]
