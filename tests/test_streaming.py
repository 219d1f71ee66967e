"""Streaming jobs over the rating feed equal the batch definitions.

The feed is split by arrival time into several files so that every job folds
several micro-batches; one test stops a job half way and resumes it, another
replays a micro-batch as Structured Streaming does after a failure.
"""

from __future__ import annotations

import datetime
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from screenlytics import jobs
from screenlytics.catalog import SCHEMAS, load_catalog
from screenlytics.plans import feed
from screenlytics.streaming import snapshots as S
from screenlytics.testing import diff_rows

JOBS = [
    (S.LatestRatings, feed.snapshot_latest),
    (S.DailyCounts, feed.snapshot_daily_counts),
    (S.ObservationHistory, feed.snapshot_dedupe),
    (S.LateArrivals, feed.late_arrival_audit),
    (S.FeedVolumeWindows, feed.hourly_feed_volume_windows),
    (S.ObservationSessions, feed.observation_sessions),
    (S.FeedValidation, feed.snapshot_validation),
]


def split_feed(source_dir: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(os.path.join(source_dir, "rating_snapshots.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    os.makedirs(target, exist_ok=True)
    paths = []
    n = table.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(target, f"delivery-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, sf0001):
    target = str(tmp_path_factory.mktemp("feed") / "in")
    split_feed(sf0001, target, 4)
    return target


@pytest.mark.parametrize("job_class,batch_fn", JOBS, ids=[j.name for j, _ in JOBS])
def test_stream_equals_batch(spark, sf0001, split_dir, tmp_path, job_class, batch_fn):
    job = job_class(spark, str(tmp_path / "state"))
    got = S.run_to_end(job, split_dir, max_files_per_trigger=1)
    expected = batch_fn(load_catalog(spark, sf0001)).select(*got.columns)
    problem = diff_rows(got.collect(), expected.collect())
    assert not problem, problem


def test_resume_after_stop(spark, sf0001, tmp_path):
    all_files = split_feed(sf0001, str(tmp_path / "all"), 4)
    live = tmp_path / "live"
    live.mkdir()
    for path in all_files[:2]:
        shutil.copy(path, live)
    state = str(tmp_path / "state")
    S.run_to_end(S.DailyCounts(spark, state), str(live), max_files_per_trigger=1)
    for path in all_files[2:]:
        shutil.copy(path, live)
    got = S.run_to_end(S.DailyCounts(spark, state), str(live), max_files_per_trigger=1)
    expected = feed.snapshot_daily_counts(load_catalog(spark, sf0001))
    assert not diff_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("job_class", [S.DailyCounts, S.LatestRatings, S.ObservationHistory, S.ObservationSessions])
def test_replayed_batch_is_not_applied_twice(spark, sf0001, tmp_path, job_class):
    deliveries = load_catalog(spark, sf0001).rating_snapshots
    first, second = deliveries.randomSplit([0.5, 0.5], seed=5)
    job = job_class(spark, str(tmp_path / "state"))
    job._process(first, 0)
    job._process(second, 1)
    once = job.result().collect()
    job._process(second, 1)
    assert not diff_rows(job.result().collect(), once)


def test_windows_and_days_do_not_depend_on_the_session_time_zone(spark, sf0001, tmp_path):
    from screenlytics.testing import duckdb_query

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job_class, sql in ((S.FeedVolumeWindows, feed.HOURLY_FEED_VOLUME_WINDOWS_SQL),
                               (S.DailyCounts, feed.SNAPSHOT_DAILY_COUNTS_SQL)):
            job = job_class(spark, str(tmp_path / job_class.name))
            got = S.run_to_end(job, sf0001, pattern="rating_snapshots.parquet")
            columns, expected = duckdb_query(sf0001, sql)
            problem = diff_rows(got.select(*columns).collect(), expected)
            assert not problem, problem
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_quarantine_and_passed_rows_split_the_feed(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    feed_rows = load_catalog(spark, sf0001).rating_snapshots
    validation = S.FeedValidation(spark, str(tmp_path / "validation"))
    rejected = S.run_to_end(validation, sf0001, pattern="rating_snapshots.parquet")
    passed = validation.passed()
    assert rejected.count() + passed.count() == feed_rows.count()
    assert passed.drop("reason").exceptAll(feed_rows.where(feed.validation_reason().isNull())).count() == 0

    latest = S.LatestRatings(spark, str(tmp_path / "latest"))
    S.run_to_end(latest, sf0001, pattern="rating_snapshots.parquet")
    quarantined = latest.quarantined()
    invalid = feed_rows.where(feed.rating_reason().isNotNull())
    assert quarantined.count() == invalid.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_a_later_file_may_hold_the_first_delivery(spark, tmp_path):
    """Made-up deliveries of one observation, the earliest in the second file."""
    day = lambda n: datetime.datetime(2026, 1, n, tzinfo=datetime.timezone.utc)
    feed_dir = tmp_path / "in"
    for number, (received, votes) in enumerate([(9, 5), (2, 4), (3, 3)]):
        rows = [("tt1", 8.0, votes, day(1), day(received))]
        frame = spark.createDataFrame(rows, SCHEMAS["rating_snapshots"]).coalesce(1)
        frame.write.mode("append").parquet(str(feed_dir))
        time.sleep(0.05 * (number < 2))
    found = S.run_to_end(S.ObservationHistory(spark, str(tmp_path / "state")), str(feed_dir), max_files_per_trigger=1).collect()
    assert [(r.received_at.day, r.numVotes, r.deliveries) for r in found] == [(2, 4, 3)]


def test_feed_reports_set_rejected_deliveries_aside(spark, tmp_path, monkeypatch):
    day = datetime.datetime(2026, 1, 1)
    rows = [("tt1", 0.0, 1, day, day), ("tt1", None, 1, day, day), ("tt1", 8.0, 1, day, day)]
    spark.createDataFrame(rows, SCHEMAS["rating_snapshots"]).write.parquet(str(tmp_path / "rating_snapshots.parquet"))
    monkeypatch.setattr(jobs, "output_dir", lambda *names: str(tmp_path / "out"))
    assert jobs.vote_growth_per_title(spark, str(tmp_path)).count() == 1
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()) == ["missing_rating", "rating_out_of_range"]
