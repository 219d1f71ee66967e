"""Physical plans have the shape the library promises at scale."""

from __future__ import annotations

import re

import pytest

from screenlytics.catalog import load_catalog
from screenlytics.plans import batch, documents, titles
from screenlytics.plans.ingest import ingest_catalog

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(batch.REPORTS))
def test_reports_have_no_python_evaluation_or_cartesian_joins(spark, sf0001, name):
    plan = physical_plan(batch.REPORTS[name](load_catalog(spark, sf0001)))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical_plan(titles.yearly_movie_counts(load_catalog(spark, sf0001)))
    assert "ReadSchema: struct<titleType:string,startYear:int>" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf0001):
    df = titles.yearly_best_movies(load_catalog(spark, sf0001))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_typed_tables_push_filters_into_the_scan(spark, sf0001, tmp_path):
    out = str(tmp_path / "typed")
    ingest_catalog(spark, sf0001, out).collect()
    cat = load_catalog(spark, out, clean_markers=False)
    plan = physical_plan(titles.yearly_movie_counts(cat))
    assert "EqualTo(titleType,movie)" in plan


# Jobs that write data or iterate when called; their plans are checked elsewhere.
NOT_PLANNED_HERE = {
    "ingest_catalog", "tsv_round_trip", "report_export_batch", "catalog_quality_audit", "dedupe_repeated_rows",
    "scan_typed_tsv", "sink_csv", "snapshot_latest_upsert", "snapshot_daily_counts", "snapshot_dedupe",
    "late_arrival_audit", "hourly_feed_volume_windows", "observation_sessions", "snapshot_validation",
    "costar_components", "costar_distance", "costar_pagerank", "director_writer_reach",
}


def test_single_partition_exchanges_carry_only_bounded_rows(spark, sf0001):
    """A shuffle into one partition may only sit above a global partial aggregate
    (one row per task), the per-bucket offsets of a rank (one row per bucket) or
    a per-task limit."""
    from screenlytics import jobs
    from screenlytics.__main__ import job_names

    for name in job_names():
        if name in NOT_PLANNED_HERE:
            continue
        lines = physical_plan(getattr(jobs, name)(spark, sf0001)).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = lines[i + 1]
                bounded = ("keys=[]" in below, "keys=[__bucket" in below, "LocalLimit" in below)
                assert any(bounded), f"{name}: {below.strip()}"


@pytest.mark.parametrize(
    "name",
    ["yearly_best_movies", "frequent_costars", "performer_weighted_ranking", "genre_best_movie",
     "writer_director_partners", "most_translated_titles", "young_debut_ratings"],
)
def test_results_do_not_depend_on_partitioning(spark, sf0001, name):
    """Tie-breaks are total, so a different shuffle layout gives the same rows."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = batch.REPORTS[name](load_catalog(spark, sf0001))
            results.append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_title_documents_collect_lists_after_the_shuffle(spark, sf0001):
    plan = physical_plan(documents.title_documents(load_catalog(spark, sf0001)))
    assert "partial_collect_set" in plan
    assert not re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*partial_collect_set", plan)
