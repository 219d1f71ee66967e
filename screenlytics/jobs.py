"""Entry points: each job takes a SparkSession and the folder holding the tables.

A report job loads the catalog from ``<directory>/<table>.parquet`` and returns
the report's lazy DataFrame. Jobs that write data (ingest, exports, quarantine,
streaming sinks) write to the folder that :func:`screenlytics.session.output_dir`
names for the job and ``directory``, and return their summary DataFrame.
"""

from __future__ import annotations

import functools
import weakref
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from screenlytics.catalog import Catalog, load_catalog, table_path
from screenlytics.plans import (
    approx,
    basics,
    batch,
    collaborations,
    crosswalk,
    documents,
    extracts,
    feed,
    genres,
    graphs,
    ingest,
    namesakes,
    people,
    predictions,
    profile,
    quality,
    relations,
    series,
    suggestions,
    titles,
)
from screenlytics.session import output_dir
from screenlytics.sources.sinks import write_csv, write_table
from screenlytics.streaming import snapshots
from screenlytics.streaming.state import is_folder

# The feed table's file inside a folder of tables.
FEED_FILE = "rating_snapshots.parquet"
# A backlog of part files is taken this many at a time.
FILES_PER_BATCH = 1000

Job = Callable[[SparkSession, str], DataFrame]


def over_catalog(report: Callable[[Catalog], DataFrame]) -> Job:
    """Turn a report over a catalog into a job over a folder of tables."""

    @functools.wraps(report)
    def job(spark: SparkSession, directory: str) -> DataFrame:
        return report(load_catalog(spark, directory))

    return job


def report_job(report: Callable[[Catalog], DataFrame]) -> Job:
    """Turn a report into a job that also writes it as CSV, to the report's own output folder.

    The report is computed once: its rows are kept in the executors' memory or disks for the caller, until it lets go of them.
    """

    @functools.wraps(report)
    def job(spark: SparkSession, directory: str) -> DataFrame:
        rows = report(load_catalog(spark, directory)).persist()
        weakref.finalize(rows, rows._jdf.unpersist, False).atexit = False
        write_csv(rows, output_dir(spark, f"reports/{report.__name__}", directory))
        return rows

    return job


# Title selections and yearly counts.
horror_movie_ratings = report_job(titles.horror_movie_ratings)
acclaimed_titles = report_job(titles.acclaimed_titles)
yearly_movie_counts = report_job(titles.yearly_movie_counts)
yearly_best_movies = report_job(titles.yearly_best_movies)
most_translated_titles = report_job(titles.most_translated_titles)
lowest_rated_movies = report_job(titles.lowest_rated_movies)
recent_panned_movies = report_job(titles.recent_panned_movies)
yearly_documentary_counts = report_job(titles.yearly_documentary_counts)
cast_size_distribution = over_catalog(titles.cast_size_distribution)
original_title_differences = over_catalog(titles.original_title_differences)
decade_type_rollup = over_catalog(titles.decade_type_rollup)
region_language_reach = over_catalog(titles.region_language_reach)
votes_percentile_within_type = over_catalog(titles.votes_percentile_within_type)
writer_director_overlap = over_catalog(titles.writer_director_overlap)
title_language_coverage = over_catalog(titles.title_language_coverage)

# Careers.
performer_weighted_ranking = report_job(people.performer_weighted_ranking)
longest_movie_writing_credits = report_job(people.longest_movie_writing_credits)
small_filmography_directors = report_job(people.small_filmography_directors)
actor_title_counts = report_job(people.actor_title_counts)
director_mean_ratings = report_job(people.director_mean_ratings)
performer_debut_cohorts = report_job(people.performer_debut_cohorts)
long_drama_actor_counts = report_job(people.long_drama_actor_counts)
young_debut_ratings = report_job(people.young_debut_ratings)
known_for_titles = over_catalog(people.known_for_titles)
profession_counts = over_catalog(people.profession_counts)
person_career_summary = over_catalog(people.person_career_summary)
performer_ranking_by_votes = over_catalog(people.performer_ranking_by_votes)
namesake_groups = over_catalog(people.namesake_groups)
credit_category_pivot = over_catalog(people.credit_category_pivot)
age_at_release = over_catalog(people.age_at_release)
posthumous_credits = over_catalog(people.posthumous_credits)
decade_top_performers = over_catalog(people.decade_top_performers)

# Genres.
genre_mean_ratings = report_job(genres.genre_mean_ratings)
genre_best_movie = report_job(genres.genre_best_movie)
genre_pair_counts = report_job(genres.genre_pair_counts)
genre_most_voted_movies = report_job(genres.genre_most_voted_movies)
genre_year_counts = over_catalog(genres.genre_year_counts)
weighted_genre_ratings = over_catalog(genres.weighted_genre_ratings)
runtime_by_genre = over_catalog(genres.runtime_by_genre)
genre_pair_lift = over_catalog(genres.genre_pair_lift)

# Pairs of people.
writer_director_partners = report_job(collaborations.writer_director_partners)
frequent_costars = report_job(collaborations.frequent_costars)
shared_team_titles = over_catalog(collaborations.shared_team_titles)

# Series.
season_mean_ratings = report_job(series.season_mean_ratings)
series_episode_counts = report_job(series.series_episode_counts)
series_season_summary = over_catalog(series.series_season_summary)
season_rating_change = over_catalog(series.season_rating_change)
episode_numbering_audit = over_catalog(series.episode_numbering_audit)
series_lifespan = over_catalog(series.series_lifespan)
series_crew_continuity = over_catalog(series.series_crew_continuity)

# Shared relations, materialized.
rated_titles = over_catalog(relations.rated_titles)
title_genre_rows = over_catalog(relations.title_genre_rows)
crew_credit_rows = over_catalog(relations.crew_credit_rows)

# Profiles.
preview_tables = over_catalog(profile.preview_tables)
profile_row_counts = over_catalog(profile.profile_row_counts)
profile_numeric = over_catalog(profile.profile_numeric)


def profile_schema(spark: SparkSession, directory: str) -> DataFrame:
    """Every column of every table with its position, type and nullability."""
    stored = {name: spark.read.parquet(table_path(directory, name)) for name in load_catalog(spark, directory)}
    return profile.profile_schema(spark, Catalog(stored))


# Load checks.
dangling_reference_audit = over_catalog(quality.dangling_reference_audit)


def catalog_quality_audit(spark: SparkSession, directory: str) -> DataFrame:
    """Quarantine rule violations, write clean typed tables, and return the counts."""
    return quality.write_quarantined_catalog(load_catalog(spark, directory), output_dir(spark, "quality", directory))


def dedupe_repeated_rows(spark: SparkSession, directory: str) -> DataFrame:
    """Write every table without repeated rows and return rows in, out and removed."""
    return quality.write_deduplicated_catalog(load_catalog(spark, directory), output_dir(spark, "dedupe", directory))


# Loading jobs.
def ingest_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Load the raw tables, resolve null markers and write typed tables."""
    return ingest.ingest_catalog(spark, directory, output_dir(spark, "ingest", directory))


def tsv_round_trip(spark: SparkSession, directory: str) -> DataFrame:
    """Write every table as tab-separated text and check it reads back unchanged."""
    return ingest.tsv_round_trip(spark, directory, output_dir(spark, "tsv", directory))


def title_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Export one nested JSON document per title and return them."""
    return documents.export_title_documents(spark, load_catalog(spark, directory), output_dir(spark, "documents", directory))


def catalog_extract(spark: SparkSession, directory: str) -> DataFrame:
    """Write a self-contained catalog of the horror titles and count its rows."""
    return extracts.catalog_extract(spark, load_catalog(spark, directory), output_dir(spark, "extract", directory))


def catalog_crosswalk(spark: SparkSession, directory: str) -> DataFrame:
    """Find the catalog id of every archived title."""
    return crosswalk.catalog_crosswalk(spark.read.parquet(table_path(directory, "archive_titles")), load_catalog(spark, directory))


def report_export_batch(spark: SparkSession, directory: str) -> DataFrame:
    """Run every report and write each to its own CSV folder."""
    return batch.export_reports(spark, load_catalog(spark, directory), output_dir(spark, "report-batch", directory))


# Graphs.
costar_components = over_catalog(graphs.costar_components)
costar_distance = over_catalog(graphs.costar_distance)
costar_pagerank = over_catalog(graphs.costar_pagerank)
director_writer_reach = over_catalog(graphs.director_writer_reach)

# Models.
def rating_prediction(spark: SparkSession, directory: str) -> DataFrame:
    """Predict the rating of every archived title, rated or not."""
    return predictions.predict_ratings(spark.read.parquet(table_path(directory, "archive_titles")))


def genre_inference(spark: SparkSession, directory: str) -> DataFrame:
    """Suggest the genres of every archived title, stored or not."""
    return suggestions.suggest_genres(*(spark.read.parquet(table_path(directory, name)) for name in ("archive_titles", "archive_credits")))


def namesake_resolution(spark: SparkSession, directory: str) -> DataFrame:
    """Find the archived person records that are one person's."""
    return namesakes.resolve_namesakes(*(spark.read.parquet(table_path(directory, name)) for name in ("archive_people", "archive_credits")))


# Approximate statistics.
approx_yearly_distinct_performers = over_catalog(approx.approx_yearly_distinct_performers)
approx_vote_quantiles_by_genre = over_catalog(approx.approx_vote_quantiles_by_genre)
approx_heavy_credit_people = over_catalog(approx.approx_heavy_credit_people)

# The rating snapshot feed, batch views.
def feed_report(report: Callable[[Catalog], DataFrame]) -> Job:
    """Turn a report over valid deliveries into a job that also sets the others aside, with their reasons."""

    @functools.wraps(report)
    def job(spark: SparkSession, directory: str) -> DataFrame:
        cat = load_catalog(spark, directory)
        write_table(feed.rejected_deliveries(cat.rating_snapshots), f"{output_dir(spark, report.__name__, directory)}/quarantine")
        return report(cat)

    return job


vote_growth_per_title = feed_report(feed.vote_growth_per_title)
rating_change_events = feed_report(feed.rating_change_events)
snapshot_ratings_reconcile = over_catalog(feed.snapshot_ratings_reconcile)
month_end_ratings = over_catalog(feed.month_end_ratings)
weekly_vote_chart = over_catalog(feed.weekly_vote_chart)


# The rating snapshot feed, streamed in arrival order from the folder's feed file.
def _stream(job_class: type[snapshots.FeedJob], spark: SparkSession, directory: str) -> DataFrame:
    job = job_class(spark, output_dir(spark, f"feed/{job_class.name}", directory))
    path = f"{directory.rstrip('/')}/{FEED_FILE}"
    if is_folder(spark, path):
        return snapshots.run_to_end(job, path, max_files_per_trigger=FILES_PER_BATCH)
    return snapshots.run_to_end(job, directory, pattern=FEED_FILE)


def snapshot_latest_upsert(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into a current-ratings table keyed by title; quarantine invalid rows."""
    return _stream(snapshots.LatestRatings, spark, directory)


def snapshot_daily_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into per-day counts of observations, titles and deliveries."""
    return _stream(snapshots.DailyCounts, spark, directory)


def snapshot_dedupe(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into a history holding each observation once."""
    return _stream(snapshots.ObservationHistory, spark, directory)


def late_arrival_audit(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into per-day counts of late deliveries and the longest delay."""
    return _stream(snapshots.LateArrivals, spark, directory)


def hourly_feed_volume_windows(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into sliding one-day arrival windows of deliveries and titles."""
    return _stream(snapshots.FeedVolumeWindows, spark, directory)


def observation_sessions(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into per-title observation sessions split by week-long gaps."""
    return _stream(snapshots.ObservationSessions, spark, directory)


def snapshot_validation(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed through its schema rules; return the quarantined deliveries."""
    return _stream(snapshots.FeedValidation, spark, directory)


# Building blocks, one small catalog question each.
project_columns = over_catalog(basics.project_columns)
filter_compare = over_catalog(basics.filter_compare)
filter_range = over_catalog(basics.filter_range)
filter_in_list = over_catalog(basics.filter_in_list)
filter_present = over_catalog(basics.filter_present)
filter_contains = over_catalog(basics.filter_contains)
project_by_type = over_catalog(basics.project_by_type)
join_inner_using = over_catalog(basics.join_inner_using)
join_inner_on = over_catalog(basics.join_inner_on)
join_left_lookup = over_catalog(basics.join_left_lookup)
join_pair_labels = over_catalog(basics.join_pair_labels)
join_key_filter = over_catalog(basics.join_key_filter)
agg_count = over_catalog(basics.agg_count)
agg_count_distinct = over_catalog(basics.agg_count_distinct)
agg_mean = over_catalog(basics.agg_mean)
agg_weighted_mean = over_catalog(basics.agg_weighted_mean)
agg_rows_at_min = over_catalog(basics.agg_rows_at_min)
agg_first_seen_cohorts = over_catalog(basics.agg_first_seen_cohorts)
agg_collect_list = over_catalog(basics.agg_collect_list)
agg_having = over_catalog(basics.agg_having)
window_top_k_per_group = over_catalog(basics.window_top_k_per_group)
window_top_n_global = over_catalog(basics.window_top_n_global)
window_rank_global = over_catalog(basics.window_rank_global)
window_first_per_group = over_catalog(basics.window_first_per_group)
sort_multi_key = over_catalog(basics.sort_multi_key)
sort_top_k = over_catalog(basics.sort_top_k)
explode_delimited = over_catalog(basics.explode_delimited)
explode_cross_lists = over_catalog(basics.explode_cross_lists)
array_sort_size_item = over_catalog(basics.array_sort_size_item)
derive_arithmetic = over_catalog(basics.derive_arithmetic)
round_half_up = over_catalog(basics.round_half_up)
array_pair_combinations = over_catalog(basics.array_pair_combinations)


def scan_typed_tsv(spark: SparkSession, directory: str) -> DataFrame:
    """Write titles in the source's text format and read them back with the declared schema."""
    return basics.scan_typed_tsv(spark, directory, output_dir(spark, "scan", directory))


def load_catalog_summary(spark: SparkSession, directory: str) -> DataFrame:
    """Which catalog tables a folder holds, and their column counts."""
    return basics.load_catalog_summary(spark, directory)


def sink_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Write a report with a list column as CSV and read it back."""
    return basics.sink_csv(spark, load_catalog(spark, directory), output_dir(spark, "csv", directory))
