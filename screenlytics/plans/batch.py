"""The catalog job: every report computed and written to its own CSV folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.catalog import Catalog, MissingTableError
from screenlytics.plans import collaborations, genres, people, series, titles
from screenlytics.session import in_parallel
from screenlytics.sources.sinks import CSV_READ_OPTIONS, write_csv

log = logging.getLogger(__name__)

# The catalog's reports, in the order the job runs them.
REPORTS: dict[str, Callable[[Catalog], DataFrame]] = {
    "horror_movie_ratings": titles.horror_movie_ratings,
    "acclaimed_titles": titles.acclaimed_titles,
    "yearly_movie_counts": titles.yearly_movie_counts,
    "performer_weighted_ranking": people.performer_weighted_ranking,
    "longest_movie_writing_credits": people.longest_movie_writing_credits,
    "small_filmography_directors": people.small_filmography_directors,
    "yearly_best_movies": titles.yearly_best_movies,
    "actor_title_counts": people.actor_title_counts,
    "director_mean_ratings": people.director_mean_ratings,
    "genre_mean_ratings": genres.genre_mean_ratings,
    "season_mean_ratings": series.season_mean_ratings,
    "genre_best_movie": genres.genre_best_movie,
    "writer_director_partners": collaborations.writer_director_partners,
    "most_translated_titles": titles.most_translated_titles,
    "performer_debut_cohorts": people.performer_debut_cohorts,
    "lowest_rated_movies": titles.lowest_rated_movies,
    "genre_pair_counts": genres.genre_pair_counts,
    "frequent_costars": collaborations.frequent_costars,
    "long_drama_actor_counts": people.long_drama_actor_counts,
    "recent_panned_movies": titles.recent_panned_movies,
    "yearly_documentary_counts": titles.yearly_documentary_counts,
    "series_episode_counts": series.series_episode_counts,
    "young_debut_ratings": people.young_debut_ratings,
    "genre_most_voted_movies": genres.genre_most_voted_movies,
}

EXPORT_RESULT = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def export_reports(
    spark: SparkSession,
    cat: Catalog,
    out_dir: str,
    reports: Mapping[str, Callable[[Catalog], DataFrame]] = REPORTS,
    parallelism: int = 4,
) -> DataFrame:
    """Compute each report and write it as CSV with a header to ``out_dir/<report>``.

    Up to ``parallelism`` reports are submitted at once from driver threads, so
    the cluster works on one report's large stages while another finishes its
    small ones. A report that fails (for example because its table is missing)
    is recorded as 'failed' and the others still run. Each folder is replaced
    as a whole, so rerunning after a stop leaves every folder complete. Returns
    one row per report with the rows found in its folder.
    """

    def run(name: str) -> bool:
        try:
            write_csv(reports[name](cat), f"{out_dir}/{name}")
            return True
        except (MissingTableError, PySparkException, Py4JError) as exc:
            log.warning("report %s failed: %s", name, exc)
            return False

    outcome = dict(zip(reports, in_parallel(run, list(reports), parallelism)))
    written = [name for name in reports if outcome[name]]
    failed = [name for name in reports if not outcome[name]]
    frames = [
        spark.read.options(**CSV_READ_OPTIONS).csv(f"{out_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("report"), F.lit("written").alias("status"), "rows_written")
        for name in written
    ]
    frames.append(spark.createDataFrame([(name, "failed", None) for name in failed], EXPORT_RESULT))
    return reduce(lambda a, b: a.unionByName(b), frames)
