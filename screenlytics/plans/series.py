"""Seasons and episodes.

Episodes are aggregated per series (and season) before the series title is
attached, so a series with a very large number of episodes is reduced
map-side and the join sees one row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, mean_from_tenths
from screenlytics.plans.relations import with_rating
from screenlytics.plans.sql_prelude import CLEAN_VIEWS


def season_mean_ratings(cat: Catalog) -> DataFrame:
    """Mean episode rating per (series, season), named by the parent title of any type."""
    per_season = (
        cat.episodes.where(F.col("seasonNumber").isNotNull())
        .select("tconst", "parentTconst", "seasonNumber")
        .join(with_rating(cat.ratings), "tconst")
        .groupBy("parentTconst", "seasonNumber")
        .agg(mean_from_tenths(F.sum("rating_tenths"), F.count("rating_tenths")).alias("avgSeasonRating"))
    )
    parents = cat.titles.select(F.col("tconst").alias("parentTconst"), "primaryTitle")
    return (
        per_season.join(parents, "parentTconst")
        .select("parentTconst", "primaryTitle", "seasonNumber", "avgSeasonRating")
        .orderBy(F.col("avgSeasonRating").desc_nulls_last(), "parentTconst", "seasonNumber")
    )


SEASON_MEAN_RATINGS_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT e.parentTconst, e.seasonNumber, CAST(sum(r.tenths) AS DOUBLE) / (count(r.tenths) * 10) AS avgSeasonRating
        FROM e JOIN r ON e.tconst = r.tconst WHERE e.seasonNumber IS NOT NULL
        GROUP BY e.parentTconst, e.seasonNumber)
SELECT s.parentTconst, t.primaryTitle, s.seasonNumber, s.avgSeasonRating
FROM s JOIN t ON s.parentTconst = t.tconst
"""


def series_episode_counts(cat: Catalog) -> DataFrame:
    """Episodes per TV series with the sorted names of the series' own directors.

    ``directors`` is null when the series has no crew row or no list, and empty
    when no listed id resolves to a name. The name list is bounded by one crew
    row's list, never by the data size.
    """
    counts = cat.episodes.groupBy("parentTconst").agg(F.count(F.lit(1)).alias("episode_count"))
    series = (
        cat.titles.where(F.col("titleType") == "tvSeries")
        .select("tconst", "primaryTitle")
        .join(counts.withColumnRenamed("parentTconst", "tconst"), "tconst")
    )
    listed = (
        cat.crew.where(F.col("directors").isNotNull())
        .join(series.select("tconst"), "tconst", "left_semi")
        .select("tconst", F.explode(list_elements("directors")).alias("nconst"))
    )
    names = cat.people.select("nconst", "primaryName")
    # collect_list skips null names; a series whose ids all fail to resolve
    # still has its group, so it gets an empty array rather than null
    directors = (
        listed.join(names, "nconst", "left")
        .groupBy("tconst")
        .agg(F.array_sort(F.collect_list("primaryName")).alias("directors"))
    )
    return (
        series.join(directors, "tconst", "left")
        .select("tconst", "primaryTitle", "episode_count", "directors")
        .orderBy(F.col("episode_count").desc(), "tconst")
    )


SERIES_EPISODE_COUNTS_SQL = CLEAN_VIEWS + r"""
, counts AS (SELECT parentTconst AS tconst, count(*) AS episode_count FROM e GROUP BY parentTconst),
series AS (SELECT t.tconst, t.primaryTitle, counts.episode_count FROM t JOIN counts ON t.tconst = counts.tconst
           WHERE t.titleType = 'tvSeries'),
listed AS (SELECT c.tconst, unnest(string_split(c.directors, ',')) AS nconst
           FROM c JOIN series ON c.tconst = series.tconst WHERE c.directors IS NOT NULL),
named AS (SELECT listed.tconst,
                 list_sort(list(n.primaryName) FILTER (WHERE n.primaryName IS NOT NULL)) AS directors
          FROM listed LEFT JOIN n ON listed.nconst = n.nconst GROUP BY listed.tconst)
SELECT series.tconst, series.primaryTitle, series.episode_count,
       CASE WHEN named.tconst IS NULL THEN NULL ELSE coalesce(named.directors, []) END AS directors
FROM series LEFT JOIN named ON series.tconst = named.tconst
"""


def series_season_summary(cat: Catalog) -> DataFrame:
    """Per series and season (a null season is its own group): episodes, ratings, votes."""
    rated = cat.episodes.select("tconst", "parentTconst", "seasonNumber").join(
        with_rating(cat.ratings).withColumn("__rated", F.lit(1)), "tconst", "left"
    )
    per_season = rated.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("__rated").alias("rated"),
        mean_from_tenths(F.sum("rating_tenths"), F.count("rating_tenths")).alias("mean_rating"),
        F.sum("numVotes").cast("long").alias("total_votes"),
    )
    parents = cat.titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("series_title"))
    return per_season.join(parents, "parentTconst", "left").select(
        "parentTconst", "seasonNumber", "series_title", "episodes", "rated", "mean_rating", "total_votes"
    )


SERIES_SEASON_SUMMARY_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT e.parentTconst, e.seasonNumber, count(*) AS episodes, count(r.tconst) AS rated,
               CAST(sum(r.tenths) AS DOUBLE) / (count(r.tenths) * 10) AS mean_rating,
               CAST(sum(r.numVotes) AS BIGINT) AS total_votes
        FROM e LEFT JOIN r ON e.tconst = r.tconst GROUP BY e.parentTconst, e.seasonNumber)
SELECT s.parentTconst, s.seasonNumber, t.primaryTitle AS series_title, s.episodes, s.rated, s.mean_rating, s.total_votes
FROM s LEFT JOIN t ON s.parentTconst = t.tconst
"""


def season_rating_change(cat: Catalog) -> DataFrame:
    """Change of mean episode rating from each season to the previous rated season.

    The window runs over one row per season of a series, after aggregation.
    """
    per_season = (
        cat.episodes.where(F.col("seasonNumber").isNotNull())
        .select("tconst", "parentTconst", "seasonNumber")
        .join(with_rating(cat.ratings).where(F.col("rating_tenths").isNotNull()), "tconst")
        .groupBy("parentTconst", "seasonNumber")
        .agg(F.sum("rating_tenths").alias("__s"), F.count("rating_tenths").alias("__n"))
        .withColumn("mean_rating", mean_from_tenths("__s", "__n"))
    )
    w = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    return (
        per_season.withColumn("previous_season", F.lag("seasonNumber").over(w))
        .withColumn("previous_mean", F.lag("mean_rating").over(w))
        .where(F.col("previous_season").isNotNull())
        .select(
            "parentTconst", "seasonNumber", "previous_season", "mean_rating", "previous_mean",
            (F.col("mean_rating") - F.col("previous_mean")).alias("change"),
        )
    )


SEASON_RATING_CHANGE_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT e.parentTconst, e.seasonNumber, CAST(sum(r.tenths) AS DOUBLE) / (count(r.tenths) * 10) AS mean_rating
        FROM e JOIN r ON e.tconst = r.tconst WHERE e.seasonNumber IS NOT NULL AND r.tenths IS NOT NULL
        GROUP BY e.parentTconst, e.seasonNumber),
l AS (SELECT *, lag(seasonNumber) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS previous_season,
             lag(mean_rating) OVER (PARTITION BY parentTconst ORDER BY seasonNumber) AS previous_mean FROM s)
SELECT parentTconst, seasonNumber, previous_season, mean_rating, previous_mean, mean_rating - previous_mean AS change
FROM l WHERE previous_season IS NOT NULL
"""


def episode_numbering_audit(cat: Catalog) -> DataFrame:
    """Per series season: episode count, number range, gaps and repeated numbers."""
    per_season = (
        cat.episodes.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull())
        .groupBy("parentTconst", "seasonNumber")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.min("episodeNumber").alias("first_episode"),
            F.max("episodeNumber").alias("last_episode"),
            F.count_distinct("episodeNumber").alias("distinct_numbers"),
        )
    )
    return per_season.select(
        "parentTconst", "seasonNumber", "episodes", "first_episode", "last_episode", "distinct_numbers",
        (F.col("last_episode").cast("long") - F.col("first_episode") + 1 - F.col("distinct_numbers")).alias("missing"),
        (F.col("episodes") - F.col("distinct_numbers")).alias("repeated"),
    )


EPISODE_NUMBERING_AUDIT_SQL = CLEAN_VIEWS + r"""
SELECT parentTconst, seasonNumber, count(*) AS episodes, min(episodeNumber) AS first_episode,
       max(episodeNumber) AS last_episode, count(DISTINCT episodeNumber) AS distinct_numbers,
       CAST(max(episodeNumber) AS BIGINT) - min(episodeNumber) + 1 - count(DISTINCT episodeNumber) AS missing,
       count(*) - count(DISTINCT episodeNumber) AS repeated
FROM e WHERE seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
GROUP BY parentTconst, seasonNumber
"""


def series_lifespan(cat: Catalog) -> DataFrame:
    """Per TV series or mini-series: seasons, episodes, years and whether it still runs."""
    per_parent = cat.episodes.groupBy("parentTconst").agg(
        F.count_distinct("seasonNumber").alias("seasons"),
        F.count(F.lit(1)).alias("episodes"),
    )
    series = cat.titles.where(F.col("titleType").isin("tvSeries", "tvMiniSeries"))
    return (
        series.join(per_parent.withColumnRenamed("parentTconst", "tconst"), "tconst", "left")
        .select(
            "tconst", "titleType", "primaryTitle",
            F.coalesce("seasons", F.lit(0)).alias("seasons"),
            F.coalesce("episodes", F.lit(0)).alias("episodes"),
            "startYear", "endYear",
            (F.col("endYear").isNull() & F.col("startYear").isNotNull()).alias("running"),
            (F.col("endYear") - F.col("startYear")).cast("int").alias("years"),
        )
    )


SERIES_LIFESPAN_SQL = CLEAN_VIEWS + r"""
, pe AS (SELECT parentTconst, count(DISTINCT seasonNumber) AS seasons, count(*) AS episodes FROM e GROUP BY parentTconst)
SELECT t.tconst, t.titleType, t.primaryTitle, coalesce(pe.seasons, 0) AS seasons, coalesce(pe.episodes, 0) AS episodes,
       t.startYear, t.endYear, (t.endYear IS NULL AND t.startYear IS NOT NULL) AS running,
       CAST(t.endYear - t.startYear AS INTEGER) AS years
FROM t LEFT JOIN pe ON t.tconst = pe.parentTconst
WHERE t.titleType IN ('tvSeries', 'tvMiniSeries')
"""


def series_crew_continuity(cat: Catalog) -> DataFrame:
    """Per TV series, its own directors, its episodes' directors, and how many are both.

    A series with no listed director on either side has no row. Director ids are reduced to distinct (series, id) on each side before they
    are matched, so a series with very many episodes is combined map-side.
    """
    series = cat.titles.where(F.col("titleType") == "tvSeries").select("tconst")
    own = (
        cat.crew.join(series, "tconst", "left_semi")
        .select("tconst", F.explode(list_elements("directors")).alias("nconst"))
        .distinct()
        .withColumn("__own", F.lit(1))
    )
    episode_crew = cat.episodes.select(F.col("tconst").alias("episode"), F.col("parentTconst").alias("tconst")).join(
        series, "tconst", "left_semi"
    )
    by_episodes = (
        episode_crew.join(cat.crew.select(F.col("tconst").alias("episode"), "directors"), "episode")
        .select("tconst", F.explode(list_elements("directors")).alias("nconst"))
        .distinct()
        .withColumn("__episodes", F.lit(1))
    )
    both = own.join(by_episodes, ["tconst", "nconst"], "full")
    return both.groupBy("tconst").agg(
        F.count("__own").alias("series_directors"),
        F.count("__episodes").alias("episode_directors"),
        F.count(F.when(F.col("__own").isNotNull() & F.col("__episodes").isNotNull(), F.lit(1))).alias("shared"),
    )


SERIES_CREW_CONTINUITY_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT tconst FROM t WHERE titleType = 'tvSeries'),
own AS (SELECT DISTINCT c.tconst, unnest(string_split(c.directors, ',')) AS nconst
        FROM c WHERE c.directors IS NOT NULL AND c.tconst IN (SELECT tconst FROM s)),
ep AS (SELECT DISTINCT e.parentTconst AS tconst, unnest(string_split(c.directors, ',')) AS nconst
       FROM e JOIN c ON e.tconst = c.tconst
       WHERE c.directors IS NOT NULL AND e.parentTconst IN (SELECT tconst FROM s)),
both_sides AS (SELECT coalesce(own.tconst, ep.tconst) AS tconst, own.nconst AS o, ep.nconst AS x
               FROM own FULL OUTER JOIN ep ON own.tconst = ep.tconst AND own.nconst = ep.nconst)
SELECT tconst, count(o) AS series_directors, count(x) AS episode_directors,
       count(*) FILTER (WHERE o IS NOT NULL AND x IS NOT NULL) AS shared
FROM both_sides GROUP BY tconst
"""
