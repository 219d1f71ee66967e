"""Genre statistics.

Genres arrive as a comma-joined list per title. Reports explode the list into
rows (``genre_rows`` keeps repeats, ``distinct_title_genres`` does not) and
aggregate per genre; the number of genres is small, so the aggregates are
tiny, and partial aggregation keeps the shuffle small however many titles
share a genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, mean_from_tenths
from screenlytics.operators.lists import sorted_pairs
from screenlytics.operators.ranking import first_per_group, top_k_per_group
from screenlytics.plans.relations import distinct_title_genres, genre_rows, movies, rate
from screenlytics.plans.sql_prelude import CLEAN_VIEWS


def genre_mean_ratings(cat: Catalog) -> DataFrame:
    """Unweighted mean rating per genre over rated titles of every type.

    A genre repeated in one list counts twice; votes play no part.
    """
    rows = genre_rows(rate(cat.titles.select("tconst", "genres"), cat.ratings))
    return (
        rows.groupBy("genre")
        .agg(mean_from_tenths(F.sum("rating_tenths"), F.count("rating_tenths")).alias("avgRating"))
        .orderBy(F.col("avgRating").desc_nulls_last(), "genre")
    )


GENRE_MEAN_RATINGS_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT unnest(string_split(t.genres, ',')) AS genre, r.tenths
        FROM t JOIN r ON t.tconst = r.tconst WHERE t.genres IS NOT NULL)
SELECT genre, CAST(sum(tenths) AS DOUBLE) / (count(tenths) * 10) AS avgRating FROM g GROUP BY genre
"""


def genre_best_movie(cat: Catalog) -> DataFrame:
    """The best-rated movie of each genre (nulls lowest, ties to the smaller tconst)."""
    rows = genre_rows(
        rate(movies(cat).where(F.col("genres").isNotNull()).select("tconst", "primaryTitle", "genres"), cat.ratings)
    )
    best = first_per_group(
        rows,
        ["genre"],
        [F.col("rating_tenths").isNull(), -F.col("rating_tenths"), F.col("tconst")],
        ["tconst", "primaryTitle", "averageRating"],
    )
    return best.select("genre", "tconst", "primaryTitle", "averageRating").orderBy("genre")


GENRE_BEST_MOVIE_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT unnest(string_split(t.genres, ',')) AS genre, t.tconst, t.primaryTitle, r.rating
        FROM t JOIN r ON t.tconst = r.tconst WHERE t.titleType = 'movie' AND t.genres IS NOT NULL)
SELECT genre, tconst, primaryTitle, rating AS averageRating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC NULLS LAST, tconst) AS k FROM g
) WHERE k = 1
"""


def genre_pair_counts(cat: Catalog) -> DataFrame:
    """Movies per unordered pair of genres, each pair in code-point order.

    Pairs are taken by position in the sorted list, so a repeated genre pairs
    with itself.
    """
    lists = movies(cat).where(F.col("genres").isNotNull()).select(
        F.array_sort(list_elements("genres")).alias("g")
    )
    pairs = sorted_pairs(lists, "g", "firstGenre", "secondGenre")
    return (
        pairs.groupBy("firstGenre", "secondGenre")
        .agg(F.count(F.lit(1)).alias("filmCount"))
        .orderBy(F.col("filmCount").desc(), "firstGenre", "secondGenre")
    )


GENRE_PAIR_COUNTS_SQL = CLEAN_VIEWS + r"""
, l AS (SELECT list_sort(string_split(genres, ',')) AS g FROM t WHERE titleType = 'movie' AND genres IS NOT NULL),
pairs AS (
  SELECT g[i] AS firstGenre, g[j] AS secondGenre
  FROM l, range(1, len(g) + 1) AS a(i), range(1, len(g) + 1) AS b(j)
  WHERE i < j
)
SELECT firstGenre, secondGenre, count(*) AS filmCount FROM pairs GROUP BY firstGenre, secondGenre
"""


def genre_most_voted_movies(cat: Catalog, per_genre: int = 3) -> DataFrame:
    """The most-voted rated movies per genre (nulls last, ties to the smaller tconst)."""
    rows = genre_rows(rate(movies(cat).select("tconst", "primaryTitle", "genres"), cat.ratings))
    top = top_k_per_group(rows, ["genre"], [F.col("numVotes").desc_nulls_last(), F.col("tconst")], per_genre)
    return top.select("genre", "rank", "tconst", "primaryTitle", "numVotes").orderBy("genre", "rank")


GENRE_MOST_VOTED_MOVIES_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT unnest(string_split(t.genres, ',')) AS genre, t.tconst, t.primaryTitle, r.numVotes
        FROM t JOIN r ON t.tconst = r.tconst WHERE t.titleType = 'movie' AND t.genres IS NOT NULL)
SELECT genre, CAST(k AS INTEGER) AS rank, tconst, primaryTitle, numVotes FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY numVotes DESC NULLS LAST, tconst) AS k FROM g
) WHERE k <= 3
"""


def genre_year_counts(cat: Catalog) -> DataFrame:
    """Movies per (start year, genre), each distinct genre of a movie counted once."""
    rows = distinct_title_genres(
        movies(cat).where(F.col("startYear").isNotNull()).select("tconst", "startYear", "genres")
    )
    return rows.groupBy("startYear", "genre").agg(F.count(F.lit(1)).alias("movies"))


GENRE_YEAR_COUNTS_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT DISTINCT tconst, startYear, unnest(string_split(genres, ',')) AS genre
        FROM t WHERE titleType = 'movie' AND startYear IS NOT NULL AND genres IS NOT NULL)
SELECT startYear, genre, count(*) AS movies FROM g GROUP BY startYear, genre
"""


def weighted_genre_ratings(cat: Catalog) -> DataFrame:
    """Vote-weighted mean rating, total votes and movie count per genre.

    The weighted mean uses movies with both a rating and a vote count; it is
    null when their vote sum is zero.
    """
    rows = distinct_title_genres(rate(movies(cat).select("tconst", "genres"), cat.ratings))
    both = F.col("rating_tenths").isNotNull() & F.col("numVotes").isNotNull()
    agg = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("numVotes").cast("long").alias("total_votes"),
        F.sum(F.when(both, F.col("rating_tenths") * F.col("numVotes"))).alias("__s"),
        F.sum(F.when(both, F.col("numVotes").cast("long"))).alias("__w"),
    )
    return agg.select(
        "genre", "movies", "total_votes", mean_from_tenths("__s", "__w").alias("weighted_rating")
    )


WEIGHTED_GENRE_RATINGS_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT DISTINCT t.tconst, unnest(string_split(t.genres, ',')) AS genre
        FROM t WHERE t.titleType = 'movie' AND t.genres IS NOT NULL),
j AS (SELECT g.genre, r.tenths, r.numVotes FROM g JOIN r ON g.tconst = r.tconst)
SELECT genre, count(*) AS movies, CAST(sum(numVotes) AS BIGINT) AS total_votes,
       CASE WHEN sum(CASE WHEN tenths IS NOT NULL THEN numVotes END) = 0 THEN NULL
            ELSE CAST(sum(tenths * numVotes) AS DOUBLE) / (sum(CASE WHEN tenths IS NOT NULL THEN numVotes END) * 10)
       END AS weighted_rating
FROM j GROUP BY genre
"""


def runtime_by_genre(cat: Catalog) -> DataFrame:
    """Runtime count, mean, minimum and maximum of movies per genre."""
    rows = distinct_title_genres(
        movies(cat).where(F.col("runtimeMinutes").isNotNull()).select("tconst", "runtimeMinutes", "genres")
    )
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("runtimeMinutes").alias("mean_minutes"),
        F.min("runtimeMinutes").alias("min_minutes"),
        F.max("runtimeMinutes").alias("max_minutes"),
    )


RUNTIME_BY_GENRE_SQL = CLEAN_VIEWS + r"""
, g AS (SELECT DISTINCT tconst, runtimeMinutes, unnest(string_split(genres, ',')) AS genre
        FROM t WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL AND genres IS NOT NULL)
SELECT genre, count(*) AS movies, avg(runtimeMinutes) AS mean_minutes,
       min(runtimeMinutes) AS min_minutes, max(runtimeMinutes) AS max_minutes
FROM g GROUP BY genre
"""


def genre_pair_lift(cat: Catalog) -> DataFrame:
    """Lift of each co-occurring genre pair: n(a,b) * M / (n(a) * n(b)).

    M counts movies with genres; each movie's genres are taken as a set.
    """
    sets = movies(cat).where(F.col("genres").isNotNull()).select(
        F.array_sort(F.array_distinct(list_elements("genres"))).alias("g")
    )
    total = sets.agg(F.count(F.lit(1))).scalar()
    singles = sets.select(F.explode("g").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        sorted_pairs(sets, "g", "genre_a", "genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    na = singles.select(F.col("genre").alias("genre_a"), F.col("n").alias("n_a"))
    nb = singles.select(F.col("genre").alias("genre_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(na, "genre_a")
        .join(nb, "genre_b")
        .select(
            "genre_a", "genre_b", "together",
            (F.col("together") * total / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"),
        )
    )


GENRE_PAIR_LIFT_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT list_sort(list_distinct(string_split(genres, ','))) AS g FROM t
        WHERE titleType = 'movie' AND genres IS NOT NULL),
m AS (SELECT count(*) AS M FROM s),
singles AS (SELECT unnest(g) AS genre, 1 AS one FROM s),
ng AS (SELECT genre, count(*) AS n FROM singles GROUP BY genre),
pairs AS (SELECT g[i] AS genre_a, g[j] AS genre_b
          FROM s, range(1, len(g) + 1) AS x(i), range(1, len(g) + 1) AS y(j) WHERE i < j),
pc AS (SELECT genre_a, genre_b, count(*) AS together FROM pairs GROUP BY genre_a, genre_b)
SELECT pc.genre_a, pc.genre_b, pc.together,
       CAST(pc.together AS DOUBLE) * m.M / (na.n * nb.n) AS lift
FROM pc JOIN ng na ON pc.genre_a = na.genre JOIN ng nb ON pc.genre_b = nb.genre, m
"""
