"""Shared relations many reports are built on.

These are lazy DataFrames; Spark plans each report as a whole, so a relation
costs nothing until a report that uses it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, rating_1dp, rating_tenths

PERFORMER_CATEGORIES = ("actor", "actress")
CAST_CATEGORIES = ("actor", "actress", "self")


def movies(cat: Catalog) -> DataFrame:
    """Titles whose titleType is exactly 'movie'."""
    return cat.titles.where(F.col("titleType") == "movie")


def with_rating(ratings: DataFrame) -> DataFrame:
    """Ratings with the rating at one decimal (double) and in integer tenths."""
    return ratings.select(
        "tconst",
        rating_1dp("averageRating").alias("averageRating"),
        rating_tenths("averageRating").alias("rating_tenths"),
        "numVotes",
    )


def rate(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of titles to their ratings on tconst."""
    return titles.join(with_rating(ratings), "tconst", "inner")


def rated_titles(cat: Catalog) -> DataFrame:
    """Titles joined with their rating at one decimal."""
    return rate(cat.titles, cat.ratings).select(
        "tconst", "titleType", "primaryTitle", "isAdult", "startYear", "runtimeMinutes",
        "genres", "averageRating", "numVotes",
    )


RATED_TITLES_SQL = r"""
SELECT t.tconst, NULLIF(t.titleType, '\N') AS titleType, NULLIF(t.primaryTitle, '\N') AS primaryTitle,
       t.isAdult, t.startYear, t.runtimeMinutes, NULLIF(t.genres, '\N') AS genres,
       round(CAST(r.averageRating AS DOUBLE), 1) AS averageRating, r.numVotes
FROM titles t JOIN ratings r ON NULLIF(t.tconst, '\N') = NULLIF(r.tconst, '\N')
"""


def performer_credits(cat: Catalog, categories=PERFORMER_CATEGORIES) -> DataFrame:
    """Credits whose category is one of ``categories``."""
    return cat.principals.where(F.col("category").isin(*categories))


def title_genre_rows(cat: Catalog) -> DataFrame:
    """One row per title and genre position; an empty element stays ''."""
    return cat.titles.select(
        "tconst", F.posexplode(list_elements("genres")).alias("pos", "genre")
    ).select("tconst", (F.col("pos") + 1).cast("int").alias("position"), "genre")


TITLE_GENRE_ROWS_SQL = r"""
SELECT tconst, CAST(pos AS INTEGER) AS position, genre
FROM (
  SELECT NULLIF(tconst, '\N') AS tconst,
         unnest(string_split(NULLIF(genres, '\N'), ',')) AS genre,
         generate_subscripts(string_split(NULLIF(genres, '\N'), ','), 1) AS pos
  FROM titles WHERE NULLIF(genres, '\N') IS NOT NULL
)
"""


def crew_credit_rows(cat: Catalog) -> DataFrame:
    """One row per title, role and list position of the crew lists."""
    def role_rows(column: str, role: str) -> DataFrame:
        return cat.crew.select(
            "tconst", F.lit(role).alias("role"),
            F.posexplode(list_elements(column)).alias("pos", "nconst"),
        )

    return (
        role_rows("directors", "director")
        .unionByName(role_rows("writers", "writer"))
        .select("tconst", "role", (F.col("pos") + 1).cast("int").alias("position"), "nconst")
    )


CREW_CREDIT_ROWS_SQL = r"""
WITH c AS (SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(directors, '\N') AS d, NULLIF(writers, '\N') AS w FROM crew)
SELECT tconst, 'director' AS role, CAST(generate_subscripts(string_split(d, ','), 1) AS INTEGER) AS position,
       unnest(string_split(d, ',')) AS nconst
FROM c WHERE d IS NOT NULL
UNION ALL
SELECT tconst, 'writer' AS role, CAST(generate_subscripts(string_split(w, ','), 1) AS INTEGER) AS position,
       unnest(string_split(w, ',')) AS nconst
FROM c WHERE w IS NOT NULL
"""


def distinct_title_genres(titles: DataFrame) -> DataFrame:
    """(tconst, genre) for each distinct genre element of a title's list.

    The title's other columns are kept, so callers can filter or aggregate on
    them; a genre repeated in one list appears once.
    """
    others = [c for c in titles.columns if c != "genres"]
    return titles.select(
        *others, F.explode(F.array_distinct(list_elements("genres"))).alias("genre")
    )


def genre_rows(titles: DataFrame) -> DataFrame:
    """One row per genre element (repeats kept), with the title's columns."""
    others = [c for c in titles.columns if c != "genres"]
    return titles.select(*others, F.explode(list_elements("genres")).alias("genre"))
