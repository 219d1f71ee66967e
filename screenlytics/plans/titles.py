"""Title selections and yearly counts.

Each report returns a lazy DataFrame with the columns it displays, sorted in
its display order (ties broken by id so reruns give identical files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, mean_from_tenths, rating_tenths
from screenlytics.operators.ranking import percent_rank_rows, top_k_per_group, top_n_global
from screenlytics.plans.relations import movies, rate
from screenlytics.plans.sql_prelude import CLEAN_VIEWS


# The title table's columns, in file order.
TITLE_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                 "runtimeMinutes", "genres")


def horror_movie_ratings(cat: Catalog, detail: bool = False) -> DataFrame:
    """Rated, non-adult movies whose genres text contains 'Horror', best first.

    With ``detail`` every title column is returned with the rating and votes.
    """
    picked = movies(cat).where((F.col("isAdult") == 0) & F.col("genres").contains("Horror"))
    columns = [*TITLE_COLUMNS, "averageRating", "numVotes"] if detail else [
        "tconst", "primaryTitle", "genres", "averageRating", "numVotes"
    ]
    return (
        rate(picked, cat.ratings)
        .select(*columns)
        .orderBy(F.col("averageRating").desc_nulls_last(), "tconst")
    )


HORROR_MOVIE_RATINGS_SQL = CLEAN_VIEWS + r"""
SELECT t.tconst, t.primaryTitle, t.genres, r.rating AS averageRating, r.numVotes
FROM t JOIN r ON t.tconst = r.tconst
WHERE t.titleType = 'movie' AND t.isAdult = 0 AND contains(t.genres, 'Horror')
"""


def acclaimed_titles(cat: Catalog, min_rating: float = 8.0, min_votes: int = 10000, detail: bool = False) -> DataFrame:
    """Titles of any type rated above ``min_rating`` with more than ``min_votes`` votes.

    With ``detail`` the rating columns come first, then every other title column.
    """
    columns = (
        ["tconst", "averageRating", "numVotes", *TITLE_COLUMNS[1:]] if detail
        else ["tconst", "titleType", "primaryTitle", "averageRating", "numVotes"]
    )
    return (
        rate(cat.titles, cat.ratings)
        .where((F.col("averageRating") > min_rating) & (F.col("numVotes") > min_votes))
        .select(*columns)
        .orderBy(F.col("averageRating").desc_nulls_last(), "tconst")
    )


ACCLAIMED_TITLES_SQL = CLEAN_VIEWS + r"""
SELECT t.tconst, t.titleType, t.primaryTitle, r.rating AS averageRating, r.numVotes
FROM t JOIN r ON t.tconst = r.tconst
WHERE r.rating > 8.0 AND r.numVotes > 10000
"""


def yearly_movie_counts(cat: Catalog, first_year: int = 2000, last_year: int = 2024) -> DataFrame:
    """Movies per start year in [first_year, last_year]; empty years are absent."""
    return (
        movies(cat)
        .where(F.col("startYear").between(first_year, last_year))
        .groupBy("startYear")
        .agg(F.count(F.lit(1)).alias("numMovies"))
        .orderBy(F.col("startYear").desc())
    )


YEARLY_MOVIE_COUNTS_SQL = CLEAN_VIEWS + r"""
SELECT startYear, count(*) AS numMovies
FROM t WHERE titleType = 'movie' AND startYear BETWEEN 2000 AND 2024
GROUP BY startYear
"""


def yearly_best_movies(cat: Catalog, per_year: int = 3, min_votes: int = 1000) -> DataFrame:
    """The best-rated non-adult movies of each start year with more than ``min_votes`` votes.

    Ties on the rating go to the smaller tconst.
    """
    candidates = rate(
        movies(cat).where((F.col("isAdult") == 0) & F.col("startYear").isNotNull()),
        cat.ratings.where(F.col("numVotes") > min_votes),
    )
    top = top_k_per_group(
        candidates,
        ["startYear"],
        [F.col("averageRating").desc_nulls_last(), F.col("tconst")],
        per_year,
    )
    return top.select(
        "startYear", "rank", "tconst", "primaryTitle", "averageRating", "numVotes"
    ).orderBy("startYear", "rank")


YEARLY_BEST_MOVIES_SQL = CLEAN_VIEWS + r"""
SELECT startYear, CAST(rank AS INTEGER) AS rank, tconst, primaryTitle, averageRating, numVotes FROM (
  SELECT t.startYear, t.tconst, t.primaryTitle, r.rating AS averageRating, r.numVotes,
         row_number() OVER (PARTITION BY t.startYear ORDER BY r.rating DESC NULLS LAST, t.tconst) AS rank
  FROM t JOIN r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.isAdult = 0 AND r.numVotes > 1000 AND t.startYear IS NOT NULL
) WHERE rank <= 3
"""


def most_translated_titles(cat: Catalog, top: int = 100) -> DataFrame:
    """The ``top`` title ids with the most distinct alternative-title languages.

    The cut is taken before titles are attached, so ids missing from titles use
    up a slot. Ties at the cut go to the smaller id.
    """
    counts = (
        cat.akas.where(F.col("language").isNotNull())
        .groupBy("titleId")
        .agg(F.count_distinct("language").alias("langCount"))
    )
    best = top_n_global(counts, [F.col("langCount").desc(), F.col("titleId")], top, "__pos")
    titles = cat.titles.select(F.col("tconst").alias("titleId"), "primaryTitle", "startYear", "genres")
    return (
        best.join(titles, "titleId")
        .select("titleId", "primaryTitle", "langCount", "startYear", "genres")
        .orderBy(F.col("langCount").desc(), "titleId")
    )


MOST_TRANSLATED_TITLES_SQL = CLEAN_VIEWS + r"""
, counts AS (
  SELECT titleId, count(DISTINCT language) AS langCount
  FROM a WHERE language IS NOT NULL GROUP BY titleId
  ORDER BY langCount DESC, titleId LIMIT 100
)
SELECT counts.titleId, t.primaryTitle, counts.langCount, t.startYear, t.genres
FROM counts JOIN t ON counts.titleId = t.tconst
"""


def lowest_rated_movies(cat: Catalog) -> DataFrame:
    """Rated movies at the lowest rating of any rated movie, with known votes.

    The minimum is taken over all rated movies, including those with null
    votes, so when only those sit at the minimum the result is empty.
    """
    rated = rate(movies(cat), cat.ratings)
    # one row: the minimum rating in tenths; joining on it keeps every tie
    lowest = rated.agg(F.min("rating_tenths").alias("rating_tenths"))
    return (
        rated.join(F.broadcast(lowest), "rating_tenths")
        .where(F.col("numVotes").isNotNull())
        .select("tconst", "primaryTitle", "startYear", "averageRating", "numVotes")
        .orderBy(F.col("numVotes").desc(), "tconst")
    )


LOWEST_RATED_MOVIES_SQL = CLEAN_VIEWS + r"""
, rm AS (SELECT t.tconst, t.primaryTitle, t.startYear, r.rating, r.numVotes
         FROM t JOIN r ON t.tconst = r.tconst WHERE t.titleType = 'movie')
SELECT tconst, primaryTitle, startYear, rating AS averageRating, numVotes
FROM rm WHERE rating = (SELECT min(rating) FROM rm) AND numVotes IS NOT NULL
"""


def recent_panned_movies(
    cat: Catalog, after_year: int = 2010, max_rating: float = 5.0, min_votes: int = 5000
) -> DataFrame:
    """Movies after ``after_year`` rated below ``max_rating`` with more than ``min_votes`` votes."""
    return (
        rate(movies(cat).where(F.col("startYear") > after_year), cat.ratings)
        .where((F.col("averageRating") < max_rating) & (F.col("numVotes") > min_votes))
        .select("tconst", "primaryTitle", "startYear", "averageRating", "numVotes")
    )


RECENT_PANNED_MOVIES_SQL = CLEAN_VIEWS + r"""
SELECT t.tconst, t.primaryTitle, t.startYear, r.rating AS averageRating, r.numVotes
FROM t JOIN r ON t.tconst = r.tconst
WHERE t.titleType = 'movie' AND t.startYear > 2010 AND r.rating < 5.0 AND r.numVotes > 5000
"""


def yearly_documentary_counts(cat: Catalog, first_year: int = 1990, last_year: int = 2024) -> DataFrame:
    """Movies whose genres text contains 'Documentary', per start year in range."""
    return (
        movies(cat)
        .where(F.col("genres").contains("Documentary") & F.col("startYear").between(first_year, last_year))
        .groupBy("startYear")
        .agg(F.count(F.lit(1)).alias("documentary_count"))
        .orderBy("startYear")
    )


YEARLY_DOCUMENTARY_COUNTS_SQL = CLEAN_VIEWS + r"""
SELECT startYear, count(*) AS documentary_count
FROM t WHERE titleType = 'movie' AND contains(genres, 'Documentary') AND startYear BETWEEN 1990 AND 2024
GROUP BY startYear
"""


def _decade(year_col: str = "startYear"):
    return (F.col(year_col) - F.pmod(F.col(year_col), F.lit(10))).cast("int")


def cast_size_distribution(cat: Catalog) -> DataFrame:
    """Titles per (title type, number of distinct credited performers or selves)."""
    sizes = (
        cat.principals.where(F.col("category").isin("actor", "actress", "self"))
        .select("tconst", "nconst")
        .join(cat.titles.select("tconst", "titleType"), "tconst")
        .groupBy("tconst", "titleType")
        .agg(F.count_distinct("nconst").alias("cast_size"))
    )
    return sizes.groupBy("titleType", "cast_size").agg(F.count(F.lit(1)).alias("titles"))


CAST_SIZE_DISTRIBUTION_SQL = CLEAN_VIEWS + r"""
, s AS (SELECT p.tconst, t.titleType, count(DISTINCT p.nconst) AS cast_size
        FROM p JOIN t ON p.tconst = t.tconst WHERE p.category IN ('actor', 'actress', 'self')
        GROUP BY p.tconst, t.titleType)
SELECT titleType, cast_size, count(*) AS titles FROM s GROUP BY titleType, cast_size
"""


def original_title_differences(cat: Catalog) -> DataFrame:
    """Per title type and decade: titles, and those whose primary and original titles differ."""
    differs = F.coalesce(F.col("primaryTitle") != F.col("originalTitle"), F.lit(False))
    return (
        cat.titles.where(F.col("startYear").isNotNull())
        .groupBy("titleType", _decade().alias("decade"))
        .agg(F.count(F.lit(1)).alias("titles"), F.count(F.when(differs, F.lit(1))).alias("differing"))
    )


ORIGINAL_TITLE_DIFFERENCES_SQL = CLEAN_VIEWS + r"""
SELECT titleType, CAST(startYear - (startYear % 10) AS INTEGER) AS decade, count(*) AS titles,
       count(*) FILTER (WHERE primaryTitle <> originalTitle) AS differing
FROM t WHERE startYear IS NOT NULL GROUP BY 1, 2
"""


def decade_type_rollup(cat: Catalog) -> DataFrame:
    """Title counts and mean ratings per decade and type, with subtotals and a total.

    ``level`` is 0 for (decade, type) rows, 1 for decade subtotals and 2 for the
    grand total; it comes from the grouping id, so a null type in the data is
    never mistaken for a subtotal.
    """
    dated = (
        cat.titles.where(F.col("startYear").isNotNull())
        .select("tconst", "titleType", _decade().alias("decade"))
        .join(with_rating_tenths(cat), "tconst", "left")
    )
    rolled = dated.rollup("decade", "titleType").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("titles"),
        F.count("rating_tenths").alias("rated"),
        F.sum("rating_tenths").alias("__s"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "decade", "titleType", "titles", "rated",
        mean_from_tenths("__s", "rated").alias("mean_rating"),
    )


def with_rating_tenths(cat: Catalog) -> DataFrame:
    return cat.ratings.select("tconst", rating_tenths("averageRating").alias("rating_tenths"))


DECADE_TYPE_ROLLUP_SQL = CLEAN_VIEWS + r"""
, d AS (SELECT CAST(t.startYear - (t.startYear % 10) AS INTEGER) AS decade, t.titleType, r.tenths
        FROM t LEFT JOIN r ON t.tconst = r.tconst WHERE t.startYear IS NOT NULL)
SELECT CAST(CASE grouping(decade, titleType) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       decade, titleType, count(*) AS titles, count(tenths) AS rated,
       CAST(sum(tenths) AS DOUBLE) / (nullif(count(tenths), 0) * 10) AS mean_rating
FROM d GROUP BY ROLLUP (decade, titleType)
"""


def region_language_reach(cat: Catalog) -> DataFrame:
    """Titles and alternative-title rows per (region, language)."""
    return (
        cat.akas.where(F.col("region").isNotNull() & F.col("language").isNotNull())
        .groupBy("region", "language")
        .agg(F.count_distinct("titleId").alias("titles"), F.count(F.lit(1)).alias("aka_rows"))
    )


REGION_LANGUAGE_REACH_SQL = CLEAN_VIEWS + r"""
SELECT region, language, count(DISTINCT titleId) AS titles, count(*) AS aka_rows
FROM a WHERE region IS NOT NULL AND language IS NOT NULL GROUP BY region, language
"""


def votes_percentile_within_type(cat: Catalog) -> DataFrame:
    """Each rated title's vote-count percentile among rated titles of its type."""
    rated = cat.titles.select("tconst", "titleType").join(
        cat.ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes"), "tconst"
    )
    return percent_rank_rows(rated, "numVotes", ["titleType"]).select(
        "tconst", "titleType", "numVotes", "percentile"
    )


VOTES_PERCENTILE_WITHIN_TYPE_SQL = CLEAN_VIEWS + r"""
SELECT t.tconst, t.titleType, r.numVotes,
       CASE WHEN count(*) OVER (PARTITION BY t.titleType) = 1 THEN 0.0
            ELSE percent_rank() OVER (PARTITION BY t.titleType ORDER BY r.numVotes) END AS percentile
FROM t JOIN r ON t.tconst = r.tconst WHERE r.numVotes IS NOT NULL
"""


def writer_director_overlap(cat: Catalog) -> DataFrame:
    """Titles where one person is both a director and a writer, once per person."""
    both = cat.crew.select(
        "tconst",
        F.explode(F.array_intersect(list_elements("directors"), list_elements("writers"))).alias("nconst"),
    )
    return (
        both.join(cat.titles.select("tconst", "titleType"), "tconst", "left")
        .select("tconst", "nconst", "titleType")
        .distinct()
    )


WRITER_DIRECTOR_OVERLAP_SQL = CLEAN_VIEWS + r"""
, o AS (SELECT tconst, unnest(list_intersect(string_split(directors, ','), string_split(writers, ','))) AS nconst
        FROM c WHERE directors IS NOT NULL AND writers IS NOT NULL)
SELECT DISTINCT o.tconst, o.nconst, t.titleType FROM o LEFT JOIN t ON o.tconst = t.tconst
"""


def title_language_coverage(cat: Catalog) -> DataFrame:
    """Per decade and language, the share of the decade's titles with an alternative title in it.

    Alternative titles are reduced to distinct (title, language) before the
    join, so a title with very many alternative titles counts once per language.
    """
    dated = cat.titles.where(F.col("startYear").isNotNull()).select("tconst", _decade().alias("decade"))
    decade_sizes = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_titles"))
    languages = (
        cat.akas.where(F.col("language").isNotNull())
        .select(F.col("titleId").alias("tconst"), "language")
        .distinct()
    )
    per_language = (
        languages.join(dated, "tconst")
        .groupBy("decade", "language")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    return per_language.join(decade_sizes, "decade").select(
        "decade", "language", "titles", "decade_titles",
        (F.col("titles") / F.col("decade_titles")).alias("share"),
    )


TITLE_LANGUAGE_COVERAGE_SQL = CLEAN_VIEWS + r"""
, d AS (SELECT tconst, CAST(startYear - (startYear % 10) AS INTEGER) AS decade FROM t WHERE startYear IS NOT NULL),
sizes AS (SELECT decade, count(*) AS decade_titles FROM d GROUP BY decade),
l AS (SELECT DISTINCT titleId AS tconst, language FROM a WHERE language IS NOT NULL),
per AS (SELECT d.decade, l.language, count(*) AS titles FROM l JOIN d ON l.tconst = d.tconst GROUP BY d.decade, l.language)
SELECT per.decade, per.language, per.titles, sizes.decade_titles, CAST(per.titles AS DOUBLE) / sizes.decade_titles AS share
FROM per JOIN sizes ON per.decade = sizes.decade
"""
