"""Careers: performer and director rankings, counts and debuts.

Credits are aggregated per person before names are attached, so the join to
``people`` sees one row per person, and a person with a huge share of all
credits is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, mean_from_tenths, round2_half_up_from_tenths
from screenlytics.operators.ranking import first_per_group, rank_rows, top_n_global
from screenlytics.plans.relations import movies, performer_credits, with_rating
from screenlytics.plans.sql_prelude import CLEAN_VIEWS


def _names(cat: Catalog, id_col: str = "nconst", name_col: str = "primaryName") -> DataFrame:
    return cat.people.select(F.col("nconst").alias(id_col), F.col("primaryName").alias(name_col))


def performer_weighted_ranking(cat: Catalog, min_movies: int = 20, detail: bool = False) -> DataFrame:
    """Rank performers with at least ``min_movies`` rated movies by vote-weighted rating.

    A title credited twice weighs twice in both sums but counts once in
    ``num_movies``. The mean is rounded half up to two places; equal means
    share a rank, and a null mean (no votes) ranks last. With ``detail`` the
    weighted sum of ratings is returned too.
    """
    credits = performer_credits(cat).select("tconst", "nconst")
    rated_movies = movies(cat).select("tconst").join(with_rating(cat.ratings), "tconst")
    per_person = (
        credits.join(rated_movies, "tconst")
        .groupBy("nconst")
        .agg(
            F.sum("numVotes").alias("total_votes"),
            F.sum(F.col("rating_tenths") * F.col("numVotes")).alias("weighted_tenths"),
            F.count_distinct("tconst").alias("num_movies"),
        )
        .where(F.col("num_movies") >= min_movies)
    )
    named = per_person.join(_names(cat), "nconst").select(
        "nconst",
        "primaryName",
        "num_movies",
        round2_half_up_from_tenths("weighted_tenths", "total_votes").alias("average_rating"),
        F.col("total_votes").cast("long").alias("total_votes"),
        (F.col("weighted_tenths").cast("double") / 10).alias("weighted_sum"),
    )
    ranked = rank_rows(named, "average_rating", descending=True)
    columns = (
        ["nconst", "weighted_sum", "total_votes", "num_movies", "average_rating", "primaryName", "rank"] if detail
        else ["rank", "nconst", "primaryName", "num_movies", "average_rating", "total_votes"]
    )
    return ranked.select(*columns).orderBy("rank", "nconst")


PERFORMER_WEIGHTED_RANKING_SQL = CLEAN_VIEWS + r"""
, per AS (
  SELECT p.nconst, sum(r.numVotes) AS W, sum(r.tenths * r.numVotes) AS S, count(DISTINCT p.tconst) AS num_movies
  FROM p JOIN t ON p.tconst = t.tconst JOIN r ON p.tconst = r.tconst
  WHERE p.category IN ('actor', 'actress') AND t.titleType = 'movie'
  GROUP BY p.nconst HAVING count(DISTINCT p.tconst) >= 20
), named AS (
  SELECT per.nconst, n.primaryName, per.num_movies,
         CASE WHEN per.W IS NULL OR per.W = 0 THEN NULL
              ELSE CAST((20 * per.S + per.W) // (2 * per.W) AS DOUBLE) / 100 END AS average_rating,
         CAST(per.W AS BIGINT) AS total_votes
  FROM per JOIN n ON per.nconst = n.nconst
)
SELECT CAST(rank() OVER (ORDER BY average_rating DESC NULLS LAST) AS INTEGER) AS rank,
       nconst, primaryName, CAST(num_movies AS BIGINT) AS num_movies, average_rating, total_votes
FROM named
"""


def longest_movie_writing_credits(cat: Catalog, top_n: int = 20, detail: bool = False) -> DataFrame:
    """The ``top_n`` longest movies with a runtime and writers, one row per writer credit.

    Ties at the cut go to the smaller tconst. Unknown writers keep a null name.
    With ``detail`` every title column, both crew lists and the movie's rank
    are returned too.
    """
    candidates = movies(cat).where(F.col("runtimeMinutes").isNotNull()).join(
        cat.crew.where(F.col("writers").isNotNull()).select("tconst", "directors", "writers"), "tconst"
    )
    longest = top_n_global(
        candidates, [F.col("runtimeMinutes").desc(), F.col("tconst")], top_n, "rank"
    )
    credits = longest.select(
        *longest.columns, F.posexplode(list_elements("writers")).alias("__elem", "writer_id"),
    )
    named = credits.join(_names(cat, "writer_id"), "writer_id", "left")
    columns = (
        ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
         "runtimeMinutes", "genres", "directors", "writers", "rank", "writer_id",
         F.col("writer_id").alias("nconst"), "primaryName"]
        if detail else ["tconst", "primaryTitle", "runtimeMinutes", "writer_id", "primaryName"]
    )
    return named.select(*columns).orderBy(F.col("runtimeMinutes").desc(), "primaryTitle", "tconst", "writer_id")


LONGEST_MOVIE_WRITING_CREDITS_SQL = CLEAN_VIEWS + r"""
, longest AS (
  SELECT t.tconst, t.primaryTitle, t.runtimeMinutes, c.writers
  FROM t JOIN c ON t.tconst = c.tconst
  WHERE t.titleType = 'movie' AND t.runtimeMinutes IS NOT NULL AND c.writers IS NOT NULL
  ORDER BY t.runtimeMinutes DESC, t.tconst LIMIT 20
), credits AS (
  SELECT tconst, primaryTitle, runtimeMinutes, unnest(string_split(writers, ',')) AS writer_id FROM longest
)
SELECT credits.tconst, credits.primaryTitle, credits.runtimeMinutes, credits.writer_id, n.primaryName
FROM credits LEFT JOIN n ON credits.writer_id = n.nconst
"""


def small_filmography_directors(
    cat: Catalog, min_votes: int = 1000, min_movies: int = 2, max_movies: int = 5, top_n: int = 20,
    detail: bool = False,
) -> DataFrame:
    """Top directors with ``min_movies``..``max_movies`` well-voted movies by mean rating.

    The bounds count only movies with at least ``min_votes`` votes. The mean is
    rounded half up to two places; ties go to the smaller director id.
    """
    rated = movies(cat).select("tconst").join(
        with_rating(cat.ratings).where(F.col("numVotes") >= min_votes), "tconst"
    )
    directed = rated.join(
        cat.crew.where(F.col("directors").isNotNull()).select("tconst", "directors"), "tconst"
    ).select("rating_tenths", F.explode(list_elements("directors")).alias("director_id"))
    per_director = (
        directed.groupBy("director_id")
        .agg(
            F.sum("rating_tenths").alias("__sum"),
            F.count("rating_tenths").alias("__rated"),
            F.count(F.lit(1)).alias("num_movies"),
        )
        .where(F.col("num_movies").between(min_movies, max_movies))
        .withColumn("avg_rating", round2_half_up_from_tenths("__sum", "__rated"))
    )
    best = top_n_global(
        per_director, [F.col("avg_rating").desc_nulls_last(), F.col("director_id")], top_n
    )
    columns = (
        ["director_id", "avg_rating", "num_movies", F.col("director_id").alias("nconst"), "primaryName", "rank"]
        if detail else ["rank", "director_id", "primaryName", "avg_rating", "num_movies"]
    )
    return best.join(_names(cat, "director_id"), "director_id", "left").select(*columns).orderBy("rank")


SMALL_FILMOGRAPHY_DIRECTORS_SQL = CLEAN_VIEWS + r"""
, d AS (
  SELECT unnest(string_split(c.directors, ',')) AS director_id, r.tenths
  FROM t JOIN r ON t.tconst = r.tconst JOIN c ON t.tconst = c.tconst
  WHERE t.titleType = 'movie' AND r.numVotes >= 1000 AND c.directors IS NOT NULL
), per AS (
  SELECT director_id, sum(tenths) AS S, count(tenths) AS W, count(*) AS num_movies
  FROM d GROUP BY director_id HAVING count(*) BETWEEN 2 AND 5
), scored AS (
  SELECT director_id, num_movies,
         CASE WHEN W = 0 THEN NULL ELSE CAST((20 * S + W) // (2 * W) AS DOUBLE) / 100 END AS avg_rating
  FROM per
), top AS (
  SELECT * FROM scored ORDER BY avg_rating DESC NULLS LAST, director_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, director_id) AS INTEGER) AS rank,
       top.director_id, n.primaryName, top.avg_rating, CAST(top.num_movies AS BIGINT) AS num_movies
FROM top LEFT JOIN n ON top.director_id = n.nconst
"""


def actor_title_counts(cat: Catalog) -> DataFrame:
    """Distinct movies and TV series per person credited as 'actor' (not 'actress')."""
    titles = cat.titles.where(F.col("titleType").isin("movie", "tvSeries")).select("tconst")
    counts = (
        cat.principals.where(F.col("category") == "actor")
        .select("tconst", "nconst")
        .join(titles, "tconst")
        .groupBy("nconst")
        .agg(F.count_distinct("tconst").alias("uniqueTitleCount"))
    )
    return (
        counts.join(_names(cat), "nconst")
        .select("nconst", "primaryName", "uniqueTitleCount")
        .orderBy(F.col("uniqueTitleCount").desc(), "nconst")
    )


ACTOR_TITLE_COUNTS_SQL = CLEAN_VIEWS + r"""
, counts AS (
  SELECT p.nconst, count(DISTINCT p.tconst) AS uniqueTitleCount
  FROM p JOIN t ON p.tconst = t.tconst
  WHERE p.category = 'actor' AND t.titleType IN ('movie', 'tvSeries')
  GROUP BY p.nconst
)
SELECT counts.nconst, n.primaryName, CAST(counts.uniqueTitleCount AS BIGINT) AS uniqueTitleCount
FROM counts JOIN n ON counts.nconst = n.nconst
"""


def director_mean_ratings(cat: Catalog) -> DataFrame:
    """Unweighted mean rating of rated movies per director name.

    Namesakes merge and all null names form one group. Sums are taken per
    director id first and merged per name after the lookup.
    """
    rated = movies(cat).select("tconst").join(with_rating(cat.ratings), "tconst")
    per_id = (
        rated.join(cat.crew.where(F.col("directors").isNotNull()).select("tconst", "directors"), "tconst")
        .select("rating_tenths", F.explode(list_elements("directors")).alias("nconst"))
        .groupBy("nconst")
        .agg(F.sum("rating_tenths").alias("__sum"), F.count("rating_tenths").alias("__n"))
    )
    per_name = (
        per_id.join(_names(cat), "nconst")
        .groupBy("primaryName")
        .agg(F.sum("__sum").alias("__sum"), F.sum("__n").alias("__n"))
    )
    return per_name.select(
        "primaryName", mean_from_tenths("__sum", "__n").alias("averageRating")
    ).orderBy(F.col("averageRating").desc_nulls_last(), F.col("primaryName").asc_nulls_last())


DIRECTOR_MEAN_RATINGS_SQL = CLEAN_VIEWS + r"""
, d AS (
  SELECT unnest(string_split(c.directors, ',')) AS nconst, r.tenths
  FROM t JOIN r ON t.tconst = r.tconst JOIN c ON t.tconst = c.tconst
  WHERE t.titleType = 'movie' AND c.directors IS NOT NULL
)
SELECT n.primaryName, CAST(sum(d.tenths) AS DOUBLE) / (count(d.tenths) * 10) AS averageRating
FROM d JOIN n ON d.nconst = n.nconst
GROUP BY n.primaryName
"""


def performer_debut_cohorts(cat: Catalog, first_year: int = 1900, last_year: int = 2025) -> DataFrame:
    """Performers per year of their first movie within [first_year, last_year].

    The year filter comes first, so credits outside the range are ignored.
    """
    dated = movies(cat).where(F.col("startYear").between(first_year, last_year)).select("tconst", "startYear")
    debuts = (
        performer_credits(cat)
        .select("tconst", "nconst")
        .join(dated, "tconst")
        .groupBy("nconst")
        .agg(F.min("startYear").alias("firstYear"))
    )
    return (
        debuts.groupBy("firstYear")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("firstYear").desc())
    )


PERFORMER_DEBUT_COHORTS_SQL = CLEAN_VIEWS + r"""
, debuts AS (
  SELECT p.nconst, min(t.startYear) AS firstYear
  FROM p JOIN t ON p.tconst = t.tconst
  WHERE p.category IN ('actor', 'actress') AND t.titleType = 'movie' AND t.startYear BETWEEN 1900 AND 2025
  GROUP BY p.nconst
)
SELECT firstYear, count(*) AS count FROM debuts GROUP BY firstYear
"""


def long_drama_actor_counts(cat: Catalog, min_runtime: int = 150) -> DataFrame:
    """'actor' credit rows per person in drama movies longer than ``min_runtime`` minutes."""
    dramas = movies(cat).where(
        (F.col("runtimeMinutes") > min_runtime) & F.col("genres").contains("Drama")
    ).select("tconst")
    counts = (
        cat.principals.where(F.col("category") == "actor")
        .select("tconst", "nconst")
        .join(dramas, "tconst")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    return (
        counts.join(_names(cat), "nconst")
        .select("nconst", "primaryName", "movie_count")
        .orderBy(F.col("movie_count").desc(), "nconst")
    )


LONG_DRAMA_ACTOR_COUNTS_SQL = CLEAN_VIEWS + r"""
, counts AS (
  SELECT p.nconst, count(*) AS movie_count
  FROM p JOIN t ON p.tconst = t.tconst
  WHERE p.category = 'actor' AND t.titleType = 'movie' AND t.runtimeMinutes > 150
        AND contains(t.genres, 'Drama')
  GROUP BY p.nconst
)
SELECT counts.nconst, n.primaryName, counts.movie_count
FROM counts JOIN n ON counts.nconst = n.nconst
"""


def young_debut_ratings(cat: Catalog, max_age: int = 25) -> DataFrame:
    """Performers whose earliest rated title came before age ``max_age``.

    The earliest title is taken with null years first, so an undated rated
    credit (or an unknown birth year) removes the person; ties go to the
    smaller tconst. Negative ages pass.
    """
    rated = cat.titles.select("tconst", "primaryTitle", "startYear").join(
        with_rating(cat.ratings).select("tconst", "averageRating"), "tconst"
    )
    credits = performer_credits(cat).select("tconst", "nconst").join(rated, "tconst")
    # one person row per id (people keys are unique; repeated keys keep one row)
    people = first_per_group(
        cat.people.select("nconst", "primaryName", "birthYear"),
        ["nconst"],
        [F.col("birthYear"), F.col("primaryName")],
        ["primaryName", "birthYear"],
    )
    first = first_per_group(
        credits,
        ["nconst"],
        [F.col("startYear"), F.col("tconst")],
        ["tconst", "primaryTitle", "startYear", "averageRating"],
    )
    return (
        first.join(people, "nconst")
        .withColumn("age", (F.col("startYear") - F.col("birthYear")).cast("int"))
        .where(F.col("age") < max_age)
        .select("nconst", "primaryName", "tconst", "primaryTitle", "age", "averageRating")
        .orderBy(F.col("averageRating").desc_nulls_last(), "age", "nconst")
    )


YOUNG_DEBUT_RATINGS_SQL = CLEAN_VIEWS + r"""
, cr AS (
  SELECT p.nconst, t.tconst, t.primaryTitle, t.startYear, r.rating
  FROM p JOIN t ON p.tconst = t.tconst JOIN r ON p.tconst = r.tconst
  WHERE p.category IN ('actor', 'actress')
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY startYear NULLS FIRST, tconst) AS k FROM cr
  ) WHERE k = 1
), pe AS (
  SELECT * FROM (
    SELECT nconst, primaryName, birthYear,
           row_number() OVER (PARTITION BY nconst ORDER BY birthYear NULLS FIRST, primaryName NULLS FIRST) AS k
    FROM n
  ) WHERE k = 1
)
SELECT first.nconst, pe.primaryName, first.tconst, first.primaryTitle,
       CAST(first.startYear - pe.birthYear AS INTEGER) AS age, first.rating AS averageRating
FROM first JOIN pe ON first.nconst = pe.nconst
WHERE first.startYear - pe.birthYear < 25
"""


def known_for_titles(cat: Catalog) -> DataFrame:
    """Each person's known-for title ids, by list position, with the title's name and year."""
    listed = cat.people.select(
        "nconst", F.posexplode(list_elements("knownForTitles")).alias("__pos", "tconst")
    ).select("nconst", (F.col("__pos") + 1).cast("int").alias("position"), "tconst")
    titles = cat.titles.select("tconst", "primaryTitle", "startYear")
    return listed.join(titles, "tconst", "left").select("nconst", "position", "tconst", "primaryTitle", "startYear")


KNOWN_FOR_TITLES_SQL = CLEAN_VIEWS + r"""
, l AS (SELECT nconst, CAST(generate_subscripts(string_split(knownForTitles, ','), 1) AS INTEGER) AS position,
               unnest(string_split(knownForTitles, ',')) AS tconst
        FROM n WHERE knownForTitles IS NOT NULL)
SELECT l.nconst, l.position, l.tconst, t.primaryTitle, t.startYear FROM l LEFT JOIN t ON l.tconst = t.tconst
"""


def profession_counts(cat: Catalog) -> DataFrame:
    """People per listed profession; a profession repeated in one list counts once."""
    rows = cat.people.select(
        "nconst", F.explode(F.array_distinct(list_elements("primaryProfession"))).alias("profession")
    )
    return rows.groupBy("profession").agg(F.count_distinct("nconst").alias("people"))


PROFESSION_COUNTS_SQL = CLEAN_VIEWS + r"""
, l AS (SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession FROM n WHERE primaryProfession IS NOT NULL)
SELECT profession, count(DISTINCT nconst) AS people FROM l GROUP BY profession
"""


def person_career_summary(cat: Catalog) -> DataFrame:
    """Per credited person: credits, distinct titles, active years and categories.

    ``categories`` holds distinct values of a small fixed vocabulary, so the
    set per person stays small however many credits the person has.
    """
    years = cat.titles.select("tconst", "startYear")
    per_person = (
        cat.principals.select("tconst", "nconst", "category")
        .join(years, "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.count_distinct("tconst").alias("titles"),
            F.min("startYear").alias("first_year"),
            F.max("startYear").alias("last_year"),
            F.array_sort(F.collect_set("category")).alias("categories"),
        )
    )
    return per_person.join(_names(cat), "nconst", "left").select(
        "nconst", "primaryName", "credits", "titles", "first_year", "last_year", "categories"
    )


PERSON_CAREER_SUMMARY_SQL = CLEAN_VIEWS + r"""
, per AS (SELECT p.nconst, count(*) AS credits, count(DISTINCT p.tconst) AS titles,
                 min(t.startYear) AS first_year, max(t.startYear) AS last_year,
                 list_sort(list(DISTINCT p.category)) AS categories
          FROM p LEFT JOIN t ON p.tconst = t.tconst GROUP BY p.nconst)
SELECT per.nconst, n.primaryName, per.credits, per.titles, per.first_year, per.last_year, per.categories
FROM per LEFT JOIN n ON per.nconst = n.nconst
"""


def performer_ranking_by_votes(cat: Catalog) -> DataFrame:
    """Dense rank of every performer by total votes over rated movie credits.

    Equal totals share a rank; people whose votes are all null rank last.
    The rank is computed over distinct totals split into ordered buckets, so
    no single task sees all performers.
    """
    rated_movies = movies(cat).select("tconst").join(with_rating(cat.ratings).select("tconst", "numVotes"), "tconst")
    per_person = (
        performer_credits(cat).select("tconst", "nconst")
        .join(rated_movies, "tconst")
        .groupBy("nconst")
        .agg(F.sum("numVotes").cast("long").alias("total_votes"), F.count_distinct("tconst").alias("movies"))
    )
    return rank_rows(per_person, "total_votes", dense=True, rank_col="vote_rank").select(
        "nconst", "total_votes", "movies", "vote_rank"
    )


PERFORMER_RANKING_BY_VOTES_SQL = CLEAN_VIEWS + r"""
, per AS (SELECT p.nconst, CAST(sum(r.numVotes) AS BIGINT) AS total_votes, count(DISTINCT p.tconst) AS movies
          FROM p JOIN t ON p.tconst = t.tconst JOIN r ON p.tconst = r.tconst
          WHERE p.category IN ('actor', 'actress') AND t.titleType = 'movie' GROUP BY p.nconst)
SELECT nconst, total_votes, movies,
       CAST(dense_rank() OVER (ORDER BY total_votes DESC NULLS LAST) AS INTEGER) AS vote_rank
FROM per
"""


def name_key(c: Column) -> Column:
    """A person name with outer white space removed, inner runs made one space, lower-cased."""
    collapsed = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(collapsed)


def namesake_groups(cat: Catalog) -> DataFrame:
    """Normalized person names held by two or more distinct person ids."""
    keyed = cat.people.where(F.col("primaryName").isNotNull()).select(
        name_key(F.col("primaryName")).alias("name_key"), "nconst"
    )
    groups = keyed.groupBy("name_key").agg(
        F.count_distinct("nconst").alias("people"),
        F.array_sort(F.collect_set("nconst")).alias("ids"),
    )
    return groups.where(F.col("people") >= 2)


NAMESAKE_GROUPS_SQL = CLEAN_VIEWS + r"""
, k AS (SELECT lower(regexp_replace(regexp_replace(primaryName, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key, nconst
        FROM n WHERE primaryName IS NOT NULL)
SELECT name_key, count(DISTINCT nconst) AS people, list_sort(list(DISTINCT nconst)) AS ids
FROM k GROUP BY name_key HAVING count(DISTINCT nconst) >= 2
"""

# Credit categories that get their own column in the pivot, in column order.
PIVOT_CATEGORIES = ("actor", "actress", "self", "director", "writer", "producer")


def credit_category_pivot(cat: Catalog) -> DataFrame:
    """Per person, credit counts in each main category as columns, plus other and total."""
    cat_col = F.col("category")
    counts = [F.count(F.when(cat_col == c, F.lit(1))).alias(c) for c in PIVOT_CATEGORIES]
    other = F.count(F.when(~cat_col.isin(*PIVOT_CATEGORIES) | cat_col.isNull(), F.lit(1))).alias("other")
    return cat.principals.groupBy("nconst").agg(*counts, other, F.count(F.lit(1)).alias("total"))


CREDIT_CATEGORY_PIVOT_SQL = CLEAN_VIEWS + r"""
SELECT nconst,
       count(*) FILTER (WHERE category = 'actor') AS actor,
       count(*) FILTER (WHERE category = 'actress') AS actress,
       count(*) FILTER (WHERE category = 'self') AS self,
       count(*) FILTER (WHERE category = 'director') AS director,
       count(*) FILTER (WHERE category = 'writer') AS writer,
       count(*) FILTER (WHERE category = 'producer') AS producer,
       count(*) FILTER (WHERE category IS NULL OR category NOT IN ('actor', 'actress', 'self', 'director', 'writer', 'producer')) AS other,
       count(*) AS total
FROM p GROUP BY nconst
"""


def age_at_release(cat: Catalog) -> DataFrame:
    """Distribution of performers' ages at the start year of their credited movies."""
    credits = performer_credits(cat).select("nconst", "tconst", "category").distinct()
    dated = movies(cat).where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    born = cat.people.where(F.col("birthYear").isNotNull()).select("nconst", "birthYear")
    aged = credits.join(dated, "tconst").join(born, "nconst").select(
        "category", "nconst", "tconst", (F.col("startYear") - F.col("birthYear")).cast("int").alias("age")
    )
    return aged.distinct().groupBy("category", "age").agg(F.count(F.lit(1)).alias("credits"))


AGE_AT_RELEASE_SQL = CLEAN_VIEWS + r"""
, d AS (SELECT DISTINCT p.category, p.nconst, p.tconst, CAST(t.startYear - n.birthYear AS INTEGER) AS age
        FROM p JOIN t ON p.tconst = t.tconst JOIN n ON p.nconst = n.nconst
        WHERE p.category IN ('actor', 'actress') AND t.titleType = 'movie'
              AND t.startYear IS NOT NULL AND n.birthYear IS NOT NULL)
SELECT category, age, count(*) AS credits FROM d GROUP BY category, age
"""


def posthumous_credits(cat: Catalog) -> DataFrame:
    """Credits in titles that started after the credited person's death year."""
    credits = cat.principals.select("nconst", "tconst", "category").distinct()
    dated = cat.titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    dead = cat.people.where(F.col("deathYear").isNotNull()).select("nconst", "deathYear")
    return (
        credits.join(dead, "nconst")
        .join(dated, "tconst")
        .where(F.col("startYear") > F.col("deathYear"))
        .select(
            "nconst", "tconst", "category", "startYear", "deathYear",
            (F.col("startYear") - F.col("deathYear")).cast("int").alias("years_after"),
        )
        .distinct()
    )


POSTHUMOUS_CREDITS_SQL = CLEAN_VIEWS + r"""
SELECT DISTINCT p.nconst, p.tconst, p.category, t.startYear, n.deathYear,
       CAST(t.startYear - n.deathYear AS INTEGER) AS years_after
FROM p JOIN t ON p.tconst = t.tconst JOIN n ON p.nconst = n.nconst
WHERE t.startYear > n.deathYear
"""


def decade_top_performers(cat: Catalog, top: int = 5) -> DataFrame:
    """Per decade, performers in the most distinct movies, ties sharing a rank.

    The rank is computed over one row per (decade, movie count), which is small
    whatever the number of performers, then joined back.
    """
    dated = movies(cat).where(F.col("startYear").isNotNull()).select(
        "tconst", (F.col("startYear") - F.pmod(F.col("startYear"), F.lit(10))).cast("int").alias("decade")
    )
    per_person = (
        performer_credits(cat).select("tconst", "nconst")
        .join(dated, "tconst")
        .groupBy("decade", "nconst")
        .agg(F.count_distinct("tconst").alias("movies"))
    )
    # distinct movie counts in a decade number at most about sqrt(2 x credits),
    # so one range per decade is enough
    ranked = rank_rows(per_person, "movies", partition=["decade"], descending=True, buckets=1)
    return ranked.where(F.col("rank") <= top).select("decade", "nconst", "movies", "rank")


DECADE_TOP_PERFORMERS_SQL = CLEAN_VIEWS + r"""
, per AS (SELECT t.startYear - (t.startYear % 10) AS decade, p.nconst, count(DISTINCT p.tconst) AS movies
          FROM p JOIN t ON p.tconst = t.tconst
          WHERE p.category IN ('actor', 'actress') AND t.titleType = 'movie' AND t.startYear IS NOT NULL
          GROUP BY 1, 2),
rk AS (SELECT CAST(decade AS INTEGER) AS decade, nconst, movies,
              CAST(rank() OVER (PARTITION BY decade ORDER BY movies DESC) AS INTEGER) AS rank FROM per)
SELECT * FROM rk WHERE rank <= 5
"""
