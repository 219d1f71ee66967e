"""Everyday catalog questions, one per building block the reports are made of.

Each query answers a small, common question over whole tables with a single
kind of operation (a filter, a join, an aggregate, a window, a list
operation), so each building block can be run, timed and checked on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.catalog import CATALOG_TABLES, SCHEMAS, Catalog, load_catalog
from screenlytics.functions.columns import list_elements, mean_from_tenths, round2_half_up_from_tenths
from screenlytics.operators import lists
from screenlytics.operators.lists import explode_list, sorted_pairs
from screenlytics.operators.ranking import first_per_group, rank_rows, top_k_per_group, top_n_global
from screenlytics.plans.relations import rate, with_rating
from screenlytics.plans.sql_prelude import CLEAN_VIEWS
from screenlytics.sources.sinks import CSV_READ_OPTIONS, write_csv
from screenlytics.sources.tsv import SOURCE_TSV_OPTIONS, read_tsv

# Projections and filters.


def project_columns(cat: Catalog) -> DataFrame:
    """Title ids with their display title and year, renamed for a listing."""
    return cat.titles.select("tconst", F.col("primaryTitle").alias("title"), F.col("startYear").alias("year"))


PROJECT_COLUMNS_SQL = CLEAN_VIEWS + "SELECT tconst, primaryTitle AS title, startYear AS year FROM t"


def filter_compare(cat: Catalog, min_rating: float = 7.0, min_votes: int = 1000) -> DataFrame:
    """Ratings of at least ``min_rating`` with more than ``min_votes`` votes; nulls drop out."""
    return with_rating(cat.ratings).where(
        (F.col("averageRating") >= min_rating) & (F.col("numVotes") > min_votes)
    ).select("tconst", "averageRating", "numVotes")


FILTER_COMPARE_SQL = CLEAN_VIEWS + "SELECT tconst, rating AS averageRating, numVotes FROM r WHERE rating >= 7.0 AND numVotes > 1000"


def filter_range(cat: Catalog, first_year: int = 1990, last_year: int = 1999) -> DataFrame:
    """Titles that started in [first_year, last_year]."""
    return cat.titles.where(F.col("startYear").between(first_year, last_year)).select("tconst", "titleType", "startYear")


FILTER_RANGE_SQL = CLEAN_VIEWS + "SELECT tconst, titleType, startYear FROM t WHERE startYear BETWEEN 1990 AND 1999"


def filter_in_list(cat: Catalog, categories=("actor", "actress")) -> DataFrame:
    """Credits whose category is in a list."""
    return cat.principals.where(F.col("category").isin(*categories)).select("tconst", "ordering", "nconst", "category")


FILTER_IN_LIST_SQL = CLEAN_VIEWS + "SELECT tconst, ordering, nconst, category FROM p WHERE category IN ('actor', 'actress')"


def filter_present(cat: Catalog) -> DataFrame:
    """Crew rows whose directors list is present (neither null nor the null marker)."""
    return cat.crew.where(F.col("directors").isNotNull()).select("tconst", "directors")


FILTER_PRESENT_SQL = CLEAN_VIEWS + "SELECT tconst, directors FROM c WHERE directors IS NOT NULL"


def filter_contains(cat: Catalog, text: str = "Music") -> DataFrame:
    """Titles whose genres text contains ``text``, case-sensitively ('Music' also finds 'Musical')."""
    return cat.titles.where(F.col("genres").contains(text)).select("tconst", "genres")


FILTER_CONTAINS_SQL = CLEAN_VIEWS + "SELECT tconst, genres FROM t WHERE contains(genres, 'Music')"


def project_by_type(cat: Catalog, table: str = "titles") -> DataFrame:
    """The numeric columns of a table, chosen from its schema."""
    df = cat[table]
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType))]
    return df.select(*numeric)


PROJECT_BY_TYPE_SQL = "SELECT isAdult, startYear, endYear, runtimeMinutes FROM titles"

# Joins.


def join_inner_using(cat: Catalog) -> DataFrame:
    """Titles with their rating, joined on the shared id."""
    return rate(cat.titles.select("tconst", "primaryTitle"), cat.ratings).select(
        "tconst", "primaryTitle", "averageRating", "numVotes"
    )


JOIN_INNER_USING_SQL = CLEAN_VIEWS + """
SELECT t.tconst, t.primaryTitle, r.rating AS averageRating, r.numVotes FROM t JOIN r ON t.tconst = r.tconst
"""


def join_inner_on(cat: Catalog) -> DataFrame:
    """Episodes with their series title, joined on differently named ids."""
    parents = cat.titles.select(F.col("tconst").alias("parent_id"), F.col("primaryTitle").alias("series_title"))
    return cat.episodes.join(parents, F.col("parentTconst") == F.col("parent_id")).select(
        "tconst", "parentTconst", "series_title", "seasonNumber", "episodeNumber"
    )


JOIN_INNER_ON_SQL = CLEAN_VIEWS + """
SELECT e.tconst, e.parentTconst, t.primaryTitle AS series_title, e.seasonNumber, e.episodeNumber
FROM e JOIN t ON e.parentTconst = t.tconst
"""


def join_left_lookup(cat: Catalog) -> DataFrame:
    """Every listed director with their name, null when the person is unknown."""
    listed = explode_list(cat.crew.select("tconst", "directors"), "directors", "nconst", "position")
    return listed.join(cat.people.select("nconst", "primaryName"), "nconst", "left").select(
        "tconst", "position", "nconst", "primaryName"
    )


JOIN_LEFT_LOOKUP_SQL = CLEAN_VIEWS + """
, l AS (SELECT tconst, CAST(generate_subscripts(string_split(directors, ','), 1) AS INTEGER) AS position,
               unnest(string_split(directors, ',')) AS nconst FROM c WHERE directors IS NOT NULL)
SELECT l.tconst, l.position, l.nconst, n.primaryName FROM l LEFT JOIN n ON l.nconst = n.nconst
"""


def join_pair_labels(cat: Catalog) -> DataFrame:
    """Every (writer, director) pair of a crew row with both names; unknown names stay null."""
    pairs = lists.explode_cross_lists(
        cat.crew.select("tconst", "writers", "directors"), "writers", "directors", "writer_id", "director_id"
    )
    names = cat.people.select("nconst", "primaryName")
    return (
        pairs.join(names.withColumnsRenamed({"nconst": "writer_id", "primaryName": "writerName"}), "writer_id", "left")
        .join(names.withColumnsRenamed({"nconst": "director_id", "primaryName": "directorName"}), "director_id", "left")
        .select("tconst", "writer_id", "writerName", "director_id", "directorName")
    )


JOIN_PAIR_LABELS_SQL = CLEAN_VIEWS + """
, w AS (SELECT tconst, unnest(string_split(writers, ',')) AS writer_id, directors FROM c WHERE writers IS NOT NULL),
wd AS (SELECT tconst, writer_id, unnest(string_split(directors, ',')) AS director_id FROM w WHERE directors IS NOT NULL)
SELECT wd.tconst, wd.writer_id, a.primaryName AS writerName, wd.director_id, b.primaryName AS directorName
FROM wd LEFT JOIN n a ON wd.writer_id = a.nconst LEFT JOIN n b ON wd.director_id = b.nconst
"""


def join_key_filter(cat: Catalog) -> DataFrame:
    """Credits whose title exists in the titles table (a semi join on the key)."""
    return cat.principals.join(cat.titles.select("tconst"), "tconst", "left_semi").select("tconst", "ordering", "nconst")


JOIN_KEY_FILTER_SQL = CLEAN_VIEWS + "SELECT tconst, ordering, nconst FROM p WHERE tconst IN (SELECT tconst FROM t)"

# Aggregates.


def agg_count(cat: Catalog) -> DataFrame:
    """Titles per title type."""
    return cat.titles.groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"))


AGG_COUNT_SQL = CLEAN_VIEWS + "SELECT titleType, count(*) AS titles FROM t GROUP BY titleType"


def agg_count_distinct(cat: Catalog) -> DataFrame:
    """Distinct people credited per title."""
    return cat.principals.groupBy("tconst").agg(F.count_distinct("nconst").alias("people"))


AGG_COUNT_DISTINCT_SQL = CLEAN_VIEWS + "SELECT tconst, count(DISTINCT nconst) AS people FROM p GROUP BY tconst"


def agg_mean(cat: Catalog) -> DataFrame:
    """Unweighted mean rating per title type."""
    rated = rate(cat.titles.select("tconst", "titleType"), cat.ratings)
    return rated.groupBy("titleType").agg(
        mean_from_tenths(F.sum("rating_tenths"), F.count("rating_tenths")).alias("mean_rating")
    )


AGG_MEAN_SQL = CLEAN_VIEWS + """
SELECT t.titleType, CAST(sum(r.tenths) AS DOUBLE) / (count(r.tenths) * 10) AS mean_rating
FROM t JOIN r ON t.tconst = r.tconst GROUP BY t.titleType
"""


def agg_weighted_mean(cat: Catalog) -> DataFrame:
    """Vote-weighted mean rating per title type, with the vote total; null without votes."""
    rated = rate(cat.titles.select("tconst", "titleType"), cat.ratings)
    both = F.col("rating_tenths").isNotNull() & F.col("numVotes").isNotNull()
    agg = rated.groupBy("titleType").agg(
        F.sum(F.when(both, F.col("rating_tenths") * F.col("numVotes"))).alias("__s"),
        F.sum(F.when(both, F.col("numVotes").cast("long"))).alias("votes"),
    )
    return agg.select("titleType", "votes", mean_from_tenths("__s", "votes").alias("weighted_rating"))


AGG_WEIGHTED_MEAN_SQL = CLEAN_VIEWS + """
, j AS (SELECT t.titleType,
               CASE WHEN r.tenths IS NOT NULL AND r.numVotes IS NOT NULL THEN r.tenths * r.numVotes END AS s,
               CASE WHEN r.tenths IS NOT NULL AND r.numVotes IS NOT NULL THEN r.numVotes END AS w
        FROM t JOIN r ON t.tconst = r.tconst)
SELECT titleType, CAST(sum(w) AS BIGINT) AS votes, CAST(sum(s) AS DOUBLE) / (nullif(sum(w), 0) * 10) AS weighted_rating
FROM j GROUP BY titleType
"""


def agg_rows_at_min(cat: Catalog) -> DataFrame:
    """All titles sharing the shortest positive runtime."""
    timed = cat.titles.where(F.col("runtimeMinutes") > 0).select("tconst", "runtimeMinutes")
    shortest = timed.agg(F.min("runtimeMinutes").alias("runtimeMinutes"))
    return timed.join(F.broadcast(shortest), "runtimeMinutes").select("tconst", "runtimeMinutes")


AGG_ROWS_AT_MIN_SQL = CLEAN_VIEWS + """
SELECT tconst, runtimeMinutes FROM t
WHERE runtimeMinutes = (SELECT min(runtimeMinutes) FROM t WHERE runtimeMinutes > 0)
"""


def agg_first_seen_cohorts(cat: Catalog) -> DataFrame:
    """People per year of their first dated credit, over titles of every type."""
    dated = cat.titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    first = cat.principals.select("tconst", "nconst").join(dated, "tconst").groupBy("nconst").agg(
        F.min("startYear").alias("first_year")
    )
    return first.groupBy("first_year").agg(F.count(F.lit(1)).alias("people"))


AGG_FIRST_SEEN_COHORTS_SQL = CLEAN_VIEWS + """
, f AS (SELECT p.nconst, min(t.startYear) AS first_year FROM p JOIN t ON p.tconst = t.tconst
        WHERE t.startYear IS NOT NULL GROUP BY p.nconst)
SELECT first_year, count(*) AS people FROM f GROUP BY first_year
"""


def agg_collect_list(cat: Catalog) -> DataFrame:
    """Per crew row with writers, the sorted names of its writers (repeats kept, unknown ids dropped).

    Each list holds at most the elements of one crew row's list.
    """
    listed = explode_list(cat.crew.select("tconst", "writers"), "writers", "nconst")
    named = listed.join(cat.people.select("nconst", "primaryName"), "nconst", "left")
    return named.groupBy("tconst").agg(F.array_sort(F.collect_list("primaryName")).alias("writer_names"))


AGG_COLLECT_LIST_SQL = CLEAN_VIEWS + """
, l AS (SELECT tconst, unnest(string_split(writers, ',')) AS nconst FROM c WHERE writers IS NOT NULL)
SELECT l.tconst, coalesce(list_sort(list(n.primaryName) FILTER (WHERE n.primaryName IS NOT NULL)), []) AS writer_names
FROM l LEFT JOIN n ON l.nconst = n.nconst GROUP BY l.tconst
"""


def agg_having(cat: Catalog, min_rows: int = 10) -> DataFrame:
    """Titles with at least ``min_rows`` alternative-title rows."""
    return (
        cat.akas.groupBy("titleId").agg(F.count(F.lit(1)).alias("aka_rows")).where(F.col("aka_rows") >= min_rows)
    )


AGG_HAVING_SQL = CLEAN_VIEWS + "SELECT titleId, count(*) AS aka_rows FROM a GROUP BY titleId HAVING count(*) >= 10"

# Windows, sorts and limits.


def window_top_k_per_group(cat: Catalog, k: int = 3) -> DataFrame:
    """The ``k`` most voted titles of each title type (ties to the smaller id)."""
    rated = rate(cat.titles.select("tconst", "titleType"), cat.ratings)
    top = top_k_per_group(rated, ["titleType"], [F.col("numVotes").desc_nulls_last(), F.col("tconst")], k)
    return top.select("titleType", "rank", "tconst", "numVotes")


WINDOW_TOP_K_PER_GROUP_SQL = CLEAN_VIEWS + """
SELECT titleType, CAST(k AS INTEGER) AS rank, tconst, numVotes FROM (
  SELECT t.titleType, t.tconst, r.numVotes,
         row_number() OVER (PARTITION BY t.titleType ORDER BY r.numVotes DESC NULLS LAST, t.tconst) AS k
  FROM t JOIN r ON t.tconst = r.tconst) WHERE k <= 3
"""


def window_top_n_global(cat: Catalog, n: int = 10) -> DataFrame:
    """The ``n`` most voted rated titles, numbered."""
    return top_n_global(
        with_rating(cat.ratings).select("tconst", "numVotes"), [F.col("numVotes").desc_nulls_last(), F.col("tconst")], n
    ).select("rank", "tconst", "numVotes")


WINDOW_TOP_N_GLOBAL_SQL = CLEAN_VIEWS + """
SELECT CAST(row_number() OVER (ORDER BY numVotes DESC NULLS LAST, tconst) AS INTEGER) AS rank, tconst, numVotes
FROM r ORDER BY numVotes DESC NULLS LAST, tconst LIMIT 10
"""


def window_rank_global(cat: Catalog) -> DataFrame:
    """Every rated title ranked by rating, equal ratings sharing a rank, nulls last."""
    rated = with_rating(cat.ratings).select("tconst", "averageRating")
    return rank_rows(rated, "averageRating").select("tconst", "averageRating", "rank")


WINDOW_RANK_GLOBAL_SQL = CLEAN_VIEWS + """
SELECT tconst, rating AS averageRating, CAST(rank() OVER (ORDER BY rating DESC NULLS LAST) AS INTEGER) AS rank FROM r
"""


def window_first_per_group(cat: Catalog) -> DataFrame:
    """Each person's earliest dated credited title (ties to the smaller id)."""
    dated = cat.titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    credits = cat.principals.select("nconst", "tconst").join(dated, "tconst")
    return first_per_group(credits, ["nconst"], [F.col("startYear"), F.col("tconst")], ["tconst", "startYear"])


WINDOW_FIRST_PER_GROUP_SQL = CLEAN_VIEWS + """
SELECT nconst, tconst, startYear FROM (
  SELECT p.nconst, t.tconst, t.startYear,
         row_number() OVER (PARTITION BY p.nconst ORDER BY t.startYear, t.tconst) AS k
  FROM p JOIN t ON p.tconst = t.tconst WHERE t.startYear IS NOT NULL) WHERE k = 1
"""


def sort_multi_key(cat: Catalog) -> DataFrame:
    """Titles newest first, then by title; undated titles last."""
    return cat.titles.select("tconst", "startYear", "primaryTitle").orderBy(
        F.col("startYear").desc_nulls_last(), F.col("primaryTitle").asc(), "tconst"
    )


SORT_MULTI_KEY_SQL = CLEAN_VIEWS + "SELECT tconst, startYear, primaryTitle FROM t"


def sort_top_k(cat: Catalog, k: int = 100) -> DataFrame:
    """The ``k`` longest titles (ties to the smaller id)."""
    return (
        cat.titles.where(F.col("runtimeMinutes").isNotNull())
        .select("tconst", "runtimeMinutes")
        .orderBy(F.col("runtimeMinutes").desc(), "tconst")
        .limit(k)
    )


SORT_TOP_K_SQL = CLEAN_VIEWS + """
SELECT tconst, runtimeMinutes FROM t WHERE runtimeMinutes IS NOT NULL ORDER BY runtimeMinutes DESC, tconst LIMIT 100
"""

# Lists and arithmetic.


def explode_delimited(cat: Catalog) -> DataFrame:
    """One row per listed writer of every crew row (repeats kept, nothing trimmed)."""
    return explode_list(cat.crew.select("tconst", "writers"), "writers", "nconst")


EXPLODE_DELIMITED_SQL = CLEAN_VIEWS + "SELECT tconst, unnest(string_split(writers, ',')) AS nconst FROM c WHERE writers IS NOT NULL"


def explode_cross_lists(cat: Catalog) -> DataFrame:
    """Per crew row, every (writer, director) element pair."""
    return lists.explode_cross_lists(
        cat.crew.select("tconst", "writers", "directors"), "writers", "directors", "writer_id", "director_id"
    )


EXPLODE_CROSS_LISTS_SQL = CLEAN_VIEWS + """
, w AS (SELECT tconst, unnest(string_split(writers, ',')) AS writer_id, directors FROM c WHERE writers IS NOT NULL)
SELECT tconst, writer_id, unnest(string_split(directors, ',')) AS director_id FROM w WHERE directors IS NOT NULL
"""


def array_sort_size_item(cat: Catalog) -> DataFrame:
    """Per title with genres: the sorted genre list, its length and its first element."""
    g = F.array_sort(list_elements("genres"))
    return cat.titles.where(F.col("genres").isNotNull()).select(
        "tconst", g.alias("sorted_genres"), F.size(g).alias("genre_count"), g.getItem(0).alias("first_genre")
    )


ARRAY_SORT_SIZE_ITEM_SQL = CLEAN_VIEWS + """
SELECT tconst, list_sort(string_split(genres, ',')) AS sorted_genres, CAST(len(string_split(genres, ',')) AS INTEGER) AS genre_count,
       list_sort(string_split(genres, ','))[1] AS first_genre
FROM t WHERE genres IS NOT NULL
"""


def derive_arithmetic(cat: Catalog) -> DataFrame:
    """Per person with both years: lifespan in years (negative when the years disagree)."""
    return cat.people.where(F.col("birthYear").isNotNull() & F.col("deathYear").isNotNull()).select(
        "nconst", (F.col("deathYear") - F.col("birthYear")).cast("int").alias("lifespan")
    )


DERIVE_ARITHMETIC_SQL = CLEAN_VIEWS + """
SELECT nconst, CAST(deathYear - birthYear AS INTEGER) AS lifespan FROM n WHERE birthYear IS NOT NULL AND deathYear IS NOT NULL
"""


def round_half_up(cat: Catalog) -> DataFrame:
    """Vote-weighted mean rating per title type, rounded half up to two places."""
    rated = rate(cat.titles.select("tconst", "titleType"), cat.ratings)
    both = F.col("rating_tenths").isNotNull() & F.col("numVotes").isNotNull()
    agg = rated.groupBy("titleType").agg(
        F.sum(F.when(both, F.col("rating_tenths") * F.col("numVotes"))).alias("__s"),
        F.sum(F.when(both, F.col("numVotes").cast("long"))).alias("__w"),
    )
    return agg.select("titleType", round2_half_up_from_tenths("__s", "__w").alias("rating_2dp"))


ROUND_HALF_UP_SQL = CLEAN_VIEWS + """
, j AS (SELECT t.titleType, CASE WHEN r.tenths IS NOT NULL AND r.numVotes IS NOT NULL THEN r.tenths * r.numVotes END AS s,
               CASE WHEN r.tenths IS NOT NULL AND r.numVotes IS NOT NULL THEN r.numVotes END AS w
        FROM t JOIN r ON t.tconst = r.tconst)
SELECT titleType, CASE WHEN sum(w) IS NULL OR sum(w) = 0 THEN NULL
                       ELSE CAST((20 * sum(s) + sum(w)) // (2 * sum(w)) AS DOUBLE) / 100 END AS rating_2dp
FROM j GROUP BY titleType
"""


def array_pair_combinations(cat: Catalog) -> DataFrame:
    """Per movie, every pair of positions in its sorted genre list."""
    lists = cat.titles.where((F.col("titleType") == "movie") & F.col("genres").isNotNull()).select(
        "tconst", F.array_sort(list_elements("genres")).alias("g")
    )
    return sorted_pairs(lists, "g", "first_genre", "second_genre")


ARRAY_PAIR_COMBINATIONS_SQL = CLEAN_VIEWS + """
, l AS (SELECT tconst, list_sort(string_split(genres, ',')) AS g FROM t WHERE titleType = 'movie' AND genres IS NOT NULL)
SELECT tconst, g[i] AS first_genre, g[j] AS second_genre
FROM l, range(1, len(g) + 1) AS a(i), range(1, len(g) + 1) AS b(j) WHERE i < j
"""

# Sources and sinks.


def scan_typed_tsv(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Titles written in the source's unquoted tab-separated format and read back typed.

    The read binds columns by header name, turns ``\\N`` into null and bad
    numbers into null, and keeps quote marks as text.
    """
    cat = load_catalog(spark, source_dir, ["titles"])
    path = f"{out_dir}/titles.tsv"
    cat.titles.write.mode("overwrite").options(
        sep="\t", header="true", nullValue="\\N", quote="", escape="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
    return read_tsv(spark, path, SCHEMAS["titles"], options=SOURCE_TSV_OPTIONS)


SCAN_TYPED_TSV_SQL = CLEAN_VIEWS + "SELECT * FROM t"


def load_catalog_summary(spark: SparkSession, directory: str) -> DataFrame:
    """The tables a catalog folder holds: loaded or missing, with the columns that hold any value, and rows."""
    cat = load_catalog(spark, directory, CATALOG_TABLES)
    missing = spark.createDataFrame([(t, False, None, None) for t in cat.missing], "table_name string, loaded boolean, columns int, rows long")
    filled = lambda t: reduce(lambda a, b: a + b, ((F.count(c) > 0).cast("int") for c in cat[t].columns))
    found = [cat[t].agg(filled(t).alias("columns"), F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), F.lit(True).alias("loaded"), "columns", "rows") for t in cat]
    return reduce(DataFrame.unionByName, found, missing)


def sink_csv(spark: SparkSession, cat: Catalog, out_dir: str) -> DataFrame:
    """A report written as CSV and read back: the series episode counts with their director lists."""
    from screenlytics.plans.series import series_episode_counts

    path = f"{out_dir}/series_episode_counts"
    write_csv(series_episode_counts(cat), path)
    return spark.read.options(**CSV_READ_OPTIONS).schema(
        "tconst string, primaryTitle string, episode_count bigint, directors string"
    ).csv(path)


SINK_CSV_SQL = CLEAN_VIEWS + r"""
, counts AS (SELECT parentTconst AS tconst, count(*) AS episode_count FROM e GROUP BY parentTconst),
series AS (SELECT t.tconst, t.primaryTitle, counts.episode_count FROM t JOIN counts ON t.tconst = counts.tconst
           WHERE t.titleType = 'tvSeries'),
listed AS (SELECT c.tconst, unnest(string_split(c.directors, ',')) AS nconst
           FROM c JOIN series ON c.tconst = series.tconst WHERE c.directors IS NOT NULL),
named AS (SELECT listed.tconst,
                 list_sort(list(n.primaryName) FILTER (WHERE n.primaryName IS NOT NULL)) AS directors
          FROM listed LEFT JOIN n ON listed.nconst = n.nconst GROUP BY listed.tconst)
SELECT series.tconst, series.primaryTitle, series.episode_count,
       CASE WHEN named.tconst IS NULL THEN NULL ELSE CAST(to_json(coalesce(named.directors, [])) AS VARCHAR) END AS directors
FROM series LEFT JOIN named ON series.tconst = named.tconst
"""
