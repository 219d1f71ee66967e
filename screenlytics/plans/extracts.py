"""A small, self-contained catalog cut out of the full one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlytics.catalog import SCHEMAS, Catalog
from screenlytics.functions.columns import list_elements
from screenlytics.plans.sql_prelude import CLEAN_VIEWS
from screenlytics.session import checkpoint_dir, in_parallel
from screenlytics.sources.sinks import write_table

# Tables whose first column is the title that a row is about.
TITLE_TABLES = ("titles", "ratings", "akas", "crew", "principals", "episodes")


def genre_titles(cat: Catalog, genre: str) -> DataFrame:
    """The ids of all titles of a genre, and of all episodes below them, whatever the episodes' own genres.

    An episode is taken with its series only. Episodes of episodes follow too, one level per round, until none is new.
    """
    checkpoint_dir(cat.titles.sparkSession)
    below = cat.episodes.select("tconst", "parentTconst").dropna()
    of_genre = cat.titles.where(F.array_contains(list_elements("genres"), genre)).select("tconst")
    episodes = cat.episodes.select("tconst")
    level = of_genre.join(episodes, "tconst", "left_anti").distinct().checkpoint()
    levels = [level]
    while not level.isEmpty():
        parents = level.withColumnRenamed("tconst", "parentTconst")
        found = below.join(parents, "parentTconst", "left_semi").select("tconst").distinct()
        level = found.join(reduce(DataFrame.unionByName, levels), "tconst", "left_anti").checkpoint()
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def genre_extract(cat: Catalog, genre: str) -> Catalog:
    """The catalog of one genre: its titles, all that is stored about them, and everyone who made them.

    Rows stay as they are, repeated ones included, but people are known only for titles of the extract: the others leave the list, which is
    null if none remains.
    """
    ids = genre_titles(cat, genre)
    kept = {}
    for name in TITLE_TABLES:
        key = SCHEMAS[name].fieldNames()[0]
        kept[name] = cat[name].join(ids.withColumnRenamed("tconst", key), key, "left_semi")
    listed = [kept["crew"].select(F.explode(list_elements(role)).alias("nconst")) for role in ("directors", "writers")]
    makers = reduce(DataFrame.unionByName, listed, kept["principals"].select("nconst")).distinct()
    people = cat.people.join(makers, "nconst", "left_semi")

    known = people.select("nconst", "knownForTitles").distinct().select("*", F.posexplode(list_elements("knownForTitles")).alias("place", "tconst"))
    remaining = F.transform(F.sort_array(F.collect_list(F.struct("place", "tconst"))), lambda entry: entry["tconst"])
    shortened = known.join(ids, "tconst", "left_semi").groupBy("nconst", "knownForTitles").agg(F.array_join(remaining, ",").alias("remaining"))
    people = people.join(shortened, ["nconst", "knownForTitles"], "left").withColumn("knownForTitles", F.col("remaining"))
    kept["people"] = people.select(*SCHEMAS["people"].fieldNames())
    return Catalog(kept)


def catalog_extract(spark: SparkSession, cat: Catalog, path: str, genre: str = "Horror") -> DataFrame:
    """Write the catalog of one genre as typed tables below ``path``, and count the rows written of each table per id."""
    extract = genre_extract(cat, genre)
    in_parallel(lambda name: write_table(extract[name].select(*SCHEMAS[name].fieldNames()), f"{path}/{name}.parquet"), extract)
    counts = []
    for name in extract:
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}.parquet")
        counts.append(rows.groupBy(F.col(SCHEMAS[name].fieldNames()[0]).alias("id")).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "id", "row_count"))
    return reduce(DataFrame.unionByName, counts)


CATALOG_EXTRACT_SQL = CLEAN_VIEWS.replace("WITH", "WITH RECURSIVE", 1) + r"""
, s AS (SELECT tconst FROM t WHERE list_contains(string_split(genres, ','), 'Horror') AND tconst NOT IN (SELECT tconst FROM e)
        UNION SELECT e.tconst FROM e JOIN s ON e.parentTconst = s.tconst),
m AS (SELECT nconst FROM p WHERE tconst IN (FROM s) UNION SELECT unnest(string_split(directors, ',')) FROM c WHERE tconst IN (FROM s)
      UNION SELECT unnest(string_split(writers, ',')) FROM c WHERE tconst IN (FROM s)),
k AS (SELECT 'titles' AS table_name, tconst AS id FROM t UNION ALL SELECT 'ratings', tconst FROM r UNION ALL SELECT 'akas', titleId FROM a
      UNION ALL SELECT 'crew', tconst FROM c UNION ALL SELECT 'principals', tconst FROM p UNION ALL SELECT 'episodes', tconst FROM e)
SELECT table_name, id, count(*) AS row_count FROM k WHERE id IN (FROM s) GROUP BY ALL
UNION ALL SELECT 'people', nconst, count(*) FROM n WHERE nconst IN (FROM m) GROUP BY ALL
"""
