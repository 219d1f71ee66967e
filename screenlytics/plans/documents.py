"""The whole catalog as one nested document per title, for a website or a search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements, rating_1dp
from screenlytics.plans.sql_prelude import CLEAN_VIEWS

PERSON = "array<struct<nconst: string, name: string>>"
CREDITS = "array<struct<ordering: int, nconst: string, name: string, category: string, characters: string>>"
ALTERNATIVES = "array<struct<ordering: int, title: string, region: string, language: string>>"
DOCUMENT_SCHEMA = (
    "tconst string, titleType string, primaryTitle string, startYear int, genres array<string>, averageRating double, numVotes int, "
    f"directors {PERSON}, writers {PERSON}, credits {CREDITS}, alternativeTitles {ALTERNATIVES}, seriesTitle string, seasonNumber int, episodeNumber int"
)


def _named_people(cat: Catalog) -> DataFrame:
    """Per title: directors, writers and credits, in order and with names.

    Everyone a title refers to goes through one join with people and one grouping by title. Rows are dealt to their titles before they
    are collected: the lists that could be begun earlier are short, and take more room than their rows.
    """
    nothing = F.lit(None).cast("string")
    credits = cat.principals.select("tconst", F.lit("credits").alias("list"), "ordering", "nconst", "category", "characters")
    for role in ("directors", "writers"):
        listed = cat.crew.select("tconst", F.lit(role).alias("list"), F.posexplode(list_elements(role)).alias("ordering", "nconst"))
        credits = credits.unionByName(listed.select("*", nothing.alias("category"), nothing.alias("characters")))
    named = credits.join(cat.people.select("nconst", F.col("primaryName").alias("name")), "nconst", "left")
    # Delivered twice, a row still counts once: what is collected is a set.
    entry = F.struct("ordering", "nconst", "name", "category", "characters")
    lists = {role: F.sort_array(F.collect_set(F.when(F.col("list") == role, entry))) for role in ("directors", "writers", "credits")}
    person = lambda x: F.struct(x["nconst"].alias("nconst"), x["name"].alias("name"))
    return named.repartition("tconst").groupBy("tconst").agg(*(entries.alias(role) for role, entries in lists.items())).select(
        "tconst", F.transform("directors", person).alias("directors"), F.transform("writers", person).alias("writers"), "credits"
    )


def title_documents(cat: Catalog) -> DataFrame:
    """One document per title with everything the catalog knows of it.

    Lists keep the stored order and are empty where there is nothing to list. Names and series titles are null where the id is unknown.
    """
    entry = F.struct("ordering", "title", "region", "language")
    akas = cat.akas.select(F.col("titleId").alias("tconst"), "ordering", "title", "region", "language").repartition("tconst")
    alternatives = akas.groupBy("tconst").agg(F.sort_array(F.collect_set(entry)).alias("alternativeTitles"))
    ratings = cat.ratings.select("tconst", rating_1dp("averageRating").alias("averageRating"), "numVotes")
    series = cat.titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    episodes = cat.episodes.join(series, "parentTconst", "left").select("tconst", "seriesTitle", "seasonNumber", "episodeNumber")
    whole = cat.titles.withColumn("genres", list_elements("genres"))
    for part in (ratings, _named_people(cat), alternatives, episodes):
        whole = whole.join(part, "tconst", "left")
    fields = StructType.fromDDL(DOCUMENT_SCHEMA).fields
    filled = lambda f: F.coalesce(f.name, F.array().cast(f.dataType)) if isinstance(f.dataType, ArrayType) else F.col(f.name)
    return whole.select(*(filled(f).alias(f.name) for f in fields))


def export_title_documents(spark: SparkSession, cat: Catalog, path: str) -> DataFrame:
    """Write every document as one line of JSON, replacing earlier output, and return them as read back."""
    title_documents(cat).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)


TITLE_DOCUMENTS_SQL = CLEAN_VIEWS + """
, directed AS (SELECT tconst, unnest(string_split(directors, ',')) AS nconst, generate_subscripts(string_split(directors, ','), 1) AS i FROM c),
written AS (SELECT tconst, unnest(string_split(writers, ',')) AS nconst, generate_subscripts(string_split(writers, ','), 1) AS i FROM c),
d AS (SELECT x.tconst, list({'nconst': x.nconst, 'name': n.primaryName} ORDER BY i) AS people
      FROM (SELECT DISTINCT * FROM directed) x LEFT JOIN n USING (nconst) GROUP BY 1),
w AS (SELECT x.tconst, list({'nconst': x.nconst, 'name': n.primaryName} ORDER BY i) AS people
      FROM (SELECT DISTINCT * FROM written) x LEFT JOIN n USING (nconst) GROUP BY 1),
k AS (SELECT x.tconst, list({'ordering': x.ordering, 'nconst': x.nconst, 'name': n.primaryName, 'category': x.category, 'characters': x.characters}
                            ORDER BY x.ordering) AS credits
      FROM (SELECT DISTINCT tconst, ordering, nconst, category, characters FROM p) x LEFT JOIN n USING (nconst) GROUP BY 1),
l AS (SELECT titleId AS tconst, list({'ordering': ordering, 'title': title, 'region': region, 'language': language} ORDER BY ordering) AS titles
      FROM (SELECT DISTINCT titleId, ordering, title, region, language FROM a) GROUP BY 1)
SELECT t.tconst, t.titleType, t.primaryTitle, t.startYear, coalesce(string_split(t.genres, ','), []) AS genres,
       r.rating AS averageRating, r.numVotes, coalesce(d.people, []) AS directors, coalesce(w.people, []) AS writers,
       coalesce(k.credits, []) AS credits, coalesce(l.titles, []) AS alternativeTitles,
       s.primaryTitle AS seriesTitle, e.seasonNumber, e.episodeNumber
FROM t LEFT JOIN r USING (tconst) LEFT JOIN d USING (tconst) LEFT JOIN w USING (tconst) LEFT JOIN k USING (tconst)
LEFT JOIN l USING (tconst) LEFT JOIN e USING (tconst) LEFT JOIN t s ON s.tconst = e.parentTconst
"""
