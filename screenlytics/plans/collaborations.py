"""Pairs of people: writer-director partnerships and co-performers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.operators.lists import explode_cross_lists
from screenlytics.operators.pairs import weighted_member_pairs
from screenlytics.operators.ranking import first_per_group, top_k_per_group
from screenlytics.operators.similar_sets import similar_sets
from screenlytics.plans.relations import movies, performer_credits, with_rating
from screenlytics.plans.sql_prelude import CLEAN_VIEWS


def _name_pair(df: DataFrame, cat: Catalog, left_id: str, left_name: str, right_id: str, right_name: str) -> DataFrame:
    """Attach both names of a pair and drop pairs with a missing or equal name."""
    names = cat.people.where(F.col("primaryName").isNotNull()).select("nconst", "primaryName")
    left = names.select(F.col("nconst").alias(left_id), F.col("primaryName").alias(left_name))
    right = names.select(F.col("nconst").alias(right_id), F.col("primaryName").alias(right_name))
    return df.join(left, left_id).join(right, right_id).where(F.col(left_name) != F.col(right_name))


def writer_director_partners(cat: Catalog, min_rating: float = 8.0) -> DataFrame:
    """Each writer's most frequent director on movies rated above ``min_rating``.

    The top director is chosen before names are checked, so a writer whose top
    partner is a namesake (or themself) has no row; ties go to the smaller id.
    """
    hits = movies(cat).select("tconst").join(
        with_rating(cat.ratings).where(F.col("averageRating") > min_rating).select("tconst"), "tconst"
    )
    pairs = explode_cross_lists(
        hits.join(cat.crew.select("tconst", "directors", "writers"), "tconst").select("writers", "directors"),
        "writers", "directors", "writer_id", "director_id",
    )
    counts = pairs.groupBy("writer_id", "director_id").agg(F.count(F.lit(1)).alias("collaborations"))
    best = first_per_group(
        counts, ["writer_id"], [-F.col("collaborations"), F.col("director_id")],
        ["director_id", "collaborations"],
    )
    return (
        _name_pair(best, cat, "writer_id", "writerName", "director_id", "directorName")
        .select("writer_id", "writerName", "director_id", "directorName", "collaborations")
        .orderBy(F.col("collaborations").desc(), "writer_id")
    )


WRITER_DIRECTOR_PARTNERS_SQL = CLEAN_VIEWS + r"""
, hits AS (SELECT c.writers, c.directors FROM t JOIN r ON t.tconst = r.tconst JOIN c ON t.tconst = c.tconst
           WHERE t.titleType = 'movie' AND r.rating > 8),
w AS (SELECT unnest(string_split(writers, ',')) AS writer_id, directors FROM hits),
wd AS (SELECT writer_id, unnest(string_split(directors, ',')) AS director_id FROM w),
counts AS (SELECT writer_id, director_id, count(*) AS collaborations FROM wd GROUP BY writer_id, director_id),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY writer_id ORDER BY collaborations DESC, director_id) AS k
                        FROM counts) WHERE k = 1)
SELECT best.writer_id, a.primaryName AS writerName, best.director_id, b.primaryName AS directorName, best.collaborations
FROM best JOIN n a ON best.writer_id = a.nconst JOIN n b ON best.director_id = b.nconst
WHERE a.primaryName IS NOT NULL AND b.primaryName IS NOT NULL AND a.primaryName <> b.primaryName
"""


def frequent_costars(cat: Catalog, per_performer: int = 3, detail: bool = False) -> DataFrame:
    """For each performer, the co-performers with a greater id sharing the most credits.

    Someone with m credits and someone with n credits in one title add m * n.
    The top partners are chosen before names are checked; ties go to the
    smaller partner id. With ``detail`` the columns come in the order
    actor2, actor1, projects, firstActor, secondActor.
    """
    titles = cat.titles.where(F.col("titleType").isin("movie", "tvSeries", "short")).select("tconst")
    credits = performer_credits(cat).select("tconst", "nconst").join(titles, "tconst")
    pairs = weighted_member_pairs(credits, "tconst", "nconst", "actor1", "actor2", "projects")
    top = top_k_per_group(
        pairs, ["actor1"], [F.col("projects").desc(), F.col("actor2")], per_performer, "__k"
    )
    columns = (
        ["actor2", "actor1", "projects", "firstActor", "secondActor"] if detail
        else ["actor1", "firstActor", "actor2", "secondActor", "projects"]
    )
    return (
        _name_pair(top, cat, "actor1", "firstActor", "actor2", "secondActor")
        .select(*columns)
        .orderBy(F.col("projects").desc(), "actor1", "actor2")
    )


FREQUENT_COSTARS_SQL = CLEAN_VIEWS + r"""
, cr AS (SELECT p.tconst, p.nconst FROM p JOIN t ON p.tconst = t.tconst
         WHERE p.category IN ('actor', 'actress') AND t.titleType IN ('movie', 'tvSeries', 'short')),
pairs AS (SELECT a.nconst AS actor1, b.nconst AS actor2, count(*) AS projects
          FROM cr a JOIN cr b ON a.tconst = b.tconst AND a.nconst < b.nconst
          GROUP BY a.nconst, b.nconst),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY actor1 ORDER BY projects DESC, actor2) AS k
                       FROM pairs) WHERE k <= 3)
SELECT top.actor1, x.primaryName AS firstActor, top.actor2, y.primaryName AS secondActor, top.projects
FROM top JOIN n x ON top.actor1 = x.nconst JOIN n y ON top.actor2 = y.nconst
WHERE x.primaryName IS NOT NULL AND y.primaryName IS NOT NULL AND x.primaryName <> y.primaryName
"""


def shared_team_titles(cat: Catalog, min_team: int = 3, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of titles made by largely the same people: related works, or one listed twice.

    A title's team is everyone credited in it, once each. Episodes are left out, as are teams of fewer
    than ``min_team``. The similarity is the share of people of either team that are in both, taken in whole hundredths.
    """
    works = cat.titles.where(F.coalesce(F.col("titleType") != "tvEpisode", F.lit(True))).select("tconst")
    teams = cat.principals.select("tconst", "nconst").join(works, "tconst", "left_semi")
    pairs = similar_sets(teams, "tconst", "nconst", round(100 * min_similarity), min_team)
    return pairs.select(F.col("a").alias("tconst_a"), F.col("b").alias("tconst_b"), "shared", (F.col("shared") / F.col("total")).alias("similarity"))


SHARED_TEAM_TITLES_SQL = CLEAN_VIEWS + """
, team AS (SELECT DISTINCT p.tconst, p.nconst FROM p JOIN t ON p.tconst = t.tconst
           WHERE t.titleType IS DISTINCT FROM 'tvEpisode' AND p.nconst IS NOT NULL),
size AS (SELECT tconst, count(*) AS n FROM team GROUP BY tconst HAVING count(*) >= 3),
paired AS (SELECT x.tconst AS tconst_a, y.tconst AS tconst_b, count(*) AS shared
         FROM team x JOIN team y ON x.nconst = y.nconst AND x.tconst < y.tconst GROUP BY 1, 2)
SELECT tconst_a, tconst_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM paired JOIN size a ON a.tconst = tconst_a JOIN size b ON b.tconst = tconst_b
WHERE 2 * shared >= a.n + b.n - shared
"""
