"""Approximate statistics for dashboards over the full credit and rating tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are built per task and merged, so the memory per group is a
fixed few kilobytes however many rows it has. Heavy hitters are found with an
exact grouped count, which is itself combined map-side and cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.plans.relations import distinct_title_genres, performer_credits
from screenlytics.plans.sql_prelude import CLEAN_VIEWS

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_yearly_distinct_performers(cat: Catalog, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct performers credited per start year."""
    dated = cat.titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    return (
        performer_credits(cat)
        .select("tconst", "nconst")
        .join(dated, "tconst")
        .groupBy("startYear")
        .agg(F.approx_count_distinct("nconst", rsd).alias("performers"))
    )


def approx_vote_quantiles_by_genre(cat: Catalog, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vote counts per genre."""
    rated = cat.titles.select("tconst", "genres").join(
        cat.ratings.where(F.col("numVotes").isNotNull()).select("tconst", "numVotes"), "tconst"
    )
    q = F.percentile_approx("numVotes", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_title_genres(rated)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("titles"), q.alias("__q"))
        .select(
            "genre", "titles",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_credit_people(cat: Catalog, share: float = 0.001) -> DataFrame:
    """People holding at least ``share`` of all credit rows, with their counts.

    The counts are exact: a grouped count is combined map-side, so it costs no
    more than a sketch, and the threshold is applied against the total row
    count taken as a scalar subquery.
    """
    total = cat.principals.agg(F.count(F.lit(1))).scalar()
    return (
        cat.principals.groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("credits"))
        .where(F.col("credits") >= F.lit(share) * total)
    )


APPROX_HEAVY_CREDIT_PEOPLE_SQL = CLEAN_VIEWS + r"""
SELECT nconst, count(*) AS credits FROM p GROUP BY nconst
HAVING count(*) >= 0.001 * (SELECT count(*) FROM p)
"""
