"""The co-performer and director-writer graphs.

Two performers are linked when they are credited in the same title. Listing
all such pairs grows with the square of a title's cast, so connectivity and
distances never build it: components link each member to the title's
smallest member (a star has the same components as all pairs), and distances
expand through titles. Only the centrality score, whose definition needs
every distinct neighbour and degree, builds the distinct edge list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import list_elements
from screenlytics.operators.graph import bfs_hops, connected_components, pagerank
from screenlytics.operators.pairs import group_stars
from screenlytics.session import checkpoint_dir
from screenlytics.plans.relations import CAST_CATEGORIES

# The person whose distances are reported by default: the most credited one.
DEFAULT_SOURCE = "nm0900000001"


def cast_members(cat: Catalog) -> DataFrame:
    """Distinct (tconst, nconst) of actor, actress and self credits."""
    return (
        cat.principals.where(F.col("category").isin(*CAST_CATEGORIES) & F.col("nconst").isNotNull())
        .select("tconst", "nconst")
        .distinct()
    )


def _with_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("nconst"), "component", "size")


def costar_components(cat: Catalog) -> DataFrame:
    """Connected groups of performers linked through shared titles, named by their smallest id."""
    members = cast_members(cat)
    nodes = members.select(F.col("nconst").alias("node")).distinct()
    edges = group_stars(members, "tconst", "nconst")
    return _with_sizes(connected_components(nodes, edges))


def costar_distance(cat: Catalog, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Fewest shared-title hops from ``source`` to every reachable performer."""
    adjacency = cast_members(cat).select(F.col("nconst").alias("node"), F.col("tconst").alias("via"))
    hops = bfs_hops(adjacency, source)
    return hops.select(F.col("node").alias("nconst"), F.col("hops").cast("int").alias("hops"))


def costar_edges(members: DataFrame) -> DataFrame:
    """A pair (src < dst) of the (tconst, node) rows for every title that two nodes share."""
    a = members.select("tconst", F.col("node").alias("src"))
    b = members.select("tconst", F.col("node").alias("dst"))
    return a.join(b, "tconst").where(F.col("src") < F.col("dst")).select("src", "dst")


def costar_pagerank(cat: Catalog, damping: float = 0.85) -> DataFrame:
    """Damped random-walk centrality of every performer with at least one co-performer.

    Performers are numbered first: there are several times more pairs than credits, and numbers are shorter than ids.
    """
    checkpoint_dir(cat.principals.sparkSession)
    members = cast_members(cat)
    numbers = members.select("nconst").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    scores = pagerank(costar_edges(members.join(numbers, "nconst").select("tconst", "node")), damping=damping)
    return scores.join(numbers, "node").select("nconst", "score")


def director_writer_reach(cat: Catalog) -> DataFrame:
    """Connected groups of people linked by appearing in one crew row's lists."""
    ids = F.concat(
        F.coalesce(list_elements("directors"), F.array().cast("array<string>")),
        F.coalesce(list_elements("writers"), F.array().cast("array<string>")),
    )
    rows = cat.crew.select(ids.alias("ids")).where(F.size("ids") > 0)
    nodes = rows.select(F.explode("ids").alias("node")).distinct()
    edges = (
        rows.select(F.array_min("ids").alias("dst"), F.explode("ids").alias("src"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    return _with_sizes(connected_components(nodes, edges))
