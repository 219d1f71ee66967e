"""Iterative graph algorithms written as DataFrame joins and aggregates.

Each round is a few shuffled joins; after every round the state is saved with
a reliable ``checkpoint()`` in the session's checkpoint folder, which cuts the
lineage (plans do not grow with the number of rounds) and lets a lost executor
be recovered from the saved state instead of from the first round. Per-round
convergence checks return one number to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.session import checkpoint_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction). Each round a node takes the smallest label among its neighbours
    and passes it on to the node its old label names; labels then follow their
    own labels. So whole groups join at once, and long chains close in few
    rounds. Runs until nothing changes. Returns ``node``, ``component``.
    """
    checkpoint_dir(nodes.sparkSession)
    e = undirected(edges).checkpoint()
    labels = (
        nodes.select("node")
        .unionByName(e.select(F.col("src").alias("node")))
        .distinct()
        .withColumn("label", F.col("node"))
        .checkpoint()
    )
    while True:
        offered = (
            e.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst")
            .groupBy("src")
            .agg(F.min("offer").alias("offer"))
        )
        spread = labels.join(offered.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.col("label").alias("before"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # the saved round keeps the two uses below from computing it twice
        spread = spread.checkpoint()
        passed_on = spread.groupBy(F.col("before").alias("node")).agg(F.min("label").alias("passed"))
        spread = spread.join(passed_on, "node", "left").select("node", "before", F.least("label", F.coalesce("passed", "label")).alias("label"))
        jumped = spread.join(
            spread.select(F.col("node").alias("label"), F.col("label").alias("label_of_label")), "label"
        ).select("node", "before", F.least("label", "label_of_label").alias("label"))
        # the previous label rides along, so the check reads only the saved round
        jumped = jumped.checkpoint()
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def bfs_hops(adjacency: DataFrame, source: str) -> DataFrame:
    """Fewest hops from ``source`` to every reachable node of a bipartite graph.

    ``adjacency`` holds (node, via) rows: two nodes are neighbours when they
    share a ``via`` value (people sharing a title). Expanding through the
    shared values avoids listing node pairs. Returns ``node``, ``hops``; empty
    when ``source`` is not a node.
    """
    spark = adjacency.sparkSession
    checkpoint_dir(spark)
    links = adjacency.select("node", "via").distinct().checkpoint()
    frontier = links.where(F.col("node") == F.lit(source)).select("node").distinct()
    frontier = frontier.withColumn("hops", F.lit(0)).checkpoint()
    reached = frontier
    seen_via = links.limit(0).select("via")
    hops = 0
    while frontier.limit(1).count() > 0:
        hops += 1
        vias = links.join(frontier.select("node"), "node").select("via").distinct().join(seen_via, "via", "left_anti")
        vias = vias.checkpoint()
        seen_via = seen_via.unionByName(vias).checkpoint()
        frontier = (
            links.join(vias, "via")
            .select("node")
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        reached = reached.unionByName(frontier).checkpoint()
    return reached


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Damped random-walk rank of every node with at least one edge.

    Solves s(v) = (1 - d) / N + d * sum over neighbours u of s(u) / deg(u) on an
    undirected edge list (``src``, ``dst``; repeats and directions don't count).
    Divided by the degrees, the scores solve a symmetric positive system, so
    conjugate gradients need about a quarter of the rounds of power iteration.
    Edges are dealt out by node once and kept; a round shuffles one number per
    edge. Stops when every score is proven to be within the relative
    ``tolerance``. Returns ``node``, ``score``; the scores sum to 1.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    both = pair.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))))
    links = both.repartition(tasks, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).cast("double").alias("deg")).checkpoint()
        n, ends = nodes.agg(F.count(F.lit(1)), F.sum("deg")).first()
        if n == 0:
            return nodes.select("node", F.lit(0.0).alias("score"))
        base = (1.0 - damping) / n
        # Every link starts with an equal share; ``rest`` is what the equations of the scores are still off by.
        state = nodes.select("node", "deg", F.lit(1.0 / ends).alias("share"), (F.lit(base) - (1.0 - damping) / ends * F.col("deg")).alias("rest"))
        state = state.withColumn("step", F.col("rest") / F.col("deg"))
        size = F.sum(F.col("rest") * F.col("rest") / F.col("deg"))
        before = state.agg(size).first()[0]
        while True:
            sent = links.join(state.select(F.col("node").alias("src"), "step"), "src")
            flow = sent.groupBy(F.col("dst").alias("node")).agg(F.sum("step").alias("flow"))
            moved = state.join(flow, "node").withColumn("turn", F.col("deg") * F.col("step") - damping * F.col("flow")).drop("flow").checkpoint()
            along = moved.agg(F.sum(F.col("step") * F.col("turn"))).first()[0]
            length = before / along if along else 0.0
            state = moved.select("node", "deg", "step", (F.col("share") + length * F.col("step")).alias("share"), (F.col("rest") - length * F.col("turn")).alias("rest"))
            # Where |rest| <= w * (base + deg / ends), a score is off by at most w * (score + deg / ends / (1 - damping)).
            even = F.col("deg") / ends
            after, worst, ratio, least, total = state.agg(
                size, F.max(F.abs("rest") / (base + even)), F.max(1.0 / ends / F.col("share")), F.min("share"), F.sum(F.col("deg") * F.col("share"))
            ).first()
            # Half the tolerance is left for making the scores sum to 1.
            if least > 0 and worst * (1.0 + ratio / (1.0 - damping)) <= tolerance / 2:
                return state.select("node", (F.col("deg") * F.col("share") / total).alias("score"))
            state = state.withColumn("step", F.col("rest") / F.col("deg") + after / before * F.col("step"))
            before = after
    finally:
        links.unpersist()
