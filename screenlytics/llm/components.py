"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.session import release_shuffles, remove_folder, work_dir


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """Write two columns of node ids, and go on from what was written."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(f"{rows.columns[0]} long, {rows.columns[1]} long").parquet(path)


def _linked_to_least(edges: DataFrame, larger_only: bool, path: str) -> DataFrame:
    """Link neighbours of each node to the least node among it and them.

    ``edges`` holds each node with its neighbours. The least nodes are saved first, so that a node
    with very many neighbours meets its one row in a join that can be split.
    """
    least = _saved(edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")), path)
    joined = edges.join(least, "node")
    if larger_only:
        return joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    both = joined.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return both.unionByName(least.select("node", F.col("least").alias("other")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for all but these least nodes.

    ``edges`` has integer columns a and b. Each pair of steps brings every node closer to the
    least of its component, in a number of rounds that grows with the logarithm of the component's size. Edges
    from a node to itself and repeated or null ones change nothing.
    """
    spark, path = edges.sparkSession, work_dir(edges.sparkSession, "components")
    now = _saved(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), f"{path}/0")
    before, step = None, 0
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.xxhash64("other", "node") % 1_000_003)).first()
        if mark == before:
            return now.select("node", F.col("other").alias("component"))
        before, last, step = mark, step, step + 1
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_least(both, True, f"{path}/{step}-large").distinct()
        large = _saved(large.where("node > other"), f"{path}/{step}-linked")
        now = _saved(_linked_to_least(large, False, f"{path}/{step}-small").where("node != other").distinct(), f"{path}/{step}")
        # What a round has replaced isn't read again.
        for done in (last, f"{step}-large", f"{step}-linked", f"{step}-small"):
            remove_folder(spark, f"{path}/{done}")
        release_shuffles(spark)
