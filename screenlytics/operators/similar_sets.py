"""Pairs of similar sets, exactly, without comparing all sets that share a member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.session import checkpoint_dir

# Short rows compress so well that partitions of the usual size in bytes hold millions of them,
# which take gigabytes once they are sorted or hashed. So they are dealt by number.
ROWS_PER_TASK = 200_000


def similar_sets(members: DataFrame, key: str, member: str, percent: int, least_size: int = 1) -> DataFrame:
    """All pairs of sets that share at least ``percent`` hundredths of the members in either.

    ``members`` has a row per set (``key``) and member; repeated rows count once, and null keys and members never. Sets
    of fewer than ``least_size`` members take no part. Returns a and b, the keys in order, shared (members in both)
    and total (members in either).

    Members are put in one order, the rarest first. Two sets so similar must share one of their first few, or
    too few would be left to share behind these. So pairs are looked up by their rarest members only, and
    one that very many sets hold brings none together. The position of a shared member also bounds how much can
    still follow; pairs that can't reach the limit are dropped inside the join.
    """
    checkpoint_dir(members.sparkSession)
    rows = members.select(F.col(key).alias("key"), F.col(member).alias("member")).where("key is not null and member is not null")
    tasks = 2 + rows.count() // ROWS_PER_TASK
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    rows = rows.repartition(tasks, "key").distinct().withColumn("size", size).where(F.col("size") >= least_size)
    # Only the counts are held in memory for this join, not the rows of a member that very many sets hold.
    holders = rows.groupBy("member").agg(F.count(F.lit(1)).alias("holders")).hint("shuffle_hash")
    place = F.row_number().over(Window.partitionBy("key").orderBy("holders", "member"))
    placed = rows.join(holders, "member").repartition(tasks, "key").select("key", "member", "size", "holders", place.alias("place")).checkpoint()

    # Of n members, at least ceil(percent * n / 100) are shared with any similar set.
    first = placed.where((F.col("holders") > 1) & (100 * (F.col("size") - F.col("place") + 1) >= percent * F.col("size")))
    a, b = first.alias("a"), first.alias("b")
    could_share = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = could_share * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))
    met = a.join(b, (F.col("a.member") == F.col("b.member")) & (F.col("a.key") < F.col("b.key")) & enough)
    pairs = met.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), (F.col("a.size") + F.col("b.size")).alias("sizes")).distinct()

    in_a = placed.select(F.col("key").alias("a"), "member").repartition(tasks, "a")
    in_b = placed.select(F.col("key").alias("b"), "member").repartition(tasks, "b", "member")
    both = pairs.repartition(tasks, "a").join(in_a, "a").repartition(tasks, "b", "member").join(in_b, ["b", "member"])
    counted = both.groupBy("a", "b", "sizes").agg(F.count(F.lit(1)).alias("shared")).withColumn("total", F.col("sizes") - F.col("shared"))
    return counted.where(100 * F.col("shared") >= percent * F.col("total")).select("a", "b", "shared", "total")
