"""Pairs of members that share a group (co-performers in a title, and so on)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_member_pairs(
    members: DataFrame,
    group: str,
    member: str,
    first: str,
    second: str,
    weight: str,
) -> DataFrame:
    """Count, per pair of members with ``first < second``, their shared rows.

    ``members`` holds one row per (group, member) occurrence; repeats are
    allowed. A member with m rows and one with n rows in a group add m * n,
    which equals counting every pair of rows. The rows are first reduced to
    (group, member, multiplicity), so the pair join sees each member once per
    group; the join on ``group`` is a shuffled equi-join that adaptive execution
    can split when one group is very large.
    """
    reduced = members.groupBy(group, member).agg(F.count(F.lit(1)).alias("__m"))
    left = reduced.select(F.col(group).alias("__g"), F.col(member).alias(first), F.col("__m").alias("__m1"))
    right = reduced.select(F.col(group).alias("__g"), F.col(member).alias(second), F.col("__m").alias("__m2"))
    joined = left.join(right, "__g").where(F.col(first) < F.col(second))
    return joined.groupBy(first, second).agg(F.sum(F.col("__m1") * F.col("__m2")).alias(weight))


def group_stars(members: DataFrame, group: str, member: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges from every member of a group to the group's smallest member.

    A star per group connects exactly the same members as all pairs in the
    group, with one edge per member instead of one per pair; connectivity
    algorithms use it to avoid quadratic edge lists.
    """
    distinct = members.select(group, member).where(F.col(member).isNotNull()).distinct()
    hub = distinct.groupBy(group).agg(F.min(member).alias("__hub"))
    return (
        distinct.join(hub, group)
        .where(F.col(member) != F.col("__hub"))
        .select(F.col(member).alias(src), F.col("__hub").alias(dst))
        .distinct()
    )
