"""Ranking operators: top-k per group, first row per group, ranks with ties.

None of them moves all rows of a group, or of the whole table, into one task:

* ``top_k_per_group`` numbers rows with ``row_number`` and filters ``<= k``;
  Spark turns that into a partial per-group limit before the shuffle, so a hot
  group sends at most k rows per input partition.
* ``first_per_group`` is an aggregate (``min`` of a struct), so it combines
  map-side like a sum.
* ``rank_rows`` ranks on distinct score values, not rows. Scores are first
  counted per value; the table of distinct values is then split into ordered
  score ranges whose offsets come from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_N = "__n"
_BUCKET = "__bucket"
_BEFORE = "__before"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group numbered 1..k in ``order``.

    ``order`` must be total (end it with a unique column) for a stable result.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_n_global(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    The limit runs as a distributed top-n (each task keeps n rows); the numbering
    window then sees at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per group: the values of the row that is smallest in ``order``.

    ``order`` is compared ascending, field by field, nulls first; negate a
    number to prefer large values, and prefix ``isNull()`` to put nulls last.
    Runs as an aggregate with map-side combining, so hot groups are cheap.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*fields, *[F.col(v) for v in values])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def _bucket_bounds(distinct_scores: DataFrame, score: str, buckets: int) -> Column:
    """Approximate quantiles of the distinct scores, as a lazy scalar subquery.

    An array of at most ``buckets - 1`` numbers, so bounded whatever the data
    size; computed once per query run and shared by every use in the plan.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = distinct_scores.agg(F.percentile_approx(score, probs, 10_000)).scalar()
    element = distinct_scores.schema[score].dataType.simpleString()
    return F.coalesce(bounds, F.array().cast(f"array<{element}>"))


def rank_rows(
    df: DataFrame,
    score: str,
    partition: Sequence[str] = (),
    descending: bool = True,
    dense: bool = False,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + rows (or distinct values, if ``dense``) ranked before.

    Rows with equal scores share a rank. A null score ranks after every non-null
    score of its partition.

    The ranking runs on distinct (partition, score) values with their row
    counts, never on the rows. Those values are further cut into ``buckets``
    ordered score ranges (default: the session's shuffle partitions), with
    boundaries from approximate quantiles computed in the same plan as a scalar
    subquery; each (partition, range) is ranked by
    its own task, and a table with one row per (partition, range) supplies the
    offsets. So no task holds more than a slice of a partition's values,
    however many rows share a partition. Pass ``buckets=1`` when the number of
    distinct scores per partition is known to be small.
    """
    spark = df.sparkSession
    keys = list(partition)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias(_N))
    s = F.col(score)
    order = s.desc_nulls_last() if descending else s.asc_nulls_last()
    weight = F.lit(1) if dense else F.col(_N)

    if buckets > 1:
        # the score's place among the distinct boundaries: inserted into their
        # sorted set, its 1-based position is 1 + the boundaries below it
        merged = F.sort_array(F.array_union(_bucket_bounds(counts, score, buckets), F.array(s)))
        below = F.array_position(merged, s) - 1
        inside = (F.size(merged) - 1 - below) if descending else below
    else:
        inside = F.lit(0)
    counts = counts.withColumn(_BUCKET, F.when(s.isNull(), F.lit(buckets + 1)).otherwise(inside))
    # one row per (partition, bucket): at most buckets + 1 rows per partition
    per_bucket = counts.groupBy(*keys, _BUCKET).agg(F.sum(weight).alias("__bucket_rows"))
    offsets = per_bucket.select(
        *keys,
        _BUCKET,
        F.coalesce(
            F.sum("__bucket_rows").over(
                Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    w = Window.partitionBy(*keys, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        counts.withColumn("__in_bucket", F.coalesce(F.sum(weight).over(w), F.lit(0)))
        .join(offsets, [*keys, _BUCKET])
        .withColumn(_BEFORE, F.col("__offset") + F.col("__in_bucket"))
    )

    # distinct names on the ranked side: it shares column lineage with df
    ranked = ranked.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(score).alias("__score"),
        (F.col(_BEFORE) + 1).cast("int").alias(rank_col),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(score).eqNullSafe(F.col("__score")))
    joined = df.join(ranked, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], F.col(rank_col))


def percent_rank_rows(
    df: DataFrame, score: str, partition: Sequence[str], out_col: str = "percentile"
) -> DataFrame:
    """Fraction of rows in the partition with a strictly smaller score.

    ``(rows with a smaller score) / (n - 1)``, and 0 when the partition has one
    row; equal scores share a value. Scores are assumed non-null.
    """
    keys = list(partition)
    ranked = rank_rows(df, score, keys, descending=False, rank_col="__rank_asc")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    out = ranked.join(sizes, keys)
    value = F.when(
        F.col("__size") > 1, (F.col("__rank_asc") - 1).cast("double") / (F.col("__size") - 1)
    ).otherwise(F.lit(0.0))
    return out.withColumn(out_col, value).drop("__rank_asc", "__size")
