"""Exact top-k search by distributed histogram selection.

Queries are taken in blocks of bounded size, each held against all vectors. Instead of
sorting scores, every pass counts them in histograms, one per query, added up over all
tasks. The bin that holds a query's k-th best score becomes the range of its next, finer
histogram, until the k-th score is known. A last pass keeps what reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# At most so many queries are held by a task at once.
QUERIES_PER_BLOCK = 2048
BINS = 256
ROWS_PER_BATCH = 2048
SCALE = 1024
# Sums of products below this are exact in floating point.
EXACT = 2**53


def quantized(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, each component as floor(1024 * component).

    Vectors that are null or empty, or hold null or non-finite components, take no part.
    """
    whole = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(whole, lambda c: F.floor(c * SCALE)).alias("x")
    )


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if most < EXACT:
        return (queries.astype("f8") @ rows.astype("f8").T).astype("i8")
    return queries @ rows.T


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the given width."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_BATCH):
            some = batch.slice(at, ROWS_PER_BATCH)
            lists = some.column("x")
            sizes = np.diff(lists.offsets.to_numpy())
            if (sizes != width).any():
                some = some.filter(pa.array(sizes == width))
                lists = some.column("x")
            if some.num_rows:
                yield some.column("vec_id").to_numpy(), lists.flatten().to_numpy().reshape(-1, width)


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    spark, width = vectors.sparkSession, queries.shape[1]
    sent = spark.sparkContext.broadcast((ids, queries))

    def histograms(low: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Scores counted in bins of ``step`` from ``low``; the last bin also takes all above."""

        def counted(batches):
            ids, queries = sent.value
            counts = np.zeros((len(ids), BINS), "i8")
            for other, rows in _batches(batches, width):
                score = _scores(queries, rows)
                place = np.minimum((score - low[:, None]) // step[:, None], BINS - 1)
                seen = (place >= 0) & (ids[:, None] != other)
                query = np.broadcast_to(np.arange(len(ids))[:, None], place.shape)
                counts += np.bincount(query[seen] * BINS + place[seen], minlength=counts.size).reshape(counts.shape)
            query, place = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])

        total = np.zeros((len(ids), BINS), "i8")
        for batch in vectors.mapInArrow(counted, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow().to_batches():
            total[batch.column("query").to_numpy(), batch.column("bin").to_numpy()] = batch.column("n").to_numpy()
        return total

    # By Cauchy-Schwarz no score lies outside these.
    longest = vectors.select(F.max(F.aggregate("x", F.lit(0.0), lambda s, c: s + c * c))).first()[0]
    reach = np.ceil(np.sqrt((queries.astype("f8") ** 2).sum(1) * longest) + 1).astype("i8")
    low, step = -reach, 2 * reach // BINS + 1
    while True:
        above = histograms(low, step)[:, ::-1].cumsum(1)
        # The first bin from the top with at least k scores at or above it; the lowest if there are fewer.
        found = np.where(above[:, -1] >= k, (above >= k).argmax(1), BINS - 1)
        low = low + (BINS - 1 - found) * step
        if (step == 1).all():
            break
        step = step // BINS + (step % BINS > 0)

    def best(batches):
        """Per query, this task's best k of those that reach the k-th score."""
        ids, queries = sent.value
        kept = [np.empty(0, "i8")] * 3
        for other, rows in _batches(batches, width):
            score = _scores(queries, rows)
            query, row = np.nonzero((score >= low[:, None]) & (ids[:, None] != other))
            kept = [np.concatenate(x) for x in zip(kept, (query, other[row], score[query, row]))]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            first = np.searchsorted(kept[0], kept[0])  # where each query's rows begin
            kept = [x[np.arange(len(first)) - first < k] for x in kept]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(best, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int, scratch: str) -> DataFrame:
    """The ``k`` best matches of every query among all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Matches are
    ranked by integer inner product of the quantized vectors, ties by smaller vec_id. Rows that
    repeat a query's id aren't matched with it, and repeated other rows count each. Vectors of different length
    aren't compared. Other columns are ignored. ``scratch`` is a shared folder for results of the blocks.
    """
    spark = vectors.sparkSession
    quantized(vectors).write.parquet(f"{scratch}/vectors")
    rows = spark.read.schema("vec_id long, x array<long>").parquet(f"{scratch}/vectors")
    queries = rows.where(is_query).dropDuplicates(["vec_id"]).withColumn("width", F.size("x"))
    # Blocks are ranges of ids, small enough to send to every task.
    widths = {r["width"]: r["n"] for r in queries.groupBy("width").agg(F.count("*").alias("n")).collect()}
    for width, n in widths.items():
        of_width = queries.where(F.col("width") == width)
        blocks = -(-n // QUERIES_PER_BLOCK)
        cuts = of_width.approxQuantile("vec_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
        for start, end in zip([None, *cuts], [*cuts, None]):
            block = of_width
            block = block if start is None else block.where(F.col("vec_id") >= start)
            block = block if end is None else block.where(F.col("vec_id") < end)
            got = block.select("vec_id", "x").toArrow().combine_chunks()
            if got.num_rows:
                x = np.array(got.column("x").combine_chunks().flatten()).reshape(-1, width)
                _search_block(rows, got.column("vec_id").to_numpy(), x, k).write.mode("append").parquet(f"{scratch}/matches")
    if not widths:
        spark.createDataFrame([], "query_id long, vec_id long, score long").write.parquet(f"{scratch}/matches")
    matches = spark.read.schema("query_id long, vec_id long, score long").parquet(f"{scratch}/matches")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
