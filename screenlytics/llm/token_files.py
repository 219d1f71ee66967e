"""Token ids of documents in ORC files that can be read by stripe.

Each row holds one document's ids as an integer list, which ORC stores run-length
encoded, in ascending document order. Row indexes and Bloom filters on the document
id let a reader skip files, stripes and row groups that can't hold a document, and
stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlytics.llm.encode import encoder, vocabulary_path

FILE_SCHEMA = "doc_id long, ids array<int>, ids_before long, part int"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
DOCS_PER_BATCH = 500


def write_token_files(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None) -> None:
    """Encode ``text`` of every row of ``docs`` and write the ids, ``end_id`` last, to ``path``.

    Rows are dealt to files by ranges of ``doc_id``, so any number of tasks writes one
    ordered sequence. A null or empty text has only its end id; rows that repeat a
    document id are all written, next to each other. Other columns are ignored.
    """
    vocabulary = vocabulary_path(vocabulary)
    end = np.array([end_id], "<i4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                ids = [encode(text) + end for text in some.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), lists, pa.array(before + ends[:-1], pa.int64()), pa.array(np.full(len(ids), part, "i4"))],
                    ["doc_id", "ids", "ids_before", "part"],
                )
                before += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encoded, FILE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of token files."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per written file.
    sizes = rows.groupBy("part").agg(F.max(F.col("ids_before") + F.size("ids")).alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_start") + F.col("ids_before")).alias("start"), "ids")


def id_checksums(rows: DataFrame) -> DataFrame:
    """Rows ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of the ids' bytes."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return rows.mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")
