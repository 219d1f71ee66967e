"""Exactly-once state for ``foreachBatch`` sinks, kept as ordinary Parquet tables.

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same input. Both stores below therefore derive batch N's output
only from what batches before N wrote, so a replay recomputes identical
output instead of applying the batch twice:

* :class:`KeyLog` is an append-only set of keys (observations, titles per day,
  ...). ``fresh`` returns the keys of a batch not seen in earlier batches and
  records them. It is partitioned by a coarse column (a day), and the lookup
  joins on it, so only the partitions a batch touches are read.
* :class:`VersionedTable` is a small keyed result (one row per day, window or
  title). Batch N writes version N from version N-1 plus the batch; readers
  take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder of part files, not a single file, stands at ``path``."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


class KeyLog:
    """Append-only set of rows unique by ``keys``, partitioned by ``partition_col``.

    ``schema`` lists the stored columns (the keys first, then any payload); the
    partition column must be one of the keys or depend on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_col: str,
        keys: list[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_col = partition_col
        self.columns = [f.name for f in schema.fields]
        self.keys = keys or self.columns
        self.schema = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])

    def read(self, before: int | None = None) -> DataFrame:
        if is_folder(self.spark, self.path):
            df = self.spark.read.schema(self.schema).parquet(self.path)
        else:
            df = self.spark.createDataFrame([], self.schema)
        if before is not None:
            df = df.where(F.col(BATCH_COL) < before)
        return df

    def fresh(self, batch_rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of this batch whose key no earlier batch recorded; records them.

        ``batch_rows`` should hold one row per key (pure key logs are made
        distinct here). Each batch has its own partitions, which a replay of
        the batch replaces.
        """
        rows = batch_rows.select(*self.columns)
        keys = rows.distinct() if self.keys == self.columns else rows.dropDuplicates(self.keys)
        touched = keys.select(self.partition_col).distinct()
        seen = self.read(before=batch_id).join(touched, self.partition_col, "left_semi")
        # persisted for the batch: the caller counts these keys after they are
        # recorded, and unpersists them when the batch ends
        new = keys.join(seen.select(*self.keys), self.keys, "left_anti").persist()
        (
            new.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col, BATCH_COL)
            .parquet(self.path)
        )
        return new


class VersionedTable:
    """A keyed result table rewritten as a new version by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def versions(self) -> list[int]:
        fs, root = _hadoop_fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame:
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={candidates[-1]}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/v={version}"
        )
        self._written.append(version)
        self._drop_old_versions()

    def _drop_old_versions(self) -> None:
        """Delete versions this object wrote, except the two newest."""
        if len(self._written) <= 2:
            return
        fs, _ = _hadoop_fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        for version in self._written[:-2]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={version}"), True)
        self._written = self._written[-2:]
