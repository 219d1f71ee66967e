"""Where jobs keep intermediate and output data on the cluster.

Iterative jobs cut their lineage with reliable checkpoints in the shared folder that
the session names in ``spark.checkpoint.dir``. Jobs that write tables keep them at a
known place below it, one folder per job and source, so a rerun replaces its earlier
output and a stopped stream resumes. A session may name another place for these in
``spark.screenlytics.output.dir``. Without either setting, both go under the warehouse folder.
"""

from __future__ import annotations

import gc
import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession


T = TypeVar("T")
R = TypeVar("R")


def in_parallel(fn: Callable[[T], R], items: Iterable[T], parallelism: int = 4) -> list[R]:
    """Run ``fn`` over independent items from a few driver threads, in order.

    Each call submits its own Spark jobs; running several at once lets the
    cluster overlap one job's small final stages with another's large ones.
    """
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


def _shared_folder(spark: SparkSession) -> str:
    """The configured checkpoint folder, or one in the warehouse, which every executor reaches too."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from its configuration if it isn't yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_folder(spark))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job's output for one source folder: the same for every run."""
    base = spark.conf.get("spark.screenlytics.output.dir", None)
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        base = f"{(configured or _shared_folder(spark)).rstrip('/')}/screenlytics"
    name = source.rstrip("/")
    return f"{base.rstrip('/')}/{job}/{name.rpartition('/')[2]}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller got from :func:`work_dir`, or made in one, and no longer reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of queries that nothing refers to any more. It does so only when memory is collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint location."""
    return f"{checkpoint_dir(spark).rstrip('/')}/screenlytics/{purpose}/{uuid.uuid4().hex}"
