"""Loading jobs: the source's dumps, typed ingest of raw tables, and the text round trip.

``ingest_catalog`` is the first job of a deployment: it resolves null markers
once and writes typed columnar tables. Reports that then read those tables
(``load_catalog(..., clean_markers=False)``) get full filter pushdown into the
scan, which a per-read marker check would prevent.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.catalog import CATALOG_TABLES, SCHEMAS, SOURCE_FILES, conform, dump_paths, load_catalog, read_first, table_path
from screenlytics.functions.columns import NULL_MARKER
from screenlytics.session import in_parallel
from screenlytics.sources.sinks import write_table
from screenlytics.sources.tsv import read_written_tsv, write_tsv

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _marker_count(df: DataFrame) -> F.Column:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    flags = [F.coalesce((F.col(c) == NULL_MARKER).cast("long"), F.lit(0)) for c in text]
    return reduce(lambda a, b: a + b, flags, F.lit(0).cast("long"))


def named_counts(**one_row_frames: DataFrame) -> DataFrame:
    """One row whose columns are the single values of one-row, one-column aggregates.

    The aggregates are unioned and folded into columns by a final aggregate, so
    all of them run in one job without joining one-row tables.
    """
    tagged = [
        df.select(F.lit(name).alias("__name"), F.col(df.columns[0]).cast("long").alias("__v"))
        for name, df in one_row_frames.items()
    ]
    return _union(tagged).agg(
        *[F.coalesce(F.sum(F.when(F.col("__name") == name, F.col("__v"))), F.lit(0)).alias(name) for name in one_row_frames]
    )


def ingest_catalog(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    fmt: str = "parquet",
    tables=CATALOG_TABLES,
) -> DataFrame:
    """Read each raw table with its declared schema and write it as a typed table.

    Null markers become nulls; every other value is kept byte for byte and no
    row is dropped. Missing tables are logged and skipped. Output tables go to
    ``out_dir/<name>.parquet``, replacing earlier output. Returns one row per
    ingested table: rows read, rows written (counted from the written table)
    and null markers resolved.
    """
    raw = load_catalog(spark, source_dir, tables, fmt, clean_markers=False)
    for name in raw.missing:
        log.warning("table %s not found under %s; skipped", name, source_dir)
    present = [name for name in tables if name in raw]
    in_parallel(
        lambda name: write_table(conform(raw[name], SCHEMAS[name], clean_markers=True), table_path(out_dir, name, "parquet")),
        present,
    )
    frames = []
    for name in present:
        df = raw[name]
        target = table_path(out_dir, name, "parquet")
        counts = named_counts(
            rows_read=df.agg(F.count(F.lit(1))),
            null_marks=df.agg(F.sum(_marker_count(df))),
            rows_written=spark.read.parquet(target).agg(F.count(F.lit(1))),
        )
        frames.append(
            counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "null_marks")
        )
    return _union(frames)


def load_source_dumps(spark: SparkSession, dump_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of the source's own dump files and store them as typed tables.

    Each table is found by the name its file is delivered with, plain or
    compressed, and written to ``out_dir/<table>.parquet``, replacing earlier output. Cells that are empty or hold
    the null marker become null, as do numbers that can't be read; other text stays
    as it is, and no row is dropped. A missing file is reported and skipped. Returns one row per file name: table_name,
    found, rows_loaded and null_cells (over all columns; both null for a missing
    file). They are counted while the rows are written, so each file is read once.
    """

    def load(name: str) -> tuple:
        rows = read_first(spark, dump_paths(dump_dir, name), SCHEMAS[name], "tsv")
        if rows is None:
            log.warning("%s not found under %s; skipped", SOURCE_FILES[name], dump_dir)
            return SOURCE_FILES[name], name, False, None, None
        seen = Observation()
        nulls = reduce(lambda a, b: a + b, (F.col(c).isNull().cast("long") for c in rows.columns))
        write_table(rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls")), table_path(out_dir, name))
        return SOURCE_FILES[name], name, True, seen.get["rows"], seen.get["nulls"] or 0

    found = in_parallel(load, SOURCE_FILES)
    return spark.createDataFrame(found, "file_name string, table_name string, found boolean, rows_loaded long, null_cells long")


def tsv_round_trip(spark: SparkSession, source_dir: str, out_dir: str, tables=CATALOG_TABLES) -> DataFrame:
    """Write each table as tab-separated text, read it back, and count differences.

    ``mismatched`` counts rows of either side without an equal partner on the
    other, matching as multisets. Equal rows of both sides are grouped, so each
    row is shuffled once and the three counts come from one pass.
    """
    cat = load_catalog(spark, source_dir, tables)
    present = [name for name in tables if name in cat]
    in_parallel(lambda name: write_tsv(cat[name], f"{out_dir}/{name}.tsv"), present)
    frames = []
    for name in present:
        original = cat[name]
        path = f"{out_dir}/{name}.tsv"
        back = read_written_tsv(spark, path, SCHEMAS[name])
        sides = original.withColumn("__side", F.lit(1)).unionByName(back.withColumn("__side", F.lit(-1)))
        rows = sides.groupBy(*original.columns).agg(F.count_if(F.col("__side") == 1).alias("__in"), F.count_if(F.col("__side") == -1).alias("__out"))
        counts = {"rows_in": F.sum("__in"), "rows_out": F.sum("__out"), "mismatched": F.sum(F.abs(F.col("__in") - F.col("__out")))}
        merged = rows.agg(*(F.coalesce(n, F.lit(0)).alias(count) for count, n in counts.items()))
        frames.append(merged.select(F.lit(name).alias("table_name"), *counts))
    return _union(frames)
