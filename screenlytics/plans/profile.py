"""Typed profiles of the catalog: samples, row counts, schemas, numeric statistics.

Every profile is one Spark job over all tables (a union of per-table
aggregates), returning numbers rather than printed strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.catalog import ALL_TABLES, Catalog
from screenlytics.functions.columns import NULL_MARKER

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType)

# JSON rendering of sample rows: nulls kept, timestamps as ISO-8601 in UTC.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _present(cat: Catalog, tables) -> list[str]:
    return [t for t in tables if t in cat]


def preview_tables(cat: Catalog, n: int = 5, tables=ALL_TABLES, candidates: int = 200) -> DataFrame:
    """Up to ``n`` sample rows of every table, each rendered as a JSON object.

    Only the first ``candidates`` rows of a table are read (a limit stops the
    scan early, so a preview costs the same on any table size); among them,
    rows without null markers are preferred, should the catalog still hold any.
    """
    frames = []
    for name in _present(cat, tables):
        df = cat[name]
        cols = [F.col(c) for c in df.columns]
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        markers = reduce(
            lambda a, b: a + b,
            [F.coalesce((F.col(c) == NULL_MARKER).cast("int"), F.lit(0)) for c in text_cols],
            F.lit(0),
        )
        chosen = (
            df.limit(max(candidates, n))
            .select(*cols, markers.alias("__markers"), F.xxhash64(*cols).alias("__hash"))
            .orderBy("__markers", "__hash")
            .limit(n)
        )
        rendered = chosen.select(
            F.to_json(F.struct(*cols), JSON_OPTIONS).alias("row_json"), "__markers", "__hash"
        )
        # at most n rows reach this window
        number = F.row_number().over(Window.orderBy("__markers", "__hash", "row_json"))
        frames.append(
            rendered.select(F.lit(name).alias("table_name"), number.cast("int").alias("row_number"), "row_json")
        )
    return _union(frames)


def profile_row_counts(cat: Catalog, tables=ALL_TABLES) -> DataFrame:
    """Row count of every table, repeated rows included."""
    return _union(
        [
            cat[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in _present(cat, tables)
        ]
    )


PROFILE_ROW_COUNTS_SQL = r"""
SELECT 'titles' AS table_name, count(*) AS row_count FROM titles
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'akas', count(*) FROM akas
UNION ALL SELECT 'crew', count(*) FROM crew
UNION ALL SELECT 'principals', count(*) FROM principals
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'episodes', count(*) FROM episodes
UNION ALL SELECT 'rating_snapshots', count(*) FROM rating_snapshots
"""

PROFILE_SCHEMA_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("num_columns", T.IntegerType()),
    ]
)


def profile_schema(spark: SparkSession, cat: Catalog, tables=ALL_TABLES) -> DataFrame:
    """One row per table and column: position, name, Spark type name, nullability.

    Built from the tables' schemas (metadata, one row per column), so it reads
    no data rows.
    """
    rows = []
    for name in _present(cat, tables):
        fields = cat[name].schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), f.nullable, len(fields)))
    return spark.createDataFrame(rows, PROFILE_SCHEMA_COLUMNS)


def profile_numeric(cat: Catalog, tables=ALL_TABLES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column.

    One aggregate per table computes all its columns at once; the results are
    turned into one row per column with ``inline``.
    """
    frames = []
    for name in _present(cat, tables):
        df = cat[name]
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if not numeric:
            continue
        aggs = []
        for i, c in enumerate(numeric):
            x = F.col(c).cast("double")
            aggs += [
                F.count(x).alias(f"n{i}"),
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"min{i}"),
                F.max(x).alias(f"max{i}"),
            ]
        stats = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(numeric)
        ]
        frames.append(
            stats.select(F.inline(F.array(*structs))).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames)


def _numeric_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
        f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {table}"
        for c in columns
    )


PROFILE_NUMERIC_SQL = "\nUNION ALL ".join(
    [
        _numeric_sql("titles", ["isAdult", "startYear", "endYear", "runtimeMinutes"]),
        _numeric_sql("ratings", ["averageRating", "numVotes"]),
        _numeric_sql("akas", ["ordering", "isOriginalTitle"]),
        _numeric_sql("principals", ["ordering"]),
        _numeric_sql("people", ["birthYear", "deathYear"]),
        _numeric_sql("episodes", ["seasonNumber", "episodeNumber"]),
        _numeric_sql("rating_snapshots", ["averageRating", "numVotes"]),
    ]
)
