"""The catalog: declared schemas of the film tables and a loader for them.

Tables are bound to their declared schema by column name and never inferred.
Every text cell holding the source's null marker becomes null at load time, so
the reports never see it. Numeric types are kept as declared (``averageRating``
stays a 32-bit float; reports convert it to one decimal themselves).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.functions.columns import unmarked

_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas of the source tables, columns in file order.
SCHEMAS: dict[str, T.StructType] = {
    "titles": _schema(
        ("tconst", _S), ("titleType", _S), ("primaryTitle", _S), ("originalTitle", _S),
        ("isAdult", _I), ("startYear", _I), ("endYear", _I), ("runtimeMinutes", _I),
        ("genres", _S),
    ),
    "ratings": _schema(("tconst", _S), ("averageRating", T.FloatType()), ("numVotes", _I)),
    "akas": _schema(
        ("titleId", _S), ("ordering", _I), ("title", _S), ("region", _S), ("language", _S),
        ("types", _S), ("attributes", _S), ("isOriginalTitle", _I),
    ),
    "crew": _schema(("tconst", _S), ("directors", _S), ("writers", _S)),
    "principals": _schema(
        ("tconst", _S), ("ordering", _I), ("nconst", _S), ("category", _S), ("job", _S),
        ("characters", _S),
    ),
    "people": _schema(
        ("nconst", _S), ("primaryName", _S), ("birthYear", _I), ("deathYear", _I),
        ("primaryProfession", _S), ("knownForTitles", _S),
    ),
    "episodes": _schema(
        ("tconst", _S), ("parentTconst", _S), ("seasonNumber", _I), ("episodeNumber", _I),
    ),
    "rating_snapshots": _schema(
        ("tconst", _S), ("averageRating", T.FloatType()), ("numVotes", _I),
        ("snapshot_at", T.TimestampType()), ("received_at", T.TimestampType()),
    ),
}

# The seven tables of the catalog proper, in load order.
CATALOG_TABLES: tuple[str, ...] = (
    "titles", "ratings", "akas", "crew", "principals", "people", "episodes",
)
# The catalog tables plus the rating snapshot feed.
ALL_TABLES: tuple[str, ...] = CATALOG_TABLES + ("rating_snapshots",)

# The files the source delivers, plain or compressed, by table.
SOURCE_FILES: dict[str, str] = {
    "titles": "title.basics.tsv",
    "ratings": "title.ratings.tsv",
    "akas": "title.akas.tsv",
    "crew": "title.crew.tsv",
    "principals": "title.principals.tsv",
    "people": "name.basics.tsv",
    "episodes": "title.episode.tsv",
}

# Key columns per table: what identifies a row (used by audits).
KEYS: dict[str, tuple[str, ...]] = {
    "titles": ("tconst",),
    "ratings": ("tconst",),
    "akas": ("titleId", "ordering"),
    "crew": ("tconst",),
    "principals": ("tconst", "ordering"),
    "people": ("nconst",),
    "episodes": ("tconst",),
}


class MissingTableError(KeyError):
    """A report needs a table that was not found when the catalog was loaded."""

    def __init__(self, name: str):
        super().__init__(name)
        self.table = name

    def __str__(self) -> str:
        return f"table '{self.table}' is missing from the catalog"


class Catalog(Mapping[str, DataFrame]):
    """Immutable mapping of table name to DataFrame, remembering missing tables."""

    def __init__(self, tables: Mapping[str, DataFrame], missing: Iterable[str] = ()):
        self._tables = dict(tables)
        self._missing = tuple(missing)

    @property
    def missing(self) -> tuple[str, ...]:
        """Names of requested tables that were not found."""
        return self._missing

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError:
            raise MissingTableError(name) from None

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "missing":
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **tables: DataFrame) -> Catalog:
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(merged, [m for m in self.missing if m not in tables])


def conform(df: DataFrame, schema: T.StructType, clean_markers: bool = True) -> DataFrame:
    """Bind a DataFrame to a declared schema by column name.

    Columns are selected in schema order and cast to the declared type; a
    declared column absent from the input becomes a typed null. Text cells
    holding the null marker become null unless ``clean_markers`` is false.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            source_type = df.schema[field.name].dataType
            if source_type != field.dataType:
                # text from a delimited file: unparseable numbers become null
                c = c.try_cast(field.dataType) if isinstance(source_type, T.StringType) else c.cast(field.dataType)
            if clean_markers and isinstance(field.dataType, T.StringType):
                c = unmarked(c)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    clean_markers: bool = True,
) -> DataFrame:
    """Read one table in a columnar format and bind it to its declared schema."""
    if fmt == "tsv":
        from screenlytics.sources.tsv import read_tsv

        return read_tsv(spark, path, schema, clean_markers=clean_markers)
    raw = spark.read.format(fmt).load(path)
    return conform(raw, schema, clean_markers)


def read_first(spark: SparkSession, paths: Iterable[str], schema: T.StructType, fmt: str = "parquet", clean_markers: bool = True) -> DataFrame | None:
    """The table at the first of ``paths`` that exists, or None."""
    for path in paths:
        try:
            return read_table(spark, path, schema, fmt, clean_markers)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return None


def dump_paths(directory: str, name: str) -> list[str]:
    """Where a folder of the source's dumps may hold a table: plain or compressed."""
    delivered = os.path.join(directory, SOURCE_FILES[name])
    return [delivered, f"{delivered}.gz"]


def table_path(directory: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(directory, f"{name}.{fmt}")


class LazyCatalog(Catalog):
    """A catalog over a folder that opens each table the first time it is used.

    A report that reads two tables opens two files, not the whole folder. A
    table that is not there raises :class:`MissingTableError` when used and is
    listed in ``missing``.
    """

    def __init__(self, spark: SparkSession, directory: str, names: Iterable[str], fmt: str, clean_markers: bool):
        super().__init__({})
        self._spark = spark
        self._directory = directory
        self._names = tuple(names)
        self._fmt = fmt
        self._clean = clean_markers
        self._absent: set[str] = set()

    def _load(self, name: str) -> DataFrame | None:
        if name in self._tables:
            return self._tables[name]
        if name not in self._names or name in self._absent:
            return None
        paths = [table_path(self._directory, name, self._fmt)]
        if self._fmt == "tsv" and name in SOURCE_FILES:
            paths += dump_paths(self._directory, name)
        found = read_first(self._spark, paths, SCHEMAS[name], self._fmt, self._clean)
        if found is None:
            self._absent.add(name)
        else:
            self._tables[name] = found
        return found

    def __getitem__(self, name: str) -> DataFrame:
        df = self._load(name)
        if df is None:
            raise MissingTableError(name)
        return df

    def __iter__(self) -> Iterator[str]:
        return iter([n for n in self._names if self._load(n) is not None])

    def __len__(self) -> int:
        return len(list(iter(self)))

    @property
    def missing(self) -> tuple[str, ...]:
        return tuple(n for n in self._names if self._load(n) is None)

    def with_tables(self, **tables: DataFrame) -> Catalog:
        merged = {n: self[n] for n in self}
        merged.update(tables)
        return Catalog(merged, [m for m in self.missing if m not in tables])


def load_catalog(
    spark: SparkSession,
    directory: str,
    tables: Iterable[str] = ALL_TABLES,
    fmt: str = "parquet",
    clean_markers: bool = True,
) -> Catalog:
    """The named tables of ``directory/<name>.<fmt>``, each opened on first use.

    With ``fmt="tsv"``, the source's own dumps are found under the names they
    are delivered with, such as ``title.basics.tsv.gz``.

    A missing table is listed in ``Catalog.missing``; only the reports that
    need it fail. Works on any file system Spark can read.
    """
    return LazyCatalog(spark, directory, tables, fmt, clean_markers)
