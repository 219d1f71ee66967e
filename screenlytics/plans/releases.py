"""Keeping a stored catalog up to date with the source's full releases.

The source publishes whole tables, not changes. A release is compared with what is stored, the
differences are listed for downstream jobs, and the stored tables move on to the release.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlytics.catalog import CATALOG_TABLES, KEYS, SCHEMAS, Catalog
from screenlytics.session import in_parallel
from screenlytics.streaming.state import VersionedTable, is_folder

log = logging.getLogger(__name__)

CHANGES_SCHEMA = "table_name string, id string, ordering int, change string, changed_columns array<string>"


def row_digest(columns: list[str]) -> Column:
    """A 64-bit digest of a row. Nulls don't enter the hash, so where they stand does."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    return F.xxhash64(*columns, nulls)


def differing_keys(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The keys whose rows differ between two states of a table, with the digests of both rows; that of an absent row is null."""
    known = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
    digests = lambda df, name: df.where(known).groupBy(*keys).agg(F.min(row_digest(df.columns)).alias(name))
    return digests(old, "old").join(digests(new, "new"), list(keys), "full").where(~F.col("old").eqNullSafe(F.col("new")))


def table_changes(old: DataFrame, new: DataFrame, keys: tuple[str, ...], differing: DataFrame | None = None, changed: DataFrame | None = None) -> DataFrame:
    """Rows added, removed or changed between two states of a table: its keys, change and changed_columns.

    Rows match by ``keys``; repeated rows count once, and rows with a null key never. Nulls equal each other. Only keys and digests of
    all rows are shuffled. Whole rows are looked up for changed keys alone, and stay where they are if these are few. The caller may pass
    the :func:`differing_keys`, and those ``changed`` that have a row in both states.
    """
    keys = list(keys)
    both = differing_keys(old, new, keys) if differing is None else differing
    changed = both.where("old is not null and new is not null") if changed is None else changed
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(*keys, change.alias("change"))
    # Of rows with one key, the one that was compared.
    rows = lambda df, name: df.withColumn(name, row_digest(df.columns)).join(changed.select(*keys, name), [*keys, name], "left_semi").dropDuplicates(keys)
    a, b = rows(old, "old").alias("a"), rows(new, "new").alias("b")
    same = reduce(Column.__and__, (F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys))
    differs = (F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(old.columns) if c not in keys)
    columns = a.join(b, same).select(*(f"a.{k}" for k in keys), F.array_compact(F.array(*differs)).alias("changed_columns"))
    return found.join(columns, keys, "left").withColumn("changed_columns", F.coalesce("changed_columns", F.array().cast("array<string>")))


class StoredCatalog:
    """Typed catalog tables under ``path``. Each merge writes a new version of the tables that changed.

    A version counts once it is complete, so readers see a table before or after a merge, and an interrupted merge is simply repeated.
    """

    def __init__(self, spark: SparkSession, path: str, tables: tuple[str, ...] = CATALOG_TABLES):
        self.spark, self.path = spark, path.rstrip("/")
        self.tables = {name: VersionedTable(spark, f"{self.path}/{name}", SCHEMAS[name]) for name in tables}

    def read(self) -> Catalog:
        """The stored tables; those never stored are empty."""
        return Catalog({name: table.read() for name, table in self.tables.items()})

    def _list_changes(self, name: str, release: Catalog, path: str) -> None:
        """Write the differences between a stored table and its release to ``path``."""
        keys, old, new = KEYS[name], self.tables[name].read(), release[name]
        differing = differing_keys(old, new, keys).persist(StorageLevel.MEMORY_AND_DISK)
        changed = differing.where("old is not null and new is not null").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed.count()  # once they are kept, their size is known to the joins below
            changes = table_changes(old, new, keys, differing, changed)
            ordering = F.col("ordering") if "ordering" in keys else F.lit(0)
            listed = changes.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"), ordering.alias("ordering"), "change", "changed_columns")
            listed.write.mode("overwrite").parquet(path)
        finally:
            changed.unpersist()
            differing.unpersist()

    def merge(self, release: Catalog, name: str) -> DataFrame:
        """Bring the stored tables to the state of ``release`` and return every difference.

        The differences are kept under the release's ``name`` before any table changes. Merging under the same name again finishes what was
        interrupted and returns the same list; under another name, a release that is already stored has no differences and writes nothing. Tables missing
        from the release stay as they are.
        """
        listed = f"{self.path}/changes/{name}"
        present = [table for table in self.tables if table in release]
        for table in sorted(set(self.tables) - set(present)):
            log.warning("table %s is missing from release %s; its stored rows stay", table, name)
        if not is_folder(self.spark, f"{listed}/_complete"):
            in_parallel(lambda table: self._list_changes(table, release, f"{listed}/{table}"), present)
            self.spark.createDataFrame([(table,) for table in present], "table_name string").coalesce(1).write.mode("overwrite").parquet(f"{listed}/_complete")
        changes = {table: self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{listed}/{table}") for table in present}

        def move_on(table: str) -> None:
            stored = self.tables[table]
            if not changes[table].isEmpty():
                stored.write(release[table], max(stored.versions(), default=-1) + 1)

        in_parallel(move_on, present)
        return reduce(DataFrame.unionByName, changes.values(), self.spark.createDataFrame([], CHANGES_SCHEMA))
