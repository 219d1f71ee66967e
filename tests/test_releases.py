"""Merging full releases into a stored catalog. All rows are made up for the tests."""

from __future__ import annotations

from screenlytics.catalog import Catalog
from screenlytics.plans import releases
from screenlytics.plans.releases import StoredCatalog
from screenlytics.testing import diff_rows
from tests.conftest import make_catalog

OLD = {
    "ratings": [("tt1", 8.0, 10), ("tt2", None, 5), ("tt3", 7.0, None), ("tt4", 6.0, 1), ("tt4", 6.0, 1)],
    "akas": [("tt1", 1, "One", None, "en", None, None, 0), ("tt1", 2, "Eins", None, "de", None, None, 0), ("tt1", 3, "Un", "FR", None, None, None, 0)],
}
NEW = {
    "ratings": [("tt1", 8.0, 10), ("tt1", 8.0, 10), ("tt2", 5.0, None), ("tt3", 7.0, None), ("tt5", 1.0, 1)],
    "akas": [("tt1", 1, "One", None, "en", None, None, 0), ("tt1", 2, "Zwei", "DE", "de", None, None, None), ("tt1", 3, "Un", None, "FR", None, None, 0)],
}
CHANGES = {
    ("ratings", "tt2", 0, "changed", ("averageRating", "numVotes")), ("ratings", "tt4", 0, "removed", ()), ("ratings", "tt5", 0, "added", ()),
    ("akas", "tt1", 2, "changed", ("isOriginalTitle", "region", "title")), ("akas", "tt1", 3, "changed", ("language", "region")),
}


def _listed(changes) -> set[tuple]:
    rows = [(*r[:4], tuple(r.changed_columns)) for r in changes.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_a_merge_lists_differences_and_moves_the_store_on(spark, tmp_path):
    old, new = make_catalog(spark, **OLD), make_catalog(spark, **NEW)
    stored = StoredCatalog(spark, str(tmp_path), ("ratings", "akas"))
    assert {change for *_, change, _ in _listed(stored.merge(old, "january"))} == {"added"}
    assert _listed(stored.merge(new, "february")) == CHANGES
    for name in ("ratings", "akas"):
        assert not diff_rows(stored.read()[name].collect(), new[name].collect())
    versions = {name: table.versions() for name, table in stored.tables.items()}
    assert _listed(stored.merge(new, "february again")) == set()
    assert {name: table.versions() for name, table in stored.tables.items()} == versions


def test_an_interrupted_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    old, new = make_catalog(spark, **OLD), make_catalog(spark, **NEW)
    stored = StoredCatalog(spark, str(tmp_path), ("ratings", "akas"))
    stored.merge(old, "january")

    def stopped(table, rows, version):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(releases.VersionedTable, "write", stopped)
        try:
            stored.merge(new, "february")
        except RuntimeError:
            pass
    assert not diff_rows(stored.read().ratings.collect(), old.ratings.collect())
    stored = StoredCatalog(spark, str(tmp_path), ("ratings", "akas"))
    assert _listed(stored.merge(new, "february")) == CHANGES
    assert not diff_rows(stored.read().ratings.collect(), new.ratings.collect())


def test_a_missing_table_keeps_its_rows(spark, tmp_path):
    stored = StoredCatalog(spark, str(tmp_path), ("ratings", "akas"))
    stored.merge(make_catalog(spark, **OLD), "january")
    stored.merge(Catalog({"ratings": make_catalog(spark, **NEW).ratings}), "february")
    assert stored.read().akas.count() == 3 and stored.read().ratings.where("tconst = 'tt5'").count() == 1


def test_only_changed_rows_are_moved_to_find_their_columns(spark, tmp_path):
    old, new = make_catalog(spark, **OLD).ratings, make_catalog(spark, **NEW).ratings
    differing = releases.differing_keys(old, new, ("tconst",))
    differing.write.parquet(f"{tmp_path}/differing")
    differing = spark.read.parquet(f"{tmp_path}/differing")
    differing.where("old is not null and new is not null").write.parquet(f"{tmp_path}/changed")
    changed = spark.read.parquet(f"{tmp_path}/changed")
    found = releases.table_changes(old, new, ("tconst",), differing, changed)
    assert {(*r[:2], tuple(r[2])) for r in found.collect()} == {(id_, change, columns) for table, id_, _, change, columns in CHANGES if table == "ratings"}
    # Whole rows are shuffled only once those that did not change are gone.
    plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    moved = [part for part in plan.split("Exchange hashpartitioning")[1:] if "ExistingRDD" in part]
    assert moved and all("LeftSemi" in part for part in moved)
