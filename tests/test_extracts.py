"""Catalogs of one genre. Rows are made up for the tests."""

from __future__ import annotations

from screenlytics.catalog import SCHEMAS, load_catalog
from screenlytics.plans.extracts import CATALOG_EXTRACT_SQL, catalog_extract, genre_extract
from screenlytics.testing import diff_rows, duckdb_query
from tests.conftest import make_catalog, rows_of


def _title(tconst: str, genres: str | None) -> tuple:
    return (tconst, "movie", tconst, tconst, 0, 2000, None, 90, genres)


def test_an_extract_holds_all_that_its_titles_refer_to(spark):
    cat = make_catalog(
        spark,
        titles=[_title("film", "Drama,Horror"), _title("film", "Drama,Horror"), _title("like", "Horrors"), _title("show", "Horror"), _title("part", "Comedy"), _title("lone", "Horror"), _title("none", None)],
        # An episode of an episode, two that name each other, and one of a series outside the genre.
        episodes=[("part", "show", 1, 1), ("half", "part", 1, 1), ("show2", "half", 1, 1), ("half", "show2", 1, 2), ("lone", "other", 1, 1)],
        principals=[("film", 1, "ann", "actor", None, None), ("like", 1, "bob", "actor", None, None), ("half", 1, "cat", "self", None, None)],
        crew=[("show", "dan,eve", None), ("like", "bob", "bob")],
        people=[(n, n, None, None, None, known) for n, known in {"ann": "like,film,none,show", "bob": "film", "cat": "like", "dan": None, "eve": "half"}.items()],
    )
    found = genre_extract(cat, "Horror")
    assert rows_of(found.titles, "tconst") == [("film",), ("film",), ("part",), ("show",)]
    assert rows_of(found.episodes, "tconst", "episodeNumber") == [("half", 1), ("half", 2), ("part", 1), ("show2", 1)]
    assert rows_of(found.people, "nconst", "knownForTitles") == [("ann", "film,show"), ("cat", None), ("dan", None), ("eve", "half")]
    assert all(found[name].count() == 0 for name in found if name in ("ratings", "akas"))
    western = genre_extract(cat, "Western")
    assert len(western) == 7 and all(western[name].isEmpty() for name in western)


def test_written_extracts_match_reference_sql(spark, sf001, odd, tmp_path):
    for directory in (sf001, odd):
        found = catalog_extract(spark, load_catalog(spark, directory), str(tmp_path / "extract"))
        columns, expected = duckdb_query(directory, CATALOG_EXTRACT_SQL)
        assert found.columns == columns and expected
        problem = diff_rows(found.collect(), expected)
        assert not problem, problem
        assert spark.read.parquet(str(tmp_path / "extract/akas.parquet")).schema == SCHEMAS["akas"]
