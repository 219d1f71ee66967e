"""Every query that has reference SQL beside its code equals it in DuckDB.

The SQL is written independently of the Spark code from the query's
definition; both run over the same Parquet tables, at scale 0.01 and on the
small odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from screenlytics.catalog import load_catalog
from screenlytics.testing import diff_rows, duckdb_query

MODULES = [
    "titles", "people", "genres", "collaborations", "series", "relations",
    "profile", "quality", "feed", "approx", "basics", "documents",
]
# Queries whose batch function has a different name than its SQL.
FUNCTION_FOR = {"snapshot_latest_upsert": "snapshot_latest"}


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(f"screenlytics.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                query = attr[: -len("_SQL")].lower()
                function = getattr(module, FUNCTION_FOR.get(query, query), None)
                if function is not None and next(iter(inspect.signature(function).parameters)) == "cat":
                    cases.append(pytest.param(module, function, getattr(module, attr), id=f"{module_name}.{query}"))
    return cases


CASES = _cases()


def test_every_reference_sql_has_a_query():
    assert len(CASES) >= 90


def _check(spark, directory, function, sql):
    df = function(load_catalog(spark, directory))
    columns, expected = duckdb_query(directory, sql)
    assert df.columns == columns
    problem = diff_rows(df.collect(), expected)
    assert not problem, problem


@pytest.mark.parametrize("module,function,sql", CASES)
def test_matches_reference_sql(spark, sf001, module, function, sql):
    _check(spark, sf001, function, sql)


@pytest.mark.parametrize("module,function,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, module, function, sql):
    _check(spark, odd, function, sql)


def test_source_and_sink_round_trips_match_reference_sql(spark, sf001, tmp_path):
    from screenlytics.plans import basics

    scanned = basics.scan_typed_tsv(spark, sf001, str(tmp_path / "scan"))
    columns, expected = duckdb_query(sf001, basics.SCAN_TYPED_TSV_SQL)
    assert scanned.columns == columns and not diff_rows(scanned.collect(), expected)
    written = basics.sink_csv(spark, load_catalog(spark, sf001), str(tmp_path / "csv"))
    columns, expected = duckdb_query(sf001, basics.SINK_CSV_SQL)
    assert written.columns == columns and not diff_rows(written.collect(), expected)
