"""Profiles checked against the tables themselves."""

from __future__ import annotations

import json
import os

from screenlytics.catalog import ALL_TABLES, SCHEMAS, load_catalog
from screenlytics.plans.basics import load_catalog_summary
from screenlytics.plans.profile import preview_tables, profile_schema


def test_preview_rows_exist_in_their_tables(spark, odd):
    cat = load_catalog(spark, odd)
    preview = preview_tables(cat, n=5).collect()
    by_table = {}
    for r in preview:
        by_table.setdefault(r["table_name"], []).append(r)
    assert set(by_table) == set(ALL_TABLES)
    for name, rows in by_table.items():
        assert sorted(r["row_number"] for r in rows) == list(range(1, min(5, cat[name].count()) + 1))
        stored = {
            json.dumps(json.loads(j), sort_keys=True)
            for j in cat[name].selectExpr(
                "to_json(struct(*), map('ignoreNullFields', 'false', 'timestampFormat', "
                "\"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\", 'timeZone', 'UTC')) AS j"
            ).toPandas()["j"]
        }
        for r in rows:
            parsed = json.loads(r["row_json"])
            assert list(parsed) == [f.name for f in SCHEMAS[name].fields]
            assert json.dumps(parsed, sort_keys=True) in stored


def test_profile_schema_lists_declared_columns(spark, sf0001):
    got = profile_schema(spark, load_catalog(spark, sf0001)).collect()
    for name in ALL_TABLES:
        rows = sorted((r for r in got if r["table_name"] == name), key=lambda r: r["position"])
        fields = SCHEMAS[name].fields
        assert [(r["column_name"], r["data_type"]) for r in rows] == [(f.name, f.dataType.simpleString()) for f in fields]
        assert all(r["nullable"] and r["num_columns"] == len(fields) for r in rows)


def test_catalog_summary_reports_missing_tables(spark, sf0001, tmp_path):
    for name in ("titles", "ratings"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    got = {r["table_name"]: r["loaded"] for r in load_catalog_summary(spark, str(tmp_path)).collect()}
    assert got["titles"] and got["ratings"] and not got["people"]
    assert load_catalog(spark, str(tmp_path)).missing == tuple(t for t in ALL_TABLES if t not in ("titles", "ratings"))
