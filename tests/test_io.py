"""Sources and sinks through real files in fresh temporary folders.

Text values below are made up for the tests, including deliberately awkward ones.
"""

from __future__ import annotations

import csv
import glob
import gzip
import json
import os

from pyspark.sql import functions as F

from screenlytics import jobs
from screenlytics.catalog import SCHEMAS, load_catalog
from screenlytics.plans.batch import export_reports
from screenlytics.plans.ingest import ingest_catalog, load_source_dumps, tsv_round_trip
from screenlytics.sources.sinks import CSV_READ_OPTIONS, count_csv_rows, write_csv
from screenlytics.sources.tsv import read_tsv, read_written_tsv, write_tsv
from tests.conftest import make_catalog


def test_source_tsv_reads_markers_bad_numbers_short_rows_and_stray_quotes(spark, tmp_path):
    path = tmp_path / "titles.tsv"
    header = "\t".join(f.name for f in SCHEMAS["titles"].fields)
    lines = [
        header,
        "tt1\tmovie\t\"Unclosed title\tOriginal\t0\t1999\t\\N\t90\tDrama",
        "tt2\tmovie\tPlain\tPlain\tabc\t\t\\N\t\\N\t\\N",
        "tt3\tshort\tShort row",
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r["tconst"]: r for r in read_tsv(spark, str(path), SCHEMAS["titles"]).collect()}
    assert rows["tt1"]["primaryTitle"] == '"Unclosed title'
    assert rows["tt1"]["startYear"] == 1999 and rows["tt1"]["genres"] == "Drama"
    assert rows["tt2"]["isAdult"] is None and rows["tt2"]["startYear"] is None and rows["tt2"]["genres"] is None
    assert rows["tt3"]["primaryTitle"] == "Short row" and rows["tt3"]["genres"] is None


def test_lossless_tsv_round_trip_keeps_awkward_text(spark, tmp_path):
    breaks = ["two\nlines", "\r\n", "\r", "back\\slash\nand\\nmore", "\\Emphasis", "\\E\\n", 'a "quoted\nbreak"', "tab\there\n"]
    values = ['say "hi"', " outer spaces ", "", None, "[\"x\",\"y\"]", "Ünïcødé 日本 한국", '"', "a,b", *breaks]
    rows = [(f"tt{i}", "movie", v, v, 0, 2000, None, 90, "Drama") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMAS["titles"])
    write_tsv(df, str(tmp_path / "t"))
    back = read_written_tsv(spark, str(tmp_path / "t"), SCHEMAS["titles"])
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_csv_sink_writes_arrays_as_json_and_replaces_output(spark, tmp_path):
    out = str(tmp_path / "report")
    df = spark.createDataFrame(
        [("tt1", ["Al", "Bea, Jr."]), ("tt2", []), ("tt3", None), ("tt4", [" spaced "])], "tconst string, directors array<string>"
    )
    write_csv(df.limit(1), out)
    write_csv(df, out)
    parsed = {}
    for part in glob.glob(os.path.join(out, "part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            for row in csv.DictReader(fh):
                parsed[row["tconst"]] = row["directors"]
    assert json.loads(parsed["tt1"]) == ["Al", "Bea, Jr."]
    assert json.loads(parsed["tt2"]) == []
    assert parsed["tt3"] == ""
    assert json.loads(parsed["tt4"]) == [" spaced "]


def test_csv_rows_with_line_breaks_count_once(spark, tmp_path):
    texts = ["one\ntwo", "three\r\nfour", "\r", "plain"]
    write_csv(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2), str(tmp_path / "r"))
    assert count_csv_rows(spark, str(tmp_path / "r")) == 4
    back = spark.read.options(**CSV_READ_OPTIONS).csv(str(tmp_path / "r"))
    assert sorted(r.text for r in back.collect()) == sorted(texts)


def test_source_dumps_load_by_their_own_names(spark, tmp_path):
    """Made-up dumps, one compressed and all but three missing."""
    dumps = tmp_path / "dumps"
    dumps.mkdir()
    header = lambda name: "\t".join(SCHEMAS[name].names)
    titles = [header("titles"), 'tt1\tmovie\t"Half quoted\t Outer \t0\t1999\t\\N\t90\tDrama', "tt2\tmovie\t\t日本\t0\tsoon\t\\N\t\\N\t\\N", "tt2\tmovie\t\t日本\t0\tsoon\t\\N\t\\N\t\\N"]
    (dumps / "title.basics.tsv").write_text("\n".join(titles) + "\n", encoding="utf-8")
    (dumps / "title.ratings.tsv.gz").write_bytes(gzip.compress(f"{header('ratings')}\ntt1\t8.1\t12\n".encode()))
    (dumps / "title.crew.tsv").write_text(header("crew") + "\n")
    out = str(tmp_path / "typed")
    found = {r.table_name: tuple(r)[2:] for r in load_source_dumps(spark, str(dumps), out).collect()}
    # Title, year, last year, runtime and genres are null in both copies of tt2, and the last year in tt1.
    assert found == {t: (False, None, None) for t in found} | {"titles": (True, 3, 11), "ratings": (True, 1, 0), "crew": (True, 0, 0)}
    assert len(found) == 7
    stored = load_catalog(spark, out, clean_markers=False)
    assert stored.titles.where("tconst = 'tt1'").select("primaryTitle", "originalTitle", "startYear").first() == ('"Half quoted', " Outer ", 1999)
    assert stored.ratings.schema.simpleString() == "struct<tconst:string,averageRating:float,numVotes:int>"


def test_previews_show_no_null_markers(spark, tmp_path):
    row = ("tt1", "movie", "Made up", "\\N", 0, None, None, None, "\\N")
    spark.createDataFrame([row], SCHEMAS["titles"]).write.parquet(str(tmp_path / "titles.parquet"))
    shown = json.loads(jobs.preview_tables(spark, str(tmp_path)).first().row_json)
    assert shown["genres"] is None and shown["originalTitle"] is None and shown["primaryTitle"] == "Made up"


def test_missing_table_fails_only_its_reports(spark, sf0001, tmp_path):
    tables = [t for t in SCHEMAS if t != "episodes"]
    source = tmp_path / "source"
    source.mkdir()
    for t in tables:
        os.symlink(os.path.join(sf0001, f"{t}.parquet"), source / f"{t}.parquet")
    cat = load_catalog(spark, str(source))
    assert cat.missing == ("episodes",)
    result = {r["report"]: (r["status"], r["rows_written"]) for r in export_reports(spark, cat, str(tmp_path / "out")).collect()}
    failed = {name for name, (status, _) in result.items() if status == "failed"}
    assert failed == {"season_mean_ratings", "series_episode_counts"}
    assert len(result) == 24 and all(n is not None for s, n in result.values() if s == "written")


def test_export_rows_equal_report_rows(spark, sf0001, tmp_path):
    from screenlytics.plans.batch import REPORTS

    cat = load_catalog(spark, sf0001)
    subset = {k: REPORTS[k] for k in ("yearly_best_movies", "series_episode_counts", "frequent_costars")}
    result = {r["report"]: r["rows_written"] for r in export_reports(spark, cat, str(tmp_path / "o"), subset).collect()}
    for name, report in subset.items():
        assert result[name] == report(cat).count()


def test_ingest_counts_markers_and_keeps_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "typed")
    result = {r["table_name"]: r for r in ingest_catalog(spark, sf0001, out).collect()}
    raw = load_catalog(spark, sf0001, clean_markers=False)
    for name, row in result.items():
        assert row["rows_read"] == row["rows_written"] == raw[name].count()
    titles = raw["titles"]
    marks = sum(titles.where(F.col(c) == "\\N").count() for c in ("tconst", "titleType", "primaryTitle", "originalTitle", "genres"))
    assert result["titles"]["null_marks"] == marks
    typed = load_catalog(spark, out, clean_markers=False)
    assert typed["titles"].where(F.col("genres") == "\\N").count() == 0


def test_tsv_round_trip_over_catalog(spark, sf0001, tmp_path):
    for row in tsv_round_trip(spark, sf0001, str(tmp_path / "tsv")).collect():
        assert row["rows_in"] == row["rows_out"] and row["mismatched"] == 0, row


def test_in_memory_catalog_helper_has_every_table(spark):
    cat = make_catalog(spark)
    assert set(cat) == set(SCHEMAS)


def test_ingest_from_source_text_dumps(spark, sf0001, tmp_path):
    """Raw unquoted tab-separated dumps ingest to typed tables equal to the source."""
    raw_dir = tmp_path / "raw"
    source = load_catalog(spark, sf0001, clean_markers=False)
    for name in ("titles", "ratings", "crew"):
        source[name].write.options(
            sep="\t", header="true", nullValue="\\N", quote="", escape="",
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        ).csv(str(raw_dir / f"{name}.tsv"))
    result = {r["table_name"]: r for r in ingest_catalog(spark, str(raw_dir), str(tmp_path / "typed"), fmt="tsv").collect()}
    assert set(result) == {"titles", "ratings", "crew"}
    typed = load_catalog(spark, str(tmp_path / "typed"), clean_markers=False)
    expected = load_catalog(spark, sf0001)
    for name in result:
        assert result[name]["rows_read"] == result[name]["rows_written"] == expected[name].count()
        assert typed[name].exceptAll(expected[name]).count() == 0
        assert expected[name].exceptAll(typed[name]).count() == 0


def test_round_trip_shuffles_each_table_once(spark, sf0001, tmp_path):
    counts = tsv_round_trip(spark, sf0001, str(tmp_path / "once"), tables=("ratings",))
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    [(_, rows_in, rows_out, mismatched)] = counts.collect()
    assert rows_in == rows_out > 0 and mismatched == 0
