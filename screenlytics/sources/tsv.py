"""Tab-separated text: the source's dump format, and a lossless dialect of it.

The source writes one header row, tabs between fields and ``\\N`` for null,
without quoting. Reading it with quoting switched off means a title that starts
with a quote mark keeps it instead of swallowing the rest of the row.

Spark's reader cannot tell an empty unquoted field from a missing one, so the
files this library writes use the same layout with standard double-quote
quoting: values containing a quote, and empty strings, are quoted (quotes
doubled). A value with line breaks is written on one line, its breaks escaped
behind a mark, so that large files can still be split at any line. Everything
else is written exactly as the source would write it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlytics.catalog import conform
from screenlytics.functions.columns import NULL_MARKER

# Reading the source dumps: no quoting, no trimming, every field as text.
SOURCE_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Writing and reading back tables without loss.
LOSSLESS_TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A value that begins with this mark has its backslashes and line breaks escaped.
ESCAPED_MARK = "\\E"
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _on_one_line(c: Column) -> Column:
    escaped = c
    for plain, written in ESCAPES.items():
        escaped = F.replace(escaped, F.lit(plain), F.lit(written))
    return F.when(c.rlike(r"[\n\r]") | c.startswith(ESCAPED_MARK), F.concat(F.lit(ESCAPED_MARK), escaped)).otherwise(c)


def _with_line_breaks(c: Column) -> Column:
    plain = F.substring(c, F.lit(len(ESCAPED_MARK) + 1), F.char_length(c))
    for char, written in reversed(ESCAPES.items()):
        plain = F.replace(plain, F.lit(written), F.lit(char))
    return F.when(c.startswith(ESCAPED_MARK), plain).otherwise(c)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
    clean_markers: bool = True,
) -> DataFrame:
    """Read tab-separated text and bind it to ``schema`` by header name.

    Fields are read as text and converted afterwards: a null marker becomes
    null, an unparseable number becomes null, and a short row leaves its
    missing fields null. No row is dropped.
    """
    raw = spark.read.options(**(options or SOURCE_TSV_OPTIONS)).csv(path)
    return conform(raw, schema, clean_markers)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated text with a header and null markers, replacing earlier output."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    lines = df.select(*(_on_one_line(F.col(c)).alias(c) if c in text else c for c in df.columns))
    lines.write.mode("overwrite").options(**LOSSLESS_TSV_OPTIONS).csv(path)


def read_written_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_tsv` wrote, every text as it was."""
    raw = spark.read.options(**LOSSLESS_TSV_OPTIONS).csv(path)
    return conform(raw.select(*(_with_line_breaks(F.col(c)).alias(c) for c in raw.columns)), schema)
