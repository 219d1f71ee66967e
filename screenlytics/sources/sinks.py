"""Sinks. Each write replaces the folder's earlier content as a whole.

Spark's file commit protocol moves task output into place only when the job
commits and then writes ``_SUCCESS``, so an interrupted write never looks
complete; rerunning the job replaces the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard CSV (quotes doubled inside quoted fields, as RFC 4180 has it) that
# keeps text exactly as it is: no trimming of outer spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Quoted text may hold line breaks, so a part file is read as a whole.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}


def jsonify_complex(df: DataFrame) -> DataFrame:
    """Render array, map and struct columns as JSON text (CSV holds only scalars).

    JSON keeps a null list, an empty list and names containing commas distinct.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write every row as CSV with a header, replacing earlier output."""
    jsonify_complex(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a typed columnar table, replacing earlier output."""
    df.write.mode("overwrite").format(fmt).save(path)


def count_csv_rows(spark, path: str) -> int:
    """Rows in a CSV folder written by :func:`write_csv` (headers excluded)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).count()
