"""A content-addressed archive of web records.

Payload bytes are stored once, under their SHA-256 digest; each record's exact WARC
header is stored apart and names the digest. Joining the two on the digest gives every
original record back, whether it was written in full or as a revisit of an earlier one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
ID_PREFIX = "urn:page:"


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES, captured_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the archive at ``path``.

    The payload is the html in UTF-8; null counts as empty. Of the records that share a
    payload of at least ``least_revisit_bytes``, the one with the smallest page id is a
    response and the others revisit it. Shorter payloads aren't worth a reference: all
    their records are responses. Rows that repeat the smallest page id are responses too,
    and so is a row without a page id. A null url leaves its header line out, and line
    breaks in a url are escaped. Every record is dated ``captured_at``, an aware datetime, or else
    the time of this call. Other columns are ignored.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    slim = records.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    # Only payloads that repeat have an entry, so most records find no partner here.
    shared = (
        slim.where(F.col("payload_bytes") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    shared.write.parquet(f"{path}/shared")
    shared = records.sparkSession.read.schema("digest string, first_id long").parquet(f"{path}/shared")
    revisits = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    line_safe = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), line_safe),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisits, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("first_id"), F.lit(">"))),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisits, F.lit(0)).otherwise(F.col("payload_bytes"))),
        F.lit("\r\n"),
    )
    slim.join(shared, "digest", "left").select("digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, put together again and checked.

    Columns: page_id, url, record_type, refers_to (a page id, for revisits), header (the
    exact text), payload (in full, also for revisits), payload_digest and payload_bytes.
    Fails if a stored payload doesn't have the digest it is stored under.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    checked = payloads.select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
        .alias("payload"),
    )
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers")

    def field(name: str, value: str = "(.*)"):
        found = F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
        return F.when(found != "", found)

    return headers.join(checked, "digest").select(
        field("WARC-Record-ID", f"<{ID_PREFIX}(.*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", f"<{ID_PREFIX}(.*)>").cast("long").alias("refers_to"),
        "header",
        "payload",
        F.col("digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )


def warc_bytes(records: DataFrame) -> DataFrame:
    """``page_id`` and ``record``: each record as it stands in a WARC file."""
    body = F.when(F.col("record_type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat(F.encode("header", "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
