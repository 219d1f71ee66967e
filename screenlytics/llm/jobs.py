"""Entry points of the training-data operators.

Each job takes a SparkSession and the folder that holds the tables, applies one operator to
its whole table and returns one row per document, page, conversation or query. Jobs that
write files put them under the session's shared checkpoint folder and read them back.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlytics.llm import archive, contamination, main_text, packing, quality, search, token_files, toxicity, whitening
from screenlytics.llm.near_duplicates import near_duplicate_groups
from screenlytics.llm.repeated_text import remove_repeats
from screenlytics.session import work_dir

END_OF_FILE_TEXT = 2
# From this score on a document counts as toxic.
TOXIC_FROM = 0.7


def find_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package from where it was imported here.

    This covers workers that see the same folders. For others, ship the package with ``--py-files``.
    """
    root, env = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))


def table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{directory}/{name}.parquet")


def page_main_text(spark: SparkSession, directory: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_texts(table(spark, directory, "pages"))


def document_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Write every document's token ids to ORC files; return their places and checksums as read back."""
    path = work_dir(spark, "llm/token-files")
    token_files.write_token_files(table(spark, directory, "documents"), path, END_OF_FILE_TEXT)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def page_archive(spark: SparkSession, directory: str) -> DataFrame:
    """Archive every web page and return the records as read back, without their payloads."""
    path = work_dir(spark, "llm/archive")
    archive.write_archive(table(spark, directory, "pages"), path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, directory: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    is_query = F.col("vec_id") % 100 == 0
    return search.top_k(table(spark, directory, "embeddings"), is_query, 10, work_dir(spark, "llm/search"))


def packed_sequences(spark: SparkSession, directory: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 ids."""
    return packing.pack_documents(table(spark, directory, "documents"))


def benchmark_contamination(spark: SparkSession, directory: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    docs, benchmark = table(spark, directory, "documents"), table(spark, directory, "benchmark")
    return contamination.contamination(docs, benchmark, work_dir(spark, "llm/contamination"))


def near_duplicates(spark: SparkSession, directory: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(table(spark, directory, "documents"), work_dir(spark, "llm/near-duplicates"), width=2)


def repeated_passages(spark: SparkSession, directory: str) -> DataFrame:
    """What each document loses when all repeated passages of 400 bytes go, and the text that is left."""
    return remove_repeats(table(spark, directory, "documents"), work_dir(spark, "llm/repeats")).drop("others").withColumnRenamed("kept_text", "text")


def document_quality(spark: SparkSession, directory: str) -> DataFrame:
    """Perplexity and score of every document, and whether it is good enough to keep."""
    return quality.classify(table(spark, directory, "documents"), table(spark, directory, "labels"), work_dir(spark, "llm/quality"))


def whitened_vectors(spark: SparkSession, directory: str) -> DataFrame:
    """The first 32 whitened coordinates of every vector."""
    return whitening.whiten(table(spark, directory, "embeddings"), work_dir(spark, "llm/whitening"))


def document_toxicity(spark: SparkSession, directory: str) -> DataFrame:
    """How likely every document is to be toxic. A third of all labels is held out, to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, directory, "labels").where(~held_out)
    scores = toxicity.score_toxicity(table(spark, directory, "documents"), labels, work_dir(spark, "llm/toxicity"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
