"""Benchmark passages inside training documents, found with a positional inverted index.

The index holds where in the documents each word of the benchmark stands. A passage is
looked up from its rarest words: their positions, less their offsets in the passage, must
agree on where the passage would begin. Only where two of them agree are the document's
words compared one by one, which tells exact passages from near ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.session import release_shuffles, remove_folder

WINDOW_WORDS = 13
# A word is a run of these: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands behind a document's last word, so its position is the number of words.
END = ""
VOCABULARY_SCHEMA = "word string, term long"
POSTING_SCHEMA = "doc_id long, doc_key long, position int, term long"
ANCHOR_SCHEMA = "item long, term long, place int, needed int"
RESULT_SCHEMA = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Lower case differs from the above only beyond ASCII, and takes far less time.
    ascii_lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(ascii_lower, F.lit(WORD), 0)


def _doc_key() -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64("doc_id", "text")


@dataclass
class PositionalIndex:
    """Postings of the benchmark's words in the documents: every position of every word."""

    path: str
    vocabulary: DataFrame
    postings: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, items: DataFrame, path: str) -> PositionalIndex:
        """Index ``docs`` (doc_id, text) for the words of ``items`` and store the index at ``path``."""
        spark = docs.sparkSession
        known = items.select(F.explode(words(F.col("text"))).alias("word")).distinct().union(spark.range(1).select(F.lit(END)))
        known.select("word", F.monotonically_increasing_id().alias("term")).write.parquet(f"{path}/vocabulary")
        vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        placed = docs.select("doc_id", _doc_key().alias("doc_key"), F.posexplode(F.array_append(words(F.col("text")), F.lit(END))).alias("position", "word"))
        placed.join(vocabulary, "word").select("doc_id", "doc_key", "position", "term").write.parquet(f"{path}/postings")
        return cls(path, vocabulary, spark.read.schema(POSTING_SCHEMA).parquet(f"{path}/postings"))

    def lengths(self) -> DataFrame:
        """doc_id, doc_key and n_words of every distinct document."""
        end = self.vocabulary.where(F.col("word") == END).select("term")
        ends = self.postings.join(F.broadcast(end), "term")  # one row
        return ends.groupBy("doc_key").agg(F.first("doc_id").alias("doc_id"), F.first("position").cast("long").alias("n_words"))


def _anchors(index: PositionalIndex, items: DataFrame, window_words: int) -> DataFrame:
    """Words to look items up by: the two rarest of each window.

    Columns: item (a row of ``items``), term, place (in the item) and needed, how many of
    an item's anchors a document must have in place to hold any window of it.
    """
    counts = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.size("item_words").alias("size"), F.posexplode("item_words").alias("place", "word"))
    # Words that no document has count 0: they are the rarest, and find nothing.
    counted = placed.join(index.vocabulary, "word").join(counts, "term", "left").select("item", "size", "place", "term", F.coalesce("n", F.lit(0)).alias("n"))
    window = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - window_words + 1), F.least("place", F.greatest(F.lit(0), F.col("size") - window_words))))
    rarity = F.row_number().over(Window.partitionBy("item", "window").orderBy("n", "place"))
    rarest = counted.withColumn("window", window).withColumn("rarity", rarity).where("rarity <= 2")
    return rarest.select("item", "term", "place", F.least(F.lit(2), "size").alias("needed")).distinct()


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _compare(doc_words: Column, at: Column) -> Column:
    """Which of an item's words a document has at the place where the item would lie."""
    there = lambda i: F.when(i + at.begin >= 0, F.get(doc_words, i + at.begin))
    same = F.transform(at.item_words, lambda word, i: F.coalesce(there(i) == word, F.lit(False)))
    return F.struct(at.item_id.alias("item_id"), at.begin.alias("begin"), same.alias("same"))


def passages(docs: DataFrame, benchmark: DataFrame, index: PositionalIndex, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where documents hold passages of the benchmark, word for word or nearly.

    One row per document, item and place: doc_id, doc_key, item_id, begin (the document's word that
    the item's first word falls on, maybe before the document), in_place (how many words of the item stand
    where it has them) and hits (the document's words inside exact windows; empty for a
    match by proximity alone).
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "item_words"))
    # Once written, the anchors' size is known, so that all postings aren't shuffled to meet a few.
    anchors = f"{index.path}/anchors-{uuid.uuid4().hex}"
    _anchors(index, items, window_words).write.parquet(anchors)
    found = (
        index.postings.join(docs.sparkSession.read.schema(ANCHOR_SCHEMA).parquet(anchors), "term")
        .groupBy("doc_key", "item", (F.col("position") - F.col("place")).alias("begin"))
        .agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
        .where("found >= needed")
    )
    places = found.join(items, "item").groupBy("doc_key").agg(F.collect_list(F.struct("item_id", "item_words", "begin")).alias("places"))
    there = docs.select("doc_id", _doc_key().alias("doc_key"), "text").join(places, "doc_key").dropDuplicates(["doc_key"])
    compared = there.select("doc_id", "doc_key", F.inline(_bind(words(F.col("text")), lambda doc_words: F.transform("places", lambda at: _compare(doc_words, at)))))
    window = F.least(F.lit(window_words), F.size("same"))
    starts = F.filter(F.sequence(F.lit(0), F.size("same") - window), lambda i: F.forall(F.slice("same", i + 1, window), lambda s: s))
    hits = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(F.col("begin") + i, F.col("begin") + i + window - 1))))
    return compared.select("doc_id", "doc_key", "item_id", "begin", F.size(F.filter("same", lambda s: s)).alias("in_place"), hits.alias("hits"))


def contamination(docs: DataFrame, benchmark: DataFrame, scratch: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (doc_id, text) stands in ``benchmark`` (item_id, text).

    A word is hit if it lies inside an occurrence of ``window_words`` consecutive words of an
    item, or of a whole shorter item. A document is contaminated if at least a twentieth of
    its words are hit. Null and empty texts have no words, and neither documents nor items without words match anything.
    Rows that share a doc_id but not their text have a result each; equal rows have one.
    Other columns are ignored. The result is kept in the shared folder ``scratch``, as is the index until it is there.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select("item_id", "text")
    index = PositionalIndex.write(docs, benchmark, f"{scratch}/index")
    hit = (
        passages(docs, benchmark, index, window_words)
        .where(F.size("hits") > 0)
        .groupBy("doc_key")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    found = index.lengths().join(hit, "doc_key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
    found.write.parquet(f"{scratch}/found")
    # The index and the texts that were looked at take several times the space of the result.
    remove_folder(docs.sparkSession, f"{scratch}/index")
    release_shuffles(docs.sparkSession)
    return docs.sparkSession.read.schema(RESULT_SCHEMA).parquet(f"{scratch}/found")
