"""Long passages that occur more than once in a corpus, found with a family of suffix arrays.

A window is the shortest passage from its first byte that counts as long. Suffixes are
sampled: of every window, the place whose next bytes have the
least hash is chosen, so equal windows choose the same place wherever they stand. A suffix
array holds the sampled suffixes of some documents, ordered by a digest of their first bytes,
equal ones counted. New batches get arrays of their own; two arrays of the same size merge
into one, so that a corpus of n batches is held in about log n arrays, and a batch is
written about log n times. A merge-scan over the arrays gives the suffixes that long matches
may start from; these alone are then held against each other, window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenlytics.llm.hashing import WHITE, mixed, part_hashes, prefix_sums
from screenlytics.session import release_shuffles, remove_folder

LENGTH = 400
# Bytes that a sampled suffix is ordered by. More of them leave fewer false candidates, and
# take more suffixes.
PREFIX = 160
DOCS_PER_BATCH = 500
# Places in so many bytes of a text are put together by one task.
PART = 4096
SAMPLE_SCHEMA = "doc_key long, prefixes array<long>, spans array<long>, firsts array<int>, lasts array<int>"
ARRAY_SCHEMA = "prefix long, copies long"
ANCHOR_SCHEMA = "doc_key long, prefix long, span long, first int, last int"
WINDOW_SCHEMA = "doc_key long, share int, first int, windows array<long>"


def window_ends(data: np.ndarray, length: int, words: int | None) -> np.ndarray:
    """Where the windows end that start at each byte of a text, for as many as end within it.

    A window ends after ``length`` bytes, or with the last of ``words`` whole words if that comes first.
    """
    ends = np.arange(length, length + len(data))
    if words:
        white = np.concatenate([[True], WHITE[data], [True]])
        starts = white[:-2] & ~white[1:-1]
        word_ends = np.flatnonzero(~white[1:-1] & white[2:]) + 1
        last = np.cumsum(starts) - starts + words - 1
        full = np.count_nonzero(last < len(word_ends))
        ends[:full] = np.minimum(ends[:full], word_ends[last[:full]])
    return ends[: np.searchsorted(ends, len(data), "right")]


def _least(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least of the next ``sizes`` values from each place on, from minima of runs of doubling width."""
    out, places = np.empty(len(sizes), values.dtype), np.arange(len(sizes))
    levels = np.frexp(sizes)[1] - 1
    for level in range(levels.max() + 1):
        now, width = places[levels == level], 1 << level
        out[now] = np.minimum(values[now], values[now + sizes[now] - width])
        values = np.minimum(values[:-width], values[width:])
    return out


def sampled_suffixes(data: np.ndarray, length: int, prefix: int, words: int | None = None) -> tuple[np.ndarray, ...]:
    """The sampled suffixes of one text, each with the windows that chose it.

    Returns digests of each suffix's first bytes and of all the text its windows cover, and
    the first and last place where these windows start.
    """
    ends = window_ends(data, length, words)
    if not len(ends):
        return tuple(np.empty(0, t) for t in ("i8", "i8", "i4", "i4"))
    sums = prefix_sums(data)
    places = np.arange(len(data) - prefix + 1)
    hashes = part_hashes(sums, places, places + prefix)
    # Of equal hashes the first is taken: its place fills the lower half.
    order = (hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    chosen = (_least(order, ends - prefix + 1 - places[: len(ends)]) & np.uint64(0xFFFFFFFF)).astype("i8")
    firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
    lasts = np.append(firsts[1:], len(ends)) - 1
    # Equal text has equal windows, unless a word goes on before or behind it.
    shapes = (ends[firsts] - firsts << 32) + lasts - firsts
    spans = part_hashes(sums, firsts, ends[lasts]) ^ mixed(shapes.astype(np.uint64))
    return hashes[chosen[firsts]].view("i8"), spans.view("i8"), firsts.astype("i4"), lasts.astype("i4")


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts), kind))


def _sample(docs: DataFrame, length: int, prefix: int, words: int | None) -> DataFrame:
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                texts = [(t or "").encode() for t in some.column("text").to_pylist()]
                found = list(zip(*(sampled_suffixes(np.frombuffer(t, np.uint8), length, prefix, words) for t in texts)))
                lists = [_lists(parts, kind) for parts, kind in zip(found, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([some.column("doc_key"), *lists], [c.split()[0] for c in SAMPLE_SCHEMA.split(", ")])

    return docs.mapInArrow(sampled, SAMPLE_SCHEMA)


class SuffixArrays:
    """A family of suffix arrays that grows by batches, kept as ordered tables below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.levels: list[tuple[int, str]] = []  # batches in an array, its table
        self.written = 0

    def _write(self, suffixes: DataFrame) -> str:
        table = f"{self.path}/{self.written}"
        self.written += 1
        suffixes.groupBy("prefix").agg(F.sum("copies").alias("copies")).sortWithinPartitions("prefix").write.parquet(table)
        return table

    def _read(self, *tables: str) -> DataFrame:
        return self.spark.read.schema(ARRAY_SCHEMA).parquet(*tables)

    def add(self, prefixes: DataFrame) -> None:
        """Add a batch, given by the column ``prefix`` of its sampled suffixes."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, a), (m, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((n + m, self._write(self._read(a, b))))
        self.levels.append((1, self._write(prefixes.withColumn("copies", F.lit(1)))))

    def repeated(self) -> DataFrame:
        """The column ``prefix`` of all suffixes that begin alike with another, from a scan over all arrays."""
        return self._read(*(table for _, table in self.levels)).groupBy("prefix").agg(F.sum("copies").alias("copies")).where("copies > 1").select("prefix")


def _window_hashes(docs: DataFrame, length: int, words: int | None) -> DataFrame:
    """A row for each of the ranges of ``docs`` (doc_key, text, shares, firsts, lasts), with hashes of all windows that start there."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, shares, firsts, lasts in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "text", "shares", "firsts", "lasts"))):
                ranges = [np.arange(a, b + 1) for a, b in zip(firsts, lasts)]
                data = np.frombuffer(text.encode(), np.uint8)
                sums, ends = prefix_sums(data), window_ends(data, length, words)
                windows = _lists([part_hashes(sums, starts, ends[starts]).view("i8") for starts in ranges], pa.int64())
                columns = [pa.array([key] * len(ranges), pa.int64()), pa.array(shares, pa.int32()), pa.array(firsts, pa.int32()), windows]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WINDOW_SCHEMA.split(", ")])

    return docs.mapInArrow(hashed, WINDOW_SCHEMA)


def _runs(starts: DataFrame) -> DataFrame:
    """The first and last of each run of neighbouring places (doc_key, start), which may repeat.

    Runs end where a part of the text ends, so that several tasks share a long text.
    """
    place = F.dense_rank().over(Window.partitionBy("doc_key", "part").orderBy("start"))
    runs = starts.withColumn("part", F.expr(f"start div {PART}")).withColumn("run", F.col("start") - place).groupBy("doc_key", "part", "run")
    return runs.agg(F.min("start").alias("first"), F.max("start").alias("last")).drop("part", "run")


def _without(text: bytes, firsts: list[int], ends: np.ndarray) -> tuple[bytes, int]:
    """A text without the given parts, which may overlap, and how many runs were taken out."""
    change = np.zeros(len(text) + 1, "i8")
    np.add.at(change, firsts, 1)
    np.add.at(change, ends, -1)
    kept = np.cumsum(change[:-1]) == 0
    runs = np.count_nonzero(np.diff(kept.astype("i1"), prepend=1) == -1)
    return np.frombuffer(text, np.uint8)[kept].tobytes(), runs


def _cleaned(docs: DataFrame, length: int, words: int | None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, others, firsts, lasts) without the windows that start in the given ranges."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                sizes, removed, runs, sums, left = [], [], [], [], []
                for text, firsts, lasts in zip(*(some.column(c).to_pylist() for c in ("text", "firsts", "lasts"))):
                    data = (text or "").encode()
                    kept, n = _without(data, firsts, window_ends(np.frombuffer(data, np.uint8), length, words)[lasts]) if firsts else (data, 0)
                    sizes.append(len(data))
                    removed.append(len(data) - len(kept))
                    runs.append(n)
                    sums.append(hashlib.sha256(kept).hexdigest())
                    # What is left of a character that was cut isn't text.
                    left.append(kept.decode(errors="ignore") if n else text)
                counts = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
                columns = [some.column("doc_id"), *counts, pa.array(sums, pa.string()), pa.array(left, pa.string()), some.column("others")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "others"])

    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return docs.mapInArrow(cleaned, StructType([*schema.fields, docs.schema["others"]]))


def remove_repeats(docs: DataFrame, scratch: str, length: int = LENGTH, batches: int = 4, carried: Sequence[str] = (), words: int | None = None) -> DataFrame:
    """Take every passage of at least ``length`` bytes that occurs again out of ``docs`` (doc_id, text).

    A byte of a UTF-8 text goes if a string of ``length`` bytes that also starts anywhere else covers it,
    in another document or the same one. With ``words``, so does a shorter string of so many whole words
    (between ASCII white space). Overlapping strings count, and matches never cross
    documents. Returns for each row doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the remaining bytes)
    and kept_text, the remaining text without parts of characters. Null and empty texts have no bytes and stay as they are.
    Rows that repeat a text repeat all of it, also under one id. The columns named in ``carried`` come back
    in the struct ``others`` (null if there are none); all else is ignored. ``batches`` is how many
    parts the documents arrive in, and in how many shares windows are compared, one after the other, so that the disk
    holds one share's shuffle at a time; the result doesn't depend on it. ``scratch`` is a shared folder for
    the arrays and steps.
    """
    others = F.struct(*carried) if carried else F.lit(None).cast("boolean")
    spark, prefix = docs.sparkSession, min(PREFIX, length)
    if words:
        prefix = min(prefix, 2 * words - 1)  # the shortest that so many words can be
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), others.alias("others")).withColumn("doc_key", F.xxhash64("doc_id", "text"))
    _sample(docs.select("doc_key", "text"), length, prefix, words).write.parquet(f"{scratch}/samples")
    samples = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{scratch}/samples")
    arrays = SuffixArrays(spark, f"{scratch}/arrays")
    for batch in range(batches):
        arrays.add(samples.where(F.pmod("doc_key", F.lit(batches)) == batch).select(F.explode("prefixes").alias("prefix")))
    arrays.repeated().write.parquet(f"{scratch}/repeated")

    # The suffixes that have others like them, with their documents.
    entries = samples.select("doc_key", F.inline(F.arrays_zip("prefixes", "spans", "firsts", "lasts"))).toDF("doc_key", "prefix", "span", "first", "last")
    entries.join(spark.read.schema("prefix long").parquet(f"{scratch}/repeated"), "prefix", "left_semi").select("doc_key", "prefix", "span", "first", "last").write.parquet(f"{scratch}/anchors")
    anchors = spark.read.schema(ANCHOR_SCHEMA).parquet(f"{scratch}/anchors")
    for done in ("samples", "arrays", "repeated"):
        remove_folder(spark, f"{scratch}/{done}")

    # Where all text around a suffix occurs again, all its windows do. Of these one stands for all in what follows.
    anchors.groupBy("prefix", "span").agg(F.count("*").alias("copies"), F.min(F.struct("doc_key", "first", "last")).alias("one")).write.parquet(f"{scratch}/spans")
    spans = spark.read.schema("prefix long, span long, copies long, one struct<doc_key: long, first: int, last: int>").parquet(f"{scratch}/spans")
    copied = anchors.join(spans.where("copies > 1").select("prefix", "span"), ["prefix", "span"], "left_semi")
    mixed_prefixes = spans.groupBy("prefix").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1").select("prefix")
    # Equal windows have the same suffix, so each share of the suffixes can be compared by itself.
    compared = spans.join(mixed_prefixes, "prefix", "left_semi").select(F.pmod("prefix", F.lit(batches)).cast("int").alias("share"), "one.*")

    ranges = compared.groupBy("doc_key").agg(*(F.collect_list(c).alias(f"{c}s") for c in ("share", "first", "last")))
    ranges.write.parquet(f"{scratch}/ranges")
    ranges = spark.read.schema("doc_key long, shares array<int>, firsts array<int>, lasts array<int>").parquet(f"{scratch}/ranges")
    _window_hashes(docs.select("doc_key", "text").join(ranges, "doc_key"), length, words).write.parquet(f"{scratch}/windows")
    windows = spark.read.schema(WINDOW_SCHEMA).parquet(f"{scratch}/windows")
    for share in range(batches):
        # What was shuffled for the texts, or for another share, goes first.
        release_shuffles(spark)
        some = windows.where(F.col("share") == share).select("doc_key", "first", F.posexplode("windows").alias("n", "window"))
        again = some.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        again.write.parquet(f"{scratch}/repeated-windows/{share}")
        again = some.join(spark.read.schema("window long").parquet(f"{scratch}/repeated-windows/{share}"), "window", "left_semi")
        _runs(again.select("doc_key", (F.col("first") + F.col("n")).alias("start"))).write.mode("append").parquet(f"{scratch}/runs")
    runs = spark.read.schema("doc_key long, first int, last int").parquet(f"{scratch}/runs")

    parts = copied.select("doc_key", "first", "last").unionByName(runs)
    parts.groupBy("doc_key").agg(F.collect_set(F.struct("first", "last")).alias("parts")).write.parquet(f"{scratch}/parts")
    # Texts are shuffled twice, so what the first time left goes before the second.
    for done in ("anchors", "spans", "ranges", "windows", "repeated-windows", "runs"):
        remove_folder(spark, f"{scratch}/{done}")
    release_shuffles(spark)
    parts = spark.read.schema("doc_key long, parts array<struct<first: int, last: int>>").parquet(f"{scratch}/parts")
    return _cleaned(docs.join(parts, "doc_key", "left").select("doc_id", "text", "others", F.col("parts.first").alias("firsts"), F.col("parts.last").alias("lasts")), length, words)
