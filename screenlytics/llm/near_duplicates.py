"""Groups of near-duplicate documents, by MinHash.

Documents with equal shingle sets are one class. Each class has the minima of many universal
hash functions over its set; classes that agree on all minima of some band are candidates.
Candidates are first told by a short sketch of their signatures, then by their full sets, and
the links that remain are closed into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.llm.components import connected_components
from screenlytics.llm.hashing import mixed, shingle_sets
from screenlytics.session import release_shuffles

# A pair of similarity 0.8 agrees on none of the bands with probability (1 - 0.8**4)**32, 5e-8.
BANDS, ROWS = 32, 4
DOCS_PER_BATCH = 500
_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
# Of two-bit digests of 128 minima, a pair of similarity 0.8 differs in 19 on average. It differs in
# more than this with probability 5e-8, and is then not compared further.
MOST_APART = 43
# With how many members of a bucket its others are compared, step by step, before all.
FIRST_MEMBERS = (1, 16)

SKETCHES = ["low_1", "low_2", "high_1", "high_2"]
SIGNATURE_SCHEMA = f"doc_id long, class binary, n_shingles long, {', '.join(f'{s} long' for s in SKETCHES)}, bands array<long>"
MEMBER_COLUMNS = ["turn", "doc_id", "n_shingles", *SKETCHES, "band"]
MEMBER_SCHEMA = ", ".join(f"{c} long" for c in MEMBER_COLUMNS)
PAIR_SCHEMA = "a long, b long"
# Each shingle turns over one of so many bits. Sets can't differ in fewer shingles than bits.
PARITY_WORDS = 16
SET_SCHEMA = "doc_id long, parity array<long>, shingles array<long>"


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        some = shingles[at : at + 1024]
        np.minimum(least, (FACTORS[:, None] * some + TERMS[:, None]).min(1), out=least)
    return least


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Each document with a digest of its shingle set (null for an empty one), a sketch and its band keys."""
    numbers = np.arange(BANDS, dtype=np.uint64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                digests, sizes, minima = [], [], []
                for shingles in shingle_sets(some.column("text").to_pylist(), width):
                    digests.append(hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None)
                    sizes.append(len(shingles))
                    minima.append(_signature(shingles))
                minima = mixed(np.array(minima))
                bits = np.concatenate([minima & np.uint64(1), minima >> np.uint64(1) & np.uint64(1)], axis=1)
                sketches = np.packbits(bits.astype(bool), axis=1).view("<i8")
                keys = mixed(numbers)
                for row in range(ROWS):
                    keys = mixed(keys * np.uint64(31) + minima[:, row::ROWS])
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view("i8")))
                columns = [some.column("doc_id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), *(pa.array(s.copy()) for s in sketches.T), bands]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "class", "n_shingles", *SKETCHES, "bands"])

    return docs.mapInArrow(signed, SIGNATURE_SCHEMA)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Each document's whole shingle set, and the parities of its shingles in every bit."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                some = batch.slice(at, DOCS_PER_BATCH)
                sets = list(shingle_sets(some.column("text").to_pylist(), width))
                ends = np.cumsum([0, *map(len, sets)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view("i8")))
                turned = [np.bincount((s >> np.uint64(32)).astype("i8") % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) for s in sets]
                parity = np.packbits((np.array(turned) & 1).astype(bool), axis=1).view("<i8")
                parities = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * PARITY_WORDS, pa.int32()), pa.array(parity.ravel()))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), parities, lists], ["doc_id", "parity", "shingles"])

    return docs.mapInArrow(listed, SET_SCHEMA)


def _may_share(percent: int) -> Column:
    """Whether members ``l`` and ``r`` can be similar, from the bits in which their parities differ. No link is lost."""
    differ = sum(F.bit_count(F.col("l.parity")[i].bitwiseXOR(F.col("r.parity")[i])) for i in range(PARITY_WORDS))
    return (100 + percent) * differ <= (100 - percent) * (F.col("l.n_shingles") + F.col("r.n_shingles"))


def _alike(percent: int) -> Column:
    """Whether members ``l`` and ``r`` of a bucket may be similar, from their sizes and sketches."""
    smaller, larger = F.least("l.n_shingles", "r.n_shingles"), F.greatest("l.n_shingles", "r.n_shingles")
    differ = lambda name: F.col(f"l.{name}").bitwiseXOR(F.col(f"r.{name}"))
    apart = sum(F.bit_count(differ(f"low_{i}").bitwiseOR(differ(f"high_{i}"))) for i in (1, 2))
    return (100 * smaller >= percent * larger) & (apart <= MOST_APART)


def _links(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar, stored at ``path``."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    sized = pairs.join(x, "a").join(y, "b").select("a", "b", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total"))
    sized.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b").write.parquet(path)
    return pairs.sparkSession.read.schema(PAIR_SCHEMA).parquet(path)


def near_duplicate_groups(docs: DataFrame, scratch: str, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked if their sets of shingles of ``width`` words have a Jaccard similarity of
    at least ``percent`` hundredths, and grouped with all they reach over links. component_id is
    the smallest doc_id of the group, whose document is the one kept. A text with fewer words is one shingle; null and empty
    texts have none and are groups of their own. Document ids are unique and not null; a null one
    is never linked. Other columns are ignored. Results of the steps are kept in the shared folder ``scratch``.

    The members of a bucket are compared with one of them first. Those that this leaves outside
    its group are compared with a few more members, and what still stands apart with all that the parities of
    their shingles leave possible. No pair is compared twice. So no link inside a bucket is missed, while a large group of copies,
    each of them similar to many others, costs a few comparisons a member.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    _signatures(docs, width).write.parquet(f"{scratch}/signatures")
    signatures = spark.read.schema(SIGNATURE_SCHEMA).parquet(f"{scratch}/signatures")
    classes = signatures.select("doc_id", "class", "n_shingles")
    classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").select("class", "first_id").write.parquet(f"{scratch}/copied")
    copied = spark.read.schema("class binary, first_id long").parquet(f"{scratch}/copied")
    copies = classes.join(copied, "class").where("doc_id > first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    copies.write.parquet(f"{scratch}/copies")
    copies = spark.read.schema(PAIR_SCHEMA).parquet(f"{scratch}/copies")

    different = signatures.where("n_shingles > 0").join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    # A random order, the same in all buckets, so that buckets of one group share their first members.
    members = different.select(F.xxhash64("doc_id").alias("turn"), "doc_id", "n_shingles", *SKETCHES, F.explode("bands").alias("band"))
    members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band").write.parquet(f"{scratch}/buckets")
    members.join(spark.read.schema("band long").parquet(f"{scratch}/buckets"), "band", "left_semi").select(*MEMBER_COLUMNS).write.parquet(f"{scratch}/members")
    members = spark.read.schema(MEMBER_SCHEMA).parquet(f"{scratch}/members")
    members.select("doc_id").distinct().write.parquet(f"{scratch}/compared")
    compared = spark.read.schema("doc_id long").parquet(f"{scratch}/compared")
    _sets(docs.join(compared, "doc_id", "left_semi"), width).write.parquet(f"{scratch}/sets")
    sets = spark.read.schema(SET_SCHEMA).parquet(f"{scratch}/sets")

    place = F.row_number().over(Window.partitionBy("band").orderBy("turn", "doc_id"))
    members.withColumn("place", place).where(F.col("place") <= FIRST_MEMBERS[-1]).write.parquet(f"{scratch}/first")
    first = spark.read.schema(f"{MEMBER_SCHEMA}, place int").parquet(f"{scratch}/first")
    links, tried, apart = None, None, members.withColumn("component", F.col("doc_id"))
    for step, others in enumerate([*FIRST_MEMBERS, None]):
        if links is not None:
            connected_components(links).withColumnRenamed("node", "doc_id").write.parquet(f"{scratch}/groups-{step}")
            groups = spark.read.schema("doc_id long, component long").parquet(f"{scratch}/groups-{step}")
            with_group = lambda rows: rows.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
            main = with_group(first.where("place = 1")).select("band", F.col("component").alias("main"))
            grouped = with_group(members if others is None else first.where(F.col("place") <= others))
            with_group(members).join(main, "band").where("component != main").drop("main").write.parquet(f"{scratch}/apart-{step}")
            apart = spark.read.schema(f"{MEMBER_SCHEMA}, component long").parquet(f"{scratch}/apart-{step}")
        else:
            grouped = first.where("place = 1").withColumn("component", F.col("doc_id"))
        alike = (F.col("l.component") != F.col("r.component")) & _alike(percent)
        if others is None:
            # All members of a bucket meet here, and most are nearly similar: only those that can be linked leave the join.
            with_parity = lambda rows: rows.join(sets.select("doc_id", "parity"), "doc_id")
            grouped = with_parity(grouped.join(apart.select("band").distinct(), "band", "left_semi"))
            apart, alike = with_parity(apart), alike & _may_share(percent)
        met = apart.alias("l").join(grouped.alias("r"), "band").where(alike)
        pairs = met.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()
        (pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")).write.parquet(f"{scratch}/pairs-{step}")
        pairs = spark.read.schema(PAIR_SCHEMA).parquet(f"{scratch}/pairs-{step}")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = _links(pairs, sets, percent, f"{scratch}/links-{step}")
        links = found if links is None else links.unionByName(found)
        release_shuffles(spark)

    groups = connected_components(copies.unionByName(links))
    component = F.coalesce("component", "doc_id")
    return classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
