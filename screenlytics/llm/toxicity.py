"""Toxicity of documents, by boosted trees over a few dense measures of each text.

A lexicon is learned from labelled documents: words, and the beginnings of longer ones, with the share of toxic documents among
those that hold them. A text is measured by how densely such words stand in it, also if letters are
disguised, how near they are to a second person, and by its capitals, punctuation and
symbols. Gradient-boosted trees tell toxic texts by these measures. An isotonic regression on documents that the trees
haven't seen turns their output into the probability of the label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many labelled documents are learned from, chosen by a hash of their ids.
MOST_LABELLED = 100_000
# So many entries of the lexicon are kept, those that tell most.
LEXICON_SIZE = 5000
# A document that is learned from is measured by a lexicon without the counts of its own part.
PARTS = 5
# A word counts as if it also stood in so many documents with the usual share of toxic ones.
USUAL = 10
BEGINNING = 5
TREES, DEPTH, STEP = 30, 3, 0.2

SECOND_PERSON = frozenset("you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch tú ti tus usted ustedes vosotros os".split())
NEAR = 3
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+(?:[0-9@$!|*.\-_]+[^\W\d_]+)+")

MEASURES = (
    "worst_word", "worst_words", "word_density", "bad_words", "worst_beginning", "beginning_density",
    "second_person", "disguised_worst", "disguised_rate", "capitals", "exclamations", "symbols", "length",
)
LEXICON_SCHEMA = "entry string, toxic array<long>, others array<long>"


def entries(words: list[str]) -> set[str]:
    """What stands in the lexicon for the words of a text: themselves and how the longer ones begin."""
    found = set(words)
    return found | {f"{w[:BEGINNING]}~" for w in found if len(w) > BEGINNING}


def measures(text: str, lexicon: dict[str, float]) -> list[float]:
    """All ``MEASURES`` of one text, with the share of toxic documents for each entry of ``lexicon``."""
    words = WORD.findall(text.lower())
    n = max(len(words), 1)
    hits = [(place, lexicon[word]) for place, word in enumerate(words) if word in lexicon]
    weights = sorted({words[place]: weight for place, weight in hits}.values(), reverse=True)
    beginnings = [lexicon.get(f"{w[:BEGINNING]}~", 0.0) for w in words if len(w) > BEGINNING]
    spoken_to = sum(weight for place, weight in hits if not SECOND_PERSON.isdisjoint(words[max(place - NEAR, 0) : place + NEAR + 1]))
    disguised = DISGUISED.findall(text.lower())
    plain = [re.sub(r"[^\w]|_", "", d.translate(DISGUISES)) for d in disguised] + [re.sub(r"[\W\d_]", "", d) for d in disguised]
    size = max(len(text), 1)
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [
        weights[0] if weights else 0.0, sum(weights[:3]), sum(weight for _, weight in hits) / n, float(len(weights)),
        max(beginnings, default=0.0), sum(beginnings) / n, spoken_to / n,
        max((lexicon.get(p, 0.0) for p in plain), default=0.0), len(disguised) / n,
        capitals / size, (text.count("!") + text.count("?")) / size, sum(map(text.count, "#$%&*@")) / size, math.log1p(len(words)),
    ]


def learn_lexicon(labelled: DataFrame) -> DataFrame:
    """Count in how many toxic and other documents of ``labelled`` (text, toxic, part) each entry stands, for every part."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, part in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "part"))):
                counts.update((entry, toxic, part) for entry in entries(WORD.findall(text.lower())))
            columns = list(zip(*((*key, n) for key, n in counts.items()))) or [[]] * 4
            kinds = (pa.string(), pa.bool_(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["entry", "toxic", "part", "n"])

    counts = labelled.select("text", "toxic", "part").mapInArrow(counted, "entry string, toxic boolean, part int, n long")
    sums = lambda toxic: F.array(*(F.sum(F.when((F.col("toxic") == toxic) & (F.col("part") == p), F.col("n")).otherwise(0)) for p in range(PARTS)))
    lexicon = counts.groupBy("entry").agg(sums(True).alias("toxic"), sums(False).alias("others"))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b)
    # A word of a single toxic document tells nothing yet.
    return lexicon.where(total("toxic") > 1).orderBy(F.desc(total("toxic") / (total("toxic") + total("others") + USUAL)), "entry").limit(LEXICON_SIZE)


def shares(counts: list[tuple[str, list[int], list[int]]], usual: float, without: int | None = None) -> dict[str, float]:
    """The share of toxic documents for each entry that stands in them more often than usual, leaving out one part."""
    found = {}
    for entry, toxic, others in counts:
        t, o = (sum(c) - (0 if without is None else c[without]) for c in (toxic, others))
        share = (t + USUAL * usual) / (t + o + USUAL)
        if share > min(1.5 * usual, (1 + usual) / 2):
            found[entry] = share
    return found


def _measured(docs: DataFrame, counts: list[tuple], usual: float, carried: dict[str, pa.DataType]) -> DataFrame:
    """The measures of every text of ``docs`` (doc_id, text, part, with ``carried`` columns); part is null for texts that weren't learned from."""
    sent = docs.sparkSession.sparkContext.broadcast(counts)
    names = ["doc_id", *carried, "measures"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons: dict[int | None, dict[str, float]] = {}
        for batch in batches:
            found = []
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist()):
                if part not in lexicons:
                    lexicons[part] = shares(sent.value, usual, part)
                found.append(measures(text, lexicons[part]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(c) for c in carried), pa.array(found, pa.list_(pa.float64()))], names)

    kinds = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.mapInArrow(measured, f"doc_id long{kinds}, measures array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, scratch: str) -> DataFrame:
    """The probability that each row of ``docs`` (doc_id, text) is toxic, as ``labels`` (doc_id, toxic) mark it.

    Returns doc_id and score. Only the texts tell; the whole text is read, and a null one counts as empty. Repeated rows
    have a score each. Labels without a document, or with a null, are ignored, and a document with contradictory labels is
    toxic. If the labels are all alike, or there are none, every score is their share of toxic documents (0 without any). Other columns are ignored.
    ``scratch`` is a shared folder for the steps. At most ``MOST_LABELLED`` labels are learned from.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") == 1).alias("toxic"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(PARTS)).cast("int")
    known.withColumn("part", part).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED).write.parquet(f"{scratch}/known")
    known = F.broadcast(spark.read.schema("doc_id long, toxic boolean, part int").parquet(f"{scratch}/known"))
    labelled = docs.join(known, "doc_id")

    n = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    usual = n.get(True, 0) / max(sum(n.values()), 1)
    if len(n) < 2:
        return docs.select("doc_id", F.lit(usual).alias("score"))
    learn_lexicon(labelled).write.parquet(f"{scratch}/lexicon")
    counts = [tuple(r) for r in spark.read.schema(LEXICON_SCHEMA).parquet(f"{scratch}/lexicon").collect()]

    _measured(labelled, counts, usual, {"toxic": pa.bool_(), "part": pa.int32()}).write.parquet(f"{scratch}/learned")
    learned = spark.read.schema("doc_id long, toxic boolean, part int, measures array<double>").parquet(f"{scratch}/learned")
    learned = learned.select("part", F.col("toxic").cast("double").alias("label"), array_to_vector("measures").alias("features"))
    # The last part is left for the calibration, unless one of the two kinds is missing without or within it.
    split = {(r.last, r.label) for r in learned.select((F.col("part") == PARTS - 1).alias("last"), "label").distinct().collect()}
    unseen = len(split) == 4
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1).fit(learned.where(F.col("part") < PARTS - 1) if unseen else learned)
    output = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="output", labelCol="label").fit(
        trees.transform(learned.where(F.col("part") == PARTS - 1) if unseen else learned).select(output.alias("output"), "label")
    )
    every = _measured(docs.withColumn("part", F.lit(None).cast("int")), counts, usual, {}).select("doc_id", array_to_vector("measures").alias("features"))
    scored = calibration.transform(trees.transform(every).select("doc_id", output.alias("output")))
    return scored.select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
