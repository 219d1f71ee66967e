"""Document quality by language models of trusted and of rejected text.

Both are interpolated modified Kneser-Ney models of character n-grams, trained on the
labelled documents: counts, continuation counts and context totals are tables, sharded by
n-gram and joined. A document's perplexity says how far it is from trusted text as a whole.
Its score is that of its most telling word: how much likelier rejected text is to hold it.
Its repetition is how often its pairs of words stand in it on average, as neither model sees
ordinary words that come again and again. A document goes if any of the three is beyond its
threshold, from a quantile of trusted documents of the same language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlytics.llm.hashing import shingle_sets

ORDER = 4
# A character takes 12 bits of an n-gram's key; rare scripts share keys.
BITS = 12
# Models of up to so many n-grams are sent to every task. Larger ones are joined to the n-grams of
# the documents, about so many characters of text at a time.
SENT_GRAMS = 4_000_000
CHUNK_CHARS = 8_000_000
# A document is rejected if a measure is this many times what so large a part of trusted ones stays below.
QUANTILE, MARGIN = 0.999, 1.25
GRAM_SCHEMA = "gram long, n long"
SCORE_SCHEMA = "doc_id long, lang string, perplexity double, score double, repetition double"
MEASURES = ("perplexity", "score", "repetition")


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of texts, each text between line breaks, and where the texts begin and end."""
    lowered = [(t or "").lower() for t in texts]
    pad = "\n" * (ORDER - 1)
    codes = np.frombuffer((pad + pad.join([*lowered, ""])).encode("utf-32-le", "surrogatepass"), "<u4").astype("i8")
    codes[(codes >= 48) & (codes < 58)] = 48  # any digit
    return codes % (1 << BITS), np.cumsum([0, *(len(t) + ORDER - 1 for t in lowered)])


def _grams(codes: np.ndarray) -> np.ndarray:
    """Keys of the n-grams that end at each character from the n-th."""
    return reduce(lambda key, i: (key << BITS) | codes[i : len(codes) - ORDER + 1 + i], range(1, ORDER), codes[: len(codes) - ORDER + 1])


def _some(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, 200):
        yield batch.slice(at, 200)


def known_documents(labels: DataFrame) -> DataFrame:
    """One row per labelled document: doc_id, and whether it is trusted or else rejected."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(good).alias("trusted"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype("i8")


def count_grams(docs: DataFrame, known: DataFrame) -> DataFrame:
    """How often each character n-gram stands in trusted and in rejected documents: trusted, gram, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {True: [], False: []}
            for some in _some(batch):
                trusted = some.column("trusted").to_numpy(zero_copy_only=False)
                for kind, chosen in ((True, trusted), (False, ~trusted)):
                    if chosen.any():
                        texts = some.column("text").filter(pa.array(chosen)).to_pylist()
                        found[kind].append(np.unique(_grams(_codes(texts)[0]), return_counts=True))
            for kind, parts in found.items():
                if parts:
                    grams, n = _summed(parts)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind)), pa.array(grams), pa.array(n)], ["trusted", "gram", "n"])

    # A merge join at every size: labels grow with the corpus, so they are never sent to all tasks.
    return docs.join(known.hint("merge"), "doc_id").select("trusted", "text").mapInArrow(counted, f"trusted boolean, {GRAM_SCHEMA}").groupBy("trusted", "gram").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame, path: str) -> list[tuple[DataFrame, DataFrame]]:
    """Estimate a model from the counts of its longest n-grams; ``path`` keeps the tables.

    Returns for each order from 1 the n-grams with their p, and the contexts with their weight.
    """
    spark = counts.sparkSession
    tables = [counts]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts by the different characters before it.
        suffix = F.col("gram").bitwiseAND((1 << BITS * order) - 1)
        tables.append(tables[-1].groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")))
    orders = []
    for order, table in enumerate(reversed(tables), 1):
        table.write.parquet(f"{path}/counts-{order}")
        table = spark.read.schema(GRAM_SCHEMA).parquet(f"{path}/counts-{order}")
        once = [table.where(F.col("n") == i).count() or 1 for i in (1, 2, 3, 4)]
        y = once[0] / (once[0] + 2 * once[1])
        discounts = [min(max(i + 1 - (i + 2) * y * once[i + 1] / once[i], 0.1), i + 0.9) for i in range(3)]
        off = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        context = F.shiftright("gram", BITS).alias("context")
        table.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("weight")).write.parquet(f"{path}/contexts-{order}")
        contexts = spark.read.schema("context long, total long, weight double").parquet(f"{path}/contexts-{order}")
        below = F.col("below") if orders else F.lit(1.0 / (1 << BITS))
        joined = table.withColumn("context", context).join(contexts, "context")
        if orders:
            joined = joined.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)).join(orders[-1][0].select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
        p = (F.col("n") - off) / F.col("total") + F.col("weight") * below
        joined.select("gram", p.alias("p")).write.parquet(f"{path}/p-{order}")
        orders.append((spark.read.schema("gram long, p double").parquet(f"{path}/p-{order}"), contexts.select("context", "weight")))
    return orders


def with_log_p(grams: DataFrame, tables: list[tuple[DataFrame, DataFrame]], name: str) -> DataFrame:
    """Add what ``KneserNey.log_p`` gives for the column ``gram``, by joins."""
    columns, log_p = grams.columns, F.lit(-BITS * float(np.log(2)))
    for order, (seen, contexts) in enumerate(tables, 1):
        key = F.col("gram").bitwiseAND((1 << BITS * order) - 1)
        grams = grams.join(seen.toDF(f"gram{order}", f"p{order}"), key == F.col(f"gram{order}"), "left")
        grams = grams.join(contexts.toDF(f"context{order}", f"weight{order}"), F.shiftright(key, BITS) == F.col(f"context{order}"), "left")
        log_p = F.coalesce(F.log(f"p{order}"), F.coalesce(F.log(f"weight{order}"), F.lit(0.0)) + log_p)
    return grams.select(*columns, log_p.alias(name))


class KneserNey:
    """Log-probabilities of n-grams, and log-weights of contexts for n-grams that weren't seen."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.orders = orders  # for each order from 1: grams, log p, contexts, log weight

    @classmethod
    def collect(cls, tables: list[tuple[DataFrame, DataFrame]]) -> KneserNey:
        return cls([(*_sorted(seen.toArrow()), *_sorted(contexts.toArrow())) for seen, contexts in tables])

    def log_p(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each n-gram's last character after the others."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys, values, contexts, weights = self.orders[order - 1]
            now = grams[open_] & ((1 << BITS * order) - 1)
            hit, value = _look_up(keys, values, now)
            out[open_[hit]] += value[hit]
            open_, now = open_[~hit], now[~hit]
            hit, value = _look_up(contexts, weights, now >> BITS)
            out[open_[hit]] += value[hit]
        out[open_] -= BITS * np.log(2)
        return out


def _sorted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (c.to_numpy() for c in table.columns)
    order = np.argsort(keys)
    return keys[order], np.log(values[order])


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def _scored(some: pa.RecordBatch, log_ps: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Score documents; ``log_ps`` gives the log-probabilities of n-grams in trusted and in rejected text."""
    texts = some.column("text").to_pylist()
    codes, bounds = _codes(texts)
    distinct, place = np.unique(_grams(codes), return_inverse=True)
    good, bad = log_ps(distinct)
    # A word ends with the white space behind it; every text ends with a line break.
    gain = np.cumsum((bad - good)[place])
    ends = np.flatnonzero((codes[ORDER - 1 :] == 32) | (codes[ORDER - 1 :] == 10))
    words = np.diff(gain[ends], prepend=0)
    best = np.maximum.reduceat(words, np.searchsorted(ends, bounds[:-1]))
    sizes = np.diff(bounds) - ORDER + 2
    sums = np.concatenate([[0], np.cumsum(good[place])])
    perplexity = np.exp((sums[bounds[:-1]] - sums[bounds[:-1] + sizes]) / sizes)
    # Texts without words have none.
    repetition = [max(len(t.encode().split()) - 1, 1) / len(pairs) if len(pairs) else None for t, pairs in zip(texts, shingle_sets(texts, 2))]
    return pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("lang"), pa.array(perplexity), pa.array(best), pa.array(repetition, pa.float64())], ["doc_id", "lang", *MEASURES])


def scores_by_sent_models(docs: DataFrame, trusted: KneserNey, rejected: KneserNey) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((trusted, rejected))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, rejected = sent.value
        for batch in batches:
            for some in _some(batch):
                yield _scored(some, lambda grams: (trusted.log_p(grams), rejected.log_p(grams)))

    return docs.mapInArrow(scored, SCORE_SCHEMA)


def scores_by_joins(docs: DataFrame, trusted: list[tuple[DataFrame, DataFrame]], rejected: list[tuple[DataFrame, DataFrame]], scratch: str) -> DataFrame:
    """The same scores from models of any size: each chunk of documents gets the values of its own n-grams."""
    spark = docs.sparkSession
    chunks = (docs.agg(F.sum(F.char_length("text"))).first()[0] or 0) // CHUNK_CHARS + 1
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def distinct(chunk: pa.Table) -> pa.Table:
        parts = [np.unique(_grams(_codes(some.column("text").to_pylist())[0])) for batch in chunk.to_batches() for some in _some(batch)]
        grams = np.unique(np.concatenate(parts))
        return pa.table({"chunk": pa.array(np.full(len(grams), chunk.column("chunk")[0].as_py())), "gram": pa.array(grams)})

    docs.groupBy("chunk").applyInArrow(distinct, "chunk long, gram long").write.parquet(f"{scratch}/chunk-grams")
    wanted = spark.read.schema("chunk long, gram long").parquet(f"{scratch}/chunk-grams")
    values = with_log_p(with_log_p(wanted.select("gram").distinct(), trusted, "good"), rejected, "bad")

    def scored(chunk: pa.Table, values: pa.Table) -> pa.Table:
        grams, good, bad = (values.column(c).to_numpy() for c in ("gram", "good", "bad"))
        order = np.argsort(grams)
        grams, good, bad = grams[order], good[order], bad[order]

        def log_ps(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.searchsorted(grams, found)
            return good[at], bad[at]

        return pa.Table.from_batches([_scored(some, log_ps) for batch in chunk.to_batches() for some in _some(batch)])

    return docs.groupBy("chunk").cogroup(wanted.join(values, "gram").groupBy("chunk")).applyInArrow(scored, SCORE_SCHEMA)


def classify(docs: DataFrame, labels: DataFrame, scratch: str) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, lang) and decide which to keep.

    ``labels`` has doc_id, quality and toxic; documents of quality 1 that aren't toxic are
    trusted, other labelled ones rejected, and contradictory labels count as rejected. Returns doc_id, lang,
    perplexity under the model of trusted text, score, threshold (of the score) and kept. Each threshold is that
    of the document's language, or of all languages together where no trusted document has
    it. Texts without words are kept, as is everything if there are no trusted or no
    rejected documents to learn from. ``scratch`` is a shared folder for the tables.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "cast(lang as string) lang")
    known_documents(labels).write.parquet(f"{scratch}/known")
    known = spark.read.schema("doc_id long, trusted boolean").parquet(f"{scratch}/known")
    count_grams(docs, known).write.parquet(f"{scratch}/counts")
    counts = spark.read.schema(f"trusted boolean, {GRAM_SCHEMA}").parquet(f"{scratch}/counts")
    sizes = {r.trusted: r["count"] for r in counts.groupBy("trusted").count().collect()}
    models = [fit(counts.where(F.col("trusted") == kind).drop("trusted"), f"{scratch}/model-{kind}") for kind in (True, False)]
    if sum(sizes.values()) <= SENT_GRAMS:
        scored = scores_by_sent_models(docs, *map(KneserNey.collect, models))
    else:
        scored = scores_by_joins(docs, *models, scratch)
    scored.write.parquet(f"{scratch}/scores")
    scores = spark.read.schema(SCORE_SCHEMA).parquet(f"{scratch}/scores")

    highest = {m: MARGIN * F.percentile_approx(m, QUANTILE, 100_000) for m in MEASURES}
    trusted = scores.join(known.where("trusted"), "doc_id", "left_semi")
    # One row per language, and one.
    limits = F.broadcast(trusted.groupBy(F.col("lang").alias("of_lang")).agg(*(most.alias(f"most_{m}") for m, most in highest.items())))
    overall = F.broadcast(trusted.agg(*(most.alias(f"overall_{m}") for m, most in highest.items())))
    can_tell = len(sizes) == 2
    thresholds = {m: F.coalesce(f"most_{m}", f"overall_{m}") for m in MEASURES}
    within = reduce(Column.__and__, (F.coalesce(F.col(m) <= most, F.lit(True)) for m, most in thresholds.items()))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").join(overall, how="left").select(
        "doc_id", "lang", "perplexity", "score", thresholds["score"].alias("threshold"), (within | F.col("repetition").isNull() | F.lit(not can_tell)).alias("kept")
    )
