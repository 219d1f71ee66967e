"""Models learned from the catalog."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.functions.columns import rating_1dp

# One in so many rated titles is kept from the model, to judge it by.
HELD_OUT_OF = 5
# Words that the model knows of title types and genres: the most frequent ones. Rarer ones count as none of these.
MOST_WORDS = 64
TREES, DEPTH, STEP = 40, 4, 0.2
UNKNOWN = -1.0


def _frequent(words: DataFrame) -> list[str]:
    column = words.columns[0]
    found = words.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), column).limit(MOST_WORDS)
    return [r[0] for r in found.collect()]


def predict_ratings(titles: DataFrame) -> DataFrame:
    """Predict every title's rating from its type, year, runtime, genres and adult flag.

    ``titles`` has titleNo, titleType, startYear, runtimeMinutes, genres (a list), isAdult and averageRating, null for unrated
    titles. Boosted regression trees learn from the rated ones, but for every fifth by a hash of its id. Returns a row per title:
    titleNo, averageRating, held_out and predicted_rating, from 1 to 10. Null values are
    a value of their own to the trees. Without a rated title to learn from, predictions are null.
    """
    types, genres = _frequent(titles.select("titleType")), _frequent(titles.select(F.explode("genres")))
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN)) for c in ("startYear", "runtimeMinutes", "isAdult")}
    flags = {f"type {t}": F.col("titleType").eqNullSafe(F.lit(t)) for t in types} | {f"genre {g}": F.array_contains("genres", g) for g in genres}
    features = numbers | {name: F.coalesce(flag, F.lit(False)).cast("double") for name, flag in flags.items()}
    rated = F.col("averageRating").isNotNull()
    held_out = rated & (F.pmod(F.xxhash64("titleNo"), F.lit(HELD_OUT_OF)) == 0)
    described = titles.select("titleNo", rating_1dp("averageRating").alias("averageRating"), held_out.alias("held_out"), *(c.alias(name) for name, c in features.items()))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(described).select("titleNo", "averageRating", "held_out", "features")
    learned = vectors.where("averageRating is not null and not held_out")
    if learned.isEmpty():
        return vectors.select("titleNo", "averageRating", "held_out", F.lit(None).cast("double").alias("predicted_rating"))
    trees = GBTRegressor(labelCol="averageRating", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1).fit(learned)
    predicted = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(10.0))
    return trees.transform(vectors).select("titleNo", "averageRating", "held_out", predicted.alias("predicted_rating"))
