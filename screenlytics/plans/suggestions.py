"""Genres for titles that lack them, learned from the words and people of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One in so many titles with genres is kept from the model, to judge it by. As many set the limit for further genres.
HELD_OUT_OF = 5
# The limits to choose from: what a genre's log odds must pass to be suggested beside the likeliest.
LIMITS = range(0, 21)
# Words and people are told apart by a hash of so many values. With at most as many genres, the model takes
# under 70 MB whatever the size of the catalog, so every task gets it whole.
BUCKETS, MOST_GENRES = 1 << 18, 32
# Added to every count, so that a word seen once decides nothing.
SMOOTHING = 0.5


def _signs(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per title and distinct sign: a word of any of its names, or a person credited in it."""
    names = F.concat(F.array("primaryTitle"), F.coalesce("alternativeTitles", F.array().cast("array<string>")))
    words = F.split(F.lower(F.concat_ws(" ", names)), r"(?U)[^\w]+")
    bucket = lambda kind, c: F.pmod(F.xxhash64(F.lit(kind), c), F.lit(BUCKETS)).cast("int").alias("sign")
    from_words = titles.select("titleNo", F.explode(words).alias("word")).where("word != ''").select("titleNo", bucket("word", "word"))
    return from_words.unionByName(credits.dropna(subset=["titleNo", "personNo"]).select("titleNo", bucket("person", "personNo"))).distinct()


def suggest_genres(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Suggest the genres of every title, from the words of its names and the people credited in it.

    ``titles`` has titleNo, primaryTitle, alternativeTitles and genres (lists), ``credits`` titleNo and personNo. For each genre, every word and person
    adds evidence for or against it, as often as titles with and without the genre had them (naive Bayes). Learns from
    titles with genres, but for every fifth by a hash of its id. Returns a row per title: titleNo, genres as stored, held_out, and
    suggested: the likeliest genre, then all whose evidence passes a limit. The evidence of words that go together counts
    double, so the limit isn't even odds but the one that does best on a further fifth. Of more than 32 genres, the most frequent are suggested. Without titles to learn from, suggestions are null.
    """
    labelled = F.coalesce(F.size("genres") > 0, F.lit(False))
    part = F.pmod(F.xxhash64("titleNo"), F.lit(HELD_OUT_OF))
    stored = titles.select("titleNo", "genres", (labelled & (part == 0)).alias("held_out"))
    learned = stored.where(labelled & (part > 1))
    frequent = learned.select(F.explode(F.array_distinct("genres")).alias("genre")).where("genre is not null").groupBy("genre").count()
    genres = {r["genre"]: r["count"] for r in frequent.orderBy(F.desc("count"), "genre").limit(MOST_GENRES).collect()}
    if not genres:
        return stored.withColumn("suggested", F.lit(None).cast("array<string>"))
    total = learned.count()

    signs = _signs(titles, credits)
    having = [F.count_if(F.array_contains("genres", genre)).alias(f"n{i}") for i, genre in enumerate(genres)]
    counts = signs.join(learned, "titleNo").groupBy("sign").agg(F.count(F.lit(1)).alias("n"), *having)

    def evidence(i: int, with_genre: int):
        share = lambda seen, of: (seen + SMOOTHING) / (of + 2 * SMOOTHING)
        return F.log(share(F.col(f"n{i}"), with_genre) / share(F.col("n") - F.col(f"n{i}"), total - with_genre)).alias(f"w{i}")

    model = counts.select("sign", *(evidence(i, n) for i, n in enumerate(genres.values())))
    summed = signs.join(F.broadcast(model), "sign").groupBy("titleNo").agg(*(F.sum(f"w{i}").alias(f"w{i}") for i in range(len(genres))))
    prior = lambda n: F.log(F.lit((n + SMOOTHING) / (total - n + SMOOTHING)))
    scores = F.array(*(F.struct((prior(n) + F.coalesce(f"w{i}", F.lit(0.0))).alias("score"), F.lit(genre).alias("genre")) for i, (genre, n) in enumerate(genres.items())))
    ranked = stored.join(summed, "titleNo", "left").withColumn("scores", F.sort_array(scores, asc=False))
    chosen = lambda limit: F.transform(F.filter("scores", lambda s, i: (i == 0) | (s["score"] > limit)), lambda s: s["genre"])
    # The share of right suggestions and of genres found, in one number (F1).
    right = lambda limit: 2 * F.sum(F.size(F.array_intersect("genres", chosen(limit)))) / F.sum(F.size("genres") + F.size(chosen(limit)))
    found = ranked.where(labelled & (part == 1)).agg(*(right(limit).alias(str(limit)) for limit in LIMITS)).first()
    best = max(LIMITS, key=lambda limit: found[str(limit)] or 0.0)
    return ranked.select("titleNo", "genres", "held_out", chosen(best).alias("suggested"))
