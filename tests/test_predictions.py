"""Predictions, judged on titles that the model hasn't learned from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenlytics.plans.predictions import predict_ratings


def test_held_out_ratings_are_predicted_better_than_by_their_mean(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "archive_titles.parquet"))
    found = predict_ratings(titles)
    assert found.count() == titles.count() and found.where("predicted_rating is null or predicted_rating not between 1 and 10").isEmpty()
    mean = found.where("not held_out").agg(F.avg("averageRating")).first()[0]
    error = lambda c: F.sqrt(F.avg((F.col("averageRating") - c) ** 2))
    model, plain = found.where("held_out").agg(error(F.col("predicted_rating")), error(F.lit(mean))).first()
    assert model < 0.8 * plain


def test_unrated_catalogs_have_no_predictions(spark):
    schema = "titleNo long, titleType string, startYear int, runtimeMinutes int, genres array<string>, isAdult int, averageRating float"
    titles = spark.createDataFrame([(1, "movie", None, None, None, None, None)], schema)
    assert [tuple(r) for r in predict_ratings(titles).collect()] == [(1, None, False, None)]
    assert predict_ratings(titles.limit(0)).collect() == []
