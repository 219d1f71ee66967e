"""Structured Streaming jobs over the rating snapshot feed.

Each job reads the feed folder as a file stream (new files are picked up in
arrival order), and a ``foreachBatch`` sink folds every micro-batch into
tables kept under the job's state folder. The stream's checkpoint lives in
the same folder, so a stopped job restarted with the same folder resumes
where it stopped; a replayed micro-batch rewrites exactly what it wrote
before (see :mod:`screenlytics.streaming.state`), so no row is lost or
applied twice. After the whole feed is processed each job's result equals
the batch definition of the same name in :mod:`screenlytics.plans.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from screenlytics.catalog import SCHEMAS, conform
from screenlytics.functions.columns import utc_day
from screenlytics.plans import feed
from screenlytics.streaming.state import BATCH_COL, KeyLog, VersionedTable

FEED_SCHEMA = SCHEMAS["rating_snapshots"]
# File names of feed deliveries inside the feed folder.
FEED_PATTERN = "*.parquet"


def feed_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = FEED_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed folder as a stream of deliveries, bound to the feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(source_dir), FEED_SCHEMA)


# Deliveries set aside by a job, with the rule they failed.
QUARANTINE_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("reason", T.StringType()), T.StructField(BATCH_COL, T.LongType())]
)


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written batch by batch under ``path``, without the batch column; empty if none."""
    return spark.read.schema(schema).parquet(path).drop(BATCH_COL)


def _append_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch_id``; a replay replaces it."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


class FeedJob:
    """A streaming job folding the feed into tables under ``state_dir``."""

    name = "feed"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self._batch_frames: list[DataFrame] = []

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Remember a persisted frame to release when the batch ends."""
        self._batch_frames.append(df)
        return df

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.process(batch, batch_id)
        finally:
            for df in self._batch_frames:
                df.unpersist()
            self._batch_frames = []

    def run(
        self,
        source_dir: str,
        pattern: str = FEED_PATTERN,
        max_files_per_trigger: int | None = None,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the stream. By default it processes everything available and stops."""
        stream = feed_stream(self.spark, source_dir, pattern, max_files_per_trigger)
        writer = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.path("_checkpoint"))
        )
        if processing_time:
            return writer.trigger(processingTime=processing_time).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        raise NotImplementedError


class LatestRatings(FeedJob):
    """Current rating per title, upserted from valid deliveries; invalid ones quarantined."""

    name = "latest_ratings"
    SCHEMA = T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("averageRating", T.DoubleType()),
            T.StructField("numVotes", T.IntegerType()),
            T.StructField("snapshot_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.current = VersionedTable(spark, self.path("current"), self.SCHEMA)

    def process(self, batch, batch_id):
        checked = self.keep(batch.withColumn("reason", feed.rating_reason()).persist())
        _append_partition(checked.where(F.col("reason").isNotNull()), self.path("quarantine"), batch_id)
        winners = feed.latest_per_title(feed.one_decimal(checked.where(F.col("reason").isNull()).drop("reason")))
        merged = feed.latest_per_title(self.current.read(before=batch_id).unionByName(winners))
        self.current.write(merged, batch_id)

    def result(self):
        return self.current.read()

    def quarantined(self):
        return _read_batches(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA)


class DailyCounts(FeedJob):
    """Per observation day: distinct observations, distinct titles and deliveries."""

    name = "daily_counts"
    SCHEMA = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("observations", T.LongType()),
            T.StructField("titles", T.LongType()),
            T.StructField("deliveries", T.LongType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.observations = KeyLog(
            spark, self.path("observations"),
            T.StructType([T.StructField("tconst", T.StringType()), T.StructField("snapshot_at", T.TimestampType()),
                          T.StructField("month", T.DateType())]),
            "month",
        )
        self.day_titles = KeyLog(
            spark, self.path("day_titles"),
            T.StructType([T.StructField("day", T.DateType()), T.StructField("tconst", T.StringType()),
                          T.StructField("month", T.DateType())]),
            "month",
        )
        self.counts = VersionedTable(spark, self.path("counts"), self.SCHEMA)

    def process(self, batch, batch_id):
        rows = self.keep(
            batch.select("tconst", "snapshot_at", utc_day("snapshot_at").alias("day"))
            .withColumn("month", F.trunc("day", "month"))
            .persist()
        )
        new_obs = self.keep(self.observations.fresh(rows, batch_id)).withColumn("day", utc_day("snapshot_at"))
        new_titles = self.keep(self.day_titles.fresh(rows, batch_id))
        zero = F.lit(0).cast("long")
        increments = (
            new_obs.groupBy("day").agg(F.count(F.lit(1)).alias("observations")).select("day", "observations", zero.alias("titles"), zero.alias("deliveries"))
            .unionByName(new_titles.groupBy("day").agg(F.count(F.lit(1)).alias("titles")).select("day", zero.alias("observations"), "titles", zero.alias("deliveries")))
            .unionByName(rows.groupBy("day").agg(F.count(F.lit(1)).alias("deliveries")).select("day", zero.alias("observations"), zero.alias("titles"), "deliveries"))
        )
        merged = (
            self.counts.read(before=batch_id)
            .unionByName(increments)
            .groupBy("day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("observations", "titles", "deliveries")])
        )
        self.counts.write(merged, batch_id)

    def result(self):
        return self.counts.read()


class ObservationHistory(FeedJob):
    """Each observation appended once to a history table; each batch's first deliveries and their counts kept beside it.

    Files need not come in the order their rows arrived in, so the result takes the earliest delivery of all batches.
    """

    name = "observation_history"
    HISTORY = T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("snapshot_at", T.TimestampType()),
            T.StructField("month", T.DateType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("averageRating", T.DoubleType()),
            T.StructField("numVotes", T.IntegerType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.history = KeyLog(spark, self.path("history"), self.HISTORY, "month", keys=["tconst", "snapshot_at", "month"])

    def process(self, batch, batch_id):
        firsts = self.keep(
            feed.first_deliveries(batch).withColumn("month", F.trunc(utc_day("snapshot_at"), "month")).persist()
        )
        self.keep(self.history.fresh(firsts, batch_id))
        _append_partition(firsts.select(*feed.FIRST_DELIVERY_COLUMNS), self.path("deliveries"), batch_id)

    def result(self):
        return feed.first_deliveries(self.spark.read.parquet(self.path("deliveries")), F.col("deliveries"))


class LateArrivals(FeedJob):
    """Per observation day: deliveries, deliveries over a day late, and the longest delay."""

    name = "late_arrivals"
    SCHEMA = T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("deliveries", T.LongType()),
            T.StructField("late", T.LongType()),
            T.StructField("max_delay_seconds", T.LongType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.audit = VersionedTable(spark, self.path("audit"), self.SCHEMA)

    def process(self, batch, batch_id):
        increments = feed.late_arrival_audit_of(batch)
        merged = (
            self.audit.read(before=batch_id)
            .unionByName(increments)
            .groupBy("day")
            .agg(
                F.sum("deliveries").cast("long").alias("deliveries"),
                F.sum("late").cast("long").alias("late"),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        self.audit.write(merged, batch_id)

    def result(self):
        return self.audit.read()


class FeedVolumeWindows(FeedJob):
    """Deliveries and distinct titles per one-day arrival window advancing by six hours."""

    name = "feed_windows"
    SCHEMA = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("deliveries", T.LongType()),
            T.StructField("titles", T.LongType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.window_titles = KeyLog(
            spark, self.path("window_titles"),
            T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("tconst", T.StringType()),
                          T.StructField("month", T.DateType())]),
            "month",
        )
        self.volumes = VersionedTable(spark, self.path("volumes"), self.SCHEMA)

    def process(self, batch, batch_id):
        rows = self.keep(
            feed.feed_windows(batch).withColumn("month", F.trunc(utc_day("window_start"), "month")).persist()
        )
        new_titles = self.keep(self.window_titles.fresh(rows, batch_id))
        zero = F.lit(0).cast("long")
        increments = (
            rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("deliveries")).select("window_start", "deliveries", zero.alias("titles"))
            .unionByName(new_titles.groupBy("window_start").agg(F.count(F.lit(1)).alias("titles")).select("window_start", zero.alias("deliveries"), "titles"))
        )
        merged = (
            self.volumes.read(before=batch_id).select("window_start", "deliveries", "titles")
            .unionByName(increments)
            .groupBy("window_start")
            .agg(F.sum("deliveries").cast("long").alias("deliveries"), F.sum("titles").cast("long").alias("titles"))
            # a fixed 24 hours, whatever the session time zone's calendar says
            .withColumn("window_end", F.timestamp_micros(F.unix_micros("window_start") + F.lit(86_400_000_000)))
        )
        self.volumes.write(merged, batch_id)

    def result(self):
        return self.volumes.read()


class ObservationSessions(FeedJob):
    """Sessions of observations per title, split by quiet gaps over seven days.

    The state is one summary row per title and seven-day slice; late rows
    update their slice, and sessions are derived from the slices, so a late
    observation can merge two sessions.
    """

    name = "observation_sessions"
    CHUNKS = T.StructType(
        [
            T.StructField("tconst", T.StringType()),
            T.StructField("chunk", T.LongType()),
            T.StructField("first_at", T.TimestampType()),
            T.StructField("last_at", T.TimestampType()),
            T.StructField("observations", T.LongType()),
        ]
    )

    def __init__(self, spark, state_dir):
        super().__init__(spark, state_dir)
        self.observations = KeyLog(
            spark, self.path("observations"),
            T.StructType([T.StructField("tconst", T.StringType()), T.StructField("snapshot_at", T.TimestampType()),
                          T.StructField("month", T.DateType())]),
            "month",
        )
        self.chunks = VersionedTable(spark, self.path("chunks"), self.CHUNKS)

    def process(self, batch, batch_id):
        rows = batch.select("tconst", "snapshot_at", F.trunc(utc_day("snapshot_at"), "month").alias("month"))
        new_obs = self.keep(self.observations.fresh(rows, batch_id))
        merged = (
            self.chunks.read(before=batch_id)
            .unionByName(feed.observation_chunks(new_obs))
            .groupBy("tconst", "chunk")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("observations").cast("long").alias("observations"),
            )
        )
        self.chunks.write(merged, batch_id)

    def result(self):
        return feed.sessions_from_chunks(self.chunks.read())


class FeedValidation(FeedJob):
    """Rejected deliveries to a quarantine table with their reason; the rest passed on unchanged."""

    name = "feed_validation"

    def process(self, batch, batch_id):
        checked = self.keep(batch.withColumn("reason", feed.validation_reason()).persist())
        _append_partition(checked.where(F.col("reason").isNotNull()), self.path("quarantine"), batch_id)
        _append_partition(checked.where(F.col("reason").isNull()).drop("reason"), self.path("passed"), batch_id)

    def result(self):
        return _read_batches(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def passed(self):
        schema = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField(BATCH_COL, T.LongType())])
        return _read_batches(self.spark, self.path("passed"), schema)


def run_to_end(job: FeedJob, source_dir: str, pattern: str = FEED_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything currently in the feed folder and return the job's result."""
    job.run(source_dir, pattern, max_files_per_trigger)
    return job.result()
