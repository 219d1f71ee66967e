"""Batch views of the rating snapshot feed.

The feed is a log of rating observations (``snapshot_at``) delivered possibly
late and possibly twice (``received_at``). These functions compute results
over a whole feed table; the streaming jobs in :mod:`screenlytics.streaming`
maintain the same results incrementally, and are tested against these.

Per-title ordering never uses a window over all of a title's rows: a title
observed very often would put all of them in one task. Where order matters,
observations are cut into fixed time slices, each slice is summarized, and
only the slice summaries (bounded by the feed's time span) are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.catalog import Catalog
from screenlytics.functions.columns import rating_1dp, utc_day
from screenlytics.plans.relations import with_rating
from screenlytics.plans.sql_prelude import CLEAN_VIEWS

SECONDS_PER_DAY = 86_400
# Longest quiet gap inside one observation session: seven days, in seconds.
SESSION_GAP_MICROS = 7 * 86_400 * 1_000_000


def rating_reason() -> Column:
    """Why a delivery's rating is unusable, or null: missing or outside 1.0-10.0."""
    r = F.col("averageRating")
    return (
        F.when(r.isNull(), F.lit("missing_rating"))
        .when((r < 1.0) | (r > 10.0), F.lit("rating_out_of_range"))
    )


def validation_reason() -> Column:
    """The first schema rule a delivery fails, in rule order, or null."""
    return (
        F.when(F.col("averageRating").isNull(), F.lit("missing_rating"))
        .when((F.col("averageRating") < 1.0) | (F.col("averageRating") > 10.0), F.lit("rating_out_of_range"))
        .when(F.col("numVotes") < 0, F.lit("negative_votes"))
        .when(F.col("received_at") < F.col("snapshot_at"), F.lit("received_before_observed"))
    )


def valid_deliveries(feed: DataFrame) -> DataFrame:
    return feed.where(rating_reason().isNull())


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries whose rating can't be used, each with the reason."""
    return feed.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())


def latest_per_title(rows: DataFrame) -> DataFrame:
    """Newest observation per title: greatest snapshot_at, then received_at,
    then numVotes (null lowest), then rating. ``averageRating`` is at one decimal.

    An aggregate (max of a struct), so merging a table with new rows and
    applying it again gives the same result.
    """
    best = F.max(F.struct("snapshot_at", "received_at", "numVotes", "averageRating")).alias("__w")
    return rows.groupBy("tconst").agg(best).select(
        "tconst",
        F.col("__w.averageRating").alias("averageRating"),
        F.col("__w.numVotes").alias("numVotes"),
        F.col("__w.snapshot_at").alias("snapshot_at"),
        F.col("__w.received_at").alias("received_at"),
    )


def one_decimal(feed: DataFrame) -> DataFrame:
    return feed.withColumn("averageRating", rating_1dp("averageRating"))


def snapshot_latest(cat: Catalog) -> DataFrame:
    """Current rating per title from the valid deliveries of the whole feed."""
    return latest_per_title(one_decimal(valid_deliveries(cat.rating_snapshots)))


SNAPSHOT_LATEST_UPSERT_SQL = CLEAN_VIEWS + r"""
, f AS (SELECT tconst, CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS averageRating,
               numVotes, snapshot_at, received_at
        FROM rating_snapshots WHERE averageRating BETWEEN 1.0 AND 10.0)
SELECT tconst, averageRating, numVotes, snapshot_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, received_at DESC,
                               numVotes DESC NULLS LAST, averageRating DESC) AS k FROM f
) WHERE k = 1
"""


def snapshot_daily_counts(cat: Catalog) -> DataFrame:
    """Per UTC day of observation: distinct observations, distinct titles, deliveries."""
    feed = cat.rating_snapshots.withColumn("day", utc_day("snapshot_at"))
    return feed.groupBy("day").agg(
        F.count_distinct("tconst", "snapshot_at").alias("observations"),
        F.count_distinct("tconst").alias("titles"),
        F.count(F.lit(1)).alias("deliveries"),
    )


SNAPSHOT_DAILY_COUNTS_SQL = r"""
SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day, count(DISTINCT (tconst, snapshot_at)) AS observations,
       count(DISTINCT tconst) AS titles, count(*) AS deliveries
FROM rating_snapshots GROUP BY 1
"""


FIRST_DELIVERY_COLUMNS = ["tconst", "snapshot_at", "received_at", "averageRating", "numVotes", "deliveries"]


def first_deliveries(feed: DataFrame, deliveries: Column | int = 1) -> DataFrame:
    """Per (tconst, snapshot_at): the earliest delivery and the number of deliveries.

    Among deliveries sharing the earliest arrival, one with known votes wins.
    A row may stand for several ``deliveries``, of which it was the first.
    """
    first = F.min(
        F.struct("received_at", "averageRating", F.col("numVotes").isNull().alias("__no_votes"), "numVotes")
    ).alias("__f")
    return one_decimal(feed).groupBy("tconst", "snapshot_at").agg(first, F.sum(F.lit(deliveries)).alias("deliveries")).select(
        "tconst", "snapshot_at",
        F.col("__f.received_at").alias("received_at"),
        F.col("__f.averageRating").alias("averageRating"),
        F.col("__f.numVotes").alias("numVotes"),
        "deliveries",
    )


def snapshot_dedupe(cat: Catalog) -> DataFrame:
    """Each observation once, from its first delivery, with its delivery count."""
    return first_deliveries(cat.rating_snapshots)


SNAPSHOT_DEDUPE_SQL = r"""
WITH f AS (SELECT *, CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS r
           FROM rating_snapshots),
k AS (SELECT *, row_number() OVER (PARTITION BY tconst, snapshot_at
                                   ORDER BY received_at, r, numVotes IS NULL, numVotes) AS k,
             count(*) OVER (PARTITION BY tconst, snapshot_at) AS deliveries
      FROM f)
SELECT tconst, snapshot_at, received_at, r AS averageRating, numVotes, deliveries FROM k WHERE k = 1
"""


def delay_seconds() -> Column:
    """Whole seconds between observation and delivery (truncated)."""
    micros = F.unix_micros("received_at") - F.unix_micros("snapshot_at")
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("long")


def late_arrival_audit(cat: Catalog) -> DataFrame:
    """Per UTC day of observation: deliveries, deliveries over a day late, longest delay."""
    return late_arrival_audit_of(cat.rating_snapshots)


def late_arrival_audit_of(deliveries: DataFrame) -> DataFrame:
    feed = deliveries.select(utc_day("snapshot_at").alias("day"), delay_seconds().alias("delay"))
    return feed.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("delay") > SECONDS_PER_DAY, F.lit(1))).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_AUDIT_SQL = r"""
WITH d AS (SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
                  CAST(trunc((epoch_us(received_at) - epoch_us(snapshot_at)) / 1000000) AS BIGINT) AS delay
           FROM rating_snapshots)
SELECT day, count(*) AS deliveries, count(*) FILTER (WHERE delay > 86400) AS late, max(delay) AS max_delay_seconds
FROM d GROUP BY day
"""


def feed_windows(feed: DataFrame) -> DataFrame:
    """Each delivery once per one-day window, advancing by six hours, containing its arrival."""
    return feed.select(
        "tconst", F.window("received_at", "1 day", "6 hours").alias("w")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tconst")


def hourly_feed_volume_windows(cat: Catalog) -> DataFrame:
    """Deliveries and distinct titles received per sliding one-day window."""
    return feed_windows(cat.rating_snapshots).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("tconst").alias("titles")
    )


HOURLY_FEED_VOLUME_WINDOWS_SQL = r"""
WITH s AS (SELECT tconst, received_at,
                  to_timestamp(floor(epoch(received_at) / 21600) * 21600) AS last_start FROM rating_snapshots),
w AS (SELECT tconst, last_start - to_seconds(21600 * k) AS window_start
      FROM s, range(0, 4) AS r(k))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS deliveries,
       count(DISTINCT tconst) AS titles
FROM w GROUP BY window_start
"""


def observation_chunks(observations: DataFrame) -> DataFrame:
    """Per title and seven-day slice of epoch time: first, last and count of observations.

    Two observations in one slice are less than seven days apart, so a slice
    never contains a session break; breaks can only fall between slices.
    """
    chunk = F.floor(F.unix_micros("snapshot_at") / SESSION_GAP_MICROS).cast("long")
    return observations.groupBy("tconst", chunk.alias("chunk")).agg(
        F.min("snapshot_at").alias("first_at"),
        F.max("snapshot_at").alias("last_at"),
        F.count(F.lit(1)).alias("observations"),
    )


def sessions_from_chunks(chunks: DataFrame) -> DataFrame:
    """Sessions per title from slice summaries: a gap over seven days starts a new one.

    The window orders slice summaries, at most one per week of the feed's span
    per title, never the observations themselves.
    """
    w = Window.partitionBy("tconst").orderBy("chunk")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(w))
    starts = chunks.withColumn(
        "__new", F.when(gap.isNull() | (gap > SESSION_GAP_MICROS), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = starts.withColumn("__session", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("tconst", "__session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("observations").alias("observations"),
    ).select("tconst", "session_start", "session_end", "observations")


def observation_sessions(cat: Catalog) -> DataFrame:
    """Each title's observations grouped into sessions split by gaps over seven days."""
    observations = cat.rating_snapshots.select("tconst", "snapshot_at").distinct()
    return sessions_from_chunks(observation_chunks(observations))


OBSERVATION_SESSIONS_SQL = r"""
WITH o AS (SELECT DISTINCT tconst, snapshot_at FROM rating_snapshots),
g AS (SELECT tconst, snapshot_at,
             CASE WHEN lag(snapshot_at) OVER (PARTITION BY tconst ORDER BY snapshot_at) IS NULL
                    OR epoch(snapshot_at) - epoch(lag(snapshot_at) OVER (PARTITION BY tconst ORDER BY snapshot_at)) > 604800
                  THEN 1 ELSE 0 END AS new_session FROM o),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY tconst ORDER BY snapshot_at ROWS UNBOUNDED PRECEDING) AS s FROM g)
SELECT tconst, min(snapshot_at) AS session_start, max(snapshot_at) AS session_end, count(*) AS observations
FROM n GROUP BY tconst, s
"""


def snapshot_validation(cat: Catalog) -> DataFrame:
    """Every delivery that fails a schema rule, with the first rule it fails."""
    feed = cat.rating_snapshots
    return feed.select(*feed.columns, validation_reason().alias("reason")).where(F.col("reason").isNotNull())


SNAPSHOT_VALIDATION_SQL = r"""
SELECT tconst, averageRating, numVotes, snapshot_at, received_at,
       CASE WHEN averageRating IS NULL THEN 'missing_rating'
            WHEN averageRating < 1.0 OR averageRating > 10.0 THEN 'rating_out_of_range'
            WHEN numVotes < 0 THEN 'negative_votes'
            WHEN received_at < snapshot_at THEN 'received_before_observed' END AS reason
FROM rating_snapshots
WHERE averageRating IS NULL OR averageRating < 1.0 OR averageRating > 10.0 OR numVotes < 0 OR received_at < snapshot_at
"""


def vote_growth_per_title(cat: Catalog) -> DataFrame:
    """Per title: votes at the first and last valid observation, their growth, and the count."""
    rows = valid_deliveries(cat.rating_snapshots).where(F.col("numVotes").isNotNull())
    per_time = rows.groupBy("tconst", "snapshot_at").agg(F.max("numVotes").alias("numVotes"))
    per_title = per_time.groupBy("tconst").agg(
        F.min(F.struct("snapshot_at", "numVotes")).alias("__first"),
        F.max(F.struct("snapshot_at", "numVotes")).alias("__last"),
        F.count(F.lit(1)).alias("observations"),
    )
    return per_title.select(
        "tconst",
        F.col("__first.snapshot_at").alias("first_at"),
        F.col("__last.snapshot_at").alias("last_at"),
        F.col("__first.numVotes").alias("first_votes"),
        F.col("__last.numVotes").alias("last_votes"),
        (F.col("__last.numVotes").cast("long") - F.col("__first.numVotes")).alias("growth"),
        "observations",
    )


VOTE_GROWTH_PER_TITLE_SQL = r"""
WITH t AS (SELECT tconst, snapshot_at, max(numVotes) AS v FROM rating_snapshots
           WHERE averageRating BETWEEN 1.0 AND 10.0 AND numVotes IS NOT NULL GROUP BY tconst, snapshot_at)
SELECT tconst, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
       arg_min(v, snapshot_at) AS first_votes, arg_max(v, snapshot_at) AS last_votes,
       CAST(arg_max(v, snapshot_at) AS BIGINT) - arg_min(v, snapshot_at) AS growth, count(*) AS observations
FROM t GROUP BY tconst
"""


def rating_change_events(cat: Catalog) -> DataFrame:
    """An event whenever a title's one-decimal rating differs from its previous observation.

    Observations are ordered within (title, UTC day) slices; the first
    observation of a slice takes its predecessor from the previous slice's
    last observation, found by ordering one summary row per slice.
    """
    valid = one_decimal(valid_deliveries(cat.rating_snapshots))
    obs = valid.groupBy("tconst", "snapshot_at").agg(
        F.max(F.struct("received_at", "averageRating")).alias("__last")
    ).select("tconst", "snapshot_at", F.col("__last.averageRating").alias("rating"), utc_day("snapshot_at").alias("day"))

    in_day = Window.partitionBy("tconst", "day").orderBy("snapshot_at")
    local = obs.select(
        "tconst", "day", "snapshot_at", "rating",
        F.lag("snapshot_at").over(in_day).alias("previous_at"),
        F.lag("rating").over(in_day).alias("previous_rating"),
    )
    day_last = obs.groupBy("tconst", "day").agg(F.max(F.struct("snapshot_at", "rating")).alias("__end"))
    across = Window.partitionBy("tconst").orderBy("day")
    carried = day_last.select(
        "tconst", "day",
        F.lag("__end").over(across).alias("__prev_end"),
    )
    joined = local.join(carried, ["tconst", "day"]).select(
        "tconst", "snapshot_at", "rating",
        F.coalesce("previous_at", F.col("__prev_end.snapshot_at")).alias("previous_at"),
        F.when(F.col("previous_at").isNotNull(), F.col("previous_rating"))
        .otherwise(F.col("__prev_end.rating")).alias("previous_rating"),
    )
    return joined.where(
        F.col("previous_at").isNotNull() & ~F.col("rating").eqNullSafe(F.col("previous_rating"))
    ).select(
        "tconst", "snapshot_at", "previous_at", "previous_rating",
        F.col("rating").alias("new_rating"),
        (F.col("rating") - F.col("previous_rating")).alias("delta"),
    )


RATING_CHANGE_EVENTS_SQL = r"""
WITH v AS (SELECT tconst, snapshot_at, received_at,
                  CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS r
           FROM rating_snapshots WHERE averageRating BETWEEN 1.0 AND 10.0),
o AS (SELECT tconst, snapshot_at, arg_max(r, (received_at, r)) AS rating FROM v GROUP BY tconst, snapshot_at),
l AS (SELECT tconst, snapshot_at, rating,
             lag(snapshot_at) OVER (PARTITION BY tconst ORDER BY snapshot_at) AS previous_at,
             lag(rating) OVER (PARTITION BY tconst ORDER BY snapshot_at) AS previous_rating FROM o)
SELECT tconst, snapshot_at, previous_at, previous_rating, rating AS new_rating, rating - previous_rating AS delta
FROM l WHERE previous_at IS NOT NULL AND rating IS DISTINCT FROM previous_rating
"""


def reconcile_ratings(ratings: DataFrame, current: DataFrame) -> DataFrame:
    """Titles where the published ratings and the current snapshot ratings disagree."""
    left = with_rating(ratings).select(
        "tconst", F.col("averageRating").alias("ratings_rating"), F.col("numVotes").alias("ratings_votes"),
        F.lit(True).alias("__in_ratings"),
    )
    right = current.select(
        "tconst", F.col("averageRating").alias("snapshot_rating"), F.col("numVotes").alias("snapshot_votes"),
        F.lit(True).alias("__in_snapshots"),
    )
    both = left.join(right, "tconst", "full")
    status = (
        F.when(F.col("__in_snapshots").isNull(), F.lit("only_ratings"))
        .when(F.col("__in_ratings").isNull(), F.lit("only_snapshots"))
        .when(
            ~F.col("ratings_rating").eqNullSafe(F.col("snapshot_rating"))
            | ~F.col("ratings_votes").eqNullSafe(F.col("snapshot_votes")),
            F.lit("different"),
        )
    )
    return both.select(
        "tconst", status.alias("status"), "ratings_rating", "ratings_votes", "snapshot_rating", "snapshot_votes"
    ).where(F.col("status").isNotNull())


def snapshot_ratings_reconcile(cat: Catalog) -> DataFrame:
    """Compare the ratings table with the newest valid snapshot of each title."""
    return reconcile_ratings(cat.ratings, snapshot_latest(cat))


SNAPSHOT_RATINGS_RECONCILE_SQL = CLEAN_VIEWS + r"""
, cur AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT tconst, CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS averageRating,
           numVotes, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, received_at DESC,
                                        numVotes DESC NULLS LAST, averageRating DESC) AS k
    FROM rating_snapshots WHERE averageRating BETWEEN 1.0 AND 10.0
  ) WHERE k = 1
)
SELECT coalesce(r.tconst, cur.tconst) AS tconst,
       CASE WHEN cur.tconst IS NULL THEN 'only_ratings' WHEN r.tconst IS NULL THEN 'only_snapshots'
            ELSE 'different' END AS status,
       r.rating AS ratings_rating, r.numVotes AS ratings_votes,
       cur.averageRating AS snapshot_rating, cur.numVotes AS snapshot_votes
FROM r FULL OUTER JOIN cur ON r.tconst = cur.tconst
WHERE r.tconst IS NULL OR cur.tconst IS NULL
   OR r.rating IS DISTINCT FROM cur.averageRating OR r.numVotes IS DISTINCT FROM cur.numVotes
"""


def month_end_ratings(cat: Catalog) -> DataFrame:
    """Each title's rating at the end of every month: as it was known then, and as late arrivals corrected it.

    A row stands for each month in which one of a title's valid deliveries was observed or arrived. A month keeps only its newest observation on
    either axis, and these carry forward, so a title never has more rows in the window than months.
    """
    month = lambda at: F.trunc(utc_day(at), "month")
    rows = valid_deliveries(cat.rating_snapshots).select("tconst", month("snapshot_at").alias("observed"), month("received_at").alias("arrived"), F.struct("snapshot_at", "received_at", "numVotes", "averageRating").alias("row"))
    nothing = F.when(F.lit(False), F.col("row"))
    entry = lambda at, known, final: F.struct(at.alias("month"), known.alias("known"), final.alias("final"))
    entries = F.array(
        entry(F.col("observed"), nothing, F.col("row")),
        entry(F.greatest("observed", "arrived"), F.col("row"), nothing),
        entry(F.col("arrived"), nothing, nothing),
    )
    months = rows.select("tconst", F.inline(entries)).groupBy("tconst", "month").agg(F.max("known").alias("known"), F.max("final").alias("final"))
    so_far = Window.partitionBy("tconst").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = months.select("tconst", "month", F.max("known").over(so_far).alias("known"), F.max("final").over(so_far).alias("final"))
    values = {f"{kind}_{name}": value(f"{kind}.{column}") for kind in ("known", "final") for name, column, value in (("rating", "averageRating", rating_1dp), ("votes", "numVotes", F.col))}
    revised = ~(values["known_rating"].eqNullSafe(values["final_rating"]) & values["known_votes"].eqNullSafe(values["final_votes"]))
    return carried.select("tconst", "month", *(c.alias(name) for name, c in values.items()), revised.alias("revised"))


MONTH_END_RATINGS_SQL = r"""
WITH f AS (SELECT tconst, numVotes, averageRating, snapshot_at, received_at,
                  CAST(CAST(round(CAST(averageRating AS DOUBLE) * 10) AS BIGINT) AS DOUBLE) / 10 AS rating,
                  CAST(date_trunc('month', timezone('UTC', snapshot_at)) AS DATE) AS observed,
                  CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS arrived
           FROM rating_snapshots WHERE averageRating BETWEEN 1.0 AND 10.0),
m AS (SELECT tconst, observed AS month FROM f UNION SELECT tconst, arrived FROM f),
j AS (SELECT m.tconst, m.month, f.* EXCLUDE (tconst), row_number() OVER (PARTITION BY m.tconst, m.month, f.arrived <= m.month
             ORDER BY snapshot_at DESC, received_at DESC, numVotes DESC NULLS LAST, averageRating DESC) AS known_place,
             row_number() OVER (PARTITION BY m.tconst, m.month
             ORDER BY snapshot_at DESC, received_at DESC, numVotes DESC NULLS LAST, averageRating DESC) AS final_place
      FROM m JOIN f ON m.tconst = f.tconst AND f.observed <= m.month)
SELECT m.tconst, m.month, k.rating AS known_rating, k.numVotes AS known_votes, l.rating AS final_rating, l.numVotes AS final_votes,
       k.rating IS DISTINCT FROM l.rating OR k.numVotes IS DISTINCT FROM l.numVotes AS revised
FROM m LEFT JOIN j k ON k.tconst = m.tconst AND k.month = m.month AND k.arrived <= m.month AND k.known_place = 1
LEFT JOIN j l ON l.tconst = m.tconst AND l.month = m.month AND l.final_place = 1
"""


def weekly_vote_chart(cat: Catalog, size: int = 20) -> DataFrame:
    """The titles that gained the most votes in each week, with last week's place and the weeks they have charted.

    Weeks begin on Monday, UTC. A title's gain is the difference between its newest votes observed by the week's end and by its start, whenever
    these arrived; its first week has none. Equal gains share a place, and all titles at the last place are listed. A title's observations are
    reduced to one per week before they are put in order, and each task passes on only its own best of a week.
    """
    monday = F.trunc(utc_day("snapshot_at"), "week").alias("week")
    counted = valid_deliveries(cat.rating_snapshots).where("numVotes is not null")
    weekly = counted.groupBy("tconst", monday).agg(F.max(F.struct("snapshot_at", "numVotes"))["numVotes"].cast("long").alias("votes"))
    by_week = Window.partitionBy("tconst").orderBy("week")
    gains = weekly.select("tconst", "week", (F.col("votes") - F.lag("votes").over(by_week)).alias("gain")).where("gain > 0")
    chart = gains.withColumn("place", F.rank().over(Window.partitionBy("week").orderBy(F.desc("gain")))).where(F.col("place") <= size)
    week_before = F.lag("week").over(by_week) == F.date_sub("week", 7)
    history = chart.withColumn("previous_place", F.when(week_before, F.lag("place").over(by_week))).withColumn("weeks_on_chart", F.row_number().over(by_week).cast("long"))
    named = history.join(cat.titles.select("tconst", "primaryTitle"), "tconst", "left")
    return named.select("week", "place", "tconst", "primaryTitle", "gain", "previous_place", "weeks_on_chart")


WEEKLY_VOTE_CHART_SQL = CLEAN_VIEWS + r"""
, f AS (SELECT tconst, snapshot_at, max(numVotes) AS votes, CAST(date_trunc('week', timezone('UTC', snapshot_at)) AS DATE) AS week
        FROM rating_snapshots WHERE averageRating BETWEEN 1.0 AND 10.0 AND numVotes IS NOT NULL GROUP BY ALL),
g AS (SELECT w.tconst, w.week, (SELECT arg_max(votes, snapshot_at) FROM f WHERE f.tconst = w.tconst AND f.week <= w.week)
                             - (SELECT arg_max(votes, snapshot_at) FROM f WHERE f.tconst = w.tconst AND f.week < w.week) AS gain
      FROM (SELECT DISTINCT tconst, week FROM f) w),
k AS (SELECT *, rank() OVER (PARTITION BY week ORDER BY gain DESC) AS place FROM g WHERE gain > 0 QUALIFY place <= 20)
SELECT k.week, k.place, k.tconst, t.primaryTitle, CAST(k.gain AS BIGINT) AS gain, b.place AS previous_place,
       (SELECT count(*) FROM k x WHERE x.tconst = k.tconst AND x.week <= k.week) AS weeks_on_chart
FROM k LEFT JOIN t ON t.tconst = k.tconst LEFT JOIN k b ON b.tconst = k.tconst AND b.week = k.week - INTERVAL 7 DAY
"""
