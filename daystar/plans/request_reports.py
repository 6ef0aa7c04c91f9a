"""Reports over the newest state of the service requests: backlogs, recurring complaints, requests near arrests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daystar.functions.dates import clock_time, event_day
from daystar.operators.state import latest_per_key
from daystar.plans.settings import CURRENT_SPAN
from daystar.sources.feeds import read_table


def _newest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    feed = read_table(spark, folder, "request_feed").select("unique_key", *columns, "fetched_at")
    return latest_per_key(feed, "unique_key", "fetched_at").drop("fetched_at")


def open_request_backlog(spark: SparkSession, folder: str, span: tuple[dt.date, dt.date] = CURRENT_SPAN) -> DataFrame:
    """Requests opened, closed and open at the end of each day of the span, per agency, and the age of the oldest.

    Requests are counted per agency, created day and closed day before anything is ordered.  The last request of a
    created day to be closed says how long that day is open; only the days on which no earlier one is open count for
    the oldest, and these do not overlap.
    """
    first, last = map(F.lit, span)
    created, closed = clock_time("created_date"), clock_time("closed_date")
    counts = (_newest(spark, folder, "agency", "created_date", "closed_date")
              .where(created.isNotNull() & (closed.isNull() | (closed >= created)))
              .groupBy("agency", F.to_date(created).alias("created"), F.to_date(closed).alias("closed"))
              .agg(F.count(F.lit(1)).alias("n")))

    # Changes per day; those before the span fall on the day before it.
    nothing = F.lit(0).cast("bigint")
    changes = counts.select("agency", F.col("created").alias("day"), F.col("n").alias("opened"), nothing.alias("closed")).unionByName(
        counts.where("closed is not null").select("agency", F.col("closed").alias("day"), nothing.alias("opened"), F.col("n").alias("closed")))
    days = (read_table(spark, folder, "request_feed").select("agency").distinct()
            .select("agency", F.explode(F.sequence(F.date_sub(first, 1), last)).alias("day"), nothing.alias("opened"), nothing.alias("closed")))
    daily = (changes.where(F.col("day") <= last).withColumn("day", F.greatest("day", F.date_sub(first, 1))).unionByName(days)
             .groupBy("agency", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("agency").orderBy("day")
    daily = daily.withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(so_far)).where(F.col("day") >= first)

    # A created day is open from itself to the day before its last request closes.
    never = F.date_add(last, 1)
    opened = counts.groupBy("agency", "created").agg(F.max(F.coalesce("closed", never)).alias("until")).where(F.col("created") <= last)
    earlier = F.max("until").over(Window.partitionBy("agency").orderBy("created").rowsBetween(Window.unboundedPreceding, -1))
    spans = opened.select("agency", "created", F.greatest("created", F.coalesce(earlier, "created"), first).alias("start"),
                          F.date_sub(F.least("until", never), 1).alias("end")).where("start <= end")
    oldest = spans.select("agency", "created", F.explode(F.sequence("start", "end")).alias("day"))
    return daily.join(oldest, ["agency", "day"], "left").select(
        "agency", "day", "opened", "closed", "open_requests", F.datediff("day", "created").alias("oldest_open_days"))


EPISODE_GAP_DAYS = 7


def recurring_complaints(spark: SparkSession, folder: str, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Episodes of the same complaint at the same place, each report at most ``gap_days`` after the one before.

    Reports of one day always belong together, so a place with very many of them costs one row a day.
    """
    reports = _newest(spark, folder, "bbl", "complaint_type", "created_date", "closed_date").withColumn("at", clock_time("created_date"))
    place = ["bbl", "complaint_type"]
    days = reports.where("bbl is not null and at is not null").groupBy(*place, F.to_date("at").alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("closed_date").isNull()).alias("open_requests"))
    in_order = Window.partitionBy(*place).orderBy("day")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.expr(f"interval {gap_days} days")
    numbered = days.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "episode", F.sum("starts").over(in_order))
    return numbered.groupBy(*place, "episode").agg(
        F.min("first").alias("episode_start"), F.max("last").alias("episode_end"), F.sum("requests").alias("requests"),
        F.sum("open_requests").alias("open_requests")).where("requests > 1").drop("episode")


NEAR_FEET = 1000
DAYS_BEFORE = 7


def requests_near_arrests(spark: SparkSession, folder: str, feet: int = NEAR_FEET, days: int = DAYS_BEFORE) -> DataFrame:
    """For every arrest, the requests made within ``feet`` of it in the ``days`` before: how many, and the nearest.

    Arrests and requests of one point and day are one row each before they meet, so busy addresses form no pairs.
    Arrests are filed under squares of ``feet`` a side and periods of ``days``; a request goes to all squares and periods
    that it can be near to.  So an arrest meets all its requests in one place, where they are counted as they come; the
    nearest is looked up once its distance is known, and no pairs are ever kept or sorted.
    """
    arrests = latest_per_key(read_table(spark, folder, "arrest_feed").select(
        "arrest_key", "fetched_at", event_day("arrest_date").alias("event_day"), F.col("x_coord_cd").try_cast("double").alias("x"),
        F.col("y_coord_cd").try_cast("double").alias("y")), "arrest_key", "fetched_at")
    made = F.to_date(clock_time("created_date"))
    requests = (_newest(spark, folder, "created_date", "x_coordinate_state_plane", "y_coordinate_state_plane")
                .groupBy(F.col("x_coordinate_state_plane").alias("rx"), F.col("y_coordinate_state_plane").alias("ry"), made.alias("made"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("unique_key").alias("first_key"))
                .where("rx is not null and ry is not null and made is not null"))
    square = lambda c: F.floor(F.col(c) / feet)
    period = lambda day: F.floor(F.unix_date(day) / days)
    around = lambda c: F.explode(F.array(*(square(c) + step for step in (-1, 0, 1))))
    place, spot = ["sx", "sy", "period"], ["event_day", "x", "y"]
    spots = arrests.where("event_day is not null and x is not null and y is not null").select(*spot).distinct().withColumns(
        {"sx": square("x"), "sy": square("y"), "period": period("event_day")})
    reach = (requests.withColumn("sx", around("rx")).withColumn("sy", around("ry"))
             .withColumn("period", F.explode(F.sequence(period(F.date_add("made", 1)), period(F.date_add("made", days)))))
             .hint("merge"))  # many times the requests: too many to send to every task
    distance = F.pow(F.col("x") - F.col("rx"), 2) + F.pow(F.col("y") - F.col("ry"), 2)
    in_time = F.datediff("event_day", "made").between(1, days)
    counted = spots.join(reach, place).where((distance <= feet * feet) & in_time).groupBy(*place, *spot).agg(
        F.sum("n").alias("near"), F.min(distance).alias("closest"))
    near = counted.join(reach, place).where((distance == F.col("closest")) & in_time).groupBy(*place, *spot, "near").agg(
        F.min("first_key").alias("nearest")).drop(*place)
    placed = F.col("event_day").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    return arrests.join(near, ["event_day", "x", "y"], "left").select(
        "arrest_key", "event_day", F.when(placed, F.coalesce("near", F.lit(0))).alias("near_requests"),
        F.col("nearest").alias("nearest_request"))


__all__ = ["open_request_backlog", "recurring_complaints", "requests_near_arrests"]
