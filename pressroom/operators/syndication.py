"""Which sites publish stories first, and which carry them later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressroom.session import cut_lineage

HOUR = 3_600_000_000  # microseconds


def syndication_flow(stories: DataFrame, fetches: DataFrame) -> DataFrame:
    """origin, follower, stories and median_hours for each pair of sites.

    ``stories`` has page_id and story_id, ``fetches`` page_id, domain and
    fetched_at.  A site enters a story with its earliest article; the first site is
    the origin (ties: the smallest page_id), all others follow it.  Articles without
    a domain belong to no site.
    """
    first = F.min(F.struct("fetched_at", "page_id", "domain")).alias("first")
    dated = stories.select("page_id", "story_id").join(fetches.filter("domain IS NOT NULL"), "page_id")
    entries = cut_lineage(dated.groupBy("story_id", "domain").agg(first))
    origins = entries.groupBy("story_id").agg(F.min("first").alias("origin"))
    later = entries.join(origins, "story_id").filter(F.col("domain") != F.col("origin.domain"))
    lag = F.unix_micros("first.fetched_at") - F.unix_micros("origin.fetched_at")
    lags = later.select(F.col("origin.domain").alias("origin"), F.col("domain").alias("follower"), lag.alias("lag"))
    return median_lags(lags)


def median_lags(lags: DataFrame) -> DataFrame:
    """stories (rows) and median_hours of ``lags`` (origin, follower, lag in
    microseconds).

    Rows are counted by hour first, and only the hours that hold a middle value are
    looked into, so a pair of sites that shares very many stories fills no one task.
    """
    pair = ["origin", "follower"]
    counts = lags.groupBy(*pair, "lag").agg(F.count("*").alias("n")).withColumn("hour", F.floor(F.col("lag") / HOUR))
    counts = cut_lineage(counts)
    hours = counts.groupBy(*pair, "hour").agg(F.sum("n").alias("_in_hour"))
    upto = F.sum("_in_hour").over(Window.partitionBy(*pair).orderBy("hour"))
    hours = hours.withColumn("_before", upto - F.col("_in_hour")).withColumn("stories", F.sum("_in_hour").over(Window.partitionBy(*pair)))
    # The places of the middle values, from 1; the same one twice for odd numbers.
    low, high = F.floor((F.col("stories") + 1) / 2), F.floor(F.col("stories") / 2) + 1
    middle = hours.filter((F.col("_before") < high) & (F.col("_before") + F.col("_in_hour") >= low))

    reached = F.col("_before") + F.sum("n").over(Window.partitionBy(*pair, "hour").orderBy("lag"))
    placed = counts.join(middle, [*pair, "hour"]).withColumn("_last", reached).withColumn("_first", F.col("_last") - F.col("n") + 1)
    at = [F.max(F.when(place.between(F.col("_first"), F.col("_last")), F.col("lag"))) / HOUR for place in (low, high)]
    return placed.groupBy(*pair, "stories").agg(((at[0] + at[1]) / 2).alias("median_hours"))
