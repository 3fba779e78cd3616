"""Monitoring of the availability history: stale stations and poll health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dockflow import schemas
from dockflow.functions import measures

#: A station whose own report is older than this at its latest poll is stale.
STALE_AFTER_MINUTES = 60
#: The feed is polled every quarter hour.
POLL_INTERVAL_SECONDS = 900


def stale_stations(history: DataFrame, stale_after_minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """Each station at its latest poll, with how old its own report was.

    ``last_update`` is the newest report time among the station's rows at
    that poll; ``report_lag_minutes`` is the poll instant minus it; a station
    is ``stale`` when that lag exceeds the threshold or no report time was
    readable. The latest polls are found first and joined back, so both passes
    aggregate plain times on every task.
    """
    reports = history.select(F.col("number").cast("long").alias("number"), "datetime", "last_update")
    latest = reports.groupBy(F.col("number").alias("station")).agg(F.max("datetime").alias("latest"))
    per_station = (reports.join(latest, F.col("number").eqNullSafe(F.col("station")) & (F.col("datetime") == F.col("latest")))
                   .groupBy("number", "datetime").agg(F.max("last_update").alias("last_update")))
    lag = (F.unix_micros("datetime") - F.unix_micros("last_update")) / 60_000_000.0
    return (per_station
            .withColumn("report_lag_minutes", lag)
            .withColumn("stale", F.coalesce(F.col("report_lag_minutes") > stale_after_minutes,
                                            F.lit(True))))


def poll_health(history: DataFrame, interval_seconds: int = POLL_INTERVAL_SECONDS) -> DataFrame:
    """One row per poll instant: rows, stations, repeated rows, closed rows,
    how late the poll ran after its scheduled slot and the gap since the
    previous poll (a gap over the interval means missed polls).

    Gaps are found within each UTC day (a window partitioned by day); the
    first poll of a day is measured from the last poll of the previous day
    that has polls, taken from a one-row-per-day table.
    """
    cols = schemas.HISTORY_COLUMNS
    different = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_poll = (different.groupBy("datetime").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("number").alias("stations"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("status") == "CLOSED", F.col("copies")).otherwise(0)).alias("closed_rows")))
    per_poll = per_poll.withColumn("day", F.to_date("datetime"))
    in_day = F.lag("datetime").over(Window.partitionBy("day").orderBy("datetime"))
    day_before = (per_poll.groupBy("day").agg(F.max("datetime").alias("last"))
                  .select("day", F.lag("last").over(Window.orderBy("day")).alias("day_before")))
    previous = F.coalesce(F.col("in_day"), F.col("day_before"))
    return (per_poll.withColumn("in_day", in_day).join(day_before, "day")
            .select("datetime", "rows", "stations", "repeated_rows", "closed_rows",
                    (F.unix_micros("datetime") % (interval_seconds * 1_000_000) / 1_000_000.0)
                    .alias("delay_seconds"),
                    ((F.unix_micros("datetime") - F.unix_micros(previous)) / 1_000_000.0)
                    .alias("gap_seconds")))


def daily_fill(history: DataFrame) -> DataFrame:
    """Per station and UTC day: mean bikes, mean docks and the fill rate as
    a ratio of those means (as on the fill map), to follow a station
    drifting empty or full. One grouped aggregation, partial on every task."""
    return (history
            .groupBy(F.col("number").cast("long").alias("number"), F.to_date("datetime").alias("day"))
            .agg(F.avg("available_bikes").alias("bikes"), F.avg("bike_stands").alias("stands"),
                 F.count(F.lit(1)).alias("readings"))
            .withColumn("prc_full", measures.percent_full("bikes", "stands")))
