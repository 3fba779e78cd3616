"""Rollups of the availability history: network totals, hourly means and the
station-by-hour-of-day profile.

All rollups aggregate partially on every task before the shuffle, so the
shuffled volume is bounded by (tasks x groups), not by the history size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dockflow.functions import times

#: Horizon of the network totals chart.
NETWORK_TOTALS_DAYS = 3
#: Horizon of the hourly means.
HOURLY_MEANS_DAYS = 30
_DAY = 86400
#: Partition column of a stored history (UTC date of the poll).
PARTITION_COLUMN = "snapshot_date"


def resolve_now(history: DataFrame, now=None, before: int = 0) -> Column:
    """The instant ``before`` seconds before ``now``, by default the history's
    latest poll.

    The seconds are taken off inside the subquery: its result is then a plain
    value, which filters on it carry into the Parquet scan.

    On a history partitioned by poll date, the latest poll is looked up in
    the newest date partition only (a pruned scan), not over all history.
    """
    if now is None:
        if PARTITION_COLUMN in history.columns:
            newest_day = history.agg(F.max(PARTITION_COLUMN)).scalar()
            history = history.where(F.col(PARTITION_COLUMN) == newest_day)
        return history.agg((F.max("datetime") - times.seconds(before)).alias("at")).scalar()
    return times.instant(now) - times.seconds(before)


def trailing(history: DataFrame, now=None, seconds: int = NETWORK_TOTALS_DAYS * _DAY,
             inclusive: bool = False) -> DataFrame:
    """Rows after ``now - seconds`` (strictly, unless ``inclusive``); no upper bound."""
    start = resolve_now(history, now, seconds)
    cond = F.col("datetime") >= start if inclusive else F.col("datetime") > start
    if PARTITION_COLUMN in history.columns:
        # A stored history is partitioned by UTC poll date: prune partitions.
        cond = cond & (F.col(PARTITION_COLUMN) >= F.to_date(start))
    return history.where(cond)


def network_free_stands(history: DataFrame, now=None, days: int = NETWORK_TOTALS_DAYS) -> DataFrame:
    """Free docks summed over the network at each poll of the trailing window.

    Polls are told apart by their exact instant; every status and every copy
    of a repeated row counts.
    """
    return (trailing(history, now, days * _DAY)
            .groupBy("datetime")
            .agg(F.sum("available_bike_stands").cast("long").alias("available_stands")))


def hourly_free_stands(history: DataFrame, now=None, days: int = HOURLY_MEANS_DAYS) -> DataFrame:
    """Mean free docks per reading in each UTC hour of the trailing window."""
    return (trailing(history, now, days * _DAY)
            .groupBy(F.date_trunc("hour", "datetime").alias("hour"))  # labelled once for each hour, not each row
            .agg(F.avg("available_bike_stands").alias("mean_free_stands"))
            .select(times.utc_hour_key("hour").alias("hour_key"), "mean_free_stands"))


def station_hour_profile(history: DataFrame, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """Mean bikes and mean docks per station and hour of day on ``tz``'s clock."""
    return (history
            .groupBy(F.col("number").cast("long").alias("number"),
                     times.hour_of_day("datetime", tz).alias("hour"))
            .agg(F.avg("available_bikes").alias("bikes"),
                 F.avg("bike_stands").alias("stands")))


def station_profile_unweighted_reduce(history: DataFrame, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """The profile as a count-less mean reducer produces it.

    Such a reducer averages each batch of readings, then averages the batch
    means again without weights; missing values add nothing to the total but
    still count. A key with a single reading keeps that reading unchanged.
    Batches here are the UTC days of the readings, which makes the result
    reproducible; the plain means of ``station_hour_profile`` are the exact
    figures and the ones the dashboard should use.
    """
    key = [F.col("number").cast("long").alias("number"),
           times.hour_of_day("datetime", tz).alias("hour")]

    partial = (history
               .groupBy(*key, F.to_date("datetime").alias("batch"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.first("available_bikes").alias("one_bikes"),
                    F.first("bike_stands").alias("one_stands"),
                    (F.sum(F.coalesce(F.col("available_bikes").cast("double"), F.lit(0.0)))
                     / F.count(F.lit(1))).alias("mean_bikes"),
                    (F.sum(F.coalesce(F.col("bike_stands").cast("double"), F.lit(0.0)))
                     / F.count(F.lit(1))).alias("mean_stands"))
               .select("number", "hour",
                       F.when(F.col("n") == 1, F.col("one_bikes").cast("double"))
                       .otherwise(F.col("mean_bikes")).alias("bikes"),
                       F.when(F.col("n") == 1, F.col("one_stands").cast("double"))
                       .otherwise(F.col("mean_stands")).alias("stands")))
    return (partial.groupBy("number", "hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.first("bikes").alias("one_bikes"), F.first("stands").alias("one_stands"),
                 (F.sum(F.coalesce("bikes", F.lit(0.0))) / F.count(F.lit(1))).alias("mean_bikes"),
                 (F.sum(F.coalesce("stands", F.lit(0.0))) / F.count(F.lit(1))).alias("mean_stands"))
            .select("number", "hour",
                    F.when(F.col("n") == 1, F.col("one_bikes")).otherwise(F.col("mean_bikes")).alias("bikes"),
                    F.when(F.col("n") == 1, F.col("one_stands")).otherwise(F.col("mean_stands")).alias("stands")))


def flatten_profile(docs: DataFrame) -> DataFrame:
    """Stored profile documents as plain ``number, hour, bikes, stands`` rows."""
    return docs.select(
        F.col("_id.number").cast("long").alias("number"),
        F.col("_id.hour").cast("int").alias("hour"),
        F.col("value.valeur").alias("bikes"),
        F.col("value.stands").alias("stands"),
    )


def poll_stats(history: DataFrame) -> DataFrame:
    """Per-poll sum and count of free docks: the additive state from which
    both the network totals and the hourly means are exact re-aggregations."""
    return (history.groupBy("datetime")
            .agg(F.sum("available_bike_stands").cast("long").alias("free_sum"),
                 F.count("available_bike_stands").alias("free_count")))


def network_totals_from_polls(stats: DataFrame, now=None, days: int = NETWORK_TOTALS_DAYS) -> DataFrame:
    """Network totals from per-poll stats (null total when a poll had no value)."""
    return (trailing(stats, now, days * _DAY)
            .select("datetime", F.when(F.col("free_count") > 0, F.col("free_sum"))
                    .cast("long").alias("available_stands")))


def hourly_means_from_polls(stats: DataFrame, now=None, days: int = HOURLY_MEANS_DAYS) -> DataFrame:
    """Hourly means from per-poll stats: sum of sums over sum of counts."""
    return (trailing(stats, now, days * _DAY)
            .groupBy(times.utc_hour_key("datetime").alias("hour_key"))
            .agg(F.sum("free_sum").alias("s"), F.sum("free_count").alias("c"))
            .select("hour_key", F.when(F.col("c") > 0, F.col("s") / F.col("c"))
                    .alias("mean_free_stands")))


def profile_sums(history: DataFrame, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """Per station and local hour: sums and counts of bikes and docks."""
    return (history
            .groupBy(F.col("number").cast("long").alias("number"),
                     times.hour_of_day("datetime", tz).alias("hour"))
            .agg(F.sum("available_bikes").cast("long").alias("bikes_sum"),
                 F.count("available_bikes").alias("bikes_count"),
                 F.sum("bike_stands").cast("long").alias("stands_sum"),
                 F.count("bike_stands").alias("stands_count")))


def profile_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "number", "hour",
        F.when(F.col("bikes_count") > 0, F.col("bikes_sum") / F.col("bikes_count")).alias("bikes"),
        F.when(F.col("stands_count") > 0, F.col("stands_sum") / F.col("stands_count")).alias("stands"))
