"""Feed lines to availability history rows, and per-file feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dockflow.functions import times


def snapshot_rows(feed: DataFrame, winter_only: bool = False,
                  poll_col: str = "fetched_at") -> DataFrame:
    """History rows from feed lines: one row per line, nothing deduplicated.

    Station descriptors are dropped, the feed's own report time is read as
    a UTC instant (null when malformed) and every line is stamped with its
    poll instant, shared by all lines of a landed file.
    """
    return feed.select(
        F.col("number").cast("long").alias("number"),
        "bonus", "status", "bike_stands", "available_bike_stands", "available_bikes",
        times.parse_feed_time("last_update", winter_only).alias("last_update"),
        F.col(poll_col).alias("datetime"),
    )


def with_snapshot_date(history: DataFrame) -> DataFrame:
    """Add the ``snapshot_date`` partition column (UTC date of the poll)."""
    return history.withColumn("snapshot_date", F.to_date("datetime"))


def feed_quality(feed: DataFrame) -> DataFrame:
    """Validation counts per landed file (a file landed twice counts twice)."""
    number_ok = F.col("number").isNotNull()
    form_ok = times.is_feed_time("last_update")
    counts = [F.col(c) for c in ("available_bikes", "available_bike_stands", "bike_stands")]
    all_counts = counts[0].isNotNull() & counts[1].isNotNull() & counts[2].isNotNull()
    return (feed.groupBy("source_file").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("number").alias("station_count"),
        F.count_if(~number_ok).alias("unreadable_lines"),
        F.count_if(number_ok & ~form_ok).alias("bad_last_update"),
        F.count_if(form_ok & (times.feed_offset("last_update") != times.WINTER_OFFSET))
        .alias("summer_offset"),
        F.count_if(all_counts & (counts[0] + counts[1] != counts[2])).alias("count_mismatch"),
    ))

