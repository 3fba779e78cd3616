"""Old history condensed into hourly sums per station.

Sums and counts of whole hours are enough to keep the station profile and the hourly
means exact, so readings past the horizon of the network totals needn't be kept. The
hourly sums and the younger readings that belong together are stored under one version
name. The readings are written last and make both valid, so a run that dies in between
leaves the archive as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dockflow import schemas
from dockflow.functions import times
from dockflow.operators import rollups
from dockflow.sources.store import TableStore

#: Age in seconds from which readings are condensed.
HORIZON = rollups.NETWORK_TOTALS_DAYS * 86400
#: What is summed, and the history column it comes from.
MEASURES = {"bikes": "available_bikes", "free": "available_bike_stands", "docks": "bike_stands"}
COUNTERS = ["readings", *[f"{name}_{part}" for name in MEASURES for part in ("sum", "count")]]


def hourly_sums(history: DataFrame) -> DataFrame:
    """Readings, sums and numbers of values per station and UTC hour. Every row counts."""
    parts = [part for name, column in MEASURES.items()
             for part in (F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(f"{name}_sum"),
                          F.count(column).alias(f"{name}_count"))]
    return (history.groupBy(F.col("number").cast("long").alias("number"), F.date_trunc("hour", "datetime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), *parts))


def merged_sums(sums: DataFrame, more: DataFrame) -> DataFrame:
    """The hourly sums over the readings of both."""
    return (sums.unionByName(more).groupBy("number", "hour_start")
            .agg(*[F.sum(counter).cast("long").alias(counter) for counter in COUNTERS]))


def read_archive(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The stored hourly sums and the younger readings, which share no reading."""
    path = store.current_path("recent_history")
    if path is None:
        empty = store.spark.createDataFrame([], schemas.HISTORY)
        return hourly_sums(empty), empty
    version = path.rsplit("/", 1)[1]
    return store.spark.read.parquet(f"{store.table_path('hourly_sums')}/{version}"), store.spark.read.parquet(path)


def _condense(store: TableStore, sums: DataFrame, history: DataFrame, now, step: str) -> None:
    old = F.col("datetime") <= rollups.resolve_now(history, now, HORIZON)
    recent = f"{store.version_path('recent_history')}-{step}"
    version = recent.rsplit("/", 1)[1]
    merged_sums(sums, hourly_sums(history.where(old))).write.parquet(f"{store.table_path('hourly_sums')}/{version}")
    history.where(~old).write.parquet(recent)


def add_readings(store: TableStore, arrivals: DataFrame, batch_id: int, now=None) -> None:
    """Add a batch of readings to the archive and condense what is past the horizon, late
    readings of condensed hours included. A batch that was added last is not added again."""
    held, step = store.current_path("recent_history"), f"batch{batch_id}"
    if held is None or not held.endswith(f"-{step}"):
        sums, recent = read_archive(store)
        _condense(store, sums, recent.unionByName(arrivals), now, step)


def condense_again(store: TableStore, now) -> None:
    """Condense stored readings that have passed the horizon by ``now``."""
    held = store.current_path("recent_history")
    sums, recent = read_archive(store)
    if held and not recent.where(F.col("datetime") <= rollups.resolve_now(recent, now, HORIZON)).isEmpty():
        _condense(store, sums, recent, now, held.rsplit("-", 1)[1])


def station_hour_profile(sums: DataFrame, recent: DataFrame, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """The station profile over all history, from hourly sums and younger readings. ``tz``
    must be whole hours from UTC."""
    condensed = sums.select("number", times.hour_of_day("hour_start", tz).alias("hour"), "bikes_sum", "bikes_count",
                            F.col("docks_sum").alias("stands_sum"), F.col("docks_count").alias("stands_count"))
    every = condensed.unionByName(rollups.profile_sums(recent, tz))
    return rollups.profile_from_sums(every.groupBy("number", "hour").agg(
        *[F.sum(c).alias(c) for c in every.columns if c not in ("number", "hour")]))


def hourly_free_stands(sums: DataFrame, recent: DataFrame, now=None) -> DataFrame:
    """The trailing hourly means, from hourly sums and younger readings. An hour that the
    trailing window cuts is left out if it is condensed."""
    condensed = sums.select(F.col("hour_start").alias("datetime"), "free_sum", "free_count")
    return rollups.hourly_means_from_polls(condensed.unionByName(rollups.poll_stats(recent)), now)
