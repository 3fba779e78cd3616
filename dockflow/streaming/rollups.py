"""Streaming rollups: network totals, hourly means and the station profile.

The network totals and the hourly means are both exact re-aggregations of
one per-poll state (sum and count of free docks per poll instant). The stream
keeps that state for all polls, about half a million a year at one poll a
minute, so late readings count however old they are. Each trigger upserts the changed polls into a stored table (a new
version per batch, idempotent when a batch is replayed), and readers
re-aggregate the polls inside their horizon.

The profile keeps one running sum/count per station and local hour (24 rows
per station) and replaces the stored profile with the full result on every
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow import schemas
from dockflow.functions import times
from dockflow.operators import rollups
from dockflow.sources.store import TableStore
from dockflow.streaming.ingest import KEEP_ALL_FILES

NETWORK_TRIGGER = "10 minutes"
HOURLY_TRIGGER = "1 hour"
PROFILE_TRIGGER = "1 hour"


def history_stream(spark: SparkSession, history_dir: str, file_glob: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """History rows as a stream of the files matching ``file_glob`` in
    ``history_dir``, file by file in arrival order."""
    reader = (spark.readStream.schema(schemas.HISTORY)
              .option("pathGlobFilter", file_glob)
              .option("maxFileAge", KEEP_ALL_FILES)
              .option("recursiveFileLookup", True))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(history_dir).select(*schemas.HISTORY_COLUMNS)


def _trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def start_poll_stats(history: DataFrame, store: TableStore, checkpoint: str,
                     table: str = "poll_stats", available_now: bool = False,
                     trigger: str = NETWORK_TRIGGER):
    """Keep per-poll free-dock sums and counts current in ``store[table]``."""
    stats = (history.groupBy("datetime")
             .agg(F.sum("available_bike_stands").cast("long").alias("free_sum"),
                  F.count("available_bike_stands").alias("free_count")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used twice below; the state would be computed each time
        changed = batch.select("datetime", "free_sum", "free_count")
        stored = store.read(table)
        if stored is not None:
            # Changed polls replace their stored rows; a batch replayed after
            # a failure rewrites the same values.
            changed = (stored.join(changed.select("datetime"), "datetime", "left_anti")
                       .unionByName(changed))
        store.replace(table, changed)
        batch.unpersist()

    writer = (stats.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    return _trigger(writer, available_now, trigger).start()


def start_station_profile(history: DataFrame, store: TableStore, checkpoint: str,
                          tz: str = times.LOCAL_ZONE, table: str = "station_profile",
                          available_now: bool = False, trigger: str = PROFILE_TRIGGER):
    """Keep the station profile current; every trigger replaces it whole."""
    sums = rollups.profile_sums(history, tz)

    def replace(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, rollups.profile_from_sums(batch))

    writer = (sums.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    return _trigger(writer, available_now, trigger).start()


POLL_STATS_SCHEMA = "datetime timestamp, free_sum long, free_count long"
PROFILE_SCHEMA = "number long, hour int, bikes double, stands double"


def _read_or_empty(store: TableStore, table: str, schema: str) -> DataFrame:
    """The stored table, or no rows if no micro-batch has run yet."""
    stored = store.read(table)
    return stored if stored is not None else store.spark.createDataFrame([], schema)


def read_network_totals(store: TableStore, now=None, table: str = "poll_stats") -> DataFrame:
    return rollups.network_totals_from_polls(_read_or_empty(store, table, POLL_STATS_SCHEMA), now)


def read_hourly_means(store: TableStore, now=None, table: str = "poll_stats") -> DataFrame:
    return rollups.hourly_means_from_polls(_read_or_empty(store, table, POLL_STATS_SCHEMA), now)


def read_station_profile(store: TableStore, table: str = "station_profile") -> DataFrame:
    return _read_or_empty(store, table, PROFILE_SCHEMA)
