"""Streaming jobs, run here until everything available has been processed.

In production the same queries run continuously with their refresh
triggers (one minute for ingestion, ten minutes for the network totals,
one hour for the hourly means and the profile); ``available_now`` drains
what has landed and stops, which is how a scheduled incremental run or a
catch-up after downtime uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow import schemas
from dockflow.functions import times
from dockflow.session import use_utc
from dockflow.sources import tables
from dockflow.sources.store import TableStore
from dockflow.streaming import forecast_errors, ingest
from dockflow.streaming import rollups as stream_rollups


#: Files per micro-batch when draining what has landed; None lets one batch
#: take everything available, which is how a catch-up run is cheapest.
FILES_PER_TRIGGER = None


def stream_snapshot_ingest(spark: SparkSession, data_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Landed feed files streamed into the history; the history read back."""
    use_utc(spark)
    store = TableStore.for_job(spark, "stream_snapshot_ingest", store_root)
    folder, pattern = tables.stream_location(spark, data_dir, "feed_landed")
    lines = ingest.landed_table_stream(spark, folder, pattern, files_per_trigger=FILES_PER_TRIGGER)
    query = ingest.start_snapshot_ingest(lines, store.table_path("history"),
                                         f"{store.root}/_checkpoints/history", available_now=True)
    query.awaitTermination()
    return store.read_appended("history").select(*schemas.HISTORY_COLUMNS)


def _poll_stats(spark: SparkSession, data_dir: str, job: str, trigger: str,
                store_root: str | None) -> TableStore:
    store = TableStore.for_job(spark, job, store_root)
    folder, pattern = tables.stream_location(spark, data_dir, "dock_history")
    history = stream_rollups.history_stream(spark, folder, pattern, files_per_trigger=FILES_PER_TRIGGER)
    query = stream_rollups.start_poll_stats(history, store, f"{store.root}/_checkpoints/poll_stats",
                                            available_now=True, trigger=trigger)
    query.awaitTermination()
    return store


def stream_network_totals(spark: SparkSession, data_dir: str, now=None,
                          store_root: str | None = None) -> DataFrame:
    """Network totals kept current from the history stream."""
    use_utc(spark)
    store = _poll_stats(spark, data_dir, "stream_network_totals", stream_rollups.NETWORK_TRIGGER, store_root)
    return stream_rollups.read_network_totals(store, now)


def stream_hourly_means(spark: SparkSession, data_dir: str, now=None,
                        store_root: str | None = None) -> DataFrame:
    """Hourly means kept current from the history stream."""
    use_utc(spark)
    store = _poll_stats(spark, data_dir, "stream_hourly_means", stream_rollups.HOURLY_TRIGGER, store_root)
    return stream_rollups.read_hourly_means(store, now)


def stream_station_profile(spark: SparkSession, data_dir: str, tz: str = times.LOCAL_ZONE,
                           store_root: str | None = None) -> DataFrame:
    """Station profile kept current from the history stream."""
    use_utc(spark)
    store = TableStore.for_job(spark, "stream_station_profile", store_root)
    folder, pattern = tables.stream_location(spark, data_dir, "dock_history")
    history = stream_rollups.history_stream(spark, folder, pattern, files_per_trigger=FILES_PER_TRIGGER)
    query = stream_rollups.start_station_profile(history, store, f"{store.root}/_checkpoints/profile",
                                                 tz=tz, available_now=True)
    query.awaitTermination()
    return stream_rollups.read_station_profile(store)


def stream_forecast_errors(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Hourly errors, on the streamed history, of the forecast trained on the exported series."""
    use_utc(spark)
    store = TableStore.for_job(spark, "stream_forecast_errors", store_root)
    forecast = forecast_errors.stored_model(store, tables.read_series(spark, data_dir))
    folder, pattern = tables.stream_location(spark, data_dir, "dock_history")
    arrivals = stream_rollups.history_stream(spark, folder, pattern, files_per_trigger=FILES_PER_TRIGGER)
    forecast_errors.start_forecast_errors(arrivals, tables.read_history(spark, data_dir), forecast, store,
                                          f"{store.root}/_checkpoints/forecast_errors", available_now=True).awaitTermination()
    return forecast_errors.read_forecast_errors(store)
