"""Refresh jobs: ingestion, station list, rollups and exports.

Each job writes its stored tables to a persistent store when given
``store_root``, else under a fresh run folder of the shared checkpoint root
(``spark.checkpoint.dir``), and returns the stored rows as read back, so the
result's lineage starts at storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow import schemas
from dockflow.functions import times
from dockflow.operators import archive, rollups, snapshots, stations, views
from dockflow.session import use_utc
from dockflow.sources import interchange, tables
from dockflow.sources.store import TableStore
from dockflow.streaming import ingest
from dockflow.streaming import rollups as stream_rollups


def ingest_landed(spark: SparkSession, data_dir: str, store: TableStore,
                  winter_only: bool = False, table: str = "history") -> DataFrame:
    """Append the landed feed lines under ``data_dir`` to ``store[table]``.

    Runs the checkpointed ingestion stream until everything landed is in,
    so re-running it after a stop appends only files not yet ingested.
    """
    folder, pattern = tables.stream_location(spark, data_dir, "feed_landed")
    lines = ingest.landed_table_stream(spark, folder, pattern)
    query = ingest.start_snapshot_ingest(
        lines, store.table_path(table), f"{store.root}/_checkpoints/{table}",
        available_now=True, winter_only=winter_only)
    query.awaitTermination()
    return store.read_appended(table).select(*schemas.HISTORY_COLUMNS)


def ingest_feed_snapshots(spark: SparkSession, data_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Landed feed lines appended to the availability history, read back."""
    use_utc(spark)
    return ingest_landed(spark, data_dir, TableStore.for_job(spark, "ingest_feed_snapshots", store_root))


def ingest_csv_files(spark: SparkSession, landing_dir: str, store_root: str | None = None) -> DataFrame:
    """The city's CSV files under ``landing_dir`` appended to the availability history,
    read back. A rerun with a persistent store appends only files that are new."""
    use_utc(spark)
    store = TableStore.for_job(spark, "ingest_csv_files", store_root)
    ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing_dir), store.table_path("history"),
                                 f"{store.root}/_checkpoints/history", available_now=True).awaitTermination()
    return store.read_appended("history").select(*schemas.HISTORY_COLUMNS)


def ingest_feed_winter_offsets(spark: SparkSession, data_dir: str,
                               store_root: str | None = None) -> DataFrame:
    """The ingestion reading feed times only with the winter offset +01:00."""
    use_utc(spark)
    store = TableStore.for_job(spark, "ingest_feed_winter_offsets", store_root)
    return ingest_landed(spark, data_dir, store, winter_only=True, table="history_winter_offsets")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per landed feed file."""
    use_utc(spark)
    return snapshots.feed_quality(tables.read_feed_landed(spark, data_dir))


def export_history_csv(spark: SparkSession, data_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Export the history as headed CSV and return the files read back."""
    use_utc(spark)
    store = TableStore.for_job(spark, "export_history_csv", store_root)
    path = interchange.write_history_csv(tables.spread(tables.read_history(spark, data_dir)),
                                         store.version_path("history_csv"))
    return interchange.read_history_csv(spark, path)


def archive_history(spark: SparkSession, data_dir: str, now=None, store_root: str | None = None) -> DataFrame:
    """Condense history older than 72 hours into hourly sums per station.

    The store keeps the sums and the younger readings. A rerun with a persistent store
    adds only history files that are new."""
    use_utc(spark)
    store = TableStore.for_job(spark, "archive_history", store_root)
    arrivals = stream_rollups.history_stream(spark, *tables.stream_location(spark, data_dir, "dock_history"))
    (arrivals.writeStream.option("checkpointLocation", f"{store.root}/_checkpoints/archive").trigger(availableNow=True)
     .foreachBatch(lambda batch, batch_id: archive.add_readings(store, batch, batch_id, now)).start().awaitTermination())
    if now is not None:
        archive.condense_again(store, now)
    return archive.read_archive(store)[0]


def refresh_station_list(spark: SparkSession, data_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Rebuild the station list from the latest landed poll and replace it."""
    use_utc(spark)
    store = TableStore.for_job(spark, "refresh_station_list", store_root)
    store.replace("stations", stations.station_list(tables.read_feed_landed(spark, data_dir)))
    return store.read("stations", schema=schemas.STATIONS)


def upsert_station_list(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every landed poll into the stored station list.

    The store keeps each station's winning feed line (``station_winners``)
    as merge state and publishes the cleaned list (``stations``).
    """
    use_utc(spark)
    store = TableStore.for_job(spark, "upsert_station_list", store_root)
    winners = stations.merge_winners(store.read("station_winners"), tables.read_feed_landed(spark, data_dir))
    store.replace("station_winners", winners)
    store.replace("stations", stations.clean_stations(store.read("station_winners")))
    return store.read("stations", schema=schemas.STATIONS)


def refresh_network_totals(spark: SparkSession, data_dir: str, now=None,
                           store_root: str | None = None) -> DataFrame:
    """Recompute the 72-hour network totals and replace the stored rollup."""
    use_utc(spark)
    store = TableStore.for_job(spark, "refresh_network_totals", store_root)
    store.replace("network_totals", rollups.network_free_stands(tables.read_history(spark, data_dir), now))
    return store.read("network_totals")


def refresh_hourly_means(spark: SparkSession, data_dir: str, now=None,
                         store_root: str | None = None) -> DataFrame:
    """Recompute the 30-day hourly means and replace the stored rollup."""
    use_utc(spark)
    store = TableStore.for_job(spark, "refresh_hourly_means", store_root)
    store.replace("hourly_means", rollups.hourly_free_stands(tables.read_history(spark, data_dir), now))
    return store.read("hourly_means")


def refresh_station_profile(spark: SparkSession, data_dir: str, tz: str = times.LOCAL_ZONE,
                            store_root: str | None = None) -> DataFrame:
    """Recompute the station x local-hour profile and replace the stored one."""
    use_utc(spark)
    store = TableStore.for_job(spark, "refresh_station_profile", store_root)
    store.replace("station_profile", rollups.station_hour_profile(tables.read_history(spark, data_dir), tz))
    return store.read("station_profile")


def station_hour_profile_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station profile by UTC hour of day."""
    use_utc(spark)
    return rollups.station_hour_profile(tables.read_history(spark, data_dir), "UTC")


def station_profile_unweighted_reduce(spark: SparkSession, data_dir: str,
                                     tz: str = times.LOCAL_ZONE) -> DataFrame:
    """The profile as a count-less mean reducer computes it (for comparison)."""
    use_utc(spark)
    return rollups.station_profile_unweighted_reduce(tables.read_history(spark, data_dir), tz)


def _grown_history(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    appended = ingest_landed(spark, data_dir, store)
    return tables.read_history(spark, data_dir).unionByName(appended)


def ingest_then_network_totals(spark: SparkSession, data_dir: str,
                               store_root: str | None = None) -> DataFrame:
    """Ingest the landed files, then recompute the 72-hour totals over the
    grown history (now = its latest poll) and replace the stored rollup."""
    use_utc(spark)
    store = TableStore.for_job(spark, "ingest_then_network_totals", store_root)
    history = _grown_history(spark, data_dir, store)
    store.replace("network_totals", rollups.network_free_stands(history))
    return store.read("network_totals")


def ingest_then_fill_map(spark: SparkSession, data_dir: str, hour: int = views.DEFAULT_MAP_HOUR,
                         tz: str = times.LOCAL_ZONE,
                         store_root: str | None = None) -> DataFrame:
    """Ingest, rebuild the station list and the profile, then map the fill rate."""
    use_utc(spark)
    store = TableStore.for_job(spark, "ingest_then_fill_map", store_root)
    history = _grown_history(spark, data_dir, store)
    store.replace("stations", stations.station_list(tables.read_feed_landed(spark, data_dir)))
    store.replace("station_profile", rollups.station_hour_profile(history, tz))
    return views.fill_at_hour(store.read("station_profile"),
                              store.read("stations", schema=schemas.STATIONS), hour)
