"""Jobs for riders and planners: where bikes and docks run short, and where to go then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow.functions import times
from dockflow.operators import availability, clusters, neighbours, rollups, stations
from dockflow.session import use_utc
from dockflow.sources import interchange, tables
from dockflow.sources.store import TableStore

#: Stations suggested to riders who find theirs without bikes.
SUGGESTED = 3


def _station_list(feed: DataFrame) -> DataFrame:
    """Each station as its latest poll lists it."""
    return stations.clean_stations(stations.latest_station_rows(feed))


def nearest_stations_with_bikes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The three nearest other stations with a bike to take now, for every station."""
    use_utc(spark)
    store = TableStore.for_job(spark, "nearest_stations_with_bikes", store_root)
    feed = tables.read_feed_landed(spark, data_dir)
    store.replace("stations", neighbours.located(_station_list(feed)))
    listed = store.read("stations")
    stocked = (stations.latest_poll(feed).where("status = 'OPEN' and available_bikes > 0")
               .select(F.col("number").cast("long").alias("number")).distinct())
    found = neighbours.nearest(listed, listed.join(stocked, "number"), SUGGESTED, store)
    names = listed.select(F.col("number").alias("neighbour"), F.col("name").alias("neighbour_name"))
    return found.join(names, "neighbour").select("number", "rank", "neighbour", "neighbour_name", "distance_m")


def walk_to_next_bike_or_dock(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """How far it is, over all history, to the next bike or dock when a station has none."""
    use_utc(spark)
    store = TableStore.for_job(spark, "walk_to_next_bike_or_dock", store_root)
    listed = neighbours.located(_station_list(tables.read_feed_landed(spark, data_dir)))
    return availability.walks_when_unserved(tables.read_history(spark, data_dir), listed, store)


def station_shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which an open station had no bike or no free dock."""
    use_utc(spark)
    return availability.shortage_spells(tables.read_history(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str, k: int = 5, tz: str = times.LOCAL_ZONE,
                           store_root: str | None = None) -> DataFrame:
    """Stations grouped by how their fill changes over the day."""
    use_utc(spark)
    store = TableStore.for_job(spark, "station_usage_clusters", store_root)
    profile = rollups.station_hour_profile(tables.read_history(spark, data_dir), tz)
    store.replace("fill_curves", clusters.fill_curves(profile))
    return clusters.usage_clusters(store.read("fill_curves"), k)


def zone_fill_by_hour(spark: SparkSession, data_dir: str, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """How full each postal zone is through the day."""
    use_utc(spark)
    return availability.zone_fill(rollups.station_hour_profile(tables.read_history(spark, data_dir), tz),
                                  _station_list(tables.read_feed_landed(spark, data_dir)))


def daily_station_flows(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Bikes taken and returned per station and day, from the exported series' CSV files.

    The series is also offered to SQL as ``minute_series``."""
    use_utc(spark)
    store = TableStore.for_job(spark, "daily_station_flows", store_root)
    path = interchange.write_series_csv(tables.read_series(spark, data_dir), store.version_path("minute_series_csv"))
    series = interchange.read_series_csv(spark, path)
    series.createOrReplaceTempView("minute_series")
    return availability.daily_flows(spark.table("minute_series"))
