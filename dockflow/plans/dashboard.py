"""Dashboard data sets: the fill map, station panels and network charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow.functions import times
from dockflow.operators import rollups, stations, views
from dockflow.session import use_utc
from dockflow.sources import tables

DEFAULT_STATION = 901
WEEK_HOURS = 7 * 24


def _station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_list(tables.read_feed_landed(spark, data_dir))


def station_fill_map(spark: SparkSession, data_dir: str, hour: int = views.DEFAULT_MAP_HOUR) -> DataFrame:
    """How full each station is on average at ``hour``, from the stored profile."""
    use_utc(spark)
    profile = rollups.flatten_profile(tables.read_profile_docs(spark, data_dir))
    return views.fill_at_hour(profile, _station_list(spark, data_dir), hour)


def fill_at_hour_from_history(spark: SparkSession, data_dir: str, hour: int = views.DEFAULT_MAP_HOUR,
                              tz: str = times.LOCAL_ZONE) -> DataFrame:
    """The fill map computed straight from the history instead of stored documents."""
    use_utc(spark)
    profile = rollups.station_hour_profile(tables.read_history(spark, data_dir), tz)
    return views.fill_at_hour(profile, _station_list(spark, data_dir), hour)


def enriched_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned station joined to its stored hourly profile, with fill rates."""
    use_utc(spark)
    profile = rollups.flatten_profile(tables.read_profile_docs(spark, data_dir))
    return views.enrich_profile(profile, _station_list(spark, data_dir))


def flatten_stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profile documents as plain station/hour rows."""
    return rollups.flatten_profile(tables.read_profile_docs(spark, data_dir))


def station_name_lookup(spark: SparkSession, data_dir: str, number: int = DEFAULT_STATION) -> DataFrame:
    """Display name of a station in the current station list."""
    use_utc(spark)
    return stations.station_name(_station_list(spark, data_dir), number)


def station_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and coordinates of every station in the current list."""
    use_utc(spark)
    return stations.station_points(_station_list(spark, data_dir))


def station_history_24h(spark: SparkSession, data_dir: str, number: int = DEFAULT_STATION,
                        now=None) -> DataFrame:
    """A station's readings over the last 24 hours."""
    use_utc(spark)
    return views.station_history(tables.read_history(spark, data_dir), number, now)


def station_day_history(spark: SparkSession, data_dir: str, number: int = DEFAULT_STATION,
                        now=None) -> DataFrame:
    """A station's last 24 hours in long form, labelled and numbered for the chart."""
    use_utc(spark)
    return (views.history_long(views.station_history(tables.read_history(spark, data_dir), number, now))
            .orderBy(F.col("numrow").desc()))


def station_history_week(spark: SparkSession, data_dir: str, number: int = DEFAULT_STATION,
                         now=None) -> DataFrame:
    """A station's last 7 days in the form of its 24-hour chart."""
    use_utc(spark)
    rows = views.station_history(tables.read_history(spark, data_dir), number, now, hours=WEEK_HOURS)
    return views.history_long(rows).orderBy(F.col("numrow").desc())


def history_value_bounds(spark: SparkSession, data_dir: str, number: int = DEFAULT_STATION,
                         now=None) -> DataFrame:
    """Y-axis range of the station history chart (all measures share it)."""
    use_utc(spark)
    rows = views.station_history(tables.read_history(spark, data_dir), number, now)
    values = rows.unpivot("date", ["bike_stands", "available_bike_stands", "available_bikes"],
                          "variable", "value")
    return views.value_bounds(values, "value", pad=1)


def network_totals_chart(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The 72-hour network free-dock series, labelled and indexed for the chart."""
    use_utc(spark)
    return (views.network_chart(rollups.network_free_stands(tables.read_history(spark, data_dir), now))
            .orderBy("numrow"))


def network_value_bounds(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Y-axis range of the network chart, padded by max/99."""
    use_utc(spark)
    totals = rollups.network_free_stands(tables.read_history(spark, data_dir), now)
    return views.value_bounds(totals, "available_stands", divisor=views.NETWORK_PAD_DIVISOR)


def _hourly_estimate(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    hourly = rollups.hourly_free_stands(tables.read_history(spark, data_dir), now)
    return views.hourly_estimate(hourly, _station_list(spark, data_dir))


def hourly_network_estimate(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Hourly network free docks over 30 days: mean per reading x station count."""
    use_utc(spark)
    return _hourly_estimate(spark, data_dir, now).orderBy("row_index")


def estimate_value_bounds(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Y-axis range of the hourly estimate chart, padded by max/20."""
    use_utc(spark)
    return views.value_bounds(_hourly_estimate(spark, data_dir, now), "estimate",
                              divisor=views.ESTIMATE_PAD_DIVISOR)
