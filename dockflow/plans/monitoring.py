"""Monitoring jobs over the availability history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import quality
from dockflow.session import use_utc
from dockflow.sources import tables


def stale_station_report(spark: SparkSession, data_dir: str,
                         stale_after_minutes: int = quality.STALE_AFTER_MINUTES) -> DataFrame:
    """Stations whose own report lags their latest poll by more than an hour."""
    use_utc(spark)
    return quality.stale_stations(tables.read_history(spark, data_dir), stale_after_minutes)


def poll_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of every poll: coverage, repeats, closures, delay and gaps."""
    use_utc(spark)
    return quality.poll_health(tables.read_history(spark, data_dir))


def station_fill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily fill rate over the history."""
    use_utc(spark)
    return quality.daily_fill(tables.read_history(spark, data_dir))
