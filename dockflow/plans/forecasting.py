"""Jobs that apply the forecasting model, judge it and keep it up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow.functions import times
from dockflow.operators import chances, features, forecasts, regression
from dockflow.session import use_utc
from dockflow.sources import tables
from dockflow.sources.store import TableStore


def _timed_features(store: TableStore, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored minute series of ``history``, and its stored forecast features with their
    time ``ts``: readings with all past counts, the label null where it isn't known yet."""
    store.replace("minute_series", features.minute_series(history))
    series = store.read("minute_series")
    store.replace("forecast_features", forecasts.readings_with_past(series))
    return series, store.read("forecast_features")


def forecast_station_bikes(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Train on the history and forecast each station 15 minutes past its latest reading."""
    use_utc(spark)
    store = TableStore.for_job(spark, "forecast_station_bikes", store_root)
    _series, table = _timed_features(store, tables.read_history(spark, data_dir))
    fit, _path, _rows = regression.selected_fit(table)
    return forecasts.forecasts(forecasts.latest_readings(table), fit)


def backtest_forecast(spark: SparkSession, data_dir: str, cut=None, store_root: str | None = None) -> DataFrame:
    """Train on labels known by ``cut`` and judge the forecasts made from then on, by hour
    of day. By default the cut lies a day before the latest reading."""
    use_utc(spark)
    store = TableStore.for_job(spark, "backtest_forecast", store_root)
    series, table = _timed_features(store, tables.read_history(spark, data_dir))
    at = (F.max("ts") - 86400) if cut is None else F.max(F.unix_seconds(times.instant(cut)))
    past, ahead = forecasts.split_at(table, series.agg(at).first()[0] or 0)
    fit, _path, _rows = regression.selected_fit(past)
    return forecasts.errors_by_hour(regression.complete_rows(ahead), fit)


def predict_empty_stations(spark: SparkSession, data_dir: str, cut: int | None = None,
                           store_root: str | None = None) -> DataFrame:
    """The chance that a station has no bike 15 minutes after each reading from ``cut`` on,
    in epoch seconds; by default a day before the latest reading."""
    use_utc(spark)
    store = TableStore.for_job(spark, "predict_empty_stations", store_root)
    store.replace("minute_series", features.minute_series(tables.read_history(spark, data_dir)))
    series = store.read("minute_series")
    if cut is None:
        cut = (series.agg(F.max("ts")).first()[0] or 0) - 86400
    store.replace("readings", chances.readings_with_outcome(series))
    return chances.empty_chances(store.read("readings"), cut)


def refit_forecast_model_daily(spark: SparkSession, data_dir: str, since: dt.date | None = None,
                               store_root: str | None = None) -> DataFrame:
    """Coefficients of the forecasting model after each day.

    Every day's feature rows are summarised once and stored. A run with a persistent
    store summarises the days from ``since`` on, by default from the last one it has,
    and reads only the history that these need; give an earlier day if polls of it
    arrived late."""
    use_utc(spark)
    store = TableStore.for_job(spark, "refit_forecast_model_daily", store_root)
    history, known = tables.read_history(spark, data_dir), store.read("daily_products")
    if known is not None:
        since = since or known.agg(F.max("day")).first()[0]
    if known is not None and since is not None:
        start = times.instant(dt.datetime.combine(since, dt.time())) - times.seconds(
            forecasts.AHEAD - min(forecasts.PAST.values()) + 60)
        history = history.where(F.col("datetime") >= start)
    _series, table = _timed_features(store, history)
    fresh = forecasts.daily_products(table)
    if known is not None and since is not None:
        fresh = fresh.where(F.col("day") >= since).unionByName(known.where(F.col("day") < since))
    store.replace("daily_products", fresh)
    return forecasts.coefficients_by_day(spark, store.read("daily_products"))
