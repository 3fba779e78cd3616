"""Hourly errors of a trained forecast, kept current as history rows stream in.

The stream only tells which hours a batch of readings can change. Those hours are then
computed anew from the history, so late readings count, repeated ones change nothing,
and a batch that is replayed after a failure gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dockflow.functions import times
from dockflow.operators import features, forecasts, regression
from dockflow.schemas import FEATURE_LABEL
from dockflow.sources.store import TableStore

TRIGGER = "10 minutes"
ERRORS_SCHEMA = "hour_key string, n long, mae double, bias double, naive_mae double"


def stored_model(store: TableStore, series: DataFrame) -> Column:
    """The forecast of the model in ``store``. It is trained on ``series`` if there is none
    yet, and never changed."""
    if store.read("forecast_model") is None:
        fit, _path, _rows = regression.selected_fit(features.training_features(series, "forecast"))
        store.replace("forecast_model", regression.coefficient_table(store.spark, fit))
    terms = {row["term"]: row["estimate"] for row in store.read("forecast_model").collect()}
    value = F.lit(terms.pop(regression.INTERCEPT))
    for term in sorted(terms):
        value = value + F.col(term) * terms[term]
    return value


def _hour(ts: Column) -> Column:
    return (F.floor(ts / 3600) * 3600).cast("long")


def changed_hours(readings: DataFrame) -> DataFrame:
    """Start of each hour with forecasts that one of ``readings`` can change: as the present
    count, as an earlier one or as the outcome."""
    at = times.minute_epoch("datetime")
    served = [_hour(at - offset + forecasts.AHEAD) for offset in (0, *features.OFFSETS_FORECAST.values())]
    return features.open_only(readings).select(F.explode(F.array(*served)).alias("hour")).distinct()


def hourly_errors(history: DataFrame, forecast: Column) -> DataFrame:
    """Errors by the ``hour`` that is forecast, beside those of assuming no change."""
    table = regression.complete_rows(features.offset_table(features.minute_series(history), features.OFFSETS_FORECAST,
                                                           keep_ts=True, rows=history.count()))
    label = F.col(FEATURE_LABEL)
    return (table.select(_hour(F.col("ts") + forecasts.AHEAD).alias("hour"), (forecast - label).alias("error"),
                         F.abs(F.col("bikes") - label).alias("change"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"),
                                 F.avg("error").alias("bias"), F.avg("change").alias("naive_mae")))


def start_forecast_errors(arrivals: DataFrame, history: DataFrame, forecast: Column, store: TableStore, checkpoint: str,
                          available_now: bool = False, trigger: str = TRIGGER):
    """Keep ``forecast_errors`` in ``store`` current. ``history`` is the table that
    ``arrivals`` streams; each batch reads only the days around its own readings."""
    reach = max(abs(offset) for offset in features.OFFSETS_FORECAST.values()) + forecasts.AHEAD

    def update(batch: DataFrame, batch_id: int) -> None:
        store.replace("changed_hours", changed_hours(batch))
        changed = store.read("changed_hours")
        first, last = changed.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        near = history.where(F.col("datetime").between(F.timestamp_seconds(F.lit(first - reach)),
                                                       F.timestamp_seconds(F.lit(last + 3600))))
        errors = hourly_errors(near, forecast).join(changed, "hour", "left_semi")
        stored = store.read("forecast_errors")
        if stored is not None:
            errors = errors.unionByName(stored.join(changed, "hour", "left_anti"))
        store.replace("forecast_errors", errors)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_forecast_errors(store: TableStore) -> DataFrame:
    """One row per UTC hour: ``hour_key``, ``n``, ``mae``, ``bias`` and ``naive_mae``."""
    stored = store.read("forecast_errors")
    if stored is None:
        return store.spark.createDataFrame([], ERRORS_SCHEMA)
    return stored.select(times.utc_hour_key(times.from_epoch("hour")).alias("hour_key"), "n", "mae", "bias", "naive_mae")
