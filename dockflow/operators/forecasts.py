"""Forecasts of bike counts, their errors on readings kept from training, and a
model that is refitted day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dockflow.functions import times
from dockflow.operators import features, regression
from dockflow.schemas import FEATURE_LABEL, FEATURE_PREDICTORS

#: How far ahead the label of the forecasting model lies, in seconds.
AHEAD = features.OFFSETS_FORECAST[FEATURE_LABEL]
#: Offsets of its predictors, all in the past.
PAST = {name: offset for name, offset in features.OFFSETS_FORECAST.items() if name != FEATURE_LABEL}


def readings_with_past(series: DataFrame) -> DataFrame:
    """Readings that have a count at every past offset, with their time ``ts``; the label
    is null where it isn't known."""
    table = features.offset_table(series, features.OFFSETS_FORECAST, keep_ts=True, complete=False)
    return regression.complete_rows(table, ["bikes", *PAST])


def latest_readings(readings: DataFrame) -> DataFrame:
    """For each station, the newest of its ``readings_with_past``."""
    newest = F.max(F.struct("ts", "bikes", *PAST)).alias("newest")
    return readings.groupBy("number").agg(newest).select("number", "newest.*")


def forecast_value(fit: regression.LinearFit) -> Column:
    """The model's value for a row's readings; null if the model is undefined."""
    value = regression.fitted_expr(fit)
    return F.when(~F.isnan(value), value)


def forecasts(readings: DataFrame, fit: regression.LinearFit) -> DataFrame:
    """What the model expects after each of ``readings``, neither rounded nor clipped."""
    return readings.select("number", times.from_epoch("ts").alias("observed_at"),
                           times.from_epoch(F.col("ts") + AHEAD).alias("forecast_for"), "bikes",
                           forecast_value(fit).alias("forecast"))


def split_at(table: DataFrame, cut: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose label was known by the instant ``cut``, and rows observed from then on.
    Rows between the two, whose labels lie across the cut, are in neither."""
    return table.where(F.col("ts") + AHEAD <= cut), table.where(F.col("ts") >= cut)


def errors_by_hour(table: DataFrame, fit: regression.LinearFit, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """Errors of the model by hour of day, beside those of assuming no change."""
    label = F.col(FEATURE_LABEL)
    rows = table.select(times.hour_of_day(times.from_epoch("ts"), tz).alias("hour"),
                        (forecast_value(fit) - label).alias("error"), (F.col("bikes") - label).alias("change"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("change")).alias("naive_mae"),
        F.sqrt(F.avg(F.col("change") * F.col("change"))).alias("naive_rmse"))


def daily_products(table: DataFrame) -> DataFrame:
    """One summary row for each UTC day on which labels became known. A model of any
    run of days comes from these rows alone."""
    names = [*FEATURE_PREDICTORS, FEATURE_LABEL]
    day = F.to_date(times.from_epoch(F.col("ts") + AHEAD)).alias("day")
    return regression.complete_rows(table).groupBy(day).agg(*regression.product_columns(names))


def coefficients_by_day(spark: SparkSession, summaries: DataFrame) -> DataFrame:
    """The full model after each day, fitted on that day and all earlier ones.

    The summaries, a few dozen numbers for each day, are merged on the Spark driver."""
    names, rows, total = [*FEATURE_PREDICTORS, FEATURE_LABEL], [], None
    for row in summaries.orderBy("day").collect():
        today = regression.products_of(row, names)
        total = regression.merged(total, today) if total else today
        estimates = [None] * len(names)
        if regression.determined(total):
            fit = regression.solve(total, FEATURE_PREDICTORS)
            estimates = [float(x) for x in (fit.intercept, *fit.coefficients)]
        rows += [(row["day"], term, total.n, x)
                 for term, x in zip([regression.INTERCEPT, *FEATURE_PREDICTORS], estimates)]
    return spark.createDataFrame(rows, "day date, term string, n bigint, estimate double")
