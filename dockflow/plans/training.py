"""Training jobs: minute series, offset feature tables and the linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow import schemas
from dockflow.operators import features, regression
from dockflow.plans import training_sql
from dockflow.session import use_utc
from dockflow.sources import interchange, tables
from dockflow.sources.store import TableStore


def _series_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(tables.table_path(data_dir, "series_export"))
    return interchange.series_by_position(raw)


def _store_and_export_series(store: TableStore, series: DataFrame) -> DataFrame:
    """Replace the stored series, export it as CSV; return the stored rows."""
    store.replace("minute_series", series)
    stored = store.read("minute_series", schema=schemas.SERIES)
    interchange.write_series_csv(stored, store.version_path("minute_series_csv"))
    return stored


def _features_round_trip(store: TableStore, table: DataFrame, name: str) -> DataFrame:
    """Write the model table as headed CSV parts (a new version) and read
    every part back with the measures as doubles."""
    path = store.replace(name, table, fmt="csv", header=True)
    return interchange.read_features_csv(store.spark, path, table.columns)


def build_minute_series(spark: SparkSession, data_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """One bike count per open station per minute, stored and exported."""
    use_utc(spark)
    store = TableStore.for_job(spark, "build_minute_series", store_root)
    return _store_and_export_series(store, features.minute_series(tables.read_history(spark, data_dir)))


def minute_series_single_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute series where a minute with several readings loses its value."""
    use_utc(spark)
    return features.minute_series_single_reading(tables.read_history(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the exported series."""
    return features.preview(tables.read_series(spark, data_dir))


def offset_reading(spark: SparkSession, data_dir: str, seconds: int = 900) -> DataFrame:
    """Each series row with the same station's reading exactly ``seconds`` earlier."""
    return features.offset_reading(tables.read_series(spark, data_dir), seconds)


def _features_job(spark: SparkSession, data_dir: str, job: str, offsets: dict[str, int],
                  store_root: str | None) -> DataFrame:
    store = TableStore.for_job(spark, job, store_root)
    table = features.training_features(_series_by_position(spark, data_dir), offsets=offsets)
    return _features_round_trip(store, table, "features")


def build_training_features(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The model table with the offsets as originally written."""
    return _features_job(spark, data_dir, "build_training_features", features.OFFSETS_AS_WRITTEN, store_root)


def training_features_forecast(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The model table turned for forecasting: label ahead, predictors past."""
    return _features_job(spark, data_dir, "training_features_forecast", features.OFFSETS_FORECAST, store_root)


def training_features_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table by one SQL statement over the exported series.

    A series with a reading every minute is spread over 15 tasks for each station, the
    other feature jobs spread a busy station over any number."""
    use_utc(spark)
    _series_by_position(spark, data_dir).createOrReplaceTempView("minute_series")
    return spark.sql(training_sql.framed_features_sql(features.OFFSETS_AS_WRITTEN, "minute_series"))


def training_features_all_offsets(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The model table with all nine offsets, in the original direction."""
    return _features_job(spark, data_dir, "training_features_all_offsets",
                         features.OFFSETS_ALL_AS_WRITTEN, store_root)


def _feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model table, every part, measures cast to double."""
    return interchange.cast_features(tables.spread(tables.read_feature_rows(spark, data_dir)),
                                     schemas.FEATURE_COLUMNS)


def fit_full_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full model ``mp15 ~ all six predictors``."""
    fit, _rows = regression.full_fit(_feature_rows(spark, data_dir))
    return regression.coefficient_table(spark, fit)


def fit_stepwise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model the stepwise AIC search visits, from the full model."""
    _fit, path, _rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.stepwise_table(spark, path)


def selected_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the model the stepwise search ends with."""
    fit, _path, _rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.coefficient_table(spark, fit)


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit summary of the selected model, with exact residual quartiles."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.fit_summary(spark, rows, fit)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row diagnostics of the selected model."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.diagnostics(rows, fit)


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact normal Q-Q points of the selected model's standardised residuals."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.qq_points(regression.diagnostics(rows, fit), exact=True)


def approx_residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-Q points from bucketed ranks (rank error at most 0.1 %), no sort."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.qq_points(regression.diagnostics(rows, fit), exact=False)


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual quartiles of the selected model from one approximate pass."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.approx_residual_quartiles(rows, fit)


def extreme_observations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The rows the diagnostic plots label: top |residual|, |std residual|, Cook's."""
    fit, _path, rows = regression.selected_fit(_feature_rows(spark, data_dir))
    return regression.extreme_observations(regression.diagnostics(rows, fit), k)


def _chain(spark: SparkSession, data_dir: str, job: str, offsets: dict[str, int],
           store_root: str | None) -> DataFrame:
    use_utc(spark)
    store = TableStore.for_job(spark, job, store_root)
    series = _store_and_export_series(store, features.minute_series(tables.read_history(spark, data_dir)))
    # The fit reads the CSV parts, which hold every value exactly, so the table is
    # computed once and takes no executor's memory.
    table = _features_round_trip(store, features.training_features(series, offsets=offsets), "features")
    fit, _path, _rows = regression.selected_fit(table)
    return regression.coefficient_table(spark, fit)


def history_to_stepwise_model(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """History -> minute series -> features as written -> stepwise -> coefficients."""
    return _chain(spark, data_dir, "history_to_stepwise_model", features.OFFSETS_AS_WRITTEN, store_root)


def history_to_forecast_model(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """History -> minute series -> forecast features -> stepwise -> coefficients."""
    return _chain(spark, data_dir, "history_to_forecast_model", features.OFFSETS_FORECAST, store_root)


def stepwise_model_forecast_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise forecast model from the exported series."""
    table = features.training_features(tables.read_series(spark, data_dir), "forecast")
    fit, _path, _rows = regression.selected_fit(table)
    return regression.coefficient_table(spark, fit)
