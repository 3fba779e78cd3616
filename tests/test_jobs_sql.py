"""Every job with a SQL statement of its result, compared with DuckDB."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from dockflow.plans import (dashboard, monitoring, monitoring_sql, refresh, rollups_sql, service, service_sql,
                            stations_sql, streams, training, training_sql)

CASES = [
    (dashboard.station_fill_map, rollups_sql.FILL_MAP_FROM_DOCUMENTS_SQL),
    (dashboard.fill_at_hour_from_history, rollups_sql.FILL_MAP_FROM_HISTORY_SQL),
    (dashboard.enriched_station_profile, rollups_sql.ENRICHED_PROFILE_SQL),
    (dashboard.flatten_stored_profile, rollups_sql.FLAT_PROFILE_SQL),
    (dashboard.station_name_lookup, stations_sql.STATION_NAME_SQL),
    (dashboard.station_map_points, stations_sql.STATION_POINTS_SQL),
    (dashboard.station_history_24h, rollups_sql.STATION_HISTORY_SQL),
    (dashboard.station_day_history, rollups_sql.STATION_DAY_HISTORY_SQL),
    (dashboard.history_value_bounds, rollups_sql.HISTORY_BOUNDS_SQL),
    (dashboard.network_totals_chart, rollups_sql.NETWORK_CHART_SQL),
    (dashboard.network_value_bounds, rollups_sql.NETWORK_BOUNDS_SQL),
    (dashboard.hourly_network_estimate, rollups_sql.HOURLY_ESTIMATE_SQL),
    (dashboard.estimate_value_bounds, rollups_sql.ESTIMATE_BOUNDS_SQL),
    (refresh.ingest_feed_snapshots, rollups_sql.INGESTED_SNAPSHOTS_SQL),
    (refresh.ingest_feed_winter_offsets, rollups_sql.WINTER_OFFSET_SNAPSHOTS_SQL),
    (refresh.feed_quality_report, rollups_sql.FEED_QUALITY_SQL),
    (refresh.archive_history, rollups_sql.CONDENSED_HISTORY_SQL),
    (refresh.export_history_csv, rollups_sql.HISTORY_EXPORT_SQL),
    (refresh.refresh_station_list, stations_sql.STATION_LIST_SQL),
    (refresh.upsert_station_list, stations_sql.MERGED_STATION_LIST_SQL),
    (refresh.refresh_network_totals, rollups_sql.NETWORK_TOTALS_SQL),
    (refresh.refresh_hourly_means, rollups_sql.HOURLY_MEANS_SQL),
    (refresh.refresh_station_profile, rollups_sql.STATION_PROFILE_SQL),
    (refresh.station_hour_profile_utc, rollups_sql.STATION_PROFILE_UTC_SQL),
    (refresh.ingest_then_network_totals, rollups_sql.GROWN_NETWORK_TOTALS_SQL),
    (refresh.ingest_then_fill_map, rollups_sql.GROWN_FILL_MAP_SQL),
    (training.build_minute_series, training_sql.MINUTE_SERIES_SQL),
    (training.minute_series_single_readings, training_sql.SINGLE_READING_SERIES_SQL),
    (training.series_preview, training_sql.SERIES_PREVIEW_SQL),
    (training.offset_reading, training_sql.OFFSET_READING_SQL),
    (training.build_training_features, training_sql.FEATURES_AS_WRITTEN_SQL),
    (training.training_features_forecast, training_sql.FEATURES_FORECAST_SQL),
    (training.training_features_all_offsets, training_sql.FEATURES_ALL_OFFSETS_SQL),
    (streams.stream_snapshot_ingest, rollups_sql.INGESTED_SNAPSHOTS_SQL),
    (streams.stream_network_totals, rollups_sql.NETWORK_TOTALS_SQL),
    (streams.stream_hourly_means, rollups_sql.HOURLY_MEANS_SQL),
    (streams.stream_station_profile, rollups_sql.STATION_PROFILE_SQL),
    (monitoring.stale_station_report, monitoring_sql.STALE_STATIONS_SQL),
    (monitoring.poll_completeness_report, monitoring_sql.POLL_HEALTH_SQL),
    (monitoring.station_fill_trend, monitoring_sql.DAILY_FILL_SQL),
    (service.nearest_stations_with_bikes, service_sql.NEAREST_WITH_BIKES_SQL),
    (service.walk_to_next_bike_or_dock, service_sql.WALKS_SQL),
    (service.station_shortage_spells, service_sql.SHORTAGE_SPELLS_SQL),
    (service.zone_fill_by_hour, service_sql.ZONE_FILL_SQL),
    (service.daily_station_flows, service_sql.DAILY_FLOWS_SQL),
    (training.training_features_by_sql, training_sql.FEATURES_AS_WRITTEN_SQL),
]
TABLES = ["dock_history", "feed_landed", "series_export", "feature_rows", "profile_docs"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, duck, job, sql):
    got = job(spark, folder)
    assert bag(got.collect()) == bag(duck.sql(sql).fetchall())
