"""DuckDB SQL stating what the monitoring jobs return (UTC session)."""

STALE_STATIONS_SQL = """
WITH ranked AS (
  SELECT CAST(number AS BIGINT) AS number, datetime, last_update,
    row_number() OVER (PARTITION BY number ORDER BY datetime DESC, last_update DESC NULLS LAST) AS rn
  FROM dock_history)
SELECT number, datetime, last_update,
  (epoch_us(datetime) - epoch_us(last_update)) / 60000000.0 AS report_lag_minutes,
  coalesce((epoch_us(datetime) - epoch_us(last_update)) / 60000000.0 > 60, true) AS stale
FROM ranked WHERE rn = 1"""

POLL_HEALTH_SQL = """
WITH per_poll AS (
  SELECT datetime, count(*) AS rows, count(DISTINCT number) AS stations,
    count(*) - count(DISTINCT (number, bonus, status, bike_stands, available_bike_stands,
                               available_bikes, last_update, datetime)) AS repeated_rows,
    count(*) FILTER (WHERE status = 'CLOSED') AS closed_rows
  FROM dock_history GROUP BY datetime)
SELECT datetime, rows, stations, repeated_rows, closed_rows,
  (epoch_us(datetime) % 900000000) / 1000000.0 AS delay_seconds,
  (epoch_us(datetime) - epoch_us(lag(datetime) OVER (ORDER BY datetime))) / 1000000.0 AS gap_seconds
FROM per_poll"""

DAILY_FILL_SQL = """
SELECT CAST(number AS BIGINT) AS number, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day,
  avg(available_bikes) AS bikes, avg(bike_stands) AS stands, count(*) AS readings,
  CASE WHEN avg(bike_stands) <> 0 THEN avg(available_bikes) * 100 / avg(bike_stands) END AS prc_full
FROM dock_history GROUP BY 1, 2"""
