"""DuckDB SQL stating what the rollup, ingestion and dashboard jobs return.

Queries run over views named after the tables, in a UTC session, with the
default parameters (``now`` = latest poll, station 901, hour 8).
"""

from dockflow.plans.stations_sql import STATION_LIST_CTE

#: Feed lines as history rows (any offset accepted).
FEED_AS_HISTORY = r"""
SELECT CAST(number AS BIGINT) AS number, bonus, status, bike_stands, available_bike_stands,
  available_bikes,
  CASE WHEN regexp_matches(last_update, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$')
       THEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S%z') END AS last_update,
  fetched_at AS datetime
FROM feed_landed"""

INGESTED_SNAPSHOTS_SQL = FEED_AS_HISTORY

WINTER_OFFSET_SNAPSHOTS_SQL = FEED_AS_HISTORY.replace(
    "[+-][0-9]{2}:[0-9]{2}$')", r"\+01:00$')")

FEED_QUALITY_SQL = r"""
SELECT source_file, min(fetched_at) AS fetched_at, count(*) AS line_count,
  count(DISTINCT number) AS station_count,
  count(*) FILTER (WHERE number IS NULL) AS unreadable_lines,
  count(*) FILTER (WHERE number IS NOT NULL AND NOT coalesce(regexp_matches(last_update,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$'), false)) AS bad_last_update,
  count(*) FILTER (WHERE regexp_matches(last_update,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$')
    AND right(last_update, 6) <> '+01:00') AS summer_offset,
  count(*) FILTER (WHERE available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
    AND bike_stands IS NOT NULL AND available_bikes + available_bike_stands <> bike_stands) AS count_mismatch
FROM feed_landed GROUP BY source_file"""

HISTORY_EXPORT_SQL = """
SELECT number, bonus, status, bike_stands, available_bike_stands, available_bikes, last_update, datetime
FROM dock_history"""

NETWORK_TOTALS_SQL = """
SELECT datetime, CAST(sum(available_bike_stands) AS BIGINT) AS available_stands
FROM dock_history
WHERE datetime > (SELECT max(datetime) FROM dock_history) - INTERVAL 72 HOUR
GROUP BY datetime"""

HOURLY_MEANS_SQL = """
SELECT strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%dT%H') AS hour_key, avg(available_bike_stands) AS mean_free_stands
FROM dock_history
WHERE datetime > (SELECT max(datetime) FROM dock_history) - INTERVAL 720 HOUR
GROUP BY 1"""

STATION_PROFILE_SQL = """
SELECT CAST(number AS BIGINT) AS number,
  CAST(hour(datetime AT TIME ZONE 'Europe/Paris') AS INTEGER) AS hour,
  avg(available_bikes) AS bikes, avg(bike_stands) AS stands
FROM dock_history GROUP BY 1, 2"""

STATION_PROFILE_UTC_SQL = STATION_PROFILE_SQL.replace("'Europe/Paris'", "'UTC'")

FLAT_PROFILE_SQL = """
SELECT CAST(_id.number AS BIGINT) AS number, CAST(_id.hour AS INTEGER) AS hour,
  value.valeur AS bikes, value.stands AS stands
FROM profile_docs"""

_FILL = """
SELECT s.number, s.name, s.lat, s.long, p.hour,
  CASE WHEN p.stands <> 0 THEN p.bikes * 100 / p.stands END AS prc_full,
  CASE WHEN p.stands <> 0 THEN p.bikes * 100 / p.stands END / 7 AS radius
FROM cleaned s JOIN profile p ON s.number = p.number
WHERE p.hour = 8"""

FILL_MAP_FROM_DOCUMENTS_SQL = (STATION_LIST_CTE + ", profile AS (" + FLAT_PROFILE_SQL + ")" + _FILL)

FILL_MAP_FROM_HISTORY_SQL = (STATION_LIST_CTE + ", profile AS (" + STATION_PROFILE_SQL + ")" + _FILL)

ENRICHED_PROFILE_SQL = (STATION_LIST_CTE + ", profile AS (" + FLAT_PROFILE_SQL + ")" + """
SELECT s.*, p.hour, p.bikes, p.stands,
  CASE WHEN p.stands <> 0 THEN p.bikes * 100 / p.stands END AS prc_full
FROM cleaned s JOIN profile p ON s.number = p.number""")

STATION_HISTORY_SQL = """
SELECT date_trunc('second', datetime) AS date, bike_stands, available_bike_stands, available_bikes
FROM dock_history
WHERE number = 901 AND datetime >= (SELECT max(datetime) FROM dock_history) - INTERVAL 24 HOUR"""

STATION_DAY_HISTORY_SQL = """
WITH h AS (""" + STATION_HISTORY_SQL + """),
long AS (
  SELECT date, 1 AS pos, 'Emplacements' AS variable, bike_stands AS value FROM h
  UNION ALL SELECT date, 2, 'Places libres', available_bike_stands FROM h
  UNION ALL SELECT date, 3, 'Vélos', available_bikes FROM h)
SELECT date, variable, value, strftime(date AT TIME ZONE 'Europe/Paris', '%H:%M') AS heure,
  count(*) OVER () - row_number() OVER (ORDER BY pos, date, value NULLS FIRST) AS numrow
FROM long"""

STATION_WEEK_SQL = STATION_DAY_HISTORY_SQL.replace("INTERVAL 24 HOUR", "INTERVAL 168 HOUR")

HISTORY_BOUNDS_SQL = """
WITH h AS (""" + STATION_HISTORY_SQL + """),
v AS (SELECT bike_stands AS value FROM h UNION ALL SELECT available_bike_stands FROM h
      UNION ALL SELECT available_bikes FROM h)
SELECT CAST(min(value) AS DOUBLE) - 1 AS lower, CAST(max(value) AS DOUBLE) + 1 AS upper FROM v"""

NETWORK_CHART_SQL = """
WITH t AS (""" + NETWORK_TOTALS_SQL + """)
SELECT datetime, available_stands,
  strftime(datetime AT TIME ZONE 'Europe/Paris', '%A %d %H:%M') AS heure,
  row_number() OVER (ORDER BY datetime) AS numrow
FROM t"""

NETWORK_BOUNDS_SQL = """
WITH t AS (""" + NETWORK_TOTALS_SQL + """)
SELECT CAST(min(available_stands) AS DOUBLE) - max(available_stands) / 99.0 AS lower,
  CAST(max(available_stands) AS DOUBLE) + max(available_stands) / 99.0 AS upper FROM t"""

HOURLY_ESTIMATE_SQL = (STATION_LIST_CTE + ", hourly AS (" + HOURLY_MEANS_SQL + """)
SELECT hour_key, substr(hour_key, 1, 10) AS day,
  mean_free_stands * (SELECT count(*) FROM cleaned) AS estimate,
  row_number() OVER (ORDER BY substr(hour_key, 1, 10), hour_key) AS row_index
FROM hourly""")

ESTIMATE_BOUNDS_SQL = ("WITH e AS (" + HOURLY_ESTIMATE_SQL + """)
SELECT min(estimate) - max(estimate) / 20 AS lower, max(estimate) + max(estimate) / 20 AS upper FROM e""")

_GROWN_HISTORY = ("grown AS (SELECT * FROM dock_history UNION ALL " + FEED_AS_HISTORY + ")")

GROWN_NETWORK_TOTALS_SQL = ("WITH " + _GROWN_HISTORY + """
SELECT datetime, CAST(sum(available_bike_stands) AS BIGINT) AS available_stands
FROM grown WHERE datetime > (SELECT max(datetime) FROM grown) - INTERVAL 72 HOUR
GROUP BY datetime""")

GROWN_FILL_MAP_SQL = (STATION_LIST_CTE + ", " + _GROWN_HISTORY + ", profile AS ("
                      + STATION_PROFILE_SQL.replace("FROM dock_history", "FROM grown") + ")" + _FILL)

CONDENSED_HISTORY_SQL = """
SELECT number, CAST(date_trunc('hour', datetime) AS TIMESTAMP) AS hour_start, count(*) AS readings,
  CAST(coalesce(sum(available_bikes), 0) AS BIGINT) AS bikes_sum, count(available_bikes) AS bikes_count,
  CAST(coalesce(sum(available_bike_stands), 0) AS BIGINT) AS free_sum, count(available_bike_stands) AS free_count,
  CAST(coalesce(sum(bike_stands), 0) AS BIGINT) AS docks_sum, count(bike_stands) AS docks_count
FROM dock_history WHERE datetime <= (SELECT max(datetime) FROM dock_history) - INTERVAL 72 HOUR
GROUP BY number, hour_start"""
