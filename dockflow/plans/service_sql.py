"""SQL stating what the jobs for riders and planners return."""

from dockflow.plans.rollups_sql import STATION_PROFILE_SQL
from dockflow.plans.stations_sql import MERGED_STATION_LIST_SQL

SHORTAGE_SPELLS_SQL = """
WITH polls AS (
  SELECT CAST(number AS BIGINT) AS number, datetime,
    max(available_bikes) FILTER (status = 'OPEN') AS bikes, max(available_bike_stands) FILTER (status = 'OPEN') AS docks
  FROM dock_history GROUP BY ALL),
kinds AS (
  SELECT number, datetime, 'empty' AS kind, coalesce(bikes = 0, false) AS short FROM polls
  UNION ALL SELECT number, datetime, 'full', coalesce(docks = 0, false) FROM polls),
runs AS (
  SELECT *, count(*) FILTER (NOT short) OVER (PARTITION BY number, kind ORDER BY datetime) AS run FROM kinds)
SELECT number, kind, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS polls
FROM runs WHERE short GROUP BY number, kind, run"""

DAILY_FLOWS_SQL = """
WITH readings AS (
  SELECT number, ts, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
    bikes - lag(bikes) OVER (PARTITION BY number ORDER BY ts) AS change
  FROM series_export WHERE isfinite(bikes))
SELECT number, day, count(*) AS readings, coalesce(sum(greatest(-change, 0)), 0) AS taken,
  coalesce(sum(greatest(change, 0)), 0) AS returned,
  make_timestamp(min(ts) * 1000000) AS first_reading, make_timestamp(max(ts) * 1000000) AS last_reading
FROM readings GROUP BY number, day"""

ZONE_FILL_SQL = f"""
WITH profile AS ({STATION_PROFILE_SQL}), listed AS ({MERGED_STATION_LIST_SQL}),
zones AS (
  SELECT code_postal, hour, count(*) AS stations, sum(p.bikes) AS bikes, sum(p.stands) AS stands
  FROM profile p JOIN listed USING (number)
  WHERE p.bikes IS NOT NULL AND p.stands IS NOT NULL GROUP BY code_postal, hour)
SELECT *, CASE WHEN stands <> 0 THEN bikes * 100 / stands END AS prc_full FROM zones"""

NEAREST_WITH_BIKES_SQL = f"""
WITH listed AS (
  SELECT number, name, radians(lat) AS lat, radians(long) AS long FROM ({MERGED_STATION_LIST_SQL})
  WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180),
stocked AS (
  SELECT DISTINCT number FROM feed_landed
  WHERE fetched_at = (SELECT max(fetched_at) FROM feed_landed) AND status = 'OPEN' AND available_bikes > 0),
pairs AS (
  SELECT a.number, b.number AS neighbour, b.name AS neighbour_name,
    CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((a.long - b.long) / 2), 2))))) AS BIGINT) AS distance_m
  FROM listed a JOIN listed b ON a.number <> b.number JOIN stocked s ON s.number = b.number)
SELECT number, CAST(row_number() OVER nearest AS INT) AS rank, neighbour, neighbour_name, distance_m
FROM pairs WINDOW nearest AS (PARTITION BY number ORDER BY distance_m, neighbour) QUALIFY row_number() OVER nearest <= 3"""

WALKS_SQL = f"""
WITH listed AS (
  SELECT number, radians(lat) AS lat, radians(long) AS long FROM ({MERGED_STATION_LIST_SQL})
  WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180),
polls AS (
  SELECT number, datetime, 'bike' AS kind, coalesce(bool_or(status = 'OPEN' AND available_bikes > 0), false) AS serves
  FROM dock_history GROUP BY ALL
  UNION ALL SELECT number, datetime, 'dock', coalesce(bool_or(status = 'OPEN' AND available_bike_stands > 0), false)
  FROM dock_history GROUP BY ALL),
placed AS (SELECT polls.*, lat, long FROM polls JOIN listed USING (number)),
walks AS (
  SELECT a.number, a.kind, a.datetime,
    min(CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((a.long - b.long) / 2), 2))))) AS BIGINT)) AS distance_m
  FROM placed a JOIN placed b ON a.datetime = b.datetime AND a.kind = b.kind AND a.number <> b.number
  WHERE NOT a.serves AND b.serves GROUP BY ALL)
SELECT p.number, p.kind, count(*) AS polls, count(*) FILTER (NOT p.serves) AS unserved,
  avg(distance_m) AS mean_walk_m, max(distance_m) AS longest_walk_m
FROM placed p LEFT JOIN walks w ON w.number = p.number AND w.kind = p.kind AND w.datetime = p.datetime GROUP BY ALL"""
