"""DuckDB SQL stating what the station-list jobs return, for tests.

Each constant is a complete query over tables registered as views under
their own names (``feed_landed``, ...), in a UTC session.
"""

# Cleaning of one feed line into a station row; {source} names the relation.
_CLEANED_STATIONS = r"""
parts AS (
  SELECT *,
    string_split(regexp_replace(name, ' - $', ''), ' - ') AS np,
    string_split(regexp_replace(address, ' - $', ''), ' - ') AS ap,
    string_split(position, ', ') AS pp
  FROM {source}
), tokens AS (
  SELECT number, address, position, contract_name, banking,
    lower(CASE WHEN len(np) > 1 THEN np[2] ELSE np[1] END) AS lname,
    TRY_CAST(pp[1] AS DOUBLE) AS lat,
    TRY_CAST(pp[2] AS DOUBLE) AS long,
    CASE WHEN len(ap) > 1 THEN ap[2] ELSE ap[1] END AS commune
  FROM parts
), chars AS (
  SELECT *, string_split(lname, '') AS ch,
    split_part(commune, ' ', 1) AS head
  FROM tokens
), coded AS (
  SELECT *,
    CASE WHEN regexp_matches(head, '^[0-9]+$') AND TRY_CAST(head AS INTEGER) BETWEEN 75000 AND 100000
         THEN TRY_CAST(head AS INTEGER) END AS code
  FROM chars
), cleaned AS (
  SELECT CAST(number AS BIGINT) AS number,
    CASE WHEN lname IS NULL THEN NULL ELSE array_to_string(list_transform(ch, lambda c, i:
      CASE WHEN regexp_matches(c, '^[\p{L}\p{N}]$')
            AND NOT (i > 1 AND (regexp_matches(ch[i-1], '^[\p{L}\p{N}]$')
                 OR (ch[i-1] = '''' AND i > 2 AND regexp_matches(ch[i-2], '^\p{L}$')
                     AND regexp_matches(c, '^\p{L}$'))))
           THEN upper(c) ELSE c END), '') END AS name,
    address, position, contract_name, banking, lat, long, commune,
    CASE WHEN CAST(substr(CAST(code AS VARCHAR), 1, 2) AS INTEGER) <> 75
         THEN CAST(substr(CAST(code AS VARCHAR), 1, 2) AS INTEGER) ELSE code END AS code_postal,
    CAST(substr(CAST(code AS VARCHAR), 1, 2) AS INTEGER) AS dep
  FROM coded
)"""

#: The station list of the latest landed poll, one row per line (repeats kept).
STATION_LIST_CTE = ("WITH latest AS (SELECT * FROM feed_landed "
                    "WHERE fetched_at = (SELECT max(fetched_at) FROM feed_landed)),"
                    + _CLEANED_STATIONS.replace("{source}", "latest"))

STATION_LIST_SQL = STATION_LIST_CTE + "\nSELECT * FROM cleaned"

#: One row per station from its latest poll, ties broken as documented.
MERGED_STATION_LIST_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY number ORDER BY fetched_at DESC, "
    "name ASC NULLS LAST, address ASC NULLS LAST, position ASC NULLS LAST, "
    "contract_name ASC NULLS LAST, banking ASC NULLS LAST) AS rn "
    "FROM feed_landed WHERE number IS NOT NULL), latest AS (SELECT * FROM ranked WHERE rn = 1),"
    + _CLEANED_STATIONS.replace("{source}", "latest") + "\nSELECT * FROM cleaned")

STATION_NAME_SQL = STATION_LIST_CTE + "\nSELECT name FROM cleaned WHERE number = 901"

STATION_POINTS_SQL = STATION_LIST_CTE + "\nSELECT number, lat, long FROM cleaned"
