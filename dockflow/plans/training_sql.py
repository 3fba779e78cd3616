"""SQL stating what the series and feature-table jobs return."""

from math import gcd

from dockflow.operators.features import (OFFSETS_ALL_AS_WRITTEN, OFFSETS_AS_WRITTEN,
                                         OFFSETS_FORECAST)

MINUTE_SERIES_SQL = """
WITH m AS (
  SELECT epoch_us(datetime) // 60000000 * 60 AS ts, CAST(number AS BIGINT) AS number,
    available_bikes, datetime,
    row_number() OVER (PARTITION BY epoch_us(datetime) // 60000000, number
                       ORDER BY datetime DESC, available_bikes DESC NULLS LAST) AS rn
  FROM dock_history WHERE status = 'OPEN')
SELECT CAST(ts AS BIGINT) AS ts, number, CAST(available_bikes AS DOUBLE) AS bikes FROM m WHERE rn = 1"""

SINGLE_READING_SERIES_SQL = """
SELECT CAST(epoch_us(datetime) // 60000000 * 60 AS BIGINT) AS ts, CAST(number AS BIGINT) AS number,
  CASE WHEN count(*) = 1 THEN CAST(any_value(available_bikes) AS DOUBLE) END AS bikes
FROM dock_history WHERE status = 'OPEN' GROUP BY 1, 2"""

SERIES_PREVIEW_SQL = "SELECT ts, number, bikes FROM series_export ORDER BY ts, number LIMIT 20"


def framed_readings_sql(columns: str, offsets: dict[str, int], series: str = "series_export") -> str:
    """``columns`` of each reading and the same station's readings at ``offsets``, in SQL
    that both Spark and DuckDB run.

    A window frame of a single instant finds the reading at each offset; its row count
    tells a missing reading, which drops the row, from a null one, which stays. Times
    that the offsets can lead to from one another leave the same remainder by their
    greatest common divisor, so a station's series is split by that remainder, too."""
    step = gcd(*offsets.values())
    frames, values, present = [], [], []
    for name, seconds in offsets.items():
        edge = f"{abs(seconds)} {'FOLLOWING' if seconds > 0 else 'PRECEDING'}"
        frames.append(f"at_{name} AS (PARTITION BY number, ts % {step} ORDER BY ts RANGE BETWEEN {edge} AND {edge})")
        values.append(f"max(bikes) OVER at_{name} AS {name}, count(*) OVER at_{name} AS rows_{name}")
        present.append(f"rows_{name} > 0")
    return (f"WITH framed AS (SELECT ts, bikes, number, {', '.join(values)} FROM {series} WINDOW {', '.join(frames)}) "
            f"SELECT {columns}, {', '.join(offsets)} FROM framed WHERE {' AND '.join(present)}")


def framed_features_sql(offsets: dict[str, int], series: str = "series_export") -> str:
    """The model table in SQL."""
    return framed_readings_sql("bikes, number", offsets, series)


OFFSET_READING_SQL = framed_readings_sql("ts, number, bikes", {"offset_bikes": -900})
FEATURES_AS_WRITTEN_SQL = framed_features_sql(OFFSETS_AS_WRITTEN)
FEATURES_FORECAST_SQL = framed_features_sql(OFFSETS_FORECAST)
FEATURES_ALL_OFFSETS_SQL = framed_features_sql(OFFSETS_ALL_AS_WRITTEN)
