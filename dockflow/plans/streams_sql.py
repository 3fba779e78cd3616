"""DuckDB SQL that states what streamed tables hold once every row has arrived."""

from __future__ import annotations


def forecast_errors_sql(terms: dict[str, float]) -> str:
    """Hourly errors of the linear model with these ``terms``, by plain joins."""
    forecast = " + ".join(repr(b) if term == "(Intercept)" else f"{b!r} * {term}" for term, b in terms.items())
    past = {"mm30": 1800, "hm1": 3600, "hm24": 86400, "hm25": 90000}
    joins = " ".join(f"JOIN series {name} ON {name}.number = now.number AND {name}.ts = now.ts - {seconds}"
                     for name, seconds in past.items())
    columns = ", ".join(f"{name}.bikes AS {name}" for name in past)
    complete = " AND ".join(f"{name} IS NOT NULL" for name in ("bikes", "label", *past))
    return f"""
WITH series AS (
  SELECT number, CAST(floor(epoch(datetime) / 60) AS BIGINT) * 60 AS ts,
    CAST(nullif(max_by(coalesce(available_bikes, -1), (datetime, coalesce(available_bikes, -1))), -1) AS DOUBLE) AS bikes
  FROM dock_history WHERE status = 'OPEN' GROUP BY ALL),
timed AS (
  SELECT now.ts, now.number, now.bikes, ahead.bikes AS label, {columns}
  FROM series now JOIN series ahead ON ahead.number = now.number AND ahead.ts = now.ts + 900 {joins})
SELECT strftime(make_timestamp((ts + 900) * 1000000), '%Y-%m-%dT%H') AS hour_key, count(*) AS n,
  avg(abs({forecast} - label)) AS mae, avg({forecast} - label) AS bias, avg(abs(bikes - label)) AS naive_mae
FROM timed WHERE {complete} GROUP BY hour_key"""
