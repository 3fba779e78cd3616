"""The chance of an empty station, and errors of a forecast over streamed readings."""

import datetime as dt
import random

import duckdb
import pytest

from dockflow import schemas
from dockflow.operators import chances, features
from dockflow.plans import forecasting, streams, streams_sql
from dockflow.sources.store import TableStore

START = dt.datetime(2024, 3, 29)
EPOCH = 1711670400  # START in epoch seconds


def polls(days, seed, stations=(3, 8, 21)):
    """Made-up counts every 15 minutes, with gaps, nulls and closed stations."""
    maker, rows = random.Random(seed), []
    for number in stations:
        bikes = 3
        for k in range(days * 96):
            bikes = max(0, min(20, bikes + maker.choice([-2, -1, 0, 0, 1, 2])))
            if maker.random() > 0.02:
                shown = bikes if maker.random() > 0.01 else None
                rows.append((number, None, "CLOSED" if maker.random() < 0.01 else "OPEN", 20, 20 - bikes, shown, None,
                             START + dt.timedelta(minutes=15 * k, seconds=2)))
    return rows


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.HISTORY).coalesce(1).write.mode("append").parquet(f"{folder}/dock_history.parquet")


def test_chances_beat_the_share_of_empty_and_stocked_stations(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [r for r in forecasting.predict_empty_stations(spark, folder).collect() if r.came_empty is not None]
    assert all(0 <= r.p_empty <= 1 for r in rows) and sum(r.came_empty for r in rows) >= 300
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    shares = dict(con.sql(f"""
        WITH s AS (SELECT number, CAST(epoch(datetime) AS BIGINT) // 60 * 60 AS ts,
            max_by(available_bikes, (datetime, coalesce(available_bikes, -1))) AS bikes
            FROM '{folder}/dock_history.parquet' WHERE status = 'OPEN' GROUP BY ALL)
        SELECT a.bikes = 0, avg(CAST(b.bikes = 0 AS INT)) FROM s a JOIN s b ON a.number = b.number AND b.ts = a.ts + 900
        WHERE a.bikes IS NOT NULL AND b.bikes IS NOT NULL AND b.ts <= (SELECT max(ts) - 86400 FROM s) GROUP BY ALL""").fetchall())
    score = lambda chance: sum((chance(r) - r.came_empty) ** 2 for r in rows) / len(rows)
    assert score(lambda r: r.p_empty) < score(lambda r: shares[r.bikes == 0])


def test_outcomes_and_no_look_ahead(spark, scratch):
    rows, cut = polls(3, 1), EPOCH + 2 * 86400
    land(spark, f"{scratch}/all", rows + rows[:9])
    counts = {(r[0], r[-1].replace(second=0)): r[5] for r in rows if r[2] == "OPEN"}
    found = {(r.number, r.observed_at): r for r in forecasting.predict_empty_stations(spark, f"{scratch}/all", cut).collect()}
    since = START + dt.timedelta(days=2)
    assert found.keys() == {key for key, bikes in counts.items() if key[1] >= since and bikes is not None}
    for (number, at), row in found.items():
        ahead = counts.get((number, at + dt.timedelta(minutes=15)))
        assert row.bikes == counts[number, at] and row.came_empty == (None if ahead is None else ahead == 0)

    until = since + dt.timedelta(hours=3)
    land(spark, f"{scratch}/cut", [r for r in rows if r[-1] < until])
    for row in forecasting.predict_empty_stations(spark, f"{scratch}/cut", cut).collect():
        assert row.p_empty == pytest.approx(found[row.number, row.observed_at].p_empty, abs=1e-12)


def test_chances_without_any_past(spark):
    none = spark.createDataFrame([], "state int, came_empty boolean")
    assert {r.p_empty for r in chances.chances_by_state(none).collect()} == {0.5}


def test_streamed_errors_equal_the_batch_result_after_restarts_and_late_files(spark, scratch):
    rows = polls(4, 2)
    features.minute_series(spark.createDataFrame(polls(4, 3), schemas.HISTORY)).write.parquet(f"{scratch}/series_export.parquet")
    late = [r for r in rows if 150 <= (r[-1] - START).total_seconds() // 900 < 170]
    batches = [[r for r in rows if r not in late and r[-1] < START + dt.timedelta(days=3)],
               [r for r in rows if r[-1] >= START + dt.timedelta(days=3)] + rows[:30], late]
    for batch in batches:  # each run resumes where the one before it ended
        land(spark, scratch, batch)
        found = streams.stream_forecast_errors(spark, scratch, store_root=f"{scratch}/store").collect()
    model = TableStore(spark, f"{scratch}/store")
    assert len(model.versions("forecast_model")) == 1

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW dock_history AS SELECT * FROM '{scratch}/dock_history.parquet/*.parquet'")
    terms = {r.term: r.estimate for r in model.read("forecast_model").collect()}
    want = {r[0]: r[1:] for r in con.sql(streams_sql.forecast_errors_sql(terms)).fetchall()}
    assert want.keys() == {r.hour_key for r in found} and len(found) == len(want) > 20
    for row in found:
        assert (row.n, row.mae, row.bias, row.naive_mae) == pytest.approx(want[row.hour_key], abs=1e-9)


def test_no_readings(spark, scratch):
    land(spark, scratch, [])
    spark.createDataFrame([], schemas.SERIES).write.parquet(f"{scratch}/series_export.parquet")
    assert forecasting.predict_empty_stations(spark, scratch).isEmpty()
    assert streams.stream_forecast_errors(spark, scratch).isEmpty()
