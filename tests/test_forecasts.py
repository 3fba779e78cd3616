"""Forecasts, backtests and daily refits against NumPy on a small history with gaps."""

import datetime as dt
import random

import numpy as np
import pytest

from dockflow import schemas
from dockflow.operators import forecasts
from dockflow.plans import forecasting

START = dt.datetime(2024, 3, 29)
EPOCH = 1711670400  # START in epoch seconds
OFFSETS = {"mm30": 1800, "hm1": 3600, "hm24": 86400, "hm25": 90000}


@pytest.fixture(scope="module")
def counts():
    """Bikes by station and time: four days in steps of 15 minutes, with gaps."""
    maker, found = random.Random(5), {}
    for number in (3, 8, 21):
        bikes = 10
        for k in range(4 * 96):
            bikes = max(0, min(20, bikes + maker.choice([-2, -1, 0, 0, 1, 2])))
            if maker.random() > 0.02:
                found[number, EPOCH + 900 * k] = bikes if maker.random() > 0.01 else None
    return found


@pytest.fixture(scope="module")
def folder(spark, counts, tmp_path_factory):
    rows = [(n, None, "OPEN", 20, None if b is None else 20 - b, b, None, START + dt.timedelta(seconds=t - EPOCH))
            for (n, t), b in counts.items()]
    path = str(tmp_path_factory.mktemp("forecast"))
    spark.createDataFrame(rows + rows[:40], schemas.HISTORY).write.parquet(f"{path}/dock_history.parquet")
    return path


def readings(counts, label=True):
    """Complete rows as (ts, number, label, predictors in order)."""
    out = []
    for (number, t), bikes in counts.items():
        past = [counts.get((number, t - s)) for s in OFFSETS.values()]
        ahead = counts.get((number, t + 900)) if label else 0
        if None not in (bikes, ahead, *past):
            out.append((t, number, ahead, [bikes, number, *past]))
    return out


def least_squares(rows, columns):
    x = np.array([[1, *(r[3][c] for c in columns)] for r in rows], float)
    y = np.array([r[2] for r in rows], float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    return beta, len(y) * np.log(((y - x @ beta) ** 2).sum() / len(y)) + 2 * (len(columns) + 1)


def stepwise(rows):
    """Columns and coefficients at the end of a search in both directions by AIC."""
    now = list(range(6))
    while True:
        tried = [sorted(set(now) ^ {c}) for c in range(6)]
        best = min(tried, key=lambda columns: least_squares(rows, columns)[1])
        if least_squares(rows, best)[1] >= least_squares(rows, now)[1]:
            return now, least_squares(rows, now)[0]
        now = best


def value(model, row):
    return model[1][0] + sum(b * row[3][c] for b, c in zip(model[1][1:], model[0]))


def test_forecast_of_each_station(spark, folder, counts):
    model = stepwise(readings(counts))
    newest = {r[1]: r for r in sorted(readings(counts, label=False))}
    found = {r.number: r for r in forecasting.forecast_station_bikes(spark, folder).collect()}
    assert found.keys() == newest.keys()
    for number, row in newest.items():
        observed = START + dt.timedelta(seconds=row[0] - EPOCH)
        assert (found[number].observed_at, found[number].forecast_for) == (observed, observed + dt.timedelta(minutes=15))
        assert found[number].bikes == row[3][0] and found[number].forecast == pytest.approx(value(model, row))


def test_backtest_learns_nothing_after_the_cut(spark, folder, counts):
    cut = START + dt.timedelta(days=3, hours=2)
    at = EPOCH + 3 * 86400 + 7200
    model = stepwise([r for r in readings(counts) if r[0] + 900 <= at])
    hours = {}
    for r in readings(counts):
        if r[0] >= at:
            local = (START + dt.timedelta(seconds=r[0] - EPOCH, hours=2)).hour  # summer time since March 31
            hours.setdefault(local, []).append((value(model, r) - r[2], r[3][0] - r[2]))
    found = {r.hour: r for r in forecasting.backtest_forecast(spark, folder, cut=cut).collect()}
    assert found.keys() == hours.keys()
    for hour, errors in hours.items():
        error, change = np.array(errors, float).T
        row = found[hour]
        assert row.n == len(errors)
        assert (row.mae, row.rmse, row.naive_mae, row.naive_rmse) == pytest.approx(
            (abs(error).mean(), (error ** 2).mean() ** 0.5, abs(change).mean(), (change ** 2).mean() ** 0.5))


def test_daily_refits_equal_full_fits(spark, folder, counts, scratch):
    first = forecasting.refit_forecast_model_daily(spark, folder, store_root=scratch).collect()
    again = forecasting.refit_forecast_model_daily(spark, folder, store_root=scratch).collect()
    for rows in (first, again):
        by_day = {}
        for r in rows:
            by_day.setdefault(r.day, []).append(r)
        for day, terms in by_day.items():
            end = EPOCH + ((day - START.date()).days + 1) * 86400
            used = [r for r in readings(counts) if r[0] + 900 < end]
            assert [t.term for t in terms] == ["(Intercept)", *schemas.FEATURE_PREDICTORS]
            assert {t.n for t in terms} == {len(used)}
            assert [t.estimate for t in terms] == pytest.approx(list(least_squares(used, range(6))[0]), abs=1e-6)
        assert len(by_day) == 3


def test_undetermined_days_have_no_estimates(spark, counts, scratch):
    rows = [(3, None, "OPEN", 20, 5, b, None, START + dt.timedelta(seconds=t - EPOCH)) for (n, t), b in counts.items() if n == 3]
    spark.createDataFrame(rows, schemas.HISTORY).write.parquet(f"{scratch}/dock_history.parquet")
    found = forecasting.refit_forecast_model_daily(spark, scratch).collect()
    assert found and all(r.estimate is None for r in found)  # one station: its number can't have a slope


def test_no_history(spark, scratch):
    spark.createDataFrame([], schemas.HISTORY).write.parquet(f"{scratch}/dock_history.parquet")
    for job in (forecasting.forecast_station_bikes, forecasting.backtest_forecast, forecasting.refit_forecast_model_daily):
        assert job(spark, scratch).count() == 0


def test_newest_reading_has_no_label_yet(spark):
    series = spark.createDataFrame([(900 * i, 7, float(i)) for i in range(102)], "ts bigint, number bigint, bikes double")
    readings = forecasts.readings_with_past(series)
    assert sorted((r.ts // 900, r.mp15) for r in readings.collect()) == [(100, 101.0), (101, None)]
    assert [(r.ts // 900, r.bikes, r.hm25) for r in forecasts.latest_readings(readings).collect()] == [(101, 101.0, 1.0)]
