import datetime as dt

from dockflow import schemas
from dockflow.operators import quality

T = dt.datetime(2024, 4, 1, 10, 0, 4)


def test_stale_stations_and_poll_health(spark):
    q = dt.timedelta(minutes=15)
    rows = [
        # Made-up hub rows: two terminals at the latest poll, one report stale.
        (901, None, "OPEN", 40, 10, 30, T - dt.timedelta(hours=3), T + q),
        (901, None, "OPEN", 40, 12, 28, T + q - dt.timedelta(minutes=2), T + q),
        (5, None, "OPEN", 20, 5, 15, None, T + q),
        (5, None, "OPEN", 20, 5, 15, None, T + q),            # repeated row
        (7, None, "CLOSED", 0, 0, 0, T - dt.timedelta(days=2), T),
        (7, None, "CLOSED", 0, 0, 0, T - dt.timedelta(days=2), T + 3 * q),  # two polls missed
    ]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    stale = {r["number"]: r for r in quality.stale_stations(history).collect()}
    assert stale[901]["report_lag_minutes"] == 2.0 and stale[901]["stale"] is False
    assert stale[5]["stale"] is True and stale[5]["report_lag_minutes"] is None
    assert stale[7]["datetime"] == T + 3 * q and stale[7]["stale"] is True
    polls = {r["datetime"]: r for r in quality.poll_health(history).collect()}
    first, second, third = polls[T], polls[T + q], polls[T + 3 * q]
    assert (second["rows"], second["stations"], second["repeated_rows"]) == (4, 2, 1)
    assert (first["closed_rows"], first["delay_seconds"], first["gap_seconds"]) == (1, 4.0, None)
    assert third["gap_seconds"] == 1800.0


def test_daily_fill_is_a_ratio_of_means(spark):
    # Made-up readings of one station over two UTC days.
    rows = [(3, None, "OPEN", 10, 5, 5, None, T), (3, None, "OPEN", 30, 5, 15, None, T),
            (3, None, "OPEN", 0, 0, 0, None, T + dt.timedelta(days=1))]
    got = {r["day"]: r for r in quality.daily_fill(spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    first, second = got[T.date()], got[(T + dt.timedelta(days=1)).date()]
    assert (first["bikes"], first["stands"], first["readings"], first["prc_full"]) == (10.0, 20.0, 2, 50.0)
    assert second["prc_full"] is None


def test_poll_gap_across_midnight(spark):
    # Made-up polls: the last of one day and the first of the next, one day with no polls between.
    night = dt.datetime(2024, 4, 1, 23, 45, 3)
    polls = [night, night + dt.timedelta(minutes=15), night + dt.timedelta(days=2)]
    rows = [(1, None, "OPEN", 10, 5, 5, None, t) for t in polls]
    got = {r["datetime"]: r["gap_seconds"] for r in quality.poll_health(spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    assert [got[t] for t in polls] == [None, 900.0, 2 * 86400.0 - 900.0]
