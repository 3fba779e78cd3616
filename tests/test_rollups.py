import datetime as dt

import pytest

from dockflow import schemas
from dockflow.operators import features, rollups, views

NOW = dt.datetime(2024, 1, 10, 9, 0, 0)


@pytest.fixture(scope="module")
def history(spark):
    # Made-up readings around the 24 h and 72 h cut-offs of NOW.
    rows = [
        (1, "OPEN", 20, 10, 10, dt.datetime(2024, 1, 7, 9, 0, 0)),
        (1, "OPEN", 20, 12, 8, dt.datetime(2024, 1, 9, 9, 0, 0)),
        (1, "OPEN", 20, 15, 5, dt.datetime(2024, 1, 10, 8, 0, 2)),
        (1, "OPEN", 40, 10, 30, dt.datetime(2024, 1, 10, 8, 0, 40)),
        (2, "OPEN", 30, 0, 30, dt.datetime(2024, 1, 10, 8, 0, 2)),
        (3, "CLOSED", 0, 0, 0, dt.datetime(2024, 1, 10, 8, 0, 2)),
        (9, "OPEN", 10, 7, 3, dt.datetime(2024, 1, 10, 8, 0, 2)),
    ]
    full = [(n, None, s, bs, abs_, ab, None, t) for n, s, bs, abs_, ab, t in rows]
    return spark.createDataFrame(full, schemas.HISTORY)


@pytest.fixture(scope="module")
def station_rows(spark):
    rows = [(n, f"S{n}", None, None, None, None, 48.0, 2.0, None, None, None) for n in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, schemas.STATIONS)


def test_network_totals_exclude_row_exactly_72h_old(history):
    got = rollups.network_free_stands(history, NOW).orderBy("datetime").collect()
    assert [r["available_stands"] for r in got] == [12, 22, 10]


def test_hourly_means_count_closed_stations(history):
    got = rollups.hourly_free_stands(history, NOW).orderBy("hour_key").collect()
    assert [r["mean_free_stands"] for r in got] == pytest.approx([10, 12, 6.4])
    assert got[0]["hour_key"] == "2024-01-07T09"


def test_hourly_estimate_multiplies_by_station_count(history, station_rows):
    got = views.hourly_estimate(rollups.hourly_free_stands(history, NOW), station_rows)
    got = got.orderBy("row_index").collect()
    assert [r["estimate"] for r in got] == pytest.approx([40, 48, 25.6])
    assert [r["day"] for r in got] == ["2024-01-07", "2024-01-09", "2024-01-10"]


def test_station_history_keeps_row_exactly_24h_old(history):
    rows = views.station_history(history, 1, NOW).collect()
    assert len(rows) == 3
    long = views.history_long(views.station_history(history, 1, NOW))
    got = long.orderBy("numrow").collect()
    assert len(got) == 9
    assert [r["numrow"] for r in got] == list(range(9))
    # Highest number goes to the first measure's earliest reading.
    top = got[-1]
    assert (top["variable"], top["date"]) == ("Emplacements", dt.datetime(2024, 1, 9, 9, 0))
    bounds = views.value_bounds(long, "value", pad=1).first()
    assert (bounds["lower"], bounds["upper"]) == (4.0, 41.0)


def test_fill_rate_is_a_ratio_of_means(history, station_rows):
    profile = rollups.station_hour_profile(history, "UTC")
    got = {r["number"]: r for r in views.fill_at_hour(profile, station_rows, 8).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["prc_full"] == pytest.approx(58.333333, rel=1e-6)
    assert got[2]["prc_full"] == pytest.approx(100.0)
    assert got[3]["prc_full"] is None
    assert got[1]["radius"] == pytest.approx(58.333333 / 7, rel=1e-6)


def test_profile_follows_the_clock_change(spark):
    # 2024-03-31 00:30 UTC is 01:30 in Paris, 01:30 UTC is 03:30 (02:xx skipped).
    rows = [(5, None, "OPEN", 10, 5, 5, None, dt.datetime(2024, 3, 31, 0, 30)),
            (5, None, "OPEN", 10, 5, 7, None, dt.datetime(2024, 3, 31, 1, 30))]
    got = rollups.station_hour_profile(spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert sorted(r["hour"] for r in got) == [1, 3]


def test_minute_series_latest_then_largest(spark, history):
    extra = [(1, None, "OPEN", 20, 0, None, None, dt.datetime(2024, 1, 10, 8, 0, 40)),
             (1, None, "OPEN", 20, 0, 30, None, dt.datetime(2024, 1, 10, 8, 0, 40)),
             (1, None, "open", 20, 0, 99, None, dt.datetime(2024, 1, 10, 8, 0, 50))]
    both = history.unionByName(spark.createDataFrame(extra, schemas.HISTORY))
    got = {(r["ts"], r["number"]): r["bikes"] for r in features.minute_series(both).collect()}
    assert len(got) == 5
    assert got[(1704873600, 1)] == 30.0
    single = {(r["ts"], r["number"]): r["bikes"]
              for r in features.minute_series_single_reading(history).collect()}
    assert single[(1704873600, 1)] is None
    assert single[(1704873600, 2)] == 30.0


def test_poll_stats_reaggregate_exactly(history):
    stats = rollups.poll_stats(history)
    a = sorted(map(tuple, rollups.network_totals_from_polls(stats, NOW).collect()))
    b = sorted(map(tuple, rollups.network_free_stands(history, NOW).collect()))
    assert a == b
    a = sorted(map(tuple, rollups.hourly_means_from_polls(stats, NOW).collect()))
    b = sorted(map(tuple, rollups.hourly_free_stands(history, NOW).collect()))
    assert a == b


def test_weekday_labels(spark):
    from pyspark.sql import functions as F

    from dockflow.functions import times
    df = spark.createDataFrame([(dt.datetime(2024, 3, 28, 8, 0),)], "t timestamp")
    row = df.select(times.weekday_clock_label("t").alias("en"),
                    times.weekday_clock_label("t", language="fr").alias("fr"),
                    times.clock_label(F.col("t")).alias("hm")).first()
    assert (row["en"], row["fr"], row["hm"]) == ("Thursday 28 09:00", "jeudi 28 09:00", "09:00")


def test_partitioned_history_gives_the_same_rollups(spark, history, scratch):
    from dockflow.operators.snapshots import with_snapshot_date
    with_snapshot_date(history).write.partitionBy("snapshot_date").parquet(scratch + "/h")
    stored = spark.read.parquet(scratch + "/h")
    for fn in (rollups.network_free_stands, rollups.hourly_free_stands):
        a = sorted(map(tuple, fn(stored).collect()))
        b = sorted(map(tuple, fn(history).collect()))
        assert a == b
    a = sorted(map(tuple, views.station_history(stored, 1).collect()))
    b = sorted(map(tuple, views.station_history(history, 1).collect()))
    assert a == b and len(a) == 3


def test_minute_series_packing_extremes(spark):
    t = dt.datetime(2024, 1, 10, 8, 0, 59, 999999)
    cases = {
        1: [(-5, t), (None, t)],
        2: [(2**31 - 1, t), (-(2**31), t)],
        3: [(-(2**31), t), (None, t)],
        4: [(None, t)],
        5: [(7, t), (3, t.replace(second=0, microsecond=0))],
    }
    rows = [(n, None, "OPEN", 1, 1, b, None, when) for n, rs in cases.items() for b, when in rs]
    got = {r["number"]: r["bikes"] for r in
           features.minute_series(spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    assert got == {1: -5.0, 2: float(2**31 - 1), 3: float(-(2**31)), 4: None, 5: 7.0}


def test_profile_merges_the_repeated_hour_when_clocks_go_back(spark):
    # 2024-10-27: 00:30 and 01:30 UTC are both 02:30 in Paris.
    rows = [(6, None, "OPEN", 10, 5, b, None, dt.datetime(2024, 10, 27, h, 30)) for h, b in ((0, 2), (1, 4))]
    got = rollups.station_hour_profile(spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert [(r["hour"], r["bikes"]) for r in got] == [(2, 3.0)]
