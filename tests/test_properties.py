"""Results must not depend on how the input happens to be partitioned."""

import datetime as dt
import random

import pytest

from dockflow import schemas
from dockflow.operators import features, quality, rollups, stations, views

BASE = dt.datetime(2024, 3, 30, 0, 0, 3)


@pytest.fixture(scope="module")
def history(spark):
    # Made-up readings with gaps, late polls, missing counts and statuses.
    rng = random.Random(17)
    rows = []
    for i in range(300):
        t = BASE + dt.timedelta(minutes=15 * i, seconds=rng.choice([0, 0, 70]))
        for n in (1, 2, 3, 901):
            if rng.random() < 0.1:
                continue
            bikes = None if rng.random() < 0.05 else rng.randint(0, 30)
            status = rng.choice(["OPEN"] * 8 + ["CLOSED", None])
            rows.append((n, None, status, 30, rng.randint(0, 30), bikes, None, t))
    rows += rows[:40]  # repeated rows
    return spark.createDataFrame(rows, schemas.HISTORY)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rollups_survive_repartitioning(history, parts):
    shuffled = history.repartition(parts)
    for fn in (rollups.network_free_stands, rollups.hourly_free_stands, rollups.station_hour_profile,
               features.minute_series, features.minute_series_single_reading,
               quality.stale_stations, quality.poll_health):
        assert bag(fn(shuffled)) == bag(fn(history)), fn.__name__
    long_a = views.history_long(views.station_history(shuffled, 901))
    long_b = views.history_long(views.station_history(history, 901))
    assert bag(long_a.drop("numrow")) == bag(long_b.drop("numrow"))
    assert long_a.count() == 3 * views.station_history(history, 901).count()


@pytest.mark.parametrize("parts", [1, 4])
def test_features_and_station_list_survive_repartitioning(spark, history, parts):
    series = features.minute_series(history)
    a = features.training_features(series.repartition(parts))
    assert bag(a) == bag(features.training_features(series))
    lines = [("f", BASE + dt.timedelta(minutes=15 * (i % 5)), i % 7, f"{i % 7} - NAME {i % 3}",
              None, "48.1, 2.2", i % 2 == 0, None, "OPEN", "X", 1, 1, 1, None) for i in range(60)]
    feed = spark.createDataFrame(lines, schemas.FEED_LANDED)
    assert bag(stations.merge_winners(None, feed.repartition(parts))) == bag(stations.merge_winners(None, feed))
