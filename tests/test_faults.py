"""Inputs that once gave wrong rows: late files, odd values, wide station numbers."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.functions import text, times
from dockflow.operators import regression, rollups
from dockflow.sources import feed, interchange
from dockflow.sources.store import TableStore
from dockflow.streaming import ingest
from dockflow.streaming import rollups as stream_rollups


def history(spark, rows):
    """History rows of (station, poll instant, free docks, status)."""
    full = [(n, False, status, 20, free, 5, at, at) for n, at, free, status in rows]
    return spark.createDataFrame(full, schemas.HISTORY)


@pytest.fixture(scope="module")
def sixty_days(spark):
    start = dt.datetime(2024, 1, 1, 8)
    return history(spark, [(n, start + dt.timedelta(days=d), d + n, "OPEN") for d in range(60) for n in (1, 2)])


def test_streams_keep_late_files_and_old_polls(spark, sixty_days, scratch):
    for name, part in (("old", F.col("datetime") < "2024-01-20"), ("new", F.col("datetime") >= "2024-01-20")):
        sixty_days.where(part).coalesce(1).write.parquet(f"{scratch}/in/{name}")
    for name in os.listdir(f"{scratch}/in/old"):
        os.utime(f"{scratch}/in/old/{name}", (1.6e9, 1.6e9))
    store = TableStore(spark, f"{scratch}/store")
    for trigger in range(2):  # the second run finds nothing new
        lines = stream_rollups.history_stream(spark, f"{scratch}/in", files_per_trigger=1)
        stream_rollups.start_poll_stats(lines, store, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    now = dt.datetime(2024, 2, 1)
    bag = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert bag(stream_rollups.read_network_totals(store, now)) == bag(rollups.network_free_stands(sixty_days, now))
    assert bag(stream_rollups.read_hourly_means(store, now)) == bag(rollups.hourly_free_stands(sixty_days, now))


def test_one_unreadable_value_keeps_its_file(spark, scratch):
    names = [f.name for f in schemas.FEED_CSV.fields]
    # Made-up feed lines; the second one's count is not a number.
    lines = [";".join({"number": str(k), "available_bikes": count}.get(n, "") for n in names)
             for k, count in ((1, "4"), (2, "many"), (3, "6"))]
    os.mkdir(f"{scratch}/feed")
    with open(f"{scratch}/feed/stations_20240404T000000Z.csv", "w") as file:
        file.write("\n".join([";".join(names), *lines]) + "\n")
    rows = feed.read_feed_csv(spark, f"{scratch}/feed").orderBy("number").collect()
    assert [(r.number, r.available_bikes) for r in rows] == [(1, 4), (2, None), (3, 6)]
    stream = ingest.landed_csv_stream(spark, f"{scratch}/feed")
    ingest.start_snapshot_ingest(stream, f"{scratch}/history", f"{scratch}/state", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/history").count() == 3


def test_history_export_keeps_blanks_and_line_breaks(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    # Made-up statuses with characters that CSV treats specially.
    odd = [" OPEN ", "a\nb", 'say "x"', "back\\slash", "a,b", "", None]
    rows = history(spark, [(k, at, 1, status) for k, status in enumerate(odd)])
    interchange.write_history_csv(rows, f"{scratch}/csv")
    back = interchange.read_history_csv(spark, f"{scratch}/csv").orderBy("number").collect()
    assert [r.status for r in back] == odd


def test_series_binds_by_position_under_its_exported_header(spark):
    exported = spark.createDataFrame([("60", "7", "1.5")], "`_id.datetime` string, `_id.number` string, value string")
    assert [tuple(r) for r in interchange.series_by_position(exported).collect()] == [(60, 7, 1.5)]


def test_fit_with_widely_spread_station_numbers(spark):
    random = np.random.default_rng(0)
    x = np.column_stack([random.integers(1, 10**9, 500), random.normal(10, 3, (500, 5))])
    y = 0.5 * x[:, 1] - 0.2 * x[:, 2] + random.normal(0, 0.1, 500)
    names = [*regression.FEATURE_PREDICTORS, regression.FEATURE_LABEL]
    predictors = ["number", *[n for n in regression.FEATURE_PREDICTORS if n != "number"]]
    rows = spark.createDataFrame([(int(a[0]), *map(float, a[1:len(predictors)]), float(b)) for a, b in zip(x, y)],
                                 [*predictors, regression.FEATURE_LABEL])
    fit = regression.solve(regression.cross_products(rows, predictors, names[-1]), predictors)
    scaled = np.column_stack([np.ones(500), x[:, :len(predictors)] / np.append(1e9, np.ones(len(predictors) - 1))])
    expected = np.linalg.lstsq(scaled, y, rcond=None)[0][1:] / np.append(1e9, np.ones(len(predictors) - 1))
    assert np.allclose(fit.coefficients, expected, rtol=1e-5, atol=1e-12)


def test_time_bound_reaches_the_scan(spark, sixty_days, scratch):
    sixty_days.write.parquet(f"{scratch}/history")
    recent = rollups.trailing(spark.read.parquet(f"{scratch}/history"), seconds=86_400)
    assert recent.count() == 2
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(datetime" in plan


def test_final_line_break_is_no_digit_or_feed_time(spark):
    row = spark.createDataFrame([("75001\n", "2024-04-04T10:00:00+02:00\n")], "a string, b string").select(
        text.raw_postal_code("a").alias("code"), times.is_feed_time("b").alias("time")).first()
    assert (row.code, row.time) == (None, False)


def test_hot_value_is_never_sorted_with_others(spark):
    from dockflow.operators import ranking
    values = spark.range(20_000).select(F.when(F.col("id") % 5 < 2, 0.5).otherwise(F.col("id") / 20_000).alias("x"))
    bounds = ranking._boundaries(values, "x", 20)
    sizes = (ranking.bucketize(values, "x", bounds).groupBy("bucket")
             .agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect())
    assert max(r.n for r in sizes if r.low != r.high) <= 2_500 and any(r.n >= 8_000 for r in sizes if r.low == r.high)
