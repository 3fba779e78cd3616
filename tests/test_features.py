import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.operators import features
from dockflow.plans import training_sql
from dockflow.sources import tables

# Bikes at each offset for the row that has all five, per direction.
EXPECTED = {
    "as_written": dict(bikes=1, mp15=0, mm30=3, hm1=5, hm24=97, hm25=101),
    "forecast": dict(bikes=100, mp15=101, mm30=98, hm1=96, hm24=4, hm25=0),
}


def series(spark, steps, station=7):
    return spark.createDataFrame([(900 * i, station, float(i)) for i in steps], schemas.SERIES)


@pytest.mark.parametrize("direction", ["as_written", "forecast"])
def test_offset_direction(spark, direction):
    rows = features.training_features(series(spark, range(102)), direction).collect()
    assert len(rows) == 1
    assert rows[0].asDict() == {"number": 7, **{k: float(v) for k, v in EXPECTED[direction].items()}}
    gap = features.training_features(series(spark, [i for i in range(102) if i != 50]), direction)
    assert gap.count() == 1
    first = features.training_features(series(spark, range(1, 102)), direction)
    assert first.count() == 0


def brute_force(spark, s, offsets):
    base = s.alias("d")
    out = base
    for name, delta in offsets.items():
        shifted = s.select((F.col("ts") - delta).alias("ts"), "number", F.col("bikes").alias(name))
        out = out.join(shifted, ["ts", "number"])
    return out.select("bikes", "number", *offsets)


def test_one_shuffle_table_equals_self_joins(spark):
    rng = random.Random(7)
    rows = []
    for station in (1, 2, 3):
        for i in range(400):
            if rng.random() < 0.8:
                bikes = None if rng.random() < 0.05 else float(rng.randint(0, 30))
                rows.append((60 * 15 * i + rng.choice([0, 0, 0, 60]), station, bikes))
    rows = list({(t, n): (t, n, b) for t, n, b in rows}.values())
    s = spark.createDataFrame(rows, schemas.SERIES)
    for offsets in (features.OFFSETS_AS_WRITTEN, features.OFFSETS_FORECAST,
                    features.OFFSETS_ALL_AS_WRITTEN):
        got = sorted(map(tuple, features.offset_table(s, offsets).collect()), key=repr)
        want = sorted(map(tuple, brute_force(spark, s, offsets).collect()), key=repr)
        assert got == want
        assert len(got) > 0


def test_readings_are_not_gathered_by_time(spark):
    """No hash table over all readings of a task, which would grow with the series."""
    table = features.offset_table(series(spark, range(102)), features.OFFSETS_ALL_AS_WRITTEN)
    assert "Aggregate" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_offset_reading_keeps_null_values(spark):
    s = spark.createDataFrame([(0, 1, None), (900, 1, 4.0), (1860, 1, 5.0)], schemas.SERIES)
    got = features.offset_reading(s, 900).collect()
    assert [tuple(r) for r in got] == [(900, 1, 4.0, None)]


def test_preview_is_first_rows(spark):
    s = spark.createDataFrame([(t, n, 1.0) for t in (120, 60, 0) for n in (3, 1)], schemas.SERIES)
    got = [(r["ts"], r["number"]) for r in features.preview(s, 3).collect()]
    assert got == [(0, 1), (0, 3), (60, 1)]


def test_sql_form_equals_one_shuffle_form(spark):
    s = series(spark, [i for i in range(200) if i % 17 != 3])
    for offsets in (features.OFFSETS_AS_WRITTEN, features.OFFSETS_FORECAST):
        a = sorted(map(tuple, features.offset_table(s, offsets).collect()))
        s.createOrReplaceTempView("framed_series")
        b = sorted(map(tuple, spark.sql(training_sql.framed_features_sql(offsets, "framed_series")).collect()))
        assert a == b and len(a) > 0


def test_hot_station_is_spread_over_tasks(spark):
    # Made-up series: station 1 holds a third of all rows.
    rows = [(900 * i, 1, float(i % 30)) for i in range(4000)]
    rows += [(900 * i, n, float(n)) for n in range(2, 42) for i in range(200)]
    s = spark.createDataFrame(rows, schemas.SERIES)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        out = features.offset_table(s, features.OFFSETS_AS_WRITTEN, keep_ts=True)
        per_task = [r["count"] for r in out.where(F.col("number") == 1)
                    .groupBy(F.spark_partition_id()).count().collect()]
        hot = out.where(F.col("number") == 1).count()
        assert len(per_task) == 8
        assert max(per_task) < hot / 4
        hist = spark.createDataFrame(
            [(1, None, "OPEN", 10, 5, 5, None, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i))
             for i in range(3000)], schemas.HISTORY)
        per_task = [r["count"] for r in features.minute_series(hist)
                    .groupBy(F.spark_partition_id()).count().collect()]
        assert len(per_task) == 8 and max(per_task) < 3000 / 4
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_tasks_follow_the_rows(spark, monkeypatch):
    """However large the table, a task gathers and sorts a bounded number of rows."""
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    hist = spark.createDataFrame(
        [(n, None, "OPEN", 10, 5, i % 3, None, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i))
         for n in range(20) for i in range(300)], schemas.HISTORY)
    found = features.minute_series(hist)
    assert found.rdd.getNumPartitions() == 60 and found.count() == 6000
    assert "partial" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert features.offset_table(found, features.OFFSETS_FORECAST, rows=6000).rdd.getNumPartitions() == 60
    assert features.offset_table(found, features.OFFSETS_FORECAST).count() == 20 * (300 - 101)


def test_large_tables_are_dealt_without_sorting_splits(spark, monkeypatch):
    """Tasks stay few enough for a direct shuffle until each would get ten times its rows."""
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    table = spark.range(10).select("id")
    tasks = {rows: tables.dealt(table, rows, "id").rdd.getNumPartitions() for rows in (19_901, 60_000, 200_000, 300_000)}
    assert tasks == {19_901: 200, 60_000: 200, 200_000: 200, 300_000: 300}
