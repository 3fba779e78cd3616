"""Condensed history: equal rollups, no reading counted twice, late readings added."""

import datetime as dt
import random

import pytest

from dockflow import schemas
from dockflow.operators import archive, rollups
from dockflow.plans import refresh
from dockflow.sources.store import TableStore

START = dt.datetime(2024, 3, 28)  # the clocks change three days later


def readings(first, last, seed):
    """Made-up polls every 15 minutes, with nulls and closed stations."""
    maker, rows = random.Random(seed), []
    for k in range(first, last):
        for number in (4, 9):
            bikes, free, docks = [maker.choice([None, 0, 3, 8, 17]) for _ in range(3)]
            rows.append((number, None, maker.choice(["OPEN", "CLOSED", None]), docks, free, bikes, None,
                         START + dt.timedelta(minutes=15 * k, seconds=4)))
    return rows + rows[:5]


def land(spark, folder, name, rows):
    (spark.createDataFrame(rows, schemas.HISTORY).coalesce(1)
     .write.parquet(f"{folder}/dock_history.parquet/{name}"))


def rows_of(table, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in table.collect())


def test_archive_grows_by_new_files_only_and_keeps_rollups(spark, scratch):
    store_root = f"{scratch}/store"
    store = TableStore(spark, store_root)
    late = readings(20, 24, 7)
    everything = []
    for name, rows in (("a", readings(0, 500, 1)), ("b", readings(500, 640, 2) + late)):
        land(spark, scratch, name, rows)
        everything += rows
        refresh.archive_history(spark, scratch, store_root=store_root)
        sums = refresh.archive_history(spark, scratch, store_root=store_root)  # nothing new
        history = spark.createDataFrame(everything, schemas.HISTORY)
        bound = max(row[-1] for row in everything) - dt.timedelta(hours=72)
        old = spark.createDataFrame([row for row in everything if row[-1] <= bound], schemas.HISTORY)
        assert rows_of(sums) == rows_of(archive.hourly_sums(old))
        sums, recent = archive.read_archive(store)
        assert recent.count() == len([row for row in everything if row[-1] > bound])
        assert rows_of(archive.station_hour_profile(sums, recent)) == rows_of(rollups.station_hour_profile(history))
        assert rows_of(archive.hourly_free_stands(sums, recent)) == rows_of(rollups.hourly_free_stands(history))

    later = max(row[-1] for row in everything) + dt.timedelta(days=9)
    sums = refresh.archive_history(spark, scratch, now=later, store_root=store_root)
    assert rows_of(sums) == rows_of(archive.hourly_sums(history))
    assert archive.read_archive(store)[1].isEmpty()


def test_a_batch_is_added_once_even_if_its_run_died(spark, scratch):
    store = TableStore(spark, scratch)
    batch = spark.createDataFrame(readings(0, 400, 3), schemas.HISTORY)
    archive.add_readings(store, batch, 0)
    archive.add_readings(store, batch, 0)
    # Sums whose readings were never written don't count.
    archive.hourly_sums(batch).write.parquet(f"{scratch}/hourly_sums/v=9999-batch1")
    sums, recent = archive.read_archive(store)
    assert sums.agg({"readings": "sum"}).first()[0] + recent.count() == batch.count()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None, None, START)]])
def test_short_histories(spark, scratch, rows):
    land(spark, scratch, "a", rows)
    assert refresh.archive_history(spark, scratch).isEmpty()
