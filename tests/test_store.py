import datetime as dt

from dockflow import schemas
from dockflow.operators import stations
from dockflow.sources import interchange
from dockflow.sources.store import TableStore

T0 = dt.datetime(2024, 4, 4, 0, 0, 6)


def test_replace_keeps_old_versions_and_reads_newest(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
    assert len(store.versions("t")) == 2


def test_append_adds_rows(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, "a")], "x int, d string")
    store.append("h", df, ["d"])
    store.append("h", df, ["d"])
    assert store.read_appended("h").count() == 2


def line(number, fetched, name, banking=True):
    """A made-up feed line for the merge tests."""
    return ("f", fetched, number, name, "1 RUE - 75001 PARIS", "48.8, 2.3", banking, None,
            "OPEN", "Paris", 10, 5, 5, None)


def test_merge_replaces_seen_and_keeps_unseen(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([line(1, T0, "1 - OLD"), line(2, T0, "2 - KEPT")], schemas.FEED_LANDED)
    store.replace("winners", stations.merge_winners(None, first))
    later = T0 + dt.timedelta(minutes=15)
    # A hub listed twice in the newest poll: the least name wins.
    second = spark.createDataFrame(
        [line(1, later, "1 - ZED"), line(1, later, "1 - NEW"), line(1, T0, "1 - AAA"),
         line(None, later, None)], schemas.FEED_LANDED)
    merged = stations.clean_stations(stations.merge_winners(store.read("winners"), second))
    got = {r["number"]: r["name"] for r in merged.collect()}
    assert got == {1: "New", 2: "Kept"}


def test_history_csv_round_trip(spark, scratch):
    rows = [(1, True, "OPEN", 10, 5, 5, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), dt.datetime(2024, 1, 1, 0, 1)),
            (2, None, "", None, None, None, None, dt.datetime(2024, 1, 1, 0, 1)),
            (2, None, "", None, None, None, None, dt.datetime(2024, 1, 1, 0, 1))]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    back = interchange.read_history_csv(spark, interchange.write_history_csv(df, scratch + "/csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_series_csv_is_read_by_position(spark, scratch):
    s = spark.createDataFrame([(60, 5, 1.0), (120, 5, None)], schemas.SERIES)
    path = interchange.write_series_csv(s, scratch + "/series")
    header = spark.read.text(path).first()["value"]
    assert header == "_id.datetime,_id.number,value"
    back = interchange.read_series_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, s.collect()), key=repr)


def test_unfinished_version_is_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # A writer that died before committing leaves a folder without _SUCCESS.
    partial = store.version_path("t")
    spark.createDataFrame([(9,)], "x int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert [r["x"] for r in store.read("t").collect()] == [1]
    names = [store.version_path("t") for _ in range(50)]
    assert names == sorted(names)
