import datetime as dt
import os

import pytest

from dockflow import schemas
from dockflow.operators import rollups, snapshots
from dockflow.sources.store import TableStore
from dockflow.streaming import ingest
from dockflow.streaming import rollups as stream_rollups

BASE = dt.datetime(2024, 3, 30, 22, 0, 3)


def poll(i, stations=(1, 2, 3)):
    t = BASE + dt.timedelta(minutes=15 * i)
    return [(n, None, "OPEN", 20, (i * n) % 13, 20 - (i * n) % 13, None, t) for n in stations]


def write_files(spark, folder, batches):
    for k, rows in enumerate(batches):
        (spark.createDataFrame(rows, schemas.HISTORY).coalesce(1)
         .write.mode("errorifexists").parquet(f"{folder}/part{k:03d}"))


def batch_result(spark, batches, fn):
    rows = [r for b in batches for r in b]
    return sorted(map(tuple, fn(spark.createDataFrame(rows, schemas.HISTORY)).collect()), key=repr)


def run_poll_stats(spark, src, store, ck):
    q = stream_rollups.start_poll_stats(stream_rollups.history_stream(spark, src, files_per_trigger=1),
                                        store, ck, available_now=True)
    q.awaitTermination()


def test_stream_totals_survive_restart_late_and_repeated_polls(spark, scratch):
    src, store = f"{scratch}/history", TableStore(spark, f"{scratch}/store")
    ck = f"{scratch}/ck"
    # Polls 0..7, poll 3 arrives late, poll 5 lands twice.
    first = [poll(0), poll(1), poll(2), poll(4), poll(5), poll(5)]
    write_files(spark, src, first)
    run_poll_stats(spark, src, store, ck)
    second = [poll(6), poll(3), poll(7)]
    write_files(spark, f"{src}/later", second)
    run_poll_stats(spark, src, store, ck)
    now = BASE + dt.timedelta(minutes=15 * 7)
    everything = first + second
    got = sorted(map(tuple, stream_rollups.read_network_totals(store, now).collect()), key=repr)
    assert got == batch_result(spark, everything, lambda h: rollups.network_free_stands(h, now))
    got = sorted(map(tuple, stream_rollups.read_hourly_means(store, now).collect()), key=repr)
    assert got == batch_result(spark, everything, lambda h: rollups.hourly_free_stands(h, now))


def test_stream_profile_equals_batch(spark, scratch):
    src, store = f"{scratch}/history", TableStore(spark, f"{scratch}/store")
    batches = [poll(i) for i in range(8)] + [poll(2)]
    write_files(spark, src, batches[:5])
    for run in range(2):
        if run == 1:
            write_files(spark, f"{src}/more", batches[5:])
        q = stream_rollups.start_station_profile(
            stream_rollups.history_stream(spark, src, files_per_trigger=2), store,
            f"{scratch}/ck", available_now=True)
        q.awaitTermination()
    got = sorted(map(tuple, store.read("station_profile").collect()), key=repr)
    assert got == batch_result(spark, batches, rollups.station_hour_profile)


HEADER = ";".join(f.name for f in schemas.FEED_CSV.fields)


def write_csv(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")


# Made-up feed lines in the city's CSV layout.
LINE_A = "1;00001 - PORTE;5 RUE - 75012 PARIS;48.84, 2.38;True;False;OPEN;Paris;20;15;5;2024-04-04T02:00:00+02:00"
LINE_B = "2;00002 - GARE;8 RUE - 92100 X;48.83, 2.24;True;True;CLOSED;Paris;0;0;0;junk"


def test_csv_landing_ingest_is_exactly_once(spark, scratch):
    landing, history, ck = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ck"
    write_csv(landing, "stations_20240404T000006Z.csv", [LINE_A, LINE_B])
    write_csv(landing, "stations_20240404T001506Z.csv", [LINE_A])
    ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing), history, ck,
                                 available_now=True).awaitTermination()
    write_csv(landing, "stations_20240404T003007Z.csv", [LINE_B, LINE_B])
    ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing), history, ck,
                                 available_now=True).awaitTermination()
    got = spark.read.parquet(history).select(*schemas.HISTORY_COLUMNS).collect()
    assert len(got) == 5
    polls = sorted({r["datetime"] for r in got})
    assert polls == [dt.datetime(2024, 4, 4, 0, 0, 6), dt.datetime(2024, 4, 4, 0, 15, 6),
                     dt.datetime(2024, 4, 4, 0, 30, 7)]
    assert {r["last_update"] for r in got if r["number"] == 1} == {dt.datetime(2024, 4, 4, 0, 0)}


def test_csv_landing_rejects_a_changed_header(spark, scratch):
    landing = f"{scratch}/landing"
    write_csv(landing, "stations_20240404T000006Z.csv", [LINE_A],
              header=HEADER.replace("available_bikes", "velos"))
    q = ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing), f"{scratch}/h",
                                     f"{scratch}/ck", available_now=True)
    with pytest.raises(Exception):
        q.awaitTermination()


def test_snapshot_rows_keep_every_line(spark):
    rows = [("f", BASE, None, None, None, None, None, None, None, None, None, None, None, None)] * 3
    out = snapshots.snapshot_rows(spark.createDataFrame(rows, schemas.FEED_LANDED))
    assert out.count() == 3
    assert out.columns == schemas.HISTORY_COLUMNS


def feed_line(number, fetched, name):
    return ("f", fetched, number, name, "1 RUE - 75001 PARIS", "48.8, 2.3", True, None,
            "OPEN", "Paris", 10, 5, 5, None)


def test_incremental_station_merge_equals_full_merge(spark, scratch):
    from dockflow.operators import stations
    from dockflow.streaming.stations import start_station_list_merge
    t = [BASE + dt.timedelta(minutes=15 * i) for i in range(4)]
    files = [
        [feed_line(1, t[1], "1 - B"), feed_line(2, t[1], "2 - X")],
        [feed_line(1, t[3], "1 - D"), feed_line(1, t[3], "1 - C")],
        [feed_line(1, t[2], "1 - LATE"), feed_line(3, t[0], "3 - OLD")],  # a late file
        [feed_line(1, t[3], "1 - C"), feed_line(None, t[3], None)],      # landed twice
    ]
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    for k, rows in enumerate(files):
        (spark.createDataFrame(rows, schemas.FEED_LANDED).coalesce(1)
         .write.parquet(f"{landing}/f{k}"))
        q = start_station_list_merge(spark.readStream.schema(schemas.FEED_LANDED)
                                     .option("recursiveFileLookup", True).parquet(landing),
                                     store, f"{scratch}/ck", available_now=True)
        q.awaitTermination()
    every = spark.createDataFrame([r for f in files for r in f], schemas.FEED_LANDED)
    want = sorted(map(tuple, stations.clean_stations(stations.latest_station_rows(every)).collect()), key=repr)
    got = sorted(map(tuple, store.read("stations").collect()), key=repr)
    assert got == want
    assert {r[0]: r[1] for r in got} == {1: "C", 2: "X", 3: "Old"}


def test_batch_feed_read_and_append(spark, scratch):
    from dockflow.sources import feed
    landing = f"{scratch}/landing"
    write_csv(landing, "stations_20240404T000006Z.csv", [LINE_A, LINE_B])
    lines = feed.read_feed_csv(spark, landing)
    assert lines.count() == 2
    assert {r["fetched_at"] for r in lines.collect()} == {dt.datetime(2024, 4, 4, 0, 0, 6)}
    path = feed.append_snapshots(snapshots.snapshot_rows(lines), f"{scratch}/history")
    feed.append_snapshots(snapshots.snapshot_rows(lines), path)
    assert spark.read.parquet(path).count() == 4


def test_ingest_rerun_keeps_each_line_once(spark, scratch, data_root):
    from dockflow.plans import refresh
    from dockflow.sources import tables
    folder = f"{data_root}/sf0.001"
    store = TableStore(spark, f"{scratch}/store")
    first = refresh.ingest_landed(spark, folder, store).count()
    again = refresh.ingest_landed(spark, folder, store).count()
    assert first == again == tables.read_feed_landed(spark, folder).count()


def test_persistent_store_carries_over_between_runs(spark, scratch, data_root):
    from dockflow.plans import refresh, streams
    folder, root = f"{data_root}/sf0.001", f"{scratch}/store"
    n = refresh.ingest_feed_snapshots(spark, folder, store_root=root).count()
    assert refresh.ingest_feed_snapshots(spark, folder, store_root=root).count() == n
    first = sorted(map(tuple, streams.stream_network_totals(spark, folder, store_root=root).collect()))
    again = sorted(map(tuple, streams.stream_network_totals(spark, folder, store_root=root).collect()))
    assert first == again and len(first) > 0
    a = sorted(map(tuple, refresh.upsert_station_list(spark, folder, store_root=root).collect()), key=repr)
    b = sorted(map(tuple, refresh.upsert_station_list(spark, folder, store_root=root).collect()), key=repr)
    assert a == b
    refresh.refresh_network_totals(spark, folder, store_root=root)
    refresh.refresh_network_totals(spark, folder, store_root=root)
    assert len(TableStore(spark, root).versions("network_totals")) == 2


def test_late_csv_file_keeps_its_own_poll(spark, scratch):
    landing, history, ck = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/ck"
    write_csv(landing, "stations_20240404T010002Z.csv", [LINE_A])
    ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing), history, ck,
                                 available_now=True).awaitTermination()
    # An earlier poll's file lands after a later one.
    write_csv(landing, "stations_20240404T004502Z.csv", [LINE_B])
    ingest.start_snapshot_ingest(ingest.landed_csv_stream(spark, landing), history, ck,
                                 available_now=True).awaitTermination()
    got = {r["number"]: r["datetime"] for r in spark.read.parquet(history).collect()}
    assert got == {1: dt.datetime(2024, 4, 4, 1, 0, 2), 2: dt.datetime(2024, 4, 4, 0, 45, 2)}


def test_jobs_read_tables_stored_as_folders(spark, scratch, data_root):
    from dockflow.plans import refresh, streams
    from dockflow.sources import tables
    src = f"{data_root}/sf0.001"
    for name in ("dock_history", "feed_landed"):
        tables.read_table(spark, src, name).repartition(3).write.parquet(f"{scratch}/data/{name}.parquet")
    folder = f"{scratch}/data"
    batch = sorted(map(tuple, refresh.refresh_network_totals(spark, src).collect()))
    assert sorted(map(tuple, streams.stream_network_totals(spark, folder).collect())) == batch
    assert refresh.ingest_feed_snapshots(spark, folder).count() == tables.read_feed_landed(spark, src).count()


def test_stream_reads_before_any_batch_are_empty(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert stream_rollups.read_network_totals(store, BASE).count() == 0
    assert stream_rollups.read_hourly_means(store, BASE).count() == 0
    assert stream_rollups.read_station_profile(store).columns == ["number", "hour", "bikes", "stands"]
