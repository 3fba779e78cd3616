"""Shortages, nearest stations, usage clusters and ingestion by header names."""

import datetime as dt
import math
import random

import pyarrow as pa
import pytest

from dockflow import schemas
from dockflow.operators import availability, clusters, neighbours, rollups, snapshots
from dockflow.plans import refresh, service
from dockflow.sources import feed, tables
from dockflow.sources.store import TableStore
from dockflow.streaming import ingest

START = dt.datetime(2024, 4, 1, 23, 0)


def history(spark, rows):
    """History rows from (number, poll, bikes, docks, status)."""
    full = [(n, None, status, 10, docks, bikes, None, START + dt.timedelta(minutes=15 * poll))
            for n, poll, bikes, docks, status in rows]
    return spark.createDataFrame(full, schemas.HISTORY)


def test_spell_over_midnight_is_one(spark):
    bikes = [3, 0, 0, 0, 0, 0, 2, 0]  # midnight lies between the fourth and the fifth poll
    rows = [(1, k, n, 10 - n, "OPEN") for k, n in enumerate(bikes) if k != 2] + [(1, 5, 0, 10, "OPEN")]
    rows += [(2, k, 0, 0, "OPEN" if k != 6 else "CLOSED") for k in range(8)]
    got = sorted((r.number, r.kind, (r.started_at - START).seconds // 900, (r.ended_at - START).seconds // 900, r.polls)
                 for r in availability.shortage_spells(history(spark, rows)).collect())
    assert got == [(1, "empty", 1, 5, 4), (1, "empty", 7, 7, 1), (2, "empty", 0, 5, 6), (2, "empty", 7, 7, 1),
                   (2, "full", 0, 5, 6), (2, "full", 7, 7, 1)]


def test_busy_station_uses_many_tasks(spark):
    """No window over the polls themselves is partitioned by station alone."""
    plan = availability.shortage_spells(history(spark, [(1, 0, 0, 1, "OPEN")]))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line and "datetime" in line]
    assert windows and all("day" in line for line in windows)


def test_spells_gather_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    rows = [(n, i, i % 2, 1, "OPEN") for n in range(20) for i in range(20)]
    spells = availability.shortage_spells(history(spark, rows))
    plan = spells._jdf.queryExecution().executedPlan().toString()
    assert "40), REPARTITION_BY_NUM" in plan  # one task for every 10 rows
    assert "partial" not in plan.split("REPARTITION_BY_NUM")[-1]  # nothing is gathered where files are read
    assert spells.count() == 200


def test_nearest_across_the_date_line_and_poles(spark, scratch):
    maker = random.Random(4)
    places = [(k, maker.uniform(-90, 90), maker.uniform(-180, 180)) for k in range(60)]
    places += [(k, 10 + maker.random() / 50, maker.choice([-1, 1]) * (180 - maker.random() / 50)) for k in range(60, 120)]
    places += [(k, 48.85, 2.35) for k in range(120, 135)] + [(135, 90.0, 0.0), (136, 90.0, 90.0), (137, -90.0, 5.0)]
    stations = spark.createDataFrame(places, "number bigint, lat double, long double")
    offering = stations.where("number % 3 != 0")
    got = {}
    for r in neighbours.nearest(stations, offering, 3, TableStore(spark, scratch)).orderBy("number", "rank").collect():
        got.setdefault(r.number, []).append((r.distance_m, r.neighbour))

    def metres(a, b):
        p, q = (tuple(map(math.radians, x[1:])) for x in (a, b))
        half = math.sin((p[0] - q[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((p[1] - q[1]) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))) + 0.5)

    for place in places:
        others = sorted((metres(place, other), other[0]) for other in places if other[0] % 3 and other[0] != place[0])
        assert got[place[0]] == others[:3]


def test_fewer_neighbours_than_asked(spark, scratch):
    stations = spark.createDataFrame([(1, 48.0, 2.0), (2, 48.1, 2.0)], "number bigint, lat double, long double")
    found = neighbours.nearest(stations, stations, 3, TableStore(spark, scratch))
    assert sorted((r.number, r.rank, r.neighbour) for r in found.collect()) == [(1, 1, 2), (2, 1, 1)]
    assert neighbours.nearest(stations, stations.where("false"), 3, TableStore(spark, f"{scratch}/none")).count() == 0


def test_dense_network_is_searched_in_small_cubes(spark, scratch):
    """The stations compared with each one stay few however many share a town."""
    maker = random.Random(8)
    places = [(k, 48.85 + maker.random() / 500, 2.35 + maker.random() / 400) for k in range(3000)]  # within 250 m
    stations = spark.createDataFrame(places, "number bigint, lat double, long double")
    edge = neighbours.first_cube(stations, 3) * neighbours.EARTH_RADIUS_M
    assert 4 <= edge <= 16
    assert neighbours.nearest(stations, stations, 3, TableStore(spark, scratch)).count() == 9000


@pytest.mark.parametrize("tried", [(8,), (1, 2), ()])
def test_walks_equal_a_search_of_every_poll(spark, scratch, monkeypatch, tried):
    monkeypatch.setattr(availability, "NEIGHBOURS", tried)
    maker = random.Random(3)
    places = {n: (48.8 + maker.random() / 20, 2.3 + maker.random() / 20) for n in range(14)}
    # Over 64 polls in a day; at some only one station serves, at others none.
    share = {poll: maker.choice([0, 0.05, 0.3, 0.8]) for poll in range(150)}
    rows = [(n, poll, int(maker.random() < share[poll]), maker.randint(0, 1), maker.choice(["OPEN", "OPEN", "CLOSED"]))
            for n in range(14) for poll in range(150) if maker.random() < 0.9]
    rows += rows[::7] + [(99, 0, 1, 1, "OPEN")]  # the last one has no place
    stations = spark.createDataFrame([(n, *p) for n, p in places.items()], "number bigint, lat double, long double")
    store = TableStore(spark, scratch)
    polls = spark.createDataFrame([(n, None, s, 10, docks, bikes, None, START + dt.timedelta(minutes=5 * poll))
                                   for n, poll, bikes, docks, s in rows], schemas.HISTORY)
    got = {(r.number, r.kind): tuple(r)[2:] for r in availability.walks_when_unserved(polls, stations, store)
           .select("number", "kind", "polls", "unserved", "mean_walk_m", "longest_walk_m").collect()}
    pairs = stations.crossJoin(stations.toDF("other", "other_lat", "other_long"))
    metres = {(r.number, r.other): r.m for r in pairs.select(
        "number", "other", neighbours.distance_m("lat", "long", "other_lat", "other_long").alias("m")).collect()}
    for kind, place in (("bike", 2), ("dock", 3)):
        serves = {(r[0], r[1]) for r in rows if r[4] == "OPEN" and r[place] > 0 and r[0] in places}
        for n in places:
            seen = {r[1] for r in rows if r[0] == n}
            without = [poll for poll in seen if (n, poll) not in serves]
            walks = [min(there) for poll in without if (there := [metres[n, m] for m in places if (m, poll) in serves])]
            assert got.pop((n, kind)) == (len(seen), len(without), pytest.approx(sum(walks) / len(walks)), max(walks))
    assert not got
    # A station's day takes a row for every 64 polls, not one for each poll.
    assert store.read("marks").count() <= 14 * 2 * 4


@pytest.mark.parametrize("k", [1, 5])
def test_usage_clusters_are_stable(spark, data_root, k):
    folder = f"{data_root}/odd"
    found = {r.number: r for r in service.station_usage_clusters(spark, folder, k).collect()}
    curves = {r.number: r.curve for r in clusters.fill_curves(rollups.station_hour_profile(tables.read_history(spark, folder))).collect()}
    assert found.keys() == curves.keys() and {r.cluster for r in found.values()} == set(range(1, k + 1))
    centres = {c: [sum(x) / len(x) for x in zip(*(curves[n] for n, r in found.items() if r.cluster == c))] for c in range(1, k + 1)}
    for number, row in found.items():
        assert row.distance == pytest.approx(math.dist(curves[number], centres[row.cluster]))
        assert all(row.distance <= 1.01 * math.dist(curves[number], c) + 1e-9 for c in centres.values())


def test_equal_curves_share_a_cluster(spark):
    rows = [(n, [float(n % 3)] * 24) for n in range(12)]
    found = clusters.usage_clusters(spark.createDataFrame(rows, "number bigint, curve array<double>"), 5).collect()
    assert {(r.number % 3, r.cluster) for r in found} == {(n % 3, c) for n, c in {r.number: r.cluster for r in found}.items()}
    assert len({r.cluster for r in found}) == 3 and all(r.distance == 0 for r in found)


def test_columns_are_found_by_name(spark, scratch):
    names = [f.name for f in schemas.FEED_CSV.fields]
    # Made-up feed lines with a break and quotes inside a status, and a count that isn't a number.
    values = {"number": "7", "status": '"OPEN; ""so""\nso"', "available_bikes": "4", "bike_stands": "many", "bonus": "true"}
    for k, order in enumerate((names, names[::-1], ["colour", *random.Random(1).sample(names, len(names))])):
        with open(f"{scratch}/stations_20240404T00000{k}.25Z.csv", "w") as file:
            file.write(";".join(order) + "\n" + ";".join(values.get(n, "") for n in order) + "\n7\n")
    rows = refresh.ingest_csv_files(spark, scratch).collect()
    whole = [r for r in rows if r.status]
    assert len(rows) == 6 and len(whole) == 3
    assert {(r.number, r.bonus, r.status, r.bike_stands, r.available_bikes) for r in whole} == {(7, True, 'OPEN; "so"\nso', None, 4)}
    assert sorted(r.datetime for r in whole) == [dt.datetime(2024, 4, 4, 0, 0, k, 250_000) for k in range(3)]


def test_long_file_is_read_line_by_line(spark, scratch):
    lines = 2 * feed.BATCH_LINES + 1
    text = ";".join(feed.NEEDED) + "\n" + "".join(f"{k};;OPEN;;;;\n" for k in range(lines))
    found = feed.file_lines("stations.csv", pa.py_buffer(text.encode()))
    assert next(found)[0] == "0" and iter(found) is found
    with open(f"{scratch}/stations_20240404T000000Z.csv", "w") as file:
        file.write(text)
    assert feed.read_feed_csv(spark, scratch).select("number").distinct().count() == lines


def test_file_without_a_needed_column_is_refused(spark, scratch):
    with open(f"{scratch}/stations_20240404T000000Z.csv", "w") as file:
        file.write("number;bonus;status;bike_stands;available_bike_stands;velos;last_update\n1;;;;;;\n")
    with pytest.raises(Exception, match="available_bikes"):
        feed.read_feed_csv(spark, scratch).collect()


def test_renamed_parquet_column_stops_the_ingestion(spark, scratch, data_root):
    lines = tables.read_feed_landed(spark, f"{data_root}/sf0.001")
    lines.limit(5).write.parquet(f"{scratch}/landing/a")
    lines.limit(5).withColumnRenamed("available_bikes", "velos").write.parquet(f"{scratch}/landing/b")
    with pytest.raises(ValueError, match="velos"):
        ingest.landed_table_stream(spark, f"{scratch}/landing")


def test_append_beside_a_stream_is_refused(spark, scratch, data_root):
    store = TableStore(spark, scratch)
    refresh.ingest_landed(spark, f"{data_root}/sf0.001", store)
    rows = snapshots.snapshot_rows(tables.read_feed_landed(spark, f"{data_root}/sf0.001"))
    with pytest.raises(ValueError, match="stream"):
        feed.append_snapshots(rows, store.table_path("history"))
