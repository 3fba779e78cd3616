import datetime as dt

from dockflow import schemas
from dockflow.operators import stations
from dockflow.operators.snapshots import snapshot_rows


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_LANDED)


T0 = dt.datetime(2024, 1, 10, 8, 0, 2)

# Made-up feed lines covering one-, two- and three-part names and addresses.
EDGE_LINES = [
    ("f1", T0, 1, "00001 - PORTE SAINT-ÉLOI", "5 RUE NEUVE - 75012 PARIS", "48.84, 2.38",
     True, False, "OPEN", "Paris", 20, 15, 5, "2024-01-10T08:59:00+01:00"),
    ("f1", T0, 2, "00002 - MAIRIE (NORD)", "8 AVENUE VERTE - 92100 BANLIEUE", "48.83, 2.24",
     True, True, "OPEN", "Paris", 30, 0, 30, "2024-07-01T10:00:00+02:00"),
    ("f1", T0, 3, "GARE", "12 RUE HAUTE 75004 PARIS", "48.85, 2.35",
     False, False, "CLOSED", "Paris", 0, 0, 0, "junk"),
    ("f1", T0, 4, "00004 - QUAI - BAS", "FACE 3 - QUAI BAS - 75012 PARIS", "48.86",
     True, False, "OPEN", "Paris", 10, 4, 5, "2024-01-10T08:58:00+01:00"),
]


def test_station_cleaning_edge_cases(spark):
    got = {r["number"]: r for r in stations.clean_stations(feed(spark, EDGE_LINES)).collect()}
    assert [got[i]["name"] for i in (1, 2, 3, 4)] == ["Porte Saint-Éloi", "Mairie (Nord)", "Gare", "Quai"]
    assert (got[1]["lat"], got[1]["long"]) == (48.84, 2.38)
    assert (got[4]["lat"], got[4]["long"]) == (48.86, None)
    assert [got[i]["commune"] for i in (1, 2, 3, 4)] == [
        "75012 PARIS", "92100 BANLIEUE", "12 RUE HAUTE 75004 PARIS", "QUAI BAS"]
    assert [(got[i]["code_postal"], got[i]["dep"]) for i in (1, 2, 3, 4)] == [
        (75012, 75), (92, 92), (None, None), (None, None)]


def test_title_case_words(spark):
    names = ["12 - L'ÉTANG-LA-VILLE", "  7 - RUE DU 8 MAI  ", "9 - A - ", "ALLÉE O'  BRIEN", "", None]
    rows = [("f", T0, i, n, None, None, None, None, None, None, None, None, None, None)
            for i, n in enumerate(names)]
    got = {r["number"]: r["name"] for r in stations.clean_stations(feed(spark, rows)).collect()}
    assert got[0] == "L'étang-La-Ville"
    assert got[1] == "Rue Du 8 Mai  "
    assert got[2] == "A"
    assert got[3] == "Allée O'  Brien"
    assert got[4] == ""
    assert got[5] is None


def test_positions_and_postcodes(spark):
    rows = [("f", T0, i, "X - Y", a, p, None, None, None, None, None, None, None, None)
            for i, (a, p) in enumerate([
                ("1 RUE - 100000 LOIN", "48.9,2.3"),
                ("1 RUE - 74999 PRES", "48.9, 2.3, 0"),
                ("1 RUE - 075012 PARIS", ""),
                ("1 RUE - 95630", None),
                (None, "abc, 2.5"),
            ])]
    got = {r["number"]: r for r in stations.clean_stations(feed(spark, rows)).collect()}
    assert (got[0]["lat"], got[0]["long"], got[0]["code_postal"], got[0]["dep"]) == (None, None, 10, 10)
    assert (got[1]["lat"], got[1]["long"], got[1]["code_postal"]) == (48.9, 2.3, None)
    assert (got[2]["lat"], got[2]["code_postal"], got[2]["dep"]) == (None, 75012, 75)
    assert (got[3]["code_postal"], got[3]["dep"]) == (95, 95)
    assert (got[4]["commune"], got[4]["lat"], got[4]["long"]) == (None, None, 2.5)


def test_feed_times(spark):
    texts = ["2024-01-10T08:59:00+01:00", "2024-07-01T10:00:00+02:00", "2024-07-01T10:00:00-03:30",
             "junk", "", "N/A", "2024-07-01 10:00:00", None, "2024-13-01T10:00:00+01:00"]
    rows = [("f", T0, i, None, None, None, None, None, None, None, None, None, None, t)
            for i, t in enumerate(texts)]
    any_offset = {r["number"]: r["last_update"] for r in snapshot_rows(feed(spark, rows)).collect()}
    winter = {r["number"]: r["last_update"] for r in snapshot_rows(feed(spark, rows), True).collect()}
    assert any_offset[0] == dt.datetime(2024, 1, 10, 7, 59)
    assert any_offset[1] == dt.datetime(2024, 7, 1, 8, 0)
    assert any_offset[2] == dt.datetime(2024, 7, 1, 13, 30)
    assert [any_offset[i] for i in range(3, 9)] == [None] * 6
    assert winter[0] == dt.datetime(2024, 1, 10, 7, 59)
    assert [winter[i] for i in range(1, 9)] == [None] * 8


def test_latest_poll_keeps_repeats(spark):
    later = T0 + dt.timedelta(minutes=15)
    rows = EDGE_LINES + [("f2", later, 1, "00001 - A", None, None, None, None, None, None,
                          None, None, None, None)] * 2
    listed = stations.station_list(feed(spark, rows)).collect()
    assert [(r["number"], r["name"]) for r in listed] == [(1, "A"), (1, "A")]
