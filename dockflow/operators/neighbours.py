"""Nearest stations by great-circle distance.

Stations are placed on the unit sphere in three dimensions and looked up in a grid
of cubes, so neither the date line nor the poles need care. Each station searches its
own cube and the 26 around it. If the stations found there are nearer than anything
outside can be, it is done; the others go on with larger cubes. The first cubes are
chosen to hold a few stations each, so a denser network means smaller cubes, not more
comparisons for each station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dockflow.sources.store import TableStore

EARTH_RADIUS_M = 6_371_000
#: Edges that the first cubes can have, and how much larger those of each next search are.
FIRST_CUBES_M, GROWTH = [4 * 2 ** k for k in range(16)], 4
#: Stations whose neighbours one task looks for.
TASK_ROWS = 20_000


def located(stations: DataFrame) -> DataFrame:
    """Stations with a position on Earth."""
    return stations.where(F.col("lat").between(-90, 90) & F.col("long").between(-180, 180))


def distance_m(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Great-circle distance in whole metres (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(F.col(a)) - F.radians(F.col(b))) / 2), F.lit(2.0))
    chord = half(lat, other_lat) + F.cos(F.radians(F.col(lat))) * F.cos(F.radians(F.col(other_lat))) * half(long, other_long)
    return F.round(2.0 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))).cast("bigint")


def _cube(size: float | Column) -> list[Column]:
    """Coordinates of the cube of edge ``size`` that holds a position."""
    lat, long = F.radians(F.col("lat")), F.radians(F.col("long"))
    axes = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [F.floor(axis / size) for axis in axes]


def first_cube(offered: DataFrame, count: int, by: tuple[str, ...] = ()) -> float:
    """Edge, on the unit sphere, of the largest cubes in which a station shares its cube
    with no more than ``count`` stations on average."""
    sizes = F.explode(F.array(*[F.lit(edge / EARTH_RADIUS_M) for edge in FIRST_CUBES_M])).alias("size")
    cubes = offered.select(*by, "lat", "long", sizes).groupBy(*by, "size", *_cube(F.col("size"))).agg(F.count(F.lit(1)).alias("n"))
    crowd = cubes.groupBy("size").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd"))
    return crowd.where(F.col("crowd") <= count).agg(F.max("size")).first()[0] or FIRST_CUBES_M[0] / EARTH_RADIUS_M


def nearest(asking: DataFrame, offering: DataFrame, count: int, store: TableStore, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``count`` nearest stations of ``offering`` for each one of ``asking``, itself
    excluded: ``number``, ``rank``, ``neighbour`` and ``distance_m``, ties by number.

    Both have ``number``, ``lat`` and ``long``; with ``by``, only rows that agree in these
    columns are compared. Every search stores what it found in ``store``."""
    # Of stations at one spot, only the first few can be among anyone's nearest.
    spot = F.row_number().over(Window.partitionBy(*by, "lat", "long").orderBy("number"))
    offered = (offering.select(*by, "number", "lat", "long").distinct().withColumn("spot", spot)
               .where(F.col("spot") <= count + 1))
    store.replace("offered", offered)
    # The join may send either side to the other's tasks, so both are spread.
    spread = lambda rows: rows.repartition(1 + rows.count() // TASK_ROWS)
    offered = spread(store.read("offered"))
    left = asking.select(*by, "number", "lat", "long")
    steps = [F.lit(step).cast("bigint") for step in (-1, 0, 1)]
    rank = F.row_number().over(Window.partitionBy(*by, "number").orderBy(F.col("distance_m").asc_nulls_last(), "neighbour"))
    size, found = first_cube(offered, count, by), []
    while True:
        whole = size >= 2  # the cubes around any position hold the whole sphere
        cubes = spread(left)
        for name, place in zip("xyz", _cube(size)):
            cubes = cubes.withColumn(name, F.explode(F.array(*[place + step for step in steps])))
        there = offered.select(*by, F.col("number").alias("neighbour"), F.col("lat").alias("other_lat"),
                               F.col("long").alias("other_long"), *[c.alias(n) for n, c in zip("xyz", _cube(size))])
        pairs = (cubes.join(there, [*by, *"xyz"]).where("number != neighbour")
                 .select(*by, "number", "neighbour", distance_m("lat", "long", "other_lat", "other_long").alias("distance_m"))
                 # Whatever lies outside is at least the edge of a cube away, so only nearer ones are sure.
                 .where(F.lit(whole) | (F.col("distance_m") + 1 < size * EARTH_RADIUS_M))
                 .withColumn("rank", rank).where(F.col("rank") <= count))
        store.replace("near", pairs)
        near = store.read("near")
        if whole:
            found.append(near)
            break
        sure = near.where(F.col("rank") == count).select(*by, "number")
        found.append(near.join(sure, [*by, "number"], "left_semi"))
        store.replace("left", left.join(sure, [*by, "number"], "left_anti"))
        left = store.read("left")
        if left.isEmpty():
            break
        size = size * GROWTH if size * GROWTH < 1 else 2.0
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(*by, "number", "rank", "neighbour", "distance_m")
