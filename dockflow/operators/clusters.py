"""Groups of stations whose fill changes alike over the day.

Lloyd's algorithm on the stations' curves. Only centres and counts reach the Spark
driver; a row's cluster always follows from the centres, so equal curves share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HOURS = 24
#: A grouping is stable once no curve is this much nearer to another centre.
TOLERANCE = 1.01
MAX_ROUNDS = 200


def fill_curves(profile: DataFrame) -> DataFrame:
    """``number`` and ``curve``, the fill in per cent at each hour of day, of the
    stations that have one at every hour."""
    fill = F.when(F.col("stands") != 0, F.col("bikes") * 100 / F.col("stands"))
    return (profile.select("number", "hour", fill.alias("fill")).where("fill is not null").groupBy("number")
            .agg(F.array_sort(F.collect_list(F.struct("hour", "fill"))).alias("fills"))
            .where(F.size("fills") == HOURS).select("number", F.col("fills.fill").alias("curve")))


def _distances(centres: list[list[float]]) -> Column:
    """Euclidean distances of ``curve`` to all centres, in their order."""
    apart = lambda centre: F.sqrt(F.aggregate(F.zip_with("curve", centre, lambda x, y: (x - y) * (x - y)),
                                              F.lit(0.0), lambda total, x: total + x))
    return F.transform(F.lit(centres), apart)


def _nearest(centres: list[list[float]]) -> Column:
    """Number (from 0) of the nearest centre, the first of equally near ones."""
    distances = _distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _farthest(curves: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The curve farthest from all centres, if any lies apart from them."""
    row = curves.select("curve", F.array_min(_distances(centres)).alias("at")).orderBy(F.desc("at"), "curve").first()
    return list(row["curve"]) if row and row["at"] > 0 else None


def usage_clusters(curves: DataFrame, k: int) -> DataFrame:
    """``number``, ``cluster`` (1 to ``k``) and ``distance`` to the mean curve of the
    cluster. All clusters occur unless there are fewer than ``k`` different curves.

    The first centres are curves far apart. A cluster that loses all its curves starts
    again at the curve farthest from the others' centres."""
    first = curves.orderBy("curve").first()
    if first is None:
        return curves.select("number", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    seeds = [list(first["curve"])]
    while len(seeds) < k and (far := _farthest(curves, seeds)):
        seeds.append(far)
    for left in reversed(range(MAX_ROUNDS)):
        grouped = curves.select("curve", _nearest(seeds).alias("cluster"))
        means = {r["cluster"]: [r[f"h{h}"] for h in range(HOURS)] for r in grouped.groupBy("cluster").agg(
            *[F.avg(F.get("curve", F.lit(h))).alias(f"h{h}") for h in range(HOURS)]).collect()}
        if len(means) < len(seeds):
            seeds = [means[c] for c in sorted(means)]
            seeds.append(_farthest(curves, seeds) or seeds[0])
            continue
        centres = [means[c] for c in range(len(seeds))]
        near = grouped.select("cluster", _distances(centres).alias("near"))
        unstable = near.where(F.get("near", "cluster") > TOLERANCE * F.array_min("near"))
        if not left or unstable.isEmpty():
            break
        seeds = centres
    placed = curves.withColumn("cluster", _nearest(seeds))
    return placed.select("number", (F.col("cluster") + 1).alias("cluster"),
                         F.get(_distances(centres), "cluster").alias("distance"))
