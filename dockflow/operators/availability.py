"""When riders find no bike or no dock, how zones fill, and what moves in a day.

A station's readings are looked at day by day first and joined across days after
that, so a busy station uses many tasks.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window, functions as F

from dockflow.functions import times
from dockflow.operators import neighbours
from dockflow.sources import tables
from dockflow.sources.store import TableStore

#: Kinds of shortage and the count that is zero.
SHORTAGES = {"empty": "available_bikes", "full": "available_bike_stands"}
#: Nearest stations among which walks are looked up, in turn, before polls are searched one by one.
NEIGHBOURS = (8, 64, 512)


def shortage_spells(history: DataFrame) -> DataFrame:
    """Longest runs of a station's polls at which it was open without bikes, or
    without free docks: ``number``, ``kind``, ``started_at``, ``ended_at``, ``polls``.

    Polls at which a station has no row don't end a run; polls at which it is closed do.
    The polls of a run share the number of other polls before them. It is counted
    within days, and the days' totals are added up over the station's history."""
    is_open = F.col("status") == "OPEN"
    rows = history.select(F.col("number").cast("long").alias("number"), F.to_date("datetime").alias("day"), "datetime",
                          *[F.when(is_open, F.col(count)).alias(kind) for kind, count in SHORTAGES.items()])
    polls = (tables.dealt(rows, history.count(), "number", "day").groupBy("number", "day", "datetime")
             .agg(*[F.coalesce(F.max(kind) == 0, F.lit(False)).alias(kind) for kind in SHORTAGES]))
    so_far = Window.partitionBy("number", "day").orderBy("datetime")
    sides = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("short"), F.count_if(~F.col(kind)).over(so_far).alias("others"))
             for kind in SHORTAGES]
    polls = (polls.select("number", "day", "datetime", F.array(*sides).alias("sides"))
             .select("number", "day", "datetime", F.explode("sides").alias("side")).select("number", "day", "datetime", "side.*"))
    day = ["number", "kind", "day"]
    runs = (polls.where("short").groupBy(*day, "others")
            .agg(F.min("datetime").alias("started_at"), F.max("datetime").alias("ended_at"), F.count(F.lit(1)).alias("polls")))
    before = (polls.groupBy(*day).agg(F.max("others").alias("total"))
              .withColumn("before", F.sum("total").over(Window.partitionBy("number", "kind").orderBy("day")) - F.col("total"))
              .drop("total"))
    return (runs.join(before, day)
            .groupBy("number", "kind", (F.col("before") + F.col("others")).alias("run"))
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("polls").alias("polls"))
            .drop("run"))


def daily_flows(series: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per UTC day: the falls and rises
    of its count from one reading to the next, on the day of the later one."""
    finite = F.col("bikes").isNotNull() & ~F.isnan("bikes") & (F.abs("bikes") < float("inf"))
    readings = series.where(finite).select("number", "ts", "bikes", F.to_date(times.from_epoch("ts")).alias("day"))
    change = F.col("bikes") - F.lag("bikes").over(Window.partitionBy("number", "day").orderBy("ts"))
    days = (readings.withColumn("change", change).groupBy("number", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("fell"),
                 F.sum(F.greatest("change", F.lit(0.0))).alias("rose"), F.min(F.struct("ts", "bikes")).alias("first"),
                 F.max(F.struct("ts", "bikes")).alias("last")))
    overnight = F.col("first.bikes") - F.lag("last.bikes").over(Window.partitionBy("number").orderBy("day"))
    total = lambda within, change: F.coalesce(within, F.lit(0.0)) + F.greatest(F.coalesce(change, F.lit(0.0)), F.lit(0.0))
    return (days.withColumn("overnight", overnight)
            .select("number", "day", "readings", total("fell", -F.col("overnight")).alias("taken"),
                    total("rose", F.col("overnight")).alias("returned"),
                    times.from_epoch("first.ts").alias("first_reading"), times.from_epoch("last.ts").alias("last_reading")))


def zone_fill(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations, mean bikes, mean docks and fill of each postal zone by hour of day.
    Large stations weigh more: the fill is a ratio of sums."""
    zones = (profile.where("bikes is not null and stands is not null").join(stations.select("number", "code_postal"), "number")
             .groupBy("code_postal", "hour")
             .agg(F.count(F.lit(1)).alias("stations"), F.sum("bikes").alias("bikes"), F.sum("stands").alias("stands")))
    return zones.withColumn("prc_full", F.when(F.col("stands") != 0, F.col("bikes") * 100 / F.col("stands")))


def _marked_polls(history: DataFrame, stations: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The polls, and for each located station and kind the polls it has and those it serves.

    Each poll is a bit of one of the day's ``part``s, so a station's day takes a few numbers
    instead of a row for each poll."""
    place = F.row_number().over(Window.partitionBy("day").orderBy("datetime")) - 1
    polls = history.select("datetime").distinct().withColumn("day", F.to_date("datetime")).withColumn("place", place)
    store.replace("polls", polls.select("datetime", "day", F.floor(F.col("place") / 64).cast("int").alias("part"),
                                        F.expr("shiftleft(1L, place % 64)").alias("bit")))
    polls = store.read("polls")
    has = lambda count: F.bit_or(F.when((F.col("status") == "OPEN") & (F.col(count) > 0), F.col("bit")).otherwise(F.lit(0).cast("long")))
    marks = (history.join(polls, "datetime").groupBy(F.col("number").cast("long").alias("number"), "day", "part")
             .agg(F.bit_or("bit").alias("polls"), has("available_bikes").alias("bike"), has("available_bike_stands").alias("dock"))
             .join(stations.select("number"), "number", "left_semi"))
    store.replace("marks", marks.unpivot(["number", "day", "part", "polls"], ["bike", "dock"], "kind", "serves"))
    return polls, store.read("marks")


def walks_when_unserved(history: DataFrame, stations: DataFrame, store: TableStore) -> DataFrame:
    """How far riders walk when a station has no bike, or no free dock: ``number``,
    ``kind`` (bike or dock), ``polls``, ``unserved`` and the mean and longest distance to
    the nearest station that serves at the same poll.

    Each station's nearest neighbours are found once for all polls. Polls at which none of
    them serves are looked up among more neighbours, and the few that remain are searched
    poll by poll. Polls at which no other station serves count as unserved, but have no
    distance."""
    store.replace("located", stations.select("number", "lat", "long"))
    stations = store.read("located")
    polls, marks = _marked_polls(history, stations, store)
    block = ["kind", "day", "part"]
    anyone = marks.groupBy(*block).agg(F.bit_or("serves").alias("anyone"))
    store.replace("unserved", marks.join(F.broadcast(anyone), block)
                  .select("number", *block, F.expr("polls & ~serves & anyone").alias("asked")).where("asked != 0"))
    left, walks = store.read("unserved"), []
    offering = stations.join(marks.where("serves != 0").select("number").distinct(), "number")
    serving = marks.where("serves != 0").select(F.col("number").alias("neighbour"), *block, "serves")
    nearer = Window.partitionBy("number", *block).orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    for count in NEIGHBOURS:
        if left.isEmpty():
            break
        near = neighbours.nearest(stations.join(left.select("number").distinct(), "number"), offering, count, store)
        found = (left.join(near, "number").join(serving, ["neighbour", *block])
                 .withColumn("served", F.coalesce(F.bit_or("serves").over(nearer), F.lit(0).cast("long")))
                 .select("number", *block, "distance_m", F.expr("asked & serves & ~served").alias("hits")).where("hits != 0"))
        store.replace("walks", found)
        found = store.read("walks")
        walks.append(found.select("number", "kind", "distance_m", F.bit_count("hits").cast("long").alias("n")))
        done = found.groupBy("number", *block).agg(F.bit_or("hits").alias("done"))
        store.replace("unserved", left.join(done, ["number", *block], "left")
                      .select("number", *block, F.expr("asked & ~coalesce(done, 0L)").alias("asked")).where("asked != 0"))
        left = store.read("unserved")
    if not left.isEmpty():
        at = ["kind", "datetime"]
        asking = left.join(polls, ["day", "part"]).where("asked & bit != 0").select(*at, "number")
        offers = (marks.join(polls, ["day", "part"]).where("serves & bit != 0").select(*at, "number")
                  .join(asking.select(*at).distinct(), at, "left_semi"))
        far = neighbours.nearest(asking.join(stations, "number"), offers.join(stations, "number"), 1, store, by=("kind", "datetime"))
        walks.append(far.select("number", "kind", "distance_m", F.lit(1).cast("long").alias("n")))
    out = (marks.groupBy("number", "kind").agg(F.sum(F.bit_count("polls")).alias("polls"),
                                               F.sum(F.bit_count(F.expr("polls & ~serves"))).alias("unserved")))
    if not walks:
        return out.select("*", F.lit(None).cast("double").alias("mean_walk_m"), F.lit(None).cast("long").alias("longest_walk_m"))
    lengths = (functools.reduce(DataFrame.unionByName, walks).groupBy("number", "kind")
               .agg((F.sum(F.col("distance_m") * F.col("n")) / F.sum("n")).alias("mean_walk_m"),
                    F.max("distance_m").alias("longest_walk_m")))
    return out.join(lengths, ["number", "kind"], "left")
