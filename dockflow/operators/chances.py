"""The chance that a station will be without bikes shortly.

It is the share of past readings in the same state that were followed by an empty
station. A state is the number of bikes and its change since the last quarter of an
hour. Rare states lean on all readings with as many bikes, those on all readings of
empty or of stocked stations, and those on all readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dockflow.functions import times
from dockflow.operators import features, forecasts

#: Larger counts and changes are treated like these.
MOST_BIKES, MOST_CHANGE = 12, 4
#: Weight of the wider group, in readings.
PRIOR = 20
_CHANGES = 2 * MOST_CHANGE + 2  # one more for stations without an earlier reading


def _state() -> Column:
    """A number for the bikes and their change."""
    bikes = F.greatest(F.lit(0), F.least(F.lit(MOST_BIKES), F.col("bikes").cast("int")))
    change = F.greatest(F.lit(-MOST_CHANGE), F.least(F.lit(MOST_CHANGE), (F.col("bikes") - F.col("before")).cast("int")))
    return bikes * _CHANGES + F.coalesce(change + MOST_CHANGE, F.lit(_CHANGES - 1))


def readings_with_outcome(series: DataFrame) -> DataFrame:
    """Readings with a count: ``number``, ``ts``, ``bikes``, their ``state``, and whether
    the station ``came_empty`` 15 minutes later (null if unknown)."""
    table = features.offset_table(series, {"before": -forecasts.AHEAD, "ahead": forecasts.AHEAD}, keep_ts=True,
                                  complete=False)
    return table.where("bikes is not null").select("number", "ts", "bikes", _state().alias("state"),
                                                   (F.col("ahead") == 0).alias("came_empty"))


def chances_by_state(past: DataFrame) -> DataFrame:
    """``state`` and ``p_empty`` for every possible state, learned from ``past``."""
    seen = (past.where("came_empty is not null").groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("came_empty").alias("hits")))
    table = (past.sparkSession.range((MOST_BIKES + 1) * _CHANGES).select(F.col("id").cast("int").alias("state"))
             .join(seen, "state", "left").na.fill(0).withColumn("count", F.floor(F.col("state") / _CHANGES)))
    chance = F.lit(0.5)
    # The table has one row for each state, so these windows are over a few dozen rows.
    for group in ([], [F.col("count") == 0], ["count"], ["state"]):
        window = Window.partitionBy(*group)
        chance = (F.sum("hits").over(window) + PRIOR * chance) / (F.sum("n").over(window) + PRIOR)
    return table.select("state", chance.alias("p_empty"))


def empty_chances(readings: DataFrame, cut: int) -> DataFrame:
    """The chance of an empty station after each reading from ``cut`` on, learned from
    readings whose outcome was known by then."""
    past, ahead = forecasts.split_at(readings, cut)
    return ahead.join(F.broadcast(chances_by_state(past)), "state").select(
        "number", times.from_epoch("ts").alias("observed_at"), "bikes", "p_empty", "came_empty")
