"""The dashboard's data sets: fill map, station history, network charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dockflow import schemas
from dockflow.functions import measures, times
from dockflow.operators import rollups

#: Hour of day the fill map opens on.
DEFAULT_MAP_HOUR = 8
#: Window of a station's history chart.
HISTORY_HOURS = 24
#: Padding divisors of the network charts' y-axes.
NETWORK_PAD_DIVISOR = 99
ESTIMATE_PAD_DIVISOR = 20


def enrich_profile(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Every station-list row joined to its profile rows, with the fill rate.

    Inner join on ``number``: unmatched rows on either side are lost and
    repeated station rows repeat. The planner picks the join strategy from
    runtime sizes (AQE): a broadcast when one side is small, a shuffle join
    otherwise, so no side is broadcast on an unchecked guess.
    """
    return (stations.select(*schemas.STATION_COLUMNS)
            .join(profile.select("number", "hour", "bikes", "stands"), "number")
            .withColumn("prc_full", measures.percent_full("bikes", "stands")))


def fill_at_hour(profile: DataFrame, stations: DataFrame, hour: int = DEFAULT_MAP_HOUR) -> DataFrame:
    """How full each station is at ``hour``, with the map marker radius.

    The hour filter runs on the profile before the join, so only 1/24 of
    the profile is shuffled or broadcast.
    """
    if not 0 <= hour <= 23:
        raise ValueError(f"hour of day must be 0-23, got {hour}")
    at_hour = profile.where(F.col("hour") == hour).select("number", "hour", "bikes", "stands")
    return (stations.select("number", "name", "lat", "long")
            .join(at_hour, "number")
            .select("number", "name", "lat", "long", "hour",
                    measures.percent_full("bikes", "stands").alias("prc_full"))
            .withColumn("radius", measures.marker_radius("prc_full")))


def station_history(history: DataFrame, number: int, now=None,
                    hours: int = HISTORY_HOURS) -> DataFrame:
    """One station's readings at or after ``now - hours`` (no upper bound).

    ``now`` defaults to the latest poll of the whole history. The station and
    time predicates reach the Parquet scan as pushed filters.
    """
    return (rollups.trailing(history, now, hours * 3600, inclusive=True)
            .where(F.col("number") == F.lit(number).cast("long"))
            .select(times.to_second("datetime").alias("date"),
                    "bike_stands", "available_bike_stands", "available_bikes"))


def history_long(station_rows: DataFrame) -> DataFrame:
    """Station history in long form, three rows per reading, for the chart.

    ``variable`` carries the French measure label, ``heure`` the local clock
    time and ``numrow`` the chart's numbering: rows ordered by measure (in
    chart order) then date get ``n - 1`` down to ``0``. The numbering is
    computed from per-(measure, date) counts, so no single task has to sort
    all rows; only rows sharing a measure and an instant are numbered
    together, in any order.
    """
    names = list(measures.MEASURE_LABELS)
    long = (station_rows
            .unpivot("date", names, "variable", "value")
            .withColumn("measure_pos", F.array_position(F.array(*map(F.lit, names)), F.col("variable"))))
    per_key = long.groupBy("measure_pos", "date").agg(F.count(F.lit(1)).alias("cnt"))
    # Offsets over the distinct (measure, date) keys: three per poll of the
    # chart's 24 hours, a bounded table however large the history grows.
    key_order = Window.orderBy("measure_pos", "date")
    offsets = per_key.select(
        "measure_pos", "date",
        (F.sum("cnt").over(key_order.rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
        F.sum("cnt").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("measure_pos", "date").orderBy("value")
    return (long.join(offsets, ["measure_pos", "date"])
            .select("date",
                    measures.measure_label("variable").alias("variable"),
                    F.col("value").cast("int").alias("value"),
                    times.clock_label("date").alias("heure"),
                    (F.col("total") - 1 - F.coalesce(F.col("before"), F.lit(0))
                     - (F.row_number().over(within) - 1)).cast("long").alias("numrow")))


def value_bounds(df: DataFrame, col: str, pad: float | None = None,
                 divisor: float | None = None) -> DataFrame:
    """Padded y-axis range ``(min - p, max + p)`` of ``col``, nulls ignored.

    ``p`` is ``pad`` when given, else ``max / divisor``. One row; both
    bounds null when ``col`` has no value.
    """
    lo, hi = F.min(col).cast("double"), F.max(col).cast("double")
    p = F.lit(float(pad)) if pad is not None else hi / divisor
    return df.agg((lo - p).alias("lower"), (hi + p).alias("upper"))


def network_chart(totals: DataFrame, tz: str = times.LOCAL_ZONE) -> DataFrame:
    """Network totals with local weekday labels and a 1..n index by time.

    ``totals`` holds one row per poll of a bounded horizon (72 hours), so the
    ordered numbering runs over a small, already aggregated table.
    """
    return totals.select(
        "datetime", "available_stands",
        times.weekday_clock_label("datetime", tz).alias("heure"),
        F.row_number().over(Window.orderBy("datetime")).cast("long").alias("numrow"))


def hourly_estimate(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly mean free docks per reading times the current station count.

    The station count is a scalar subquery; ``hourly`` has one row per hour
    of a bounded horizon (30 days), so its ordered index is cheap.
    """
    c = stations.agg(F.count(F.lit(1))).scalar()
    day = times.day_key("hour_key")
    return hourly.select(
        "hour_key", day.alias("day"),
        (F.col("mean_free_stands") * c).cast("double").alias("estimate"),
        F.row_number().over(Window.orderBy(day, "hour_key")).cast("long").alias("row_index"))
