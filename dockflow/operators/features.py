"""Minute series and time-offset training tables.

Offsets are times, not row counts: a station's reading "15 minutes earlier"
exists only if the series has a row exactly 900 seconds before. Closed
stations leave gaps, so ``lag``/``lead`` over rows would pair the wrong
readings.

Instead of one self-join per offset (each a shuffle of the series), every
station's series is cut into blocks of time, and window frames look up all
offsets within a block. A reading is sent to its own block and to those others
in which a row needs it, so the series is shuffled once, hardly larger than it
is. The blocks also spread a station that owns a third of the series over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dockflow.functions import times
from dockflow.sources import tables

#: Offsets of the model table as originally written: the label ``mp15`` lies
#: 15 minutes in the past and the predictors in the future. Seconds to add to
#: a row's time to reach the reading each column takes.
OFFSETS_AS_WRITTEN = {"mp15": -900, "mm30": 1800, "hm1": 3600, "hm24": 86400, "hm25": 90000}
#: The same columns turned for a true forecast: label ahead, predictors past.
OFFSETS_FORECAST = {name: -delta for name, delta in OFFSETS_AS_WRITTEN.items()}
#: As written, with the four extra offsets restored.
OFFSETS_ALL_AS_WRITTEN = {"mp15": -900, "mp30": -1800, "mp45": -2700, "mp60": -3600,
                          "mm30": 1800, "hm1": 3600, "hm2": 7200, "hm24": 86400, "hm25": 90000}
DIRECTIONS = {"as_written": OFFSETS_AS_WRITTEN, "forecast": OFFSETS_FORECAST}
#: A block is the same part of the day over one week. Most offsets are a few hours, or
#: about a day, so few readings are needed in a second block.
WEEK, PART_OF_DAY = 7 * 86400, 6 * 3600
#: Rows shown when previewing a series.
PREVIEW_ROWS = 20


def open_only(history: DataFrame) -> DataFrame:
    """Readings of open stations (status exactly ``OPEN``)."""
    return history.where(F.col("status") == "OPEN")


def minute_series(history: DataFrame) -> DataFrame:
    """One bike count per open station per minute.

    The count comes from the minute's latest reading; among readings sharing
    that instant the greatest count wins, a missing count ranking lowest.
    Repeated rows change nothing. Hardly any readings share a minute, so they are
    dealt out first: merging them where they are read would gather a file's readings
    in one task and save nothing.
    """
    readings = open_only(history).select(times.minute_epoch("datetime").alias("ts"),
                                         F.col("number").cast("long").alias("number"),
                                         _latest_reading_key("datetime", "available_bikes").alias("key"))
    return (tables.dealt(readings, history.count(), "ts", "number").groupBy("ts", "number")
            .agg(F.max("key").alias("key"))
            .select("ts", "number", _reading_from_key("key").alias("bikes")))


# Within one minute, "latest reading, then largest count, a missing count
# lowest" is the order of one long: the reading's microsecond inside the
# minute (26 bits) above the count shifted to be non-negative (33 bits, 0 for
# a missing count). A max over a long runs in Spark's fixed-width hash
# aggregation, where a max over a struct cannot.
_COUNT_BITS = 33
_COUNT_SHIFT = (1 << 31) + 1


def _latest_reading_key(ts: str, count: str):
    in_minute = F.pmod(F.unix_micros(ts), F.lit(60_000_000))
    shifted = F.coalesce(F.col(count).cast("long") + _COUNT_SHIFT, F.lit(0))
    return F.shiftleft(in_minute, _COUNT_BITS) + shifted


def _reading_from_key(key: str):
    shifted = F.col(key).bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))
    return F.when(shifted > 0, (shifted - _COUNT_SHIFT).cast("double"))


def minute_series_single_reading(history: DataFrame) -> DataFrame:
    """The minute series as a value-less reducer produced it: a minute with
    two or more readings (copies included) loses its value."""
    return (open_only(history)
            .groupBy(times.minute_epoch("datetime").alias("ts"),
                     F.col("number").cast("long").alias("number"))
            .agg(F.when(F.count(F.lit(1)) == 1, F.first("available_bikes"))
                 .cast("double").alias("bikes")))


def preview(series: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by time, then station (a distributed top-k)."""
    return series.orderBy("ts", "number").limit(n)


def offset_table(series: DataFrame, offsets: dict[str, int], keep_ts: bool = False,
                 value_col: str = "bikes", complete: bool = True, rows: int | None = None) -> DataFrame:
    """Attach to each series row the same station's values at exact offsets.

    ``offsets`` maps an output column to the seconds to add to a row's time
    to reach the reading it takes. A row is kept only when every offset
    reading exists; a present reading with a null value gives null. Unless
    ``complete``, every row is kept, and missing readings give null too. The
    series must hold one row per ``(number, ts)``. It is counted unless ``rows`` says
    about how many it has.
    """
    block = lambda at: F.floor(at / WEEK) * (86400 // PART_OF_DAY) + F.floor(F.pmod(at, F.lit(86400)) / PART_OF_DAY)
    served = F.array_distinct(F.array(block(F.col("ts")), *[block(F.col("ts") - delta) for delta in offsets.values()]))
    sent = tables.dealt(series.select("number", "ts", value_col, F.explode(served).alias("block")),
                        series.count() if rows is None else rows, "number", "block")
    # With one row per (number, ts) each frame holds at most one reading, so a
    # plain max returns it; the count tells a missing reading from a present null.
    readings = Window.partitionBy("number", "block").orderBy("ts")
    at = {name: readings.rangeBetween(delta, delta) for name, delta in offsets.items()}
    met = sent.select("number", "ts", "block", value_col, *[F.max(value_col).over(frame).alias(name) for name, frame in at.items()],
                      *[F.count(F.lit(1)).over(frame).alias(f"{name}_rows") for name, frame in at.items() if complete])
    kept = met.where(F.col("block") == block(F.col("ts")))
    for name in offsets if complete else ():
        kept = kept.where(F.col(f"{name}_rows") > 0)
    return kept.select(*(["ts"] if keep_ts else []), value_col, "number", *offsets)


def offset_reading(series: DataFrame, seconds: int = 900) -> DataFrame:
    """Each row with the same station's reading exactly ``seconds`` earlier."""
    return (offset_table(series, {"offset_bikes": -seconds}, keep_ts=True)
            .select("ts", "number", "bikes", "offset_bikes"))


def training_features(series: DataFrame, direction: str = "as_written",
                      offsets: dict[str, int] | None = None) -> DataFrame:
    """The model table: bikes now plus the readings at each offset.

    ``direction`` picks the offset set: ``as_written`` (label in the past,
    predictors in the future) or ``forecast`` (label ahead, predictors in
    the past); ``offsets`` overrides both.
    """
    chosen = offsets if offsets is not None else DIRECTIONS[direction]
    return offset_table(series, chosen)
