"""The cleaned station list: built from feed lines, replaced or merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dockflow.functions import text


def latest_poll(feed: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Feed lines of the most recent poll; repeated lines are kept.

    The poll instant is found by a scalar subquery (one partial max per task),
    and the filter is evaluated next to the scan.
    """
    newest = feed.agg(F.max(time_col)).scalar()
    return feed.where(F.col(time_col) == newest)


def clean_stations(feed: DataFrame) -> DataFrame:
    """One cleaned station row per feed line.

    ``name`` becomes the title-cased label, ``position`` is parsed into
    ``lat``/``long``, ``commune`` is the address's town part and
    ``code_postal``/``dep`` are derived from it.
    """
    commune = text.commune("address")
    code = text.raw_postal_code(commune)
    dep = text.department(code)
    return feed.select(
        F.col("number").cast("long").alias("number"),
        text.display_name("name").alias("name"),
        "address", "position", "contract_name", "banking",
        text.position_part("position", 0).alias("lat"),
        text.position_part("position", 1).alias("long"),
        commune.alias("commune"),
        text.postal_zone(code, dep).alias("code_postal"),
        dep.alias("dep"),
    )


def station_list(feed: DataFrame) -> DataFrame:
    """The station list as of the latest landed poll (repeats kept)."""
    return clean_stations(latest_poll(feed))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


#: Raw feed fields a station-list row is cleaned from, with its poll instant.
WINNER_COLUMNS = ["number", "fetched_at", "name", "address", "position", "contract_name", "banking"]


def latest_station_rows(feed: DataFrame) -> DataFrame:
    """For each station number, its feed line from its own latest poll.

    Ties within that poll go to the least name, address, position and
    contract name (code-point order, nulls last), then banking false first.
    This is one grouped ``min`` over an ordering struct, so it aggregates
    partially on every task and a station listed many times per poll (a hub)
    never lands whole in one task. The result keeps ``fetched_at`` so that
    it can be merged again with later lines by the same rule.
    """
    key = F.struct(
        (-F.unix_micros("fetched_at")).alias("age"),
        *_nulls_last("name"), *_nulls_last("address"), *_nulls_last("position"),
        *_nulls_last("contract_name"), *_nulls_last("banking"),
    )
    picked = F.struct(key.alias("key"), *[F.col(c) for c in WINNER_COLUMNS[1:]])
    return (feed.where(F.col("number").isNotNull())
            .groupBy(F.col("number").cast("long").alias("number"))
            .agg(F.min(picked).alias("row"))
            .select("number", *[f"row.{c}" for c in WINNER_COLUMNS[1:]]))


def merge_winners(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge new feed lines into stored per-station winners.

    Applying the latest-poll rule to (stored winners + new lines) gives the
    same winners as applying it to every line ever landed, whatever order
    files arrive in, so the merge can run incrementally per batch of landed
    files while its state stays one row per station.
    """
    lines = feed.select(*WINNER_COLUMNS)
    if stored is not None:
        lines = stored.select(*WINNER_COLUMNS).unionByName(lines)
    return latest_station_rows(lines)


def station_name(stations: DataFrame, number: int) -> DataFrame:
    """Display name(s) listed for ``number``; no rows when it is absent."""
    return stations.where(F.col("number") == F.lit(number).cast("long")).select("name")


def station_points(stations: DataFrame) -> DataFrame:
    """Key and coordinates of every station row, for map markers."""
    return stations.select("number", "lat", "long")
