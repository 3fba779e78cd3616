"""Clock and time-key expressions.

Every stored time is a UTC instant. Wall-clock views convert explicitly with
``from_utc_timestamp`` and format under the session's UTC clock (see
``dockflow.session.use_utc``), so results never depend on the host's zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

#: Zone of the network's dashboard clocks.
LOCAL_ZONE = "Europe/Paris"

# The feed's own report time: a wall time with an explicit UTC offset.
_FEED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
_FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
#: The only offset the original ingestion understood (winter time).
WINTER_OFFSET = "+01:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_feed_time(text) -> Column:
    """True where ``text`` has the form ``yyyy-MM-ddTHH:mm:ss±hh:mm``."""
    return F.coalesce(_col(text).rlike(_FEED_TIME), F.lit(False))


def feed_offset(text) -> Column:
    """The ``±hh:mm`` offset of a feed time (the text's last six characters)."""
    return F.substring(_col(text), -6, 6)


def parse_feed_time(text, winter_only: bool = False) -> Column:
    """Read a feed time as the UTC instant it denotes; null if malformed.

    With ``winter_only`` only the ``+01:00`` offset is accepted, as the
    original ingestion did; every other offset gives null.
    """
    text = _col(text)
    ok = is_feed_time(text)
    if winter_only:
        ok = ok & (feed_offset(text) == WINTER_OFFSET)
    return F.when(ok, F.try_to_timestamp(text, F.lit(_FEED_TIME_FORMAT)))


def minute_epoch(ts) -> Column:
    """The instant floored to the whole minute, in epoch seconds."""
    return F.floor(F.unix_seconds(_col(ts)) / 60).cast("long") * 60


def utc_hour_key(ts) -> Column:
    """The UTC hour as ``yyyy-MM-ddTHH``, such as ``2024-03-28T08``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH")


def wall_clock(ts, tz: str) -> Column:
    """The instant shifted to the wall clock of ``tz`` (read it in UTC)."""
    return F.from_utc_timestamp(_col(ts), tz)


def hour_of_day(ts, tz: str = LOCAL_ZONE) -> Column:
    """Hour of day 0-23 on the clock of ``tz``; follows clock changes."""
    return F.hour(wall_clock(ts, tz)).cast("int")


def clock_label(ts, tz: str = LOCAL_ZONE) -> Column:
    """``HH:mm`` on the clock of ``tz``."""
    return F.date_format(wall_clock(ts, tz), "HH:mm")


#: French weekday names, Monday first.
FRENCH_WEEKDAYS = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]


def weekday_clock_label(ts, tz: str = LOCAL_ZONE, language: str = "en") -> Column:
    """``Thursday 28 09:00``: weekday, day of month and time in ``tz``.

    ``language="fr"`` gives ``jeudi 28 09:00``.
    """
    local = wall_clock(ts, tz)
    if language == "fr":
        names = F.array(*[F.lit(n) for n in FRENCH_WEEKDAYS])
        return F.concat_ws(" ", F.get(names, F.weekday(local)), F.date_format(local, "dd HH:mm"))
    return F.date_format(local, "EEEE dd HH:mm")


def day_key(hour_key) -> Column:
    """The date part (first ten characters) of an hour key."""
    return F.substring(_col(hour_key), 1, 10)


def from_epoch(seconds) -> Column:
    """Epoch seconds as a UTC instant."""
    return F.timestamp_seconds(_col(seconds))


def to_second(ts) -> Column:
    """The instant truncated to the whole second."""
    return F.date_trunc("second", _col(ts))


def instant(value) -> Column:
    """A UTC instant literal from a datetime or an ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def seconds(n: int) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))
