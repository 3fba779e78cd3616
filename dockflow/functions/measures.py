"""Availability measures shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Display labels of the three history measures, in chart order.
MEASURE_LABELS = {
    "bike_stands": "Emplacements",
    "available_bike_stands": "Places libres",
    "available_bikes": "Vélos",
}
#: Divisor turning a fill percentage into a map marker radius.
MARKER_DIVISOR = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_full(bikes, stands) -> Column:
    """``bikes * 100 / stands``; null when stands is 0 or null or bikes is null."""
    bikes, stands = _col(bikes), _col(stands)
    return F.when(stands != 0, F.try_divide(bikes * 100, stands)).cast("double")


def marker_radius(prc_full) -> Column:
    return _col(prc_full) / MARKER_DIVISOR


def measure_label(variable) -> Column:
    variable = _col(variable)
    expr = None
    for name, label in MEASURE_LABELS.items():
        expr = (F.when(variable == name, label) if expr is None
                else expr.when(variable == name, label))
    return expr
