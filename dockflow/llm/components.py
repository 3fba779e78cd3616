"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import stored


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that links ``a``-``b`` lead to, for 0 to ``size`` - 1."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang the larger neighbours of every node on its smallest
    neighbour, then do the same with the smaller ones. Links run from ``a`` down
    to ``b`` < ``a``; partial minima keep well-connected nodes cheap."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
    links = links.join(low, "b").select("a", F.col("low").alias("b")).distinct()
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every linked id
    that isn't the smallest of its component. ``links`` has id columns ``a`` and
    ``b`` in any order; null ids and links of an id to itself count for nothing.

    The number of rounds grows with the logarithm of the component size. Every
    round is stored, so a lost executor repeats one round at most."""
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        links = stored(_stars(links), "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
