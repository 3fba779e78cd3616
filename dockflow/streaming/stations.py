"""Continuous merge of landed feed files into the station list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockflow.operators import stations
from dockflow.sources.store import TableStore

MERGE_TRIGGER = "1 minute"


def start_station_list_merge(feed_lines: DataFrame, store: TableStore, checkpoint: str,
                             available_now: bool = False, trigger: str = MERGE_TRIGGER):
    """Fold each micro-batch of feed lines into the stored station list.

    State is one winning line per station (``station_winners``); each batch
    writes a new version of it and of the cleaned ``stations`` table. A batch
    replayed after a failure merges the same lines again, which changes
    nothing, so the result is exact under restarts.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = stations.merge_winners(store.read("station_winners"), batch)
        store.replace("station_winners", winners)
        store.replace("stations", stations.clean_stations(store.read("station_winners")))

    writer = (feed_lines.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
