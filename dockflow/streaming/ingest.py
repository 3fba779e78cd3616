"""Continuous ingestion of landed feed files into the availability history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from dockflow import schemas
from dockflow.operators import snapshots
from dockflow.sources import feed

#: How often new landed files are picked up in production.
INGEST_TRIGGER = "1 minute"
#: File streams skip files that are this much older than the newest one; a
#: century keeps every late file.
KEEP_ALL_FILES = "36500d"
#: Columns of a stream of whole files.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def landed_csv_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed feed CSV files (``;``-separated, headed) as a stream of feed lines.

    Columns are found by each file's own header, and a file that lacks a needed one
    fails the stream. A value that can't be read becomes null and its line stays. The
    poll instant is read from each file's path, never from the processing clock, so
    files picked up together stay separate polls.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
             .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
             .option("maxFileAge", KEEP_ALL_FILES).load(landing_dir))
    return feed.feed_lines(files)


def check_columns(spark: SparkSession, landing_dir: str, file_glob: str, schema: T.StructType) -> None:
    """Refuse landed Parquet files whose columns differ from the declared ones, which
    would read as nulls. Spark merges the files' schemas on its tasks."""
    files = (spark.read.option("mergeSchema", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", file_glob).parquet(landing_dir))
    if odd := set(files.columns) ^ set(schema.names):
        raise ValueError(f"files in {landing_dir} don't have the declared columns; they differ in {', '.join(sorted(odd))}")


def landed_table_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines already carrying ``source_file`` and ``fetched_at``
    (Parquet landing), as a stream of the files matching ``file_glob`` in
    ``landing_dir``, oldest first. What has landed by now must have the declared columns."""
    check_columns(spark, landing_dir, file_glob, schemas.FEED_LANDED)
    reader = (spark.readStream.schema(schemas.FEED_LANDED)
              .option("pathGlobFilter", file_glob)
              .option("maxFileAge", KEEP_ALL_FILES))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def start_snapshot_ingest(feed_lines: DataFrame, history_path: str, checkpoint: str,
                          available_now: bool = False, trigger: str = INGEST_TRIGGER,
                          winter_only: bool = False):
    """Append every feed line, as a history row, to the history table.

    The file sink commits each micro-batch atomically in its metadata log,
    and the checkpoint records which landed files were consumed, so a stop
    and restart keeps every input row exactly once. ``available_now`` drains
    what has landed and stops (incremental batch runs); otherwise the query
    polls every ``trigger``. Returns the running query.
    """
    rows = snapshots.with_snapshot_date(snapshots.snapshot_rows(feed_lines, winter_only))
    writer = (rows.writeStream
              .format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("snapshot_date")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(history_path)
