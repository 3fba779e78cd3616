"""Landed feed CSV files: reading them by their own headers, and appending to the history."""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow import schemas
from dockflow.operators import snapshots

#: Where a landed file's path carries its poll instant, to the second or finer:
#: stations_YYYYMMDDTHHMMSSZ.csv
POLL_IN_PATH = r"(\d{8}T\d{6}(?:\.\d{1,6})?)Z"
#: Columns that the history takes from every file.
NEEDED = [c for c in schemas.HISTORY_COLUMNS if c != "datetime"]
#: Lines of a file that a task holds at a time.
BATCH_LINES = 20_000


def file_lines(path: str, content: pa.Buffer) -> Iterator[list[str | None]]:
    """The lines of one headed, ``;``-separated file, their fields in the declared order.

    Columns are found by the names in the file's header. Fields that a line lacks are
    null; a file without one of the needed columns is refused. Lines are read one at a
    time, so only the file's bytes are held whole."""
    csv.field_size_limit(1 << 30)  # names and addresses may be long
    text = io.TextIOWrapper(pa.BufferReader(content), encoding="utf-8-sig", errors="replace", newline="")
    rows = csv.reader(text, delimiter=";")
    header = [name.strip() for name in next(rows, [])]
    if missing := [name for name in NEEDED if name not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(header)}")
    places = [header.index(f.name) if f.name in header else None for f in schemas.FEED_CSV.fields]
    return ([(row[k] or None) if k is not None and k < len(row) else None for k in places] for row in rows if row)


def feed_lines(files: DataFrame) -> DataFrame:
    """Feed lines of landed files given by ``path`` and ``content``, one poll each.

    A value that can't be read as its type becomes null and its line stays. Each line
    carries its file's path and the poll instant written there."""
    names = [f.name for f in schemas.FEED_CSV.fields]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                lines = file_lines(path.as_py(), content.as_buffer())
                while some := list(itertools.islice(lines, BATCH_LINES)):
                    yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(some), pa.string()),
                                                      *[pa.array(c, pa.string()) for c in zip(*some)]], ["source_file", *names])

    lines = files.select("path", "content").mapInArrow(parse, ", ".join(f"{n} string" for n in ["source_file", *names]))
    poll = F.regexp_extract("source_file", POLL_IN_PATH, 1)
    return lines.select(
        "source_file", F.try_to_timestamp(F.concat(F.regexp_replace(poll, r"\..*", ""), F.rpad(F.concat(F.lit("."), F.regexp_extract(
            poll, r"\.(.*)", 1)), 7, "0")), F.lit("yyyyMMdd'T'HHmmss.SSSSSS")).alias("fetched_at"),
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.FEED_CSV.fields])


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feed lines of all landed CSV files under ``path``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(path))
    return feed_lines(files)


def append_snapshots(history_rows: DataFrame, path: str) -> str:
    """Append history rows to the history table at ``path``, partitioned by
    poll date; nothing is deduplicated and existing files are untouched.

    A folder that a stream writes to is refused: its readers see only what the stream
    has committed, so they would never find these rows."""
    folder = history_rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_spark_metadata")
    if folder.getFileSystem(history_rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        raise ValueError(f"{path} is written by a stream; land the rows as feed files instead")
    (snapshots.with_snapshot_date(history_rows.select(*schemas.HISTORY_COLUMNS))
     .write.mode("append").partitionBy("snapshot_date").parquet(path))
    return path
