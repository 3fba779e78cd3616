"""Readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow import schemas

_SCHEMAS = {
    "dock_history": schemas.HISTORY,
    "feed_landed": schemas.FEED_LANDED,
    "series_export": schemas.SERIES,
    "feature_rows": schemas.FEATURES,
    "profile_docs": schemas.PROFILE_DOCS,
}
#: Rows that one task gets when a table is dealt out by keys, on average.
TASK_ROWS = 500_000
#: Spark writes a shuffle of up to so many tasks straight to files. For more it first
#: keeps and sorts the rows of each file split, and well-packed splits hold tens of millions.
DIRECT_TASKS = 200
#: Times ``TASK_ROWS`` that a task gets at most, on average, to stay within ``DIRECT_TASKS``.
MOST_SHARES = 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema: columns bind by name, and one
    that a file lacks reads as nulls.
    """
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from.

    A table stored as a folder of part files streams that folder; a table
    stored as one ``<name>.parquet`` file streams its folder, filtered to
    that file name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return data_dir.rstrip("/"), f"{name}.parquet"


def spread(df: DataFrame, *order: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task; before
    CPU-heavy per-row work it is split over the cluster: by ranges of
    ``order`` when given (rows that belong together stay together, and a
    hot key is split along the later columns), else round-robin. Inputs
    already split into enough partitions, as any large table is, pass
    through unchanged with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartitionByRange(cores, *order) if order else df.repartition(cores)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal a table of about ``rows`` rows out by ``keys``, for steps that sort or gather
    the rows of a key.

    The number of tasks follows the rows, so what one task holds doesn't grow with the
    table. Shuffled bytes are no measure of that: these tables shrink a lot when packed.
    Large tables get somewhat fuller tasks, so that the rows needn't be sorted on their way.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks > DIRECT_TASKS:
        tasks = max(DIRECT_TASKS, -(-rows // (TASK_ROWS * MOST_SHARES)))
    if tasks < 2:
        return df.repartition(*keys)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dock_history")


def read_feed_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_landed")


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_export").select("ts", "number", "bikes")


def read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows").select(*schemas.FEATURE_COLUMNS)


def read_profile_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_docs")
