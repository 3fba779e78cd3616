"""A versioned table store on any Hadoop-compatible file system.

Rollups, the station list and the minute series are "replaced as a whole" on
each refresh. Replacing a Parquet folder in place is not atomic and deletes
what readers may still be scanning, so the store never overwrites: each
replace writes a new version folder ``<root>/<table>/v=<run id>`` and readers
take the newest version that finished writing (it has a ``_SUCCESS`` marker).
Older versions stay until an operator's retention policy removes them.

Append-only tables (the availability history) are plain Parquet folders
partitioned by ``snapshot_date``; appends never touch existing files.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import run_folder, run_id


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, store_root: str | None = None) -> "TableStore":
        """The store at ``store_root`` when given (a persistent store whose
        tables and stream checkpoints carry over between runs), else a fresh
        run folder of ``job`` under the shared checkpoint root."""
        return cls(spark, store_root or run_folder(spark, job))

    # -- paths -------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return [*self._committed(name)][::-1]

    def _committed(self, name: str) -> Iterator[str]:
        """Committed versions, newest first. Names sort by time, so whoever wants the
        newest one checks the marker of no other, unless a writer is still at work."""
        fs, base = self._fs(self.table_path(name))
        if not fs.exists(base):
            return
        found = [status.getPath() for status in fs.listStatus(base) if status.getPath().getName().startswith("v=")]
        for path in sorted(found, key=lambda path: path.getName(), reverse=True):
            if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                yield path.toString()

    def current_path(self, name: str) -> str | None:
        return next(self._committed(name), None)

    # -- writes ------------------------------------------------------------
    def version_path(self, name: str) -> str:
        """A fresh version folder of ``name`` for a writer of its own; the
        version counts once the writer leaves its ``_SUCCESS`` marker."""
        return f"{self.table_path(name)}/v={run_id()}"

    def replace(self, name: str, df: DataFrame, fmt: str = "parquet",
                **options) -> str:
        """Write ``df`` as the new current version of ``name``; return its path."""
        path = self.version_path(name)
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Append ``df`` to the append-only table ``name``; return the table path."""
        path = self.table_path(name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # -- reads -------------------------------------------------------------
    def read(self, name: str, schema=None, fmt: str = "parquet", **options) -> DataFrame | None:
        """The current version of ``name``, or None if it was never written."""
        path = self.current_path(name)
        if path is None:
            return None
        reader = self.spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def read_appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))
