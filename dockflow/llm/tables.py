"""Shared table helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import run_folder


#: Folders that ``stored`` has made since ``recorded`` began.
_record: list[str] | None = None


@contextmanager
def recorded() -> Iterator[list[str]]:
    """Record the folders that ``stored`` makes meanwhile, for ``removed``."""
    global _record
    before, _record = _record, []
    try:
        yield _record
    finally:
        _record = before


def removed(spark: SparkSession, folders: list[str]) -> None:
    """Delete recorded folders, whose results are no longer read."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps and lost executors read the files and
    never repeat the work behind them.
    """
    path = run_folder(df.sparkSession, f"corpus/{name}")
    if _record is not None:
        _record.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_part(doc_id: str, parts: int):
    """crc32 of the id's decimal text modulo ``parts``, for stable folds."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % parts
