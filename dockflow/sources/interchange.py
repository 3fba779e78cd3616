"""CSV interchange with outside tools: history export, minute series export
and the model table's CSV parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dockflow import schemas

#: Time text that reads back to the same UTC instant to the microsecond.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Rows of one exported CSV file. Texts may hold line breaks, so a file is read
#: by one task.
EXPORT_FILE_ROWS = 2_000_000
# Spark writes an empty string as "" and a null as nothing, but reads both
# back as null; quoted empties are read as this marker and turned back.
_EMPTY_MARKER = "\u0000"


def write_history_csv(history: DataFrame, path: str) -> str:
    """Write the history's eight columns as headed CSV parts under ``path``.

    Nulls are empty fields, empty strings are quoted and times carry their
    offset and microseconds, so reading back gives the same rows.
    """
    (history.select(*schemas.HISTORY_COLUMNS).write
     .mode("errorifexists")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .option("maxRecordsPerFile", EXPORT_FILE_ROWS)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))
    return path


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported history CSV back with its declared types; empty fields
    are nulls and quoted empty fields are empty strings."""
    raw = (spark.read.schema(schemas.HISTORY)
           .option("header", True)
           .option("enforceSchema", False)
           .option("emptyValue", _EMPTY_MARKER)
           .option("multiLine", True)
           .option("escape", '"')
           .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schemas.HISTORY.fields])


def write_series_csv(series: DataFrame, path: str) -> str:
    """Export the minute series under the header ``_id.datetime,_id.number,value``."""
    (series.select("ts", "number", "bikes").toDF(*schemas.SERIES_CSV_HEADER)
     .write.mode("errorifexists").option("header", True).csv(path))
    return path


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported series with its declared schema, bound by position
    (the header's own names are ignored)."""
    return (spark.read.schema(schemas.SERIES)
            .option("header", True)
            .option("enforceSchema", True)
            .csv(path))


def series_by_position(df: DataFrame) -> DataFrame:
    """Bind the first three columns of an exported series to ``ts, number,
    bikes`` by position and cast them to the declared types."""
    # Renamed before selecting: the exported header has dots in its names.
    named = df.toDF(*[f"_{k}" for k in range(len(df.columns))]).select("_0", "_1", "_2")
    named = named.toDF(*[f.name for f in schemas.SERIES.fields])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SERIES.fields])


def write_features_csv(features: DataFrame, path: str) -> str:
    """Write the model table as headed CSV parts under ``path``."""
    features.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_features_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read every CSV part of a model table, the measures as doubles."""
    raw = spark.read.option("header", True).csv(path)
    return cast_features(raw, columns or raw.columns)


def cast_features(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Station number as a long, every other model column as a double."""
    columns = columns or df.columns
    return df.select(*[F.col(c).try_cast("long" if c == "number" else "double").alias(c)
                       for c in columns])
