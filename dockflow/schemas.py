"""Declared schemas of the tables dockflow reads and writes.

Station numbers are 64-bit integers and every time column is a UTC instant.
"""

from pyspark.sql import types as T

#: Raw feed lines as landed: one row per line of a landed feed file, with the
#: file's path and its poll instant attached.
FEED_LANDED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("banking", T.BooleanType()),
    T.StructField("bonus", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("contract_name", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("last_update", T.StringType()),
])

#: Columns of a feed CSV file, in the order the city publishes them.
FEED_CSV = T.StructType([f for f in FEED_LANDED.fields
                         if f.name not in ("source_file", "fetched_at")])

#: Availability history: one row per station per poll.
HISTORY = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("bonus", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("bike_stands", T.IntegerType()),
    T.StructField("available_bike_stands", T.IntegerType()),
    T.StructField("available_bikes", T.IntegerType()),
    T.StructField("last_update", T.TimestampType()),
    T.StructField("datetime", T.TimestampType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

#: Cleaned station list.
STATIONS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("contract_name", T.StringType()),
    T.StructField("banking", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("commune", T.StringType()),
    T.StructField("code_postal", T.IntegerType()),
    T.StructField("dep", T.IntegerType()),
])
STATION_COLUMNS = [f.name for f in STATIONS.fields]

#: Stored profile documents: a composite key and a composite value.
PROFILE_DOCS = T.StructType([
    T.StructField("_id", T.StructType([
        T.StructField("hour", T.IntegerType()),
        T.StructField("number", T.LongType()),
    ])),
    T.StructField("value", T.StructType([
        T.StructField("valeur", T.DoubleType()),
        T.StructField("stands", T.DoubleType()),
    ])),
])

#: Minute series of bike counts, keyed by (ts, number); ts in epoch seconds.
SERIES = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("bikes", T.DoubleType()),
])

#: Header of the exported series CSV, as outside tools expect it.
SERIES_CSV_HEADER = ["_id.datetime", "_id.number", "value"]

#: Predictor order of the model table; the label is ``mp15``.
FEATURE_PREDICTORS = ["bikes", "number", "mm30", "hm1", "hm24", "hm25"]
FEATURE_LABEL = "mp15"
FEATURE_COLUMNS = ["bikes", "number", "mp15", "mm30", "hm1", "hm24", "hm25"]
FEATURES = T.StructType([
    T.StructField(c, T.LongType() if c == "number" else T.DoubleType())
    for c in FEATURE_COLUMNS
])
