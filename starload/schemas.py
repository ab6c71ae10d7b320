"""Declared schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

TRIP_LINE_COLUMNS = ("batch_id", "region", "start_point", "end_point", "datetime", "datasource", "notes")

# Landed trip lines: every field is text, as read from the uploaded files.
TRIP_LINES = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_LINE_COLUMNS])

# Raw layer: the same lines with the trip time typed.
RAW_TRIPS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("start_point", T.StringType()),
        T.StructField("end_point", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("triggered_at", T.TimestampNTZType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("byte_size", T.LongType()),
    ]
)

REGION_DIM = T.StructType([T.StructField("cdregion", T.StringType()), T.StructField("region", T.StringType())])

SOURCE_DIM = T.StructType(
    [T.StructField("cddatasource", T.StringType()), T.StructField("datasource", T.StringType())]
)

FACT_KEYS = ("cdregion", "cddatasource", "datetime")

FACT = T.StructType(
    [
        T.StructField("cdregion", T.StringType()),
        T.StructField("cddatasource", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("count_trips", T.LongType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("hashid", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("comments", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# Load steps in the order one run executes them.
STEPS = ("raw", "dimregions", "dimdatasources", "facttrips")
STARTED, SUCCEEDED, FAILED = "started", "succeeded", "failed"
# Logged for an upload that is left out because its content was loaded before.
SKIPPED = "skipped"

# Columns a landed file must carry for the star schema to be built from it.
REQUIRED_COLUMNS = ("region", "datasource", "datetime")

# Column layout of a standard trip file, in order.
STANDARD_HEADER = ("region", "start_point", "end_point", "datetime", "datasource")
