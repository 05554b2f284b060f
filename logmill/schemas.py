"""Declared schemas of log lines, the topic and the five layer tables."""

from pyspark.sql import types as T

# The eleven space-separated fields of a log line, in order.
LOG_FIELDS = [
    "client_ip", "ident", "auth_user", "time_token", "offset_token", "request_line",
    "status_code", "size", "referrer", "user_agent", "trailer",
]

LOG_LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in LOG_FIELDS])

# Message schema of a topic source (the columns Spark's Kafka source yields).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The eight value columns shared by the raw layer and its landed copies.
RAW_VALUE_COLUMNS = [
    "client_ip", "datetime", "method", "request", "status_code", "size", "referrer", "user_agent",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in RAW_VALUE_COLUMNS]
)

REFERRER_FLAG = "referer_present"

CLEANSED_COLUMNS = [
    "row_id", "client_ip", "datetime", "method", "request", "status_code", "size",
    "user_agent", REFERRER_FLAG,
]

CLEANSED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in CLEANSED_COLUMNS[1:]]
)

CURATED_SCHEMA = T.StructType([
    T.StructField(f.name, T.IntegerType() if f.name == "status_code" else f.dataType)
    for f in CLEANSED_SCHEMA.fields
])

PER_DEVICE_COLUMNS = ["row_id", "day_hour", "client_ip", "no_get", "no_post", "no_head"]
ACROSS_DEVICE_COLUMNS = ["row_id", "day_hour", "no_of_clients", "no_get", "no_post", "no_head"]

# Names of the five published tables, in build order.
RAW_TABLE = "raw_log_details"
CLEANSED_TABLE = "cleansed_log_details"
CURATED_TABLE = "curated_log_details"
PER_DEVICE_TABLE = "log_agg_per_device"
ACROSS_DEVICE_TABLE = "log_agg_across_device"
LAYER_TABLES = [RAW_TABLE, CLEANSED_TABLE, CURATED_TABLE, PER_DEVICE_TABLE, ACROSS_DEVICE_TABLE]
