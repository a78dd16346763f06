"""Schemas and column lists shared by every stage of the pipeline."""

from pyspark.sql import types as T

# Delivery envelope: a batch of log events that share owner, group and stream.
LOG_EVENT_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("messageType", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("logGroup", T.StringType()),
        T.StructField("logStream", T.StringType()),
        T.StructField("subscriptionFilters", T.ArrayType(T.StringType())),
        T.StructField("logEvents", T.ArrayType(LOG_EVENT_TYPE)),
    ]
)

# One delivered log event with its envelope fields repeated.
EVENT_COLUMNS = [
    "message_type",
    "owner",
    "log_group",
    "log_stream",
    "subscription_filters",
    "event_id",
    "event_timestamp",
    "event_message",
]

REQUEST_ID_COLUMNS = ["request_id"]
REPORT_COLUMNS = [
    "duration_ms",
    "billed_duration_ms",
    "memory_size_mb",
    "max_memory_used_mb",
    "init_duration_ms",
]
APP_COLUMNS = ["app_ts", "source", "path", "method", "body", "status"]
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

# The 25 columns of the log table, in order.
LOG_TABLE_COLUMNS = (
    EVENT_COLUMNS
    + ["event_time"]
    + REQUEST_ID_COLUMNS
    + REPORT_COLUMNS
    + APP_COLUMNS
    + PARTITION_COLUMNS
)

LOG_TABLE_DDL = (
    "message_type string, owner string, log_group string, log_stream string, "
    "subscription_filters array<string>, event_id string, event_timestamp bigint, "
    "event_message string, event_time timestamp, request_id string, "
    "duration_ms double, billed_duration_ms double, memory_size_mb int, "
    "max_memory_used_mb int, init_duration_ms double, app_ts string, source string, "
    "path string, method string, body string, status int, "
    "year int, month int, day int, hour int"
)

LOG_LINE_DDL = (
    "message_type string, owner string, log_group string, log_stream string, "
    "subscription_filters array<string>, event_id string, event_timestamp bigint, "
    "event_message string, arrival_time timestamp"
)

REQUEST_DDL = (
    "request_id string, received_at timestamp, path string, method string, "
    "body string, source_ip string"
)

# The zone of the delivery folders (YYYY/MM/DD of arrival) and of the daily run.
DELIVERY_TZ = "Asia/Tokyo"
