"""Enrichment of delivered log events into the 25-column log table.

Every rule runs on every line, with no dispatch on the kind of line, so most
derived columns are null on any one row.  All rules are built-in Spark
expressions (regex extraction, JSON path access, casts), which keeps the whole
enrichment inside one whole-stage-codegen projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.json import json_object_texts
from logspark.functions.time import local_wall_clock_ms, whole_seconds_ms
from logspark.schema import APP_COLUMNS, EVENT_COLUMNS, LOG_TABLE_COLUMNS, REPORT_COLUMNS

# Patterns of the platform's per-invocation log lines.
REQUEST_ID_PATTERN = r"RequestId: ([a-f0-9\-]+)"
REPORT_PATTERNS = {
    "duration_ms": (r"Duration: ([0-9.]+) ms", "double"),
    "billed_duration_ms": (r"Billed Duration: ([0-9.]+) ms", "double"),
    "memory_size_mb": (r"Memory Size: ([0-9]+) MB", "int"),
    "max_memory_used_mb": (r"Max Memory Used: ([0-9]+) MB", "int"),
    "init_duration_ms": (r"Init Duration: ([0-9.]+) ms", "double"),
}
# Top-level keys of the function's one-line JSON outcome log.
APP_KEYS = {"app_ts": "ts", "source": "source", "path": "path", "method": "method", "body": "body"}


def _base(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in EVENT_COLUMNS]


def event_time_expr(epoch_ms: Column) -> Column:
    return F.timestamp_millis(whole_seconds_ms(epoch_ms))


def request_id_expr(message: Column) -> Column:
    return F.nullif(F.regexp_extract(message, REQUEST_ID_PATTERN, 1), F.lit(""))


def report_metric_exprs(message: Column) -> dict[str, Column]:
    out = {}
    for name, (pattern, dtype) in REPORT_PATTERNS.items():
        captured = F.regexp_extract(message, pattern, 1)
        out[name] = F.nullif(captured, F.lit("")).try_cast(dtype)
    return out


def status_from_text(text: Column) -> Column:
    """An HTTP status read from JSON text: one trailing '.digits' dropped, then an int."""
    return F.regexp_replace(text, r"\.[0-9]+$", "").try_cast("int")


def app_field_exprs(message: Column) -> dict[str, Column]:
    texts = json_object_texts(message, [*APP_KEYS.values(), "status"])
    return {name: texts[key] for name, key in APP_KEYS.items()} | {"status": status_from_text(texts["status"])}


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: the epoch-millisecond timestamp cut to whole seconds."""
    return df.select(*_base(df), event_time_expr(F.col("event_timestamp")).alias("event_time"))


def with_request_id(df: DataFrame) -> DataFrame:
    """Add ``request_id``: the lower-case hex id after the first ``RequestId: `` label."""
    return df.select(*_base(df), request_id_expr(F.col("event_message")).alias("request_id"))


def with_report_metrics(df: DataFrame) -> DataFrame:
    """Add the five invocation report metrics, each matched on its own."""
    metrics = report_metric_exprs(F.col("event_message"))
    return df.select(*_base(df), *[metrics[c].alias(c) for c in REPORT_COLUMNS])


def with_app_fields(df: DataFrame) -> DataFrame:
    """Add the outcome fields (ts, source, path, method, body, status) of JSON object lines."""
    fields = app_field_exprs(F.col("event_message"))
    return df.select(*_base(df), *[fields[c].alias(c) for c in APP_COLUMNS])


def partition_exprs(whole_ms: Column, tz: str) -> dict[str, Column]:
    wall = local_wall_clock_ms(whole_ms, tz)
    return {
        "year": F.year(wall),
        "month": F.month(wall),
        "day": F.dayofmonth(wall),
        "hour": F.hour(wall),
    }


def with_time_partitions(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``event_time`` and its year, month, day and hour on ``tz``'s wall clock."""
    whole = whole_seconds_ms(F.col("event_timestamp"))
    parts = partition_exprs(whole, tz)
    return df.select(
        *_base(df),
        F.timestamp_millis(whole).alias("event_time"),
        *[parts[c].alias(c) for c in ("year", "month", "day", "hour")],
    )


def enrich_log_lines(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Turn delivered log events into the 25 columns of the log table.

    Extra input columns (such as ``arrival_time``) are dropped.  One output
    row per input row; nothing is filtered or deduplicated.
    """
    msg = F.col("event_message")
    whole = whole_seconds_ms(F.col("event_timestamp"))
    derived = {"event_time": F.timestamp_millis(whole), "request_id": request_id_expr(msg)}
    derived.update(report_metric_exprs(msg))
    derived.update(app_field_exprs(msg))
    derived.update(partition_exprs(whole, tz))
    cols = [F.col(c) for c in EVENT_COLUMNS] + [
        derived[c].alias(c) for c in LOG_TABLE_COLUMNS[len(EVENT_COLUMNS):]
    ]
    return df.select(*cols)


# DuckDB statement of the enrichment, over a ``log_lines`` view: the same
# rules, written independently, used by the tests as an oracle.
LOG_TABLE_SQL = r"""
log_table AS (
  SELECT message_type, owner, log_group, log_stream, subscription_filters, event_id, event_timestamp,
    event_message, event_time, request_id, duration_ms, billed_duration_ms, memory_size_mb,
    max_memory_used_mb, init_duration_ms,
    CASE WHEN is_obj THEN json_extract_string(event_message, '$.ts') END AS app_ts,
    CASE WHEN is_obj THEN json_extract_string(event_message, '$.source') END AS source,
    CASE WHEN is_obj THEN json_extract_string(event_message, '$.path') END AS path,
    CASE WHEN is_obj THEN json_extract_string(event_message, '$.method') END AS method,
    CASE WHEN is_obj THEN json_extract_string(event_message, '$.body') END AS body,
    CASE WHEN is_obj THEN TRY_CAST(regexp_replace(json_extract_string(event_message, '$.status'),
      '\.[0-9]+$', '') AS INTEGER) END AS status,
    CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
    CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour
  FROM (
    SELECT *,
      make_timestamp(CAST(floor(event_timestamp / 1000.0) AS BIGINT) * 1000000) AS event_time,
      nullif(regexp_extract(event_message, 'RequestId: ([a-f0-9\-]+)', 1), '') AS request_id,
      TRY_CAST(nullif(regexp_extract(event_message, 'Duration: ([0-9.]+) ms', 1), '') AS DOUBLE) AS duration_ms,
      TRY_CAST(nullif(regexp_extract(event_message, 'Billed Duration: ([0-9.]+) ms', 1), '') AS DOUBLE)
        AS billed_duration_ms,
      TRY_CAST(nullif(regexp_extract(event_message, 'Memory Size: ([0-9]+) MB', 1), '') AS INTEGER)
        AS memory_size_mb,
      TRY_CAST(nullif(regexp_extract(event_message, 'Max Memory Used: ([0-9]+) MB', 1), '') AS INTEGER)
        AS max_memory_used_mb,
      TRY_CAST(nullif(regexp_extract(event_message, 'Init Duration: ([0-9.]+) ms', 1), '') AS DOUBLE)
        AS init_duration_ms,
      coalesce(ltrim(event_message, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%'
        AND json_valid(event_message), false) AS is_obj
    FROM log_lines
  )
)
"""

LOG_TABLE_COLUMNS_SQL = (
    "message_type, owner, log_group, log_stream, subscription_filters, event_id, event_timestamp, "
    "event_message, event_time, request_id, duration_ms, billed_duration_ms, memory_size_mb, "
    "max_memory_used_mb, init_duration_ms, app_ts, source, path, method, body, status, year, month, day, hour"
)

ENRICH_LOG_LINES_SQL = f"WITH {LOG_TABLE_SQL} SELECT {LOG_TABLE_COLUMNS_SQL} FROM log_table"
WITH_EVENT_TIME_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT message_type, owner, log_group, log_stream, subscription_filters, "
    "event_id, event_timestamp, event_message, event_time FROM log_table"
)
WITH_REQUEST_ID_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT message_type, owner, log_group, log_stream, subscription_filters, "
    "event_id, event_timestamp, event_message, request_id FROM log_table"
)
WITH_REPORT_METRICS_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT message_type, owner, log_group, log_stream, subscription_filters, "
    "event_id, event_timestamp, event_message, duration_ms, billed_duration_ms, memory_size_mb, "
    "max_memory_used_mb, init_duration_ms FROM log_table"
)
WITH_APP_FIELDS_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT message_type, owner, log_group, log_stream, subscription_filters, "
    "event_id, event_timestamp, event_message, app_ts, source, path, method, body, status FROM log_table"
)
WITH_TIME_PARTITIONS_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT message_type, owner, log_group, log_stream, subscription_filters, "
    "event_id, event_timestamp, event_message, event_time, year, month, day, hour FROM log_table"
)
