"""Delivery health: duplicates, late arrivals, control messages, streams, owners.

These read delivered log lines (with ``arrival_time``) and report on how the
logs arrived rather than what they say.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.enrich import LOG_TABLE_SQL
from logspark.functions.time import date_of_epoch_ms, local_date
from logspark.schema import DELIVERY_TZ, EVENT_COLUMNS

def _data() -> Column:
    return F.col("message_type") == F.lit("DATA_MESSAGE")


def dedupe_log_events(df: DataFrame) -> DataFrame:
    """One row per distinct event (equal in the eight event columns, nulls equal).

    Keeps the earliest ``arrival_time`` among the copies.  A grouped ``min``
    aggregates partially, so a heavily re-delivered event never gathers its
    copies in one task.
    """
    return df.groupBy(*EVENT_COLUMNS).agg(F.min("arrival_time").alias("arrival_time"))


def duplicate_delivery_report(df: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, exact copies and arrival span.

    Exact copies are counted by first collapsing whole rows, then summing per
    event id: two partial aggregations, no distinct-set buffers.
    """
    ided = df.where(F.col("event_id").isNotNull() & (F.col("event_id") != F.lit("")))
    rows = ided.groupBy(*EVENT_COLUMNS, "arrival_time").agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy("event_id")
        .agg(
            F.sum("_n").cast("bigint").alias("n_copies"),
            F.count(F.lit(1)).alias("n_exact"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            F.min("log_group").alias("log_group"),
        )
        .where(F.col("n_copies") > 1)
    )


def control_message_summary(df: DataFrame) -> DataFrame:
    """Health-check (non-data) messages per UTC day and message type."""
    rows = df.where(
        F.col("message_type").isNull() | (F.col("message_type") != F.lit("DATA_MESSAGE"))
    ).select(
        date_of_epoch_ms(F.col("event_timestamp")).alias("day"),
        "message_type",
        "owner",
    )
    return rows.groupBy("day", "message_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("owner").cast("int").alias("n_owners")
    )


def late_arrivals(df: DataFrame, tz: str = DELIVERY_TZ) -> DataFrame:
    """Per event day (in the delivery zone): lines that arrived on a later day, and how late."""
    event_ts = F.timestamp_millis(F.col("event_timestamp"))
    rows = df.select(
        local_date(event_ts, tz).alias("day"),
        local_date(F.col("arrival_time"), tz).alias("_arrival_day"),
        ((F.unix_micros("arrival_time") - F.col("event_timestamp") * F.lit(1000)) / F.lit(3.6e9)).alias("_lag"),
    )
    late = F.col("_arrival_day") > F.col("day")
    return (
        rows.groupBy("day")
        .agg(
            F.count_if(late).alias("n_late"),
            F.max(F.when(late, F.col("_lag"))).alias("max_lag_hours"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_late") > 0)
    )


def owner_accounts(df: DataFrame) -> DataFrame:
    """Data lines per (account, log group), with the first and last event time."""
    return (
        df.where(_data())
        .groupBy("owner", "log_group")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.timestamp_millis(F.min("event_timestamp")).alias("first_event"),
            F.timestamp_millis(F.max("event_timestamp")).alias("last_event"),
        )
    )


def stream_activity(df: DataFrame) -> DataFrame:
    """Per (log group, log stream): lines, distinct requests and active span.

    The distinct count runs as Spark's two-phase distinct aggregation keyed
    by (group, stream, request id), so a hot stream spreads over many tasks.
    """
    return (
        df.where(_data())
        .groupBy("log_group", "log_stream")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("request_id").alias("n_requests"),
            F.timestamp_millis(F.min("event_timestamp")).alias("first_event"),
            F.timestamp_millis(F.max("event_timestamp")).alias("last_event"),
        )
    )


def orphan_log_groups(df: DataFrame, log_groups: DataFrame) -> DataFrame:
    """Log groups seen in data lines but missing from the registered group list.

    Lines are first reduced to one row per group; the anti join then runs on
    two small relations.
    """
    seen = (
        df.where(_data() & (F.col("log_group") != F.lit("")))
        .groupBy("log_group")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.timestamp_millis(F.min("event_timestamp")).alias("first_event"),
            F.timestamp_millis(F.max("event_timestamp")).alias("last_event"),
        )
    )
    known = log_groups.select("log_group").where(F.col("log_group").isNotNull())
    return seen.join(known, "log_group", "left_anti")


# DuckDB statements of the delivery reports, used by the tests.
_MS = "make_timestamp({} * 1000)"

DEDUPE_LOG_EVENTS_SQL = (
    "SELECT message_type, owner, log_group, log_stream, subscription_filters, event_id, event_timestamp, "
    "event_message, min(arrival_time) AS arrival_time FROM log_lines GROUP BY ALL"
)
DUPLICATE_DELIVERY_REPORT_SQL = (
    "SELECT event_id, CAST(count(*) AS BIGINT) AS n_copies, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM log_lines d WHERE d.event_id = l.event_id)) AS BIGINT) "
    "AS n_exact, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival, "
    "min(log_group) AS log_group FROM log_lines l WHERE event_id IS NOT NULL AND event_id <> '' "
    "GROUP BY event_id HAVING count(*) > 1"
)
CONTROL_MESSAGE_SUMMARY_SQL = (
    "SELECT CAST(make_timestamp(CAST(floor(event_timestamp / 1000.0) AS BIGINT) * 1000000) AS DATE) AS day, "
    "message_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT owner) AS INTEGER) AS n_owners "
    "FROM log_lines WHERE message_type IS DISTINCT FROM 'DATA_MESSAGE' GROUP BY 1, 2"
)
OWNER_ACCOUNTS_SQL = (
    "SELECT owner, log_group, CAST(count(*) AS BIGINT) AS n_rows, "
    f"{_MS.format('min(event_timestamp)')} AS first_event, {_MS.format('max(event_timestamp)')} AS last_event "
    "FROM log_lines WHERE message_type = 'DATA_MESSAGE' GROUP BY 1, 2"
)
ORPHAN_LOG_GROUPS_SQL = (
    "SELECT log_group, CAST(count(*) AS BIGINT) AS n_lines, "
    f"{_MS.format('min(event_timestamp)')} AS first_event, {_MS.format('max(event_timestamp)')} AS last_event "
    "FROM log_lines WHERE message_type = 'DATA_MESSAGE' AND log_group <> '' "
    "AND log_group NOT IN (SELECT log_group FROM log_groups WHERE log_group IS NOT NULL) GROUP BY 1"
)
LATE_ARRIVALS_SQL = (
    "WITH t AS (SELECT CAST(make_timestamp(event_timestamp * 1000) + INTERVAL 9 HOUR AS DATE) AS day, "
    "CAST(CAST(arrival_time AS TIMESTAMP) + INTERVAL 9 HOUR AS DATE) AS arrival_day, "
    "(epoch_us(arrival_time) - event_timestamp * 1000) / 3.6e9 AS lag FROM log_lines) "
    "SELECT day, CAST(count_if(arrival_day > day) AS BIGINT) AS n_late, "
    "CAST(max(CASE WHEN arrival_day > day THEN lag END) AS DOUBLE) AS max_lag_hours, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM t GROUP BY day HAVING count_if(arrival_day > day) > 0"
)
STREAM_ACTIVITY_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT log_group, log_stream, CAST(count(*) AS BIGINT) AS n_lines, "
    "CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests, "
    f"{_MS.format('min(event_timestamp)')} AS first_event, {_MS.format('max(event_timestamp)')} AS last_event "
    "FROM log_table WHERE message_type = 'DATA_MESSAGE' GROUP BY 1, 2"
)
