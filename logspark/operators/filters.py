"""Row filters on log lines and on the log table.

Each filter is a plain predicate, so Catalyst pushes it into the Parquet scan;
``filter_day`` also adds a predicate on the hour partition columns so that a
partitioned table prunes whole directories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspark.functions.enrich import LOG_TABLE_COLUMNS_SQL, LOG_TABLE_SQL
from logspark.functions.time import day_bounds, hour_key, hour_key_of_epoch, to_epoch_seconds
from logspark.operators.joins import broadcast_if_small


def outcome_predicate(low: int | None = None, high: int | None = None) -> Column:
    """Request outcome rows: data messages with a status, optionally in [low, high]."""
    pred = (F.col("message_type") == F.lit("DATA_MESSAGE")) & F.col("status").isNotNull()
    if low is not None:
        pred = pred & (F.col("status") >= F.lit(int(low)))
    if high is not None:
        pred = pred & (F.col("status") <= F.lit(int(high)))
    return pred


def report_predicate() -> Column:
    """Invocation report rows: data messages with a billed duration."""
    return (F.col("message_type") == F.lit("DATA_MESSAGE")) & F.col("billed_duration_ms").isNotNull()


def data_messages(df: DataFrame) -> DataFrame:
    return df.where(F.col("message_type") == F.lit("DATA_MESSAGE"))


def time_range_predicate(start_s: int, end_s: int, partition_tz: str | None = None,
                         with_epoch: bool = True) -> Column:
    """event_time in [start_s, end_s).

    ``with_epoch`` adds the same range on the stored ``event_timestamp``
    (whole-second event time in range <=> milliseconds in [start, end) x 1000),
    which Parquet can push down and skip row groups with.  With
    ``partition_tz`` a range on the hour partition columns is added, which
    prunes whole partitions of a partitioned table.
    """
    pred = (F.col("event_time") >= F.timestamp_seconds(F.lit(start_s))) & (
        F.col("event_time") < F.timestamp_seconds(F.lit(end_s))
    )
    if with_epoch:
        pred = (F.col("event_timestamp") >= F.lit(start_s * 1000)) & (
            F.col("event_timestamp") < F.lit(end_s * 1000)
        ) & pred
    if partition_tz is not None:
        key = hour_key(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
        lo = hour_key_of_epoch(start_s, partition_tz)
        hi = hour_key_of_epoch(end_s - 1, partition_tz)
        pred = key.between(F.lit(lo), F.lit(hi)) & pred
    return pred


def filter_day(df: DataFrame, day, tz: str = "UTC", partition_tz: str | None = None) -> DataFrame:
    """Rows whose event_time falls on ``day`` in ``tz`` (half-open day range).

    ``partition_tz`` names the zone the table's year/month/day/hour partitions
    were computed in; when given, a partition predicate is added for pruning.
    """
    start_s, end_s = day_bounds(day, tz)
    return df.where(time_range_predicate(start_s, end_s, partition_tz, "event_timestamp" in df.columns))


def filter_outcomes(df: DataFrame, low: int | None = None, high: int | None = None) -> DataFrame:
    """Request outcome rows: data messages with a status, optionally in [low, high]."""
    return df.where(outcome_predicate(low, high))


def select_log_group(df: DataFrame, log_group: str) -> DataFrame:
    """Forward every event of one log group, as a subscription filter with an empty pattern does."""
    return df.where(F.col("log_group") == F.lit(log_group))


def apply_retention(df: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows with event_time >= as_of - days x 24 h (inclusive); later rows are kept too."""
    cutoff = to_epoch_seconds(as_of) - int(days) * 86400
    pred = F.col("event_time") >= F.timestamp_seconds(F.lit(cutoff))
    if "event_timestamp" in df.columns:
        pred = (F.col("event_timestamp") >= F.lit(cutoff * 1000)) & pred
    return df.where(pred)


def retention_by_group(df: DataFrame, log_groups: DataFrame, as_of, max_groups: int = 100000) -> DataFrame:
    """Keep the events each log group's own retention period still holds at ``as_of``.

    Groups absent from ``log_groups`` (and control messages) are kept; a null
    retention keeps events forever.  The group list is broadcast after a size
    check, so the log lines are never shuffled.
    """
    as_of_s = to_epoch_seconds(as_of)
    groups = log_groups.select(
        F.col("log_group").alias("_rg_group"), F.col("retention_days").alias("_rg_days")
    ).dropDuplicates(["_rg_group"])
    groups = broadcast_if_small(groups, max_groups)
    joined = df.join(groups, df["log_group"] == groups["_rg_group"], "left")
    keep = (
        F.col("_rg_group").isNull()
        | F.col("_rg_days").isNull()
        | (
            F.col("event_time")
            >= F.timestamp_seconds(F.lit(as_of_s) - F.col("_rg_days").cast("bigint") * F.lit(86400))
        )
    )
    return joined.where(keep).select(*df.columns)


# DuckDB statements of the filters at their example parameters (UTC day
# 2026-02-15, retention as of 2026-03-01 00:00 UTC), used by the tests.
FILTER_DAY_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT {LOG_TABLE_COLUMNS_SQL} FROM log_table "
    "WHERE event_time >= TIMESTAMP '2026-02-15 00:00:00' AND event_time < TIMESTAMP '2026-02-16 00:00:00'"
)
FILTER_OUTCOMES_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT {LOG_TABLE_COLUMNS_SQL} FROM log_table "
    "WHERE message_type = 'DATA_MESSAGE' AND status IS NOT NULL"
)
SELECT_LOG_GROUP_SQL = "SELECT * FROM log_lines WHERE log_group = '/aws/lambda/orders-edge-fn'"
APPLY_RETENTION_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT {LOG_TABLE_COLUMNS_SQL} FROM log_table "
    "WHERE event_time >= TIMESTAMP '2026-02-22 00:00:00'"
)
RETENTION_BY_GROUP_SQL = (
    f"WITH {LOG_TABLE_SQL} SELECT {', '.join('t.' + c.strip() for c in LOG_TABLE_COLUMNS_SQL.split(','))} "
    "FROM log_table t LEFT JOIN log_groups g ON t.log_group = g.log_group "
    "WHERE g.log_group IS NULL OR g.retention_days IS NULL "
    "OR t.event_time >= TIMESTAMP '2026-03-01 00:00:00' - g.retention_days * INTERVAL 1 DAY"
)
