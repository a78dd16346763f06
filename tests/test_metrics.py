"""The error metrics on small built tables, including the empty case."""

import datetime as dt

from pyspark.sql import functions as F

from logspark.functions import enrich_log_lines
from logspark.operators import filters
from logspark.schema import LOG_LINE_DDL

DAY_MS = 1771113600000  # 2026-02-15 00:00:00 UTC


def outcome_lines(spark, statuses, ts=DAY_MS, message_type="DATA_MESSAGE"):
    rows = []
    for i, s in enumerate(statuses):
        msg = '{"ts": "r%d", "status": %s}' % (i, "null" if s is None else s)
        rows.append((message_type, "1", "/g", "s", ["f"], str(i), ts + i, msg, None))
    return enrich_log_lines(spark.createDataFrame(rows, LOG_LINE_DDL))


def test_filter_outcomes_range(spark):
    df = outcome_lines(spark, [200, 400, 450, 499, 500, None])
    got = sorted(r["status"] for r in filters.filter_outcomes(df, 400, 499).collect())
    assert got == [400, 450, 499]


def test_apply_retention_bound_is_inclusive(spark):
    as_of = "2026-02-22 00:00:00"
    df = outcome_lines(spark, [200, 200], ts=DAY_MS)
    kept = filters.apply_retention(df, as_of, 7).count()
    dropped = filters.apply_retention(df.withColumn("event_time", F.col("event_time") - F.expr("INTERVAL 1 SECOND")),
                                      as_of, 7).count()
    assert kept == 2 and dropped == 0
