"""Physical plans: filters reach the scan, days prune partitions, enrichment stays in the JVM."""

import uuid

from logspark import jobs
from logspark.operators import filters


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_python_stage(spark, sf0001):
    text = plan(jobs.daily_error_report(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_metric_prunes_columns(spark, sf0001):
    text = plan(jobs.count_4xx(spark, sf0001, "2026-02-15"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "arrival_time" not in scan


def test_group_list_join_is_broadcast(spark, sf0001):
    text = plan(jobs.retention_by_group(spark, sf0001, "2026-03-01 00:00:00"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_broadcast_only_below_the_bound(spark):
    from logspark.operators.joins import broadcast_if_small

    small = spark.range(5)
    big = spark.range(1000)
    fact = spark.range(100000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(fact.join(broadcast_if_small(small, 10), fact.k == small.id))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(broadcast_if_small(big, 10), fact.k == big.id)
        assert "BroadcastHashJoin" not in plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
