"""Per-line enrichment rules, on small rows built here (including odd ones)."""

import datetime as dt

import pytest

from logspark.functions import enrich_log_lines, with_time_partitions
from logspark.schema import LOG_LINE_DDL, LOG_TABLE_COLUMNS

REPORT = (
    "REPORT RequestId: ab-12\tDuration: 1.5 ms\tBilled Duration: 2 ms\tMemory Size: 128 MB"
    "\tMax Memory Used: 40 MB\tInit Duration: 90.25 ms"
)


def lines(spark, messages, ts=1704067199999):
    rows = [("DATA_MESSAGE", "1", "/g", "s", ["f"], str(i), ts, m, None) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, LOG_LINE_DDL)


def enriched_row(spark, message):
    return enrich_log_lines(lines(spark, [message])).first().asDict()


def test_columns_and_types(spark):
    df = enrich_log_lines(lines(spark, ["x"]))
    assert df.columns == LOG_TABLE_COLUMNS
    types = dict(df.dtypes)
    assert types["event_time"] == "timestamp"
    assert types["status"] == "int" and types["memory_size_mb"] == "int"
    assert types["duration_ms"] == "double" and types["subscription_filters"] == "array<string>"


def test_request_id_rules(spark):
    assert enriched_row(spark, "START RequestId: ab-12")["request_id"] == "ab-12"
    assert enriched_row(spark, "RequestId: abCD")["request_id"] == "ab"
    assert enriched_row(spark, "RequestId: ABCD")["request_id"] is None
    assert enriched_row(spark, "no label")["request_id"] is None
    assert enriched_row(spark, None)["request_id"] is None


def test_report_metrics(spark):
    r = enriched_row(spark, REPORT)
    assert (r["request_id"], r["duration_ms"], r["billed_duration_ms"]) == ("ab-12", 1.5, 2.0)
    assert (r["memory_size_mb"], r["max_memory_used_mb"], r["init_duration_ms"]) == (128, 40, 90.25)


def test_unanchored_duration(spark):
    r = enriched_row(spark, "Init Duration: 90.25 ms")
    assert r["init_duration_ms"] == 90.25 and r["duration_ms"] == 90.25
    r = enriched_row(spark, '{"body": "Duration: 5 ms"}')
    assert r["body"] == "Duration: 5 ms" and r["duration_ms"] == 5.0


def test_bad_numbers_give_null(spark):
    r = enriched_row(spark, "Duration: 1.2.3 ms\tMemory Size: 99999999999 MB")
    assert r["duration_ms"] is None and r["memory_size_mb"] is None


@pytest.mark.parametrize(
    "message,status",
    [
        ('{"status": 404}', 404),
        ('{"status": "404"}', 404),
        ('{"status": 404.9}', 404),
        ('{"status": "abc"}', None),
        ('{"status": true}', None),
        ('INFO {"status": 404}', None),
        ('{"status": 404} trailing', None),
        ("{'status': 404}", None),
        ('  {"status": 503}\n', 503),
        ('{"status": 401, "status": 500}', 401),
        ('{"status": 99999999999}', None),
        (None, None),
    ],
)
def test_status(spark, message, status):
    assert enriched_row(spark, message)["status"] == status


def test_app_fields(spark):
    r = enriched_row(spark, '{"ts": "ab-12", "source": "api_gateway", "path": "/p", "method": "GET", '
                            '"body": {"x": 1}, "status": 404}')
    assert (r["app_ts"], r["source"], r["path"], r["method"]) == ("ab-12", "api_gateway", "/p", "GET")
    assert r["body"] == '{"x":1}' and r["status"] == 404 and r["request_id"] is None
    r = enriched_row(spark, '{"ts": null, "body": null}')
    assert r["app_ts"] is None and r["body"] is None


def test_event_time_and_partitions(spark):
    r = enriched_row(spark, "x")
    assert r["event_time"] == dt.datetime(2023, 12, 31, 23, 59, 59)
    assert (r["year"], r["month"], r["day"], r["hour"]) == (2023, 12, 31, 23)
    tokyo = with_time_partitions(lines(spark, ["x"]), "Asia/Tokyo").first()
    assert (tokyo["year"], tokyo["month"], tokyo["day"], tokyo["hour"]) == (2024, 1, 1, 8)


def test_negative_and_null_timestamps(spark):
    r = enrich_log_lines(lines(spark, ["x"], ts=-1)).first()
    assert r["event_time"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    r = enrich_log_lines(lines(spark, ["x"], ts=None)).first()
    assert r["event_time"] is None and r["year"] is None


def test_independent_of_session_zone(spark, sf0001):
    from logspark import jobs

    before = jobs.partition_row_counts(spark, sf0001).orderBy("year", "month", "day", "hour").collect()
    days_before = jobs.daily_error_report(spark, sf0001).orderBy("day").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = jobs.partition_row_counts(spark, sf0001).orderBy("year", "month", "day", "hour").collect()
        days_after = jobs.daily_error_report(spark, sf0001).orderBy("day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and days_before == days_after


def test_results_same_with_ansi_off(spark, sf0001):
    from logspark import jobs

    on = jobs.enrich_log_lines(spark, sf0001).orderBy("event_id", "event_timestamp", "event_message").collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = jobs.enrich_log_lines(spark, sf0001).orderBy("event_id", "event_timestamp", "event_message").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off


@pytest.mark.parametrize("written, value", [
    ("1.10", "1.10"), ("1e2", "1e2"), ("-0", "-0"), ("1e400", "1e400"), ("404", "404"), ('"1.10"', "1.10"), ("true", "true"),
    ('{"a" : 1.50, "b": [1, 2.0, "3.10 \\" 4.0"]}', '{"a":1.50,"b":[1,2.0,"3.10 \\" 4.0"]}'), ("null", None),
])
def test_json_numbers_stay_as_written(spark, written, value):
    assert enriched_row(spark, f'{{"ts": "a 1.0 \\" 2.0", "body": {written}, "status": 2.0}}')["body"] == value


def test_status_is_read_from_its_text(spark):
    assert [enriched_row(spark, f'{{"status": {s}}}')["status"] for s in ("404", '"404"', "404.9", "1e2", "true")] == [
        404, 404, 404, None, None]
