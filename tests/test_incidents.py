"""Concurrency, bursts of errors and message patterns on lines made up for the tests."""

from datetime import datetime, timedelta

from logspark.functions import enrich_log_lines
from logspark.operators import incidents
from logspark.schema import LOG_LINE_DDL

MINUTE, DAY = 60_000, 86_400_000


def at(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def lines(spark, events):
    rows = [("DATA_MESSAGE", "1", g, "s", [], str(i), ms, message, None) for i, (g, ms, message) in enumerate(events)]
    return spark.createDataFrame(rows, LOG_LINE_DDL)


def test_peak_concurrency(spark):
    report = lambda ms: f"REPORT Duration: 1 ms\tBilled Duration: {ms} ms"
    events = [("a", 1000, report(500)), ("a", 1200, report(200)), ("a", 1000, report(0)),
              # Over midnight, and long enough to meet invocations of later hours.
              ("a", DAY + 5, report(10)), ("b", DAY + 3 * 3_600_000, report(4 * 3_600_000)), ("b", DAY + 10, report(5)),
              ("b", DAY + 7_200_000, report("99.5")), ("b", DAY + 7_200_000, report("99.5"))]
    rows = enrich_log_lines(lines(spark, events))
    found = {(r.day.isoformat(), r.log_group): (r.peak, r.peak_at) for r in
             incidents.peak_concurrency(rows.union(rows.limit(3))).collect()}
    assert found == {("1970-01-01", "a"): (1, at(500)), ("1970-01-02", "a"): (1, at(DAY)),
                     ("1970-01-01", "b"): (1, at(DAY - 3_600_000)), ("1970-01-02", "b"): (3, at(DAY + 7_200_000 - 100))}


def test_error_bursts_reach_quiet_minutes(spark):
    status = lambda code: f'{{"status": {code}}}'
    events = [("a", 0, status(500)), ("a", 10, status(500)), ("a", 2 * MINUTE, status(200)), ("a", 2 * MINUTE + 5, status(200)),
              ("b", -1, status(404))]
    found = {(r.log_group, r.minute_start): (r.n_outcomes, r.n_non_200, r.non_200_pct) for r in
             incidents.error_burst_minutes(enrich_log_lines(lines(spark, events)), 3, 50).collect()}
    assert found == {("a", at(0)): (2, 2, 100.0), ("a", at(MINUTE)): (2, 2, 100.0)} | {
        ("b", at(k * MINUTE)): (1, 1, 100.0) for k in (-1, 0, 1)}


def test_message_patterns(spark):
    texts = {"END RequestId: 5e2c-1a": "END RequestId: #", "took 12.34 ms": "took #.# ms", ' {"b":1,"a":{"c":2},"b":2} ': "{a,b}",
             "{'a': 1}": "{'a': #}", "\tfirst x1\rsecond": "first #", "": "", "a-b c": "a-b c", "x" * 50_000 + " 7": "x" * 50_000 + " #"}
    found = incidents.log_message_patterns(lines(spark, [(str(i), i, t) for i, t in enumerate(texts)])).collect()
    assert {int(r.log_group): r.pattern for r in found} == dict(enumerate(texts.values()))
    assert all((r.n_lines, r.first_event, r.last_event) == (1, at(int(r.log_group)), at(int(r.log_group))) for r in found)
