"""Run folders, and reading raw files from a folder tree."""

import datetime as dt
import os

import pytest
from logspark.sources.envelopes import parse_envelopes

# Requested dates as an operator might type them, several malformed on purpose.
DATES = [
    (None, "2026/02/15"), ("", "2026/02/15"), ("AUTO", "2026/02/15"), ("auto", "2026/02/15"), ("AuTo", "2026/02/15"),
    ("2026-02-10", "2026/02/10"), ("2026/02/10", "2026/02/10"), (" 2026-02-10 ", "2026/02/10"),
    (" auto ", None), ("2026-2-5", None), ("2026-02-30", None), ("20260210", None), ("2026-02/10", None),
    ("2024-02-29", "2024/02/29"), ("2025-02-29", None), ("x", None),
]
STARTED = dt.datetime(2026, 2, 14, 15, 30, tzinfo=dt.timezone.utc)  # 2026-02-15 00:30 in Tokyo


def test_array_with_a_repeated_key_keeps_all_envelopes(spark):
    # Made up for the test: the first element repeats a key.
    text = '[{"owner": "1", "owner": "1", "logGroup": "a"}, 5, {"owner": "2", "logGroup": "b"}]'
    docs = spark.createDataFrame([("f", 0, text)], "object_path string, doc_index int, payload string")
    rows = parse_envelopes(docs).select("element", "owner", "log_group").collect()
    assert sorted(map(tuple, rows)) == [(0, "1", "a"), (2, "2", "b")]
