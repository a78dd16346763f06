"""The log table: writes, merges, replace, attach/detach/refresh, purge and compaction."""

import gzip
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from logspark import jobs
from logspark.functions import enrich_log_lines
from logspark.plans import ingest, staging, tables
from logspark.schema import EVENT_COLUMNS, LOG_TABLE_COLUMNS, PARTITION_COLUMNS


def new_db(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    return db


def envelope(events, group="/aws/lambda/demo"):
    # Made-up delivery envelope for the test.
    return {
        "messageType": "DATA_MESSAGE", "owner": "000000000000", "logGroup": group,
        "logStream": "2026/02/14/[$LATEST]abc", "subscriptionFilters": ["all"],
        "logEvents": [{"id": i, "timestamp": ts, "message": m} for i, ts, m in events],
    }


def put(root, rel, payload: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(payload)


def gz_json(*envs):
    return gzip.compress(b"".join(json.dumps(e).encode() for e in envs))


DAY14 = 1771027200000  # 2026-02-14 00:00 UTC
DAY15 = DAY14 + 86400000


@pytest.fixture()
def raw_root(scratch):
    root = os.path.join(scratch, "raw")
    put(root, "2026/02/14/09/a.gz", gz_json(envelope([("1", DAY14 + 1000, "START RequestId: aa"),
                                                       ("2", DAY14 + 2000, '{"ts": "aa", "status": 404}')])))
    put(root, "2026/02/14/10/retry/b", gz_json(envelope([("3", DAY14 + 3000, "END RequestId: aa")])))
    # Day 15 re-delivers event 2 (late) and adds a repeated event within its own batch.
    put(root, "2026/02/15/01/c.gz", gz_json(envelope([("2", DAY14 + 2000, '{"ts": "aa", "status": 404}'),
                                                       ("4", DAY15 + 10, "x"), ("4", DAY15 + 10, "x")])))
    return root


def table_rows(spark, table):
    return sorted(tuple(r[c] for c in ("event_id", "event_timestamp")) for r in spark.table(table).collect())


def test_missing_database_fails_before_writing(spark, sf0001):
    with pytest.raises(ValueError, match="does not exist"):
        tables.write_log_table(jobs.log_table(spark, sf0001), "no_such_db.t")


def test_write_round_trip(spark, sf0001, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    src = jobs.log_table(spark, sf0001)
    tables.write_log_table(src, table)
    back = spark.table(table)
    assert back.columns == LOG_TABLE_COLUMNS
    assert dict(back.dtypes) == dict(src.dtypes)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_merge_rerun_and_late_events(spark, raw_root, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    ingest.ingest_day(spark, raw_root + "//", table, "2026-02-14")
    assert table_rows(spark, table) == [("1", DAY14 + 1000), ("2", DAY14 + 2000), ("3", DAY14 + 3000)]
    ingest.ingest_day(spark, raw_root, table, "2026/02/15")
    once = table_rows(spark, table)
    assert once == [("1", DAY14 + 1000), ("2", DAY14 + 2000), ("3", DAY14 + 3000),
                    ("4", DAY15 + 10), ("4", DAY15 + 10)]
    ingest.ingest_day(spark, raw_root, table, " 2026-02-15 ")
    assert table_rows(spark, table) == once


def test_replace_keeps_only_last_batch(spark, raw_root, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    ingest.ingest_day(spark, raw_root, table, "2026-02-14", mode="replace")
    ingest.ingest_day(spark, raw_root, table, "2026-02-15", mode="replace")
    assert table_rows(spark, table) == [("2", DAY14 + 2000), ("4", DAY15 + 10), ("4", DAY15 + 10)]


def test_bad_inputs_leave_table_unchanged(spark, raw_root, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    ingest.ingest_day(spark, raw_root, table, "2026-02-14")
    before = table_rows(spark, table)
    put(raw_root, "2026/02/16/00/broken.gz", gz_json(envelope([("9", DAY15, "y")]))[:-10])
    with pytest.raises(Exception, match="broken.gz"):
        ingest.ingest_day(spark, raw_root, table, "2026-02-16")
    with pytest.raises(ValueError):
        ingest.ingest_day(spark, raw_root, table, "2026-02-30")
    with pytest.raises(FileNotFoundError):
        ingest.ingest_day(spark, raw_root, table, "2026-01-01")
    assert table_rows(spark, table) == before


def test_backfill_restart_gives_same_table(spark, raw_root, scratch):
    db = new_db(spark, scratch)
    full, part = f"{db}.full", f"{db}.part"
    report = ingest.backfill_days(spark, raw_root, full, "2026-02-13", "2026-02-16", f"{scratch}/s1")
    status = {r["day"].isoformat(): r["status"] for r in report.collect()}
    assert status == {"2026-02-13": "no_folder", "2026-02-14": "ok", "2026-02-15": "ok", "2026-02-16": "no_folder"}
    ingest.backfill_days(spark, raw_root, part, "2026-02-13", "2026-02-14", f"{scratch}/s2")
    ingest.backfill_days(spark, raw_root, part, "2026-02-13", "2026-02-16", f"{scratch}/s2")
    assert table_rows(spark, full) == table_rows(spark, part)


def test_merge_batches_equals_one_batch_at_a_time(spark, sf0001, scratch):
    db = new_db(spark, scratch)
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    ingest.merge_log_batches(lines, f"{db}.one_pass")
    from logspark.functions.time import local_date

    tagged = lines.withColumn("_d", local_date(F.col("arrival_time"), "Asia/Tokyo"))
    for (d,) in tagged.select("_d").distinct().orderBy("_d").collect():
        batch = enrich_log_lines(tagged.where(F.col("_d") == d)).checkpoint()
        ingest.merge_into_log_table(batch, f"{db}.stepwise")
    a, b = spark.table(f"{db}.one_pass"), spark.table(f"{db}.stepwise")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attach_refresh_detach(spark, sf0001, scratch):
    location = f"{scratch}/files"
    src = jobs.log_table(spark, sf0001)
    early = F.col("event_time") < F.lit("2026-02-15").cast("timestamp")
    src.where(early).write.partitionBy(*PARTITION_COLUMNS).parquet(location)
    name = f"{new_db(spark, scratch)}.attached"
    first = tables.attach_log_table(spark, name, location).count()
    assert first == src.where(early).count()
    src.where(~early).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(location)
    assert tables.refresh_log_table(spark, name).count() == src.count()
    with pytest.raises(ValueError):
        tables.purge_expired_partitions(spark, name, "2026-03-01 00:00:00", 7)
    tables.detach_log_table(spark, name)
    tables.detach_log_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert spark.read.parquet(location).count() == src.count()


def test_purge_drops_only_expired_hours(spark, sf0001, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    tables.write_log_table(jobs.log_table(spark, sf0001), table)
    kept_files = set(f for f in spark.table(table).inputFiles() if "day=22" in f or "month=3" in f)
    tables.purge_expired_partitions(spark, table, "2026-03-01 00:00:00", 7)
    rest = spark.table(table)
    key = F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")
    assert rest.where(key < 2026022200).count() == 0
    expected = jobs.log_table(spark, sf0001).where((key >= 2026022200) | F.col("year").isNull()).count()
    assert rest.count() == expected
    assert kept_files <= set(rest.inputFiles())


def test_compaction_keeps_rows_and_reduces_files(spark, sf0001, scratch):
    table = f"{new_db(spark, scratch)}.logs"
    src = jobs.log_table(spark, sf0001).withColumn("_b", F.pmod(F.xxhash64(*EVENT_COLUMNS), F.lit(3)))
    for b in range(3):
        tables.write_log_table(src.where(F.col("_b") == b), table, mode="append")
    before = tables.partition_files(spark, table)
    tables.compact_log_table(spark, table)
    after = tables.partition_files(spark, table)
    assert all(len(after[d]) <= len(before[d]) for d in after)
    assert sum(len(v) for v in after.values()) < sum(len(v) for v in before.values())
    rows = spark.table(table)
    orig = src.drop("_b")
    assert rows.exceptAll(orig).count() == 0 and orig.exceptAll(rows).count() == 0


def test_failed_replacement_keeps_the_old_table(spark, sf0001):
    db = f"logs_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    rows = enrich_log_lines(jobs.load(spark, sf0001, "log_lines"))
    tables.write_log_table(rows, f"{db}.t")
    before = spark.table(f"{db}.t").count()
    broken = rows.withColumn("event_message", F.coalesce(F.raise_error(F.lit("made to fail")), "event_message"))
    with pytest.raises(tables.LogTableWriteError, match="made to fail"):
        tables.write_log_table(broken, f"{db}.t")
    spark.catalog.refreshTable(f"{db}.t")
    assert spark.table(f"{db}.t").count() == before > 0


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    """Rows that compress well do not pile up in one task, not even those of one key."""
    monkeypatch.setattr(staging, "TASK_ROWS", 1000)
    rows = spark.range(20_000).selectExpr("id", "int(if(id < 15000, 1, id % 7)) AS hour", "repeat('same text ', 20) AS text")
    dealt = staging.deal_evenly(rows, ["hour"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 5000
    assert staging.deal_evenly(rows.where("id < 0"), ["hour"]).count() == 0


def test_tasks_of_many_keys_have_equally_many_rows(spark, monkeypatch):
    monkeypatch.setattr(staging, "TASK_ROWS", 1000)
    rows = spark.range(40_000).selectExpr("id", "int(nullif(id % 90, 0)) AS hour")
    dealt = staging.deal_evenly(rows, ["hour"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 1200
    assert dealt.distinct().count() == sum(sizes) == 40_000
