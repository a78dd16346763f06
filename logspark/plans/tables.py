"""The hour-partitioned log table in the session catalog.

The table is a Parquet data-source table partitioned by ``year, month, day,
hour`` of event time.  Writes go through Spark's catalog so that partition
metadata stays consistent; deleting partitions is done by Spark itself
(``ALTER TABLE ... DROP PARTITION`` on a managed table), never by removing
paths by hand.
"""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions.time import hour_key, to_epoch_seconds
from logspark.plans.staging import Stage
from logspark.schema import LOG_TABLE_COLUMNS, LOG_TABLE_DDL, PARTITION_COLUMNS

MAX_CAUSES = 8


class LogTableWriteError(RuntimeError):
    """A failed table write, with the chain of nested causes in its message."""


def split_name(spark: SparkSession, table: str) -> tuple[str, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return spark.catalog.currentDatabase(), parts[0]
    return ".".join(parts[:-1]), parts[-1]


def require_database(spark: SparkSession, table: str) -> None:
    """Fail early, before any data moves, when the table's database is missing."""
    db, _ = split_name(spark, table)
    if not spark.catalog.databaseExists(db):
        raise ValueError(f"database {db!r} does not exist; create it before writing {table!r}")


def nested_causes(exc: BaseException, limit: int = MAX_CAUSES) -> list[str]:
    """Messages of an exception and up to ``limit`` nested causes (Python and JVM)."""
    out: list[str] = []
    seen = set()
    cur = exc
    while cur is not None and len(out) < limit and id(cur) not in seen:
        seen.add(id(cur))
        out.append(f"{type(cur).__name__}: {str(cur).splitlines()[0] if str(cur) else ''}")
        cur = cur.__cause__ or cur.__context__
    java = getattr(exc, "java_exception", None)
    while java is not None and len(out) < limit:
        out.append(f"{java.getClass().getName()}: {java.getMessage()}")
        java = java.getCause()
    return out


def run_write(table: str, action) -> None:
    try:
        action()
    except Exception as exc:
        causes = "\n  caused by ".join(nested_causes(exc))
        raise LogTableWriteError(f"writing {table} failed:\n  {causes}") from exc


def log_table_rows(df: DataFrame) -> DataFrame:
    """The 25 log-table columns, in order, for a write."""
    return df.select(*LOG_TABLE_COLUMNS)


def write_log_table(df: DataFrame, table: str, mode: str = "replace") -> None:
    """Create or replace ``table`` with ``df``, partitioned by year, month, day, hour.

    ``mode="replace"`` replaces all earlier content; ``"append"`` adds rows.
    The ``rebalance`` hint lets adaptive execution group each hour's rows into
    few, evenly sized files even when one hour or group is hot.
    """
    spark = df.sparkSession
    require_database(spark, table)
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    rows = log_table_rows(df).hint("rebalance", *PARTITION_COLUMNS)
    if mode == "append" and spark.catalog.tableExists(table):
        run_write(table, lambda: rows.write.insertInto(table))
        return

    def replace(rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").format("parquet").partitionBy(*PARTITION_COLUMNS)
        run_write(table, lambda: writer.saveAsTable(table))

    if not spark.catalog.tableExists(table):
        replace(rows)
        return
    # Overwriting drops the old table first, so everything that can fail in computing the rows comes before.
    with Stage(spark, "replacement") as stage:
        staged: list[DataFrame] = []
        run_write(table, lambda: staged.append(stage.put(log_table_rows(df))))
        replace(staged[0].hint("rebalance", *PARTITION_COLUMNS))


def table_location(spark: SparkSession, table: str) -> str:
    """The folder holding a table's files, from the catalog."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"{table} has no location")


def overwrite_partitions(df: DataFrame, table: str, hours: list[int | None] | None = None) -> None:
    """Replace exactly the hour partitions present in ``df``; others stay untouched.

    Dynamic partition overwrite is requested on the write itself (a path
    write honours the per-write option), so no session setting changes.
    ``hours`` (``yyyymmddhh`` keys of the partitions in ``df``, when known)
    lets the catalog register just those partitions instead of re-listing
    the whole table.
    """
    spark = df.sparkSession
    location = table_location(spark, table)
    rows = log_table_rows(df).hint("rebalance", *PARTITION_COLUMNS)
    writer = (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
    )
    run_write(table, lambda: writer.save(location))
    if hours is None or None in hours:
        spark.catalog.recoverPartitions(table)
    else:
        add_partitions(spark, table, hours)
    spark.catalog.refreshTable(table)


def add_partitions(spark: SparkSession, table: str, hours: list[int]) -> None:
    """Register hour partitions (``yyyymmddhh`` keys) whose folders a path write created."""
    specs = [
        f"PARTITION (year={k // 1000000}, month={k // 10000 % 100}, day={k // 100 % 100}, hour={k % 100})"
        for k in sorted(set(hours))
    ]
    for i in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs[i : i + 500])}")


def attach_log_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register ``name`` over existing log-table files at ``location``, copying nothing.

    Replaces an earlier handle of that name (refusing to drop a managed table,
    whose data would go with it) and discovers all partitions.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it by an attached handle")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({LOG_TABLE_DDL}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def detach_log_table(spark: SparkSession, name: str) -> None:
    """Drop the SQL name of an attached table; its files stay.  A missing name is fine."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def refresh_log_table(spark: SparkSession, name: str) -> DataFrame:
    """Show readers the partitions and files a writer added since the table was attached."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _partition_specs(spark: SparkSession, table: str) -> list[dict[str, str]]:
    specs = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        specs.append(spec)
    return specs


def expired_partitions(spark: SparkSession, table: str, as_of, days: int = 7) -> list[dict[str, str]]:
    """Hour partitions whose whole hour ends at or before ``as_of - days``."""
    cutoff = to_epoch_seconds(as_of) - int(days) * 86400
    out = []
    for spec in _partition_specs(spark, table):
        try:
            y, mo, d, h = (int(spec[c]) for c in PARTITION_COLUMNS)
        except (ValueError, KeyError):
            continue  # null partition values are never expired
        hour_end = datetime(y, mo, d, h, tzinfo=timezone.utc) + timedelta(hours=1)
        if hour_end.timestamp() <= cutoff:
            out.append(spec)
    return out


def purge_expired_partitions(spark: SparkSession, table: str, as_of, days: int = 7) -> list[dict[str, str]]:
    """Drop hour partitions older than the retention period; newer ones are not rewritten.

    The partition list is catalog metadata (one entry per hour).  Spark deletes
    the dropped partitions' files.  It would keep those of an attached table,
    whose next refresh would bring the rows back, so such a table is refused.
    Partition hours are read as UTC, the zone the table is partitioned in.
    """
    if spark.catalog.getTable(table).tableType != "MANAGED":
        raise ValueError(f"{table} is attached to files it does not own; purge the table that wrote them")
    expired = expired_partitions(spark, table, as_of, days)
    for i in range(0, len(expired), 500):
        chunk = expired[i : i + 500]
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{c}={int(s[c])}" for c in PARTITION_COLUMNS) + ")" for s in chunk
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return expired


def partition_files(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """Data files per partition directory, from the table's file listing (no data read)."""
    files = spark.table(table).inputFiles()
    by_dir: dict[str, list[str]] = defaultdict(list)
    for f in files:
        by_dir[f.rsplit("/", 1)[0]].append(f)
    return dict(by_dir)


def _spec_of_dir(path: str) -> dict[str, str] | None:
    spec = {}
    for part in path.split("/"):
        if "=" in part:
            k, v = part.split("=", 1)
            if k in PARTITION_COLUMNS:
                spec[k] = v
    return spec if len(spec) == len(PARTITION_COLUMNS) else None


def compact_log_table(spark: SparkSession, table: str, min_files: int = 2,
                      max_partitions_per_job: int = 2000) -> int:
    """Rewrite hour partitions holding ``min_files`` or more files into fewer files.

    Partitions are chosen from the file listing; each batch of partitions is
    read (with partition pruning), materialised with a reliable checkpoint so
    the rewrite never reads the files it replaces, and written back with
    dynamic partition overwrite, which swaps each partition's directory as a
    whole: readers see old or new files, never both.  Returns the number of
    partitions rewritten.
    """
    chosen = []
    for d, files in partition_files(spark, table).items():
        spec = _spec_of_dir(d)
        if spec is not None and len(files) >= min_files:
            if all(v != "__HIVE_DEFAULT_PARTITION__" for v in spec.values()):
                chosen.append(spec)
    for i in range(0, len(chosen), max_partitions_per_job):
        chunk = chosen[i : i + max_partitions_per_job]
        keys = [int(s["year"]) * 1000000 + int(s["month"]) * 10000 + int(s["day"]) * 100 + int(s["hour"])
                for s in chunk]
        key = hour_key(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
        part = spark.table(table).where(key.isin(keys))
        # The rebalance inside groups each hour into as few files as the advisory
        # size allows, and splits an oversized hour instead of writing it from one task.
        with Stage(spark, "compact") as stage:
            overwrite_partitions(stage.put(part), table, keys)
    spark.catalog.refreshTable(table)
    return len(chosen)


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Per hour partition: rows, distinct log groups and UTF-8 bytes of messages."""
    return df.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("log_group").cast("int").alias("n_groups"),
        F.coalesce(F.sum(F.octet_length("event_message")), F.lit(0)).cast("bigint").alias("n_bytes_messages"),
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    try:
        return spark.catalog.tableExists(table)
    except AnalysisException:
        return False


# DuckDB statement of the partition report (UTC), used by the tests.
PARTITION_ROW_COUNTS_SQL = (
    "WITH t AS (SELECT make_timestamp(CAST(floor(event_timestamp / 1000.0) AS BIGINT) * 1000000) AS et, "
    "log_group, event_message FROM log_lines) "
    "SELECT CAST(year(et) AS INTEGER) AS year, CAST(month(et) AS INTEGER) AS month, "
    "CAST(day(et) AS INTEGER) AS day, CAST(hour(et) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(DISTINCT log_group) AS INTEGER) AS n_groups, "
    "CAST(coalesce(sum(octet_length(encode(event_message))), 0) AS BIGINT) AS n_bytes_messages "
    "FROM t GROUP BY 1, 2, 3, 4"
)
