"""Loading raw delivery files into the log table: one day, a backfill, scheduled runs.

A run reads the files of one delivery day (``<base>/YYYY/MM/DD/``), decodes
them, parses the envelopes with the declared schema, flattens them to events
and enriches them to the 25 columns.  Decoded documents are saved before the
table is touched, so a corrupt file fails the run while the table stays as it
was, and the write never re-runs the decode.

``mode="merge"`` keeps history: existing rows equal in the eight event
columns (nulls equal) to a batch row are replaced by the batch.  Rerunning a
day changes nothing.  ``mode="replace"`` replaces the whole table with the
batch.  A table that does not exist yet is created with versions (see
``versions``), so that a load which fails at any step leaves the one before.
"""

from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions.enrich import enrich_log_lines
from logspark.functions.time import hour_key, local_date
from logspark.operators.joins import broadcast_if_small
from logspark.plans import versions
from logspark.plans.staging import Stage, checkpoint_dir
from logspark.plans.tables import overwrite_partitions, require_database, table_exists, write_log_table
from logspark.schema import EVENT_COLUMNS, LOG_TABLE_COLUMNS, PARTITION_COLUMNS
from logspark.sources.audit import object_decode_audit
from logspark.sources.decode import decode_objects, drop_empty_payloads
from logspark.sources.envelopes import flatten_log_events, parse_envelopes
from logspark.sources.raw_objects import resolve_input_prefix, resolve_input_prefixes, scan_raw_objects

REPORT_DDL = "run_id bigint, prefix string, status string, n_objects int, n_failed int, n_rows bigint"


@dataclass
class IngestReport:
    prefix: str | None
    status: str
    n_objects: int = 0
    n_failed: int = 0
    n_rows: int = 0


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs stage batches there."""
    return checkpoint_dir(spark)


def events_from_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """Decoded documents -> envelopes -> events, with the columns to ``keep``."""
    return flatten_log_events(parse_envelopes(drop_empty_payloads(docs), keep), keep)


def log_rows_from_documents(docs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Decoded documents -> envelopes -> events -> the 25 log-table columns."""
    return enrich_log_lines(events_from_documents(docs), tz)


def log_rows_from_objects(objects: DataFrame, tz: str = "UTC", on_error: str = "fail",
                          split_documents: bool = True) -> DataFrame:
    """Raw files ``(object_path, content)`` -> the 25 log-table columns."""
    return log_rows_from_documents(decode_objects(objects, split_documents, on_error), tz)


def count_files(spark: SparkSession, path: str) -> int:
    """Files under ``path`` at any depth, empty ones included, from the file index (no data read)."""
    return len(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def merge_into_log_table(batch: DataFrame, table: str) -> None:
    """Upsert a batch: drop existing rows matching a batch row's event columns, add the batch.

    A table with versions gets a new one, and so does a table that does not
    exist yet.  Of a plain table, only the hour partitions the batch touches are read and rewritten.  The
    batch's own repeats are kept.  The merged partitions are staged before
    the write so the overwrite never reads the files it replaces.  The
    anti join is keyed on the eight event columns (null-safe); the batch side
    is reduced to distinct keys first, and AQE splits a skewed key's rows.
    """
    spark = batch.sparkSession
    require_database(spark, table)
    if _keeps_versions(spark, table):
        versions.merge_rows(batch, table)
        return
    key = hour_key(*[F.col(c) for c in PARTITION_COLUMNS])
    # The touched hours: one small row per hour partition (catalog-sized, not data-sized).
    hours = [r[0] for r in batch.select(key.alias("k")).distinct().collect()]
    existing = spark.table(table)
    touched = existing.where(key.isin([h for h in hours if h is not None]))
    if None in hours:
        touched = touched.unionByName(existing.where(key.isNull()))
    batch_keys = batch.select(*[F.col(c).alias(f"_k_{c}") for c in EVENT_COLUMNS]).distinct()
    match = [touched[c].eqNullSafe(batch_keys[f"_k_{c}"]) for c in EVENT_COLUMNS]
    kept = touched.join(batch_keys, match, "left_anti")
    merged = kept.select(*LOG_TABLE_COLUMNS).unionByName(batch.select(*LOG_TABLE_COLUMNS))
    with Stage(spark, "merge") as stage:
        overwrite_partitions(stage.put(merged), table, hours)
    spark.catalog.refreshTable(table)


def _keeps_versions(spark: SparkSession, table: str) -> bool:
    """Whether a table has versions, as new ones do."""
    return not table_exists(spark, table) or versions.is_versioned(spark, table)


def require_mode(mode: str) -> None:
    if mode not in ("merge", "replace"):
        raise ValueError("mode must be 'merge' or 'replace'")


def apply_batch(batch: DataFrame, table: str, mode: str = "merge") -> int:
    """Merge a batch into a table or replace the table with it; gives the number of its rows."""
    spark = batch.sparkSession
    require_mode(mode)
    if _keeps_versions(spark, table):
        return (versions.merge_rows if mode == "merge" else versions.replace_rows)(batch, table).count()
    with Stage(spark, "batch") as stage:
        staged = stage.put(batch)
        if mode == "replace":
            write_log_table(staged, table, mode="replace")
        else:
            merge_into_log_table(staged, table)
        return staged.count()


def ingest_prefix(spark: SparkSession, prefix: str, table: str, mode: str = "merge", tz: str = "UTC",
                  on_error: str = "fail", failed_path: str | None = None) -> IngestReport:
    """Load every raw file under ``prefix`` into ``table``; returns what it read and loaded.

    Files are decoded once, and the decoded documents are saved in the shared
    checkpoint folder for the time of the run.
    """
    require_database(spark, table)
    return ingest_objects(scan_raw_objects(spark, prefix, include_empty=False), prefix, count_files(spark, prefix), table,
                          mode, tz, on_error, failed_path)


def ingest_objects(objects: DataFrame, prefix: str, n_files: int, table: str, mode: str = "merge", tz: str = "UTC",
                   on_error: str = "fail", failed_path: str | None = None) -> IngestReport:
    """Load raw files ``(object_path, content)`` into ``table``, reported as those of ``prefix``."""
    spark = objects.sparkSession
    with Stage(spark, "documents") as stage:
        docs = stage.put(decode_objects(objects, True, on_error))
        failed = docs.where(F.col("error").isNotNull()).select("object_path", "error").distinct()
        n_failed = failed.agg(F.countDistinct("object_path")).first()[0]
        if failed_path is not None and n_failed:
            failed.withColumn("prefix", F.lit(prefix)).write.mode("append").parquet(failed_path)
        n_rows = apply_batch(log_rows_from_documents(docs, tz), table, mode)
    return IngestReport(prefix, "ok", n_files, n_failed, n_rows)


def ingest_day(spark: SparkSession, input_path: str, table: str, target_date: str | None = None,
               mode: str = "merge", tz: str = "UTC", on_error: str = "fail", now: datetime | None = None,
               failed_path: str | None = None) -> IngestReport:
    """Load one delivery day of raw files into the hour-partitioned log table.

    Fails on a malformed date (``ValueError``), a missing database or a
    missing day folder, and on a corrupt outer gzip (naming the file) unless
    ``on_error="keep"``; in every failure the table is left as it was.
    """
    prefix = resolve_input_prefix(input_path, target_date, now)
    require_database(spark, table)
    if not path_exists(spark, prefix):
        raise FileNotFoundError(f"no raw files folder {prefix}")
    return ingest_prefix(spark, prefix, table, mode, tz, on_error, failed_path)


def _read_state(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def latest_copies(tagged: DataFrame, order_col: str) -> DataFrame:
    """Rows of the latest ``order_col`` value among rows equal in the eight event columns.

    Applying batches one after another with the merge rule leaves exactly
    these rows (repeats within the winning batch kept).  Hashes tell which
    rows may occur under several values; only those are compared in full.
    """
    columns = tagged.columns
    order = F.struct(order_col)
    keyed = tagged.withColumn("_key", F.xxhash64(*EVENT_COLUMNS))
    several = keyed.groupBy("_key").agg(F.min(order).alias("lo"), F.max(order).alias("hi")).where("lo <> hi").select("_key")
    several = broadcast_if_small(several.checkpoint(), 1_000_000)
    again = keyed.join(several, "_key", "left_semi")
    latest = again.groupBy(*[F.col(c).alias(f"_{c}") for c in EVENT_COLUMNS]).agg(F.max(order).alias("_last"))
    match = [again[c].eqNullSafe(latest[f"_{c}"]) for c in EVENT_COLUMNS]
    return keyed.join(several, "_key", "left_anti").select(columns).unionByName(
        again.join(latest, [*match, order == F.col("_last")]).select(columns))


def _stage_days(spark: SparkSession, prefixes: list[str], documents: Stage, days: Stage, on_error: str,
                failed_path: str | None) -> tuple[DataFrame, list[IngestReport]]:
    """Decode several day folders once: their events, with the folder's position as ``_i``, and what each one held."""
    n_files = [count_files(spark, p) for p in prefixes]
    decoded = [decode_objects(scan_raw_objects(spark, p, include_empty=False), True, on_error).withColumn("_i", F.lit(i))
               for i, p in enumerate(prefixes)]
    docs = documents.put(reduce(DataFrame.unionByName, decoded))
    failed = docs.where(F.col("error").isNotNull()).select("_i", "object_path", "error").distinct()
    n_failed = {r["_i"]: r["n"] for r in failed.groupBy("_i").agg(F.countDistinct("object_path").alias("n")).collect()}
    if failed_path is not None and n_failed:
        names = F.element_at(F.array(*[F.lit(p) for p in prefixes]), F.col("_i") + 1)
        failed.select("object_path", "error", names.alias("prefix")).write.mode("append").parquet(failed_path)
    events = days.put(events_from_documents(docs, "_i"))
    counts = {r["_i"]: r["count"] for r in events.groupBy("_i").count().collect()}
    return events, [IngestReport(p, "ok", n_files[i], n_failed.get(i, 0), counts.get(i, 0)) for i, p in enumerate(prefixes)]


def ingest_days_merged(spark: SparkSession, prefixes: list[str], table: str, tz: str = "UTC",
                       on_error: str = "keep", failed_path: str | None = None) -> list[IngestReport]:
    """Load several day folders in order as if merged one after another, in one pass.

    Each folder is decoded once; the
    batches are tagged with their position, reduced to the latest copies per
    event, staged, and merged into the table with one partition-scoped write.
    """
    require_database(spark, table)
    checkpoint_dir(spark)
    with Stage(spark, "documents") as documents, Stage(spark, "days") as days:
        events, reports = _stage_days(spark, prefixes, documents, days, on_error, failed_path)
        merge_into_log_table(enrich_log_lines(latest_copies(events, "_i"), tz), table)
    return reports


def missed_objects(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """The raw files that no run has read.

    A run reads the files under its day's folder that are there when it
    starts.  Every file is looked up by the folders it lies in, so files meet
    only the runs of these, of which the latest counts.
    """
    read = resolve_input_prefixes(runs).where("valid").join(runs.select("run_id", "started_at"), "run_id").groupBy(
        "prefix").agg(F.max("started_at").alias("read_until"))
    depth = F.size(F.split("object_path", "/")) - 1
    folders = F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat(
        F.array_join(F.slice(F.split("object_path", "/"), F.lit(1), n), "/"), F.lit("/")))
    seen = objects.where(depth > 0).select("object_path", "modification_time", F.explode(folders).alias("prefix")).join(
        broadcast_if_small(read, 100_000), "prefix").where(F.col("modification_time") <= F.col("read_until"))
    return objects.join(seen.select("object_path").distinct(), "object_path", "left_anti")


def load_missed_objects(objects: DataFrame, runs: DataFrame, table: str, tz: str = "UTC") -> DataFrame:
    """Load the raw files that no run has read, and list them with what they held.

    Files are merged as one batch per delivery day (the ``YYYY/MM/DD`` in their
    path), in date order; running it again changes nothing.  Returns
    ``object_path, modification_time, length, n_events, outcome``.
    """
    spark = objects.sparkSession
    missed = missed_objects(objects.drop("content"), runs).checkpoint()
    content = objects.select("object_path", "content").join(broadcast_if_small(missed.select("object_path"), 100_000), "object_path")
    day = F.regexp_extract("object_path", "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    with Stage(spark, "days") as stage:
        events = stage.put(events_from_documents(decode_objects(content, True, "keep").withColumn("_day", day), "_day"))
        merge_into_log_table(enrich_log_lines(latest_copies(events, "_day"), tz), table)
    return missed.select("object_path", "modification_time", "length").join(
        object_decode_audit(content).select("object_path", "n_events", "outcome"), "object_path")


def backfill_days(spark: SparkSession, input_path: str, table: str, start, end, state_path: str,
                  mode: str = "merge", on_error: str = "keep", tz: str = "UTC", days_per_pass: int = 7) -> DataFrame:
    """Load each delivery day from ``start`` to ``end`` (inclusive), in order, resumably.

    In merge mode, pending days are taken ``days_per_pass`` at a time: each
    chunk is decoded and merged in one pass, with the same result as merging
    its days one after another.  Finished days are recorded under
    ``state_path/days`` after each chunk; a restart skips them, so stopping at
    any point and running the whole range again gives the same table.  Days
    without a folder are reported, and tried again by the next run; files that fail to decode are
    listed under ``state_path/failed_objects``.  Returns the per-day report.
    """
    days_path = f"{state_path.rstrip('/')}/days"
    failed_path = f"{state_path.rstrip('/')}/failed_objects"
    ddl = "day date, prefix string, status string, n_objects int, n_failed int, n_rows bigint"
    done = {r["day"] for r in _read_state(spark, days_path, ddl).where("status <> 'no_folder'").select("day").collect()}
    d0 = start if isinstance(start, date) else date.fromisoformat(str(start))
    d1 = end if isinstance(end, date) else date.fromisoformat(str(end))
    pending = [d0 + timedelta(days=k) for k in range((d1 - d0).days + 1)]
    pending = [d for d in pending if d not in done]
    step = max(1, int(days_per_pass)) if mode == "merge" else 1
    for k in range(0, len(pending), step):
        chunk = pending[k : k + step]
        prefixes = {d: resolve_input_prefix(input_path, d.isoformat()) for d in chunk}
        present = [d for d in chunk if path_exists(spark, prefixes[d])]
        reports = {d: IngestReport(prefixes[d], "no_folder") for d in chunk if d not in present}
        if present and mode == "merge":
            loaded = ingest_days_merged(spark, [prefixes[d] for d in present], table, tz, on_error, failed_path)
            reports.update(zip(present, loaded))
        elif present:
            reports[present[0]] = ingest_prefix(spark, prefixes[present[0]], table, mode, tz, on_error, failed_path)
        rows = [{"day": d, **asdict(reports[d])} for d in chunk]
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(days_path)
    state = _read_state(spark, days_path, ddl)
    loaded = state.where("status <> 'no_folder'")
    absent = state.where("status = 'no_folder'").dropDuplicates(["day"]).join(loaded.select("day"), "day", "left_anti")
    return loaded.unionByName(absent)


def _apply_runs(events: DataFrame, runs: list[tuple[int, str]], table: str, tz: str) -> None:
    """Bring ``table`` to where runs ``(folder, mode)``, one after another, would leave it.

    What lies before the last replacement is gone in the end, and of a folder
    that is loaded again only the last time counts.
    """
    start = max((k for k, (_, mode) in enumerate(runs) if mode == "replace"), default=None)
    last = {folder: k for k, (folder, _) in enumerate(runs) if k >= (start or 0)}
    order = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col("_i"))
    rows = events.withColumn("_run", order).where("_run IS NOT NULL").drop("_i")
    apply_batch(enrich_log_lines(latest_copies(rows, "_run"), tz), table, "merge" if start is None else "replace")


def run_scheduled_ingests(spark: SparkSession, runs: DataFrame, state_path: str, table: str | None = None,
                          on_error: str = "keep", tz: str = "UTC") -> DataFrame:
    """Carry out requested ingest runs in ``started_at`` order (ties by ``run_id``).

    Each valid run loads its day's folder with its mode (null means merge)
    into ``database_name.table_name`` (or ``table`` when given).  All runs that
    are due are taken in one pass: a folder is decoded once, however many runs
    load it, and each table is written once, with the rows that the runs would
    leave one after another.  Reports per
    run (``prefix, status, n_objects, n_failed, n_rows``) are appended under
    ``state_path/runs``; runs already reported are skipped on a restart.
    Invalid or folder-less runs change nothing.  A run with an unknown mode or
    without a database fails, after those before it are done.
    """
    runs_path = f"{state_path.rstrip('/')}/runs"
    failed_path = f"{state_path.rstrip('/')}/failed_objects"
    done = {r["run_id"] for r in _read_state(spark, runs_path, REPORT_DDL).select("run_id").collect()}
    resolved = resolve_input_prefixes(runs).join(runs.select("run_id", "started_at", "mode", "database_name",
                                                             "table_name"), "run_id")
    present: dict[str, bool] = {}
    folders: dict[str, int] = {}
    due: dict[str, list[tuple[int, str]]] = {}
    reports: list[tuple[int, IngestReport]] = []
    failure = None
    for r in resolved.orderBy("started_at", "run_id").collect():
        prefix = r["prefix"]
        if r["run_id"] in done:
            continue
        if r["valid"] and prefix not in present:
            present[prefix] = path_exists(spark, prefix)
        if r["valid"] and present[prefix]:
            target, mode = table or f"{r['database_name']}.{r['table_name']}", (r["mode"] or "merge").lower()
            try:
                require_database(spark, target)
                require_mode(mode)
            except ValueError as error:
                failure = error
                break
            due.setdefault(target, []).append((folders.setdefault(prefix, len(folders)), mode))
        reports.append((r["run_id"], IngestReport(prefix, "no_folder" if r["valid"] else "invalid_date")))
    loaded = {}
    if folders:
        with Stage(spark, "documents") as documents, Stage(spark, "days") as days:
            events, held = _stage_days(spark, list(folders), documents, days, on_error, failed_path)
            for target, steps in due.items():
                _apply_runs(events, steps, target, tz)
        loaded = {report.prefix: report for report in held}
    if reports:
        rows = [{"run_id": run_id, **asdict(loaded.get(report.prefix, report))} for run_id, report in reports]
        spark.createDataFrame(rows, REPORT_DDL).coalesce(1).write.mode("append").parquet(runs_path)
    if failure:
        raise failure
    return _read_state(spark, runs_path, REPORT_DDL)


def merge_log_batches(lines: DataFrame, table: str, tz: str = "UTC", batch_tz: str = "Asia/Tokyo") -> None:
    """Upsert delivered log lines as batches of one arrival day in ``batch_tz``, in date order.

    A line delivered twice within one batch stays twice; delivered in several
    batches, only the latest batch's copies remain.  Applying the batches one
    after another is equivalent to one pass that keeps, per event (eight
    columns, nulls equal), the copies of its latest batch day, and one merge.
    """
    tagged = lines.withColumn("_batch_day", local_date(F.col("arrival_time"), batch_tz))
    winners = latest_copies(tagged, "_batch_day").drop("_batch_day")
    batch = enrich_log_lines(winners, tz)
    if _keeps_versions(lines.sparkSession, table):
        versions.merge_rows(batch, table)
        return
    with Stage(lines.sparkSession, "batches") as stage:
        merge_into_log_table(stage.put(batch), table)
