"""Ready-to-run reports over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``log_lines``, ``log_groups``, ``http_requests``, ``raw_objects``,
``ingest_runs``, ``events``) and returns a DataFrame.  Jobs that write
tables, folders or streams take their destinations as arguments and live
next to their operators (``plans``, ``streaming``).
"""

from pyspark.sql import DataFrame, SparkSession

from logspark.functions import enrich as _enrich
from logspark.operators import delivery, filters, incidents, invocations, journeys, metrics, requests, search
from logspark.plans import tables
from logspark.sources import audit, decode, envelopes, raw_objects


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder: ``<tables_dir>/<name>.parquet``, spread when it splits too coarsely."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    A table stored as one large row group reads as a single task, which
    would serialize all per-row work (regex and JSON extraction, decoding).
    Inputs with enough splits, as any large table has, are returned as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def log_table(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The delivered log lines enriched to the 25 log-table columns."""
    return _enrich.enrich_log_lines(load(spark, tables_dir, "log_lines"), tz)


# Enrichment of delivered lines.

def with_event_time(spark, tables_dir):
    return _enrich.with_event_time(load(spark, tables_dir, "log_lines"))


def with_request_id(spark, tables_dir):
    return _enrich.with_request_id(load(spark, tables_dir, "log_lines"))


def with_report_metrics(spark, tables_dir):
    return _enrich.with_report_metrics(load(spark, tables_dir, "log_lines"))


def with_app_fields(spark, tables_dir):
    return _enrich.with_app_fields(load(spark, tables_dir, "log_lines"))


def with_time_partitions(spark, tables_dir, tz="UTC"):
    return _enrich.with_time_partitions(load(spark, tables_dir, "log_lines"), tz)


def enrich_log_lines(spark, tables_dir, tz="UTC"):
    return log_table(spark, tables_dir, tz)


# Filters.

def filter_day(spark, tables_dir, day, tz="UTC"):
    return filters.filter_day(log_table(spark, tables_dir), day, tz)


def filter_outcomes(spark, tables_dir, low=None, high=None):
    return filters.filter_outcomes(log_table(spark, tables_dir), low, high)


def select_log_group(spark, tables_dir, log_group):
    return filters.select_log_group(load(spark, tables_dir, "log_lines"), log_group)


def apply_retention(spark, tables_dir, as_of, days=7):
    return filters.apply_retention(log_table(spark, tables_dir), as_of, days)


def retention_by_group(spark, tables_dir, as_of):
    return filters.retention_by_group(log_table(spark, tables_dir), load(spark, tables_dir, "log_groups"), as_of)


# Error metrics.

def count_4xx(spark, tables_dir, day, tz="UTC"):
    return metrics.count_4xx(log_table(spark, tables_dir), day, tz)


def non_200_share(spark, tables_dir, day, tz="UTC"):
    return metrics.non_200_share(log_table(spark, tables_dir), day, tz)


def daily_error_report(spark, tables_dir, tz="UTC"):
    return metrics.daily_error_report(log_table(spark, tables_dir), tz)


def count_4xx_by_group(spark, tables_dir, tz="UTC"):
    return metrics.count_4xx_by_group(log_table(spark, tables_dir), tz)


def non_200_share_by_hour(spark, tables_dir, tz="UTC"):
    return metrics.non_200_share_by_hour(log_table(spark, tables_dir, tz))


def status_histogram(spark, tables_dir, tz="UTC"):
    return metrics.status_histogram(log_table(spark, tables_dir), tz)


def top_error_paths(spark, tables_dir, n=10):
    return metrics.top_error_paths(log_table(spark, tables_dir), n)


def errors_by_function(spark, tables_dir, tz="UTC"):
    return metrics.errors_by_function(log_table(spark, tables_dir), load(spark, tables_dir, "log_groups"), tz)


# Invocations.

def billed_duration_by_day(spark, tables_dir, tz="UTC"):
    return invocations.billed_duration_by_day(log_table(spark, tables_dir), tz)


def cold_start_rate(spark, tables_dir, tz="UTC"):
    return invocations.cold_start_rate(log_table(spark, tables_dir), tz)


def memory_utilization(spark, tables_dir):
    return invocations.memory_utilization(log_table(spark, tables_dir))


def memory_config_mismatch(spark, tables_dir):
    return invocations.memory_config_mismatch(log_table(spark, tables_dir), load(spark, tables_dir, "log_groups"))


def latency_percentiles(spark, tables_dir):
    return invocations.latency_percentiles(log_table(spark, tables_dir))


def latency_percentiles_exact(spark, tables_dir):
    return invocations.latency_percentiles_exact(log_table(spark, tables_dir))


def approx_distinct_requests(spark, tables_dir):
    return invocations.approx_distinct_requests(log_table(spark, tables_dir))


def correlate_requests(spark, tables_dir):
    return invocations.correlate_requests(log_table(spark, tables_dir))


def latency_by_status(spark, tables_dir):
    return invocations.latency_by_status(log_table(spark, tables_dir))


def incomplete_invocations(spark, tables_dir):
    return invocations.incomplete_invocations(log_table(spark, tables_dir))


def timeouts_by_day(spark, tables_dir):
    return invocations.timeouts_by_day(log_table(spark, tables_dir))


def cold_start_by_memory(spark, tables_dir):
    return invocations.cold_start_by_memory(log_table(spark, tables_dir))


def latency_objective_by_day(spark, tables_dir, objective_ms=1000.0):
    return invocations.latency_objective_by_day(log_table(spark, tables_dir), objective_ms)


def slowest_requests(spark, tables_dir, n=20):
    return invocations.slowest_requests(log_table(spark, tables_dir), n)


# Delivery health.

def dedupe_log_events(spark, tables_dir):
    return delivery.dedupe_log_events(load(spark, tables_dir, "log_lines"))


def duplicate_delivery_report(spark, tables_dir):
    return delivery.duplicate_delivery_report(load(spark, tables_dir, "log_lines"))


def control_message_summary(spark, tables_dir):
    return delivery.control_message_summary(load(spark, tables_dir, "log_lines"))


def late_arrivals(spark, tables_dir):
    return delivery.late_arrivals(load(spark, tables_dir, "log_lines"))


def owner_accounts(spark, tables_dir):
    return delivery.owner_accounts(load(spark, tables_dir, "log_lines"))


def stream_activity(spark, tables_dir):
    return delivery.stream_activity(log_table(spark, tables_dir))


def orphan_log_groups(spark, tables_dir):
    return delivery.orphan_log_groups(load(spark, tables_dir, "log_lines"), load(spark, tables_dir, "log_groups"))


def partition_row_counts(spark, tables_dir, tz="UTC"):
    return tables.partition_row_counts(log_table(spark, tables_dir, tz))


# Searches.

def trace_request(spark, tables_dir, rid):
    return search.trace_request(log_table(spark, tables_dir), rid)


def search_messages(spark, tables_dir, phrase, start, end):
    return search.search_messages(log_table(spark, tables_dir), phrase, start, end)


def error_tracebacks(spark, tables_dir):
    return search.error_tracebacks(load(spark, tables_dir, "log_lines"))


def unparsed_outcome_lines(spark, tables_dir):
    return search.unparsed_outcome_lines(log_table(spark, tables_dir))


def gateway_status_summary(spark, tables_dir):
    return search.gateway_status_summary(load(spark, tables_dir, "log_lines"), load(spark, tables_dir, "log_groups"))


# Request rules.

def validate_request_bodies(spark, tables_dir):
    return requests.validate_request_bodies(load(spark, tables_dir, "http_requests"))


def resolve_status(spark, tables_dir):
    return requests.resolve_status(load(spark, tables_dir, "http_requests"))


def build_outcome_logs(spark, tables_dir):
    return requests.build_outcome_logs(load(spark, tables_dir, "http_requests"))


def build_responses(spark, tables_dir):
    return requests.build_responses(load(spark, tables_dir, "http_requests"))


def status_code_distribution(spark, tables_dir):
    return requests.status_code_distribution(load(spark, tables_dir, "http_requests"))


def request_errors_by_day(spark, tables_dir):
    return requests.request_errors_by_day(load(spark, tables_dir, "http_requests"))


def invalid_bodies_by_path(spark, tables_dir):
    return requests.invalid_bodies_by_path(load(spark, tables_dir, "http_requests"))


# Raw files held in a table (object_path, content).

def decode_payloads(spark, tables_dir, split_documents=True, on_error="keep"):
    return decode.decode_payloads(load(spark, tables_dir, "raw_objects"), split_documents, on_error)


def decode_payloads_first_document(spark, tables_dir, on_error="keep"):
    return decode.decode_payloads(load(spark, tables_dir, "raw_objects"), False, on_error)


def drop_empty_payloads(spark, tables_dir):
    return decode.drop_empty_payloads(decode_payloads(spark, tables_dir))


def parse_envelopes(spark, tables_dir):
    # The decoder's per-document JSON flag rides along, so the syntax is not checked twice.
    docs = decode.decode_objects(load(spark, tables_dir, "raw_objects"), True, "keep")
    return envelopes.parse_envelopes(decode.drop_empty_payloads(docs))


def flatten_log_events(spark, tables_dir):
    return envelopes.flatten_log_events(parse_envelopes(spark, tables_dir))


def object_decode_audit(spark, tables_dir):
    return audit.object_decode_audit(load(spark, tables_dir, "raw_objects"))


def quarantine_bad_objects(spark, tables_dir, quarantine_path=None):
    return audit.quarantine_bad_objects(load(spark, tables_dir, "raw_objects"), quarantine_path)


def resolve_input_prefix(spark, tables_dir):
    return raw_objects.resolve_input_prefixes(load(spark, tables_dir, "ingest_runs"))


def peak_concurrency(spark, tables_dir):
    return incidents.peak_concurrency(log_table(spark, tables_dir))


def error_burst_minutes(spark, tables_dir, window_minutes=5, threshold_pct=50):
    return incidents.error_burst_minutes(log_table(spark, tables_dir), window_minutes, threshold_pct)


def log_message_patterns(spark, tables_dir):
    return incidents.log_message_patterns(load(spark, tables_dir, "log_lines"))


def _gateway_table(spark, tables_dir):
    return _enrich.enrich_log_lines(load(spark, tables_dir, "gateway_lines"))


def client_sessions(spark, tables_dir, gap_minutes=30):
    return journeys.client_sessions(log_table(spark, tables_dir).unionByName(_gateway_table(spark, tables_dir)), gap_minutes)


def gateway_to_function_mismatch(spark, tables_dir):
    return journeys.gateway_to_function_mismatch(_gateway_table(spark, tables_dir), log_table(spark, tables_dir))


def explain_failed_invocations(spark, tables_dir):
    return journeys.explain_failed_invocations(log_table(spark, tables_dir))


def replay_logged_requests(spark, tables_dir, folder):
    return journeys.replay_logged_requests(log_table(spark, tables_dir), folder)
