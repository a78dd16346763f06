"""Column expressions and per-row enrichment of log lines."""

from logspark.functions.enrich import (
    enrich_log_lines,
    with_app_fields,
    with_event_time,
    with_report_metrics,
    with_request_id,
    with_time_partitions,
)
from logspark.functions.json import is_json_object, is_strict_json
from logspark.functions.time import (
    day_bounds,
    epoch_ms_to_timestamp,
    local_date,
    local_wall_clock,
)

__all__ = [
    "enrich_log_lines",
    "with_app_fields",
    "with_event_time",
    "with_report_metrics",
    "with_request_id",
    "with_time_partitions",
    "is_json_object",
    "is_strict_json",
    "day_bounds",
    "epoch_ms_to_timestamp",
    "local_date",
    "local_wall_clock",
]
