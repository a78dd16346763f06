"""Sources: raw delivery files, their decoding, and envelope parsing."""

from logspark.sources.audit import object_decode_audit, quarantine_bad_objects
from logspark.sources.envelopes import flatten_log_events, parse_envelopes

__all__ = [
    "object_decode_audit",
    "quarantine_bad_objects",
    "flatten_log_events",
    "parse_envelopes",
]
