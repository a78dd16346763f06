"""Structured Streaming versions of the pipeline: continuous ingest, forwarding,
deduplication, live error metrics and archiving of log streams."""

#: File streams skip no file for being older than the newest one seen.
EVERY_AGE = "36500d"
