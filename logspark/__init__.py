"""logspark: Spark-native analytics for serverless function logs.

The package turns delivered log batches (compressed JSON envelopes of log
events) into a flat, hour-partitioned log table, and answers troubleshooting
questions over it: error counts and shares, latency, cold starts, memory use,
duplicate deliveries, late arrivals.  It also applies the function's own
request rules (body validation, status resolution, outcome logging) to whole
tables or streams of HTTP requests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so it works on batch and streaming DataFrames alike and lets
Catalyst push filters and prune columns.  Only payload decoding (gzip/base64
layers and JSON document splitting) runs Python, as one Arrow-batched stage.
"""

from logspark.schema import ENVELOPE_SCHEMA, EVENT_COLUMNS, LOG_TABLE_COLUMNS, PARTITION_COLUMNS

__all__ = ["ENVELOPE_SCHEMA", "EVENT_COLUMNS", "LOG_TABLE_COLUMNS", "PARTITION_COLUMNS"]
