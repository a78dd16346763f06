"""Answering HTTP requests continuously as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logspark.operators.requests import classify_requests
from logspark.schema import REQUEST_DDL
from logspark.streaming import EVERY_AGE
from logspark.streaming.sinks import start_first_copies

RESPONSE_COLUMNS = ["request_id", "status_code", "response_body", "outcome_line"]


def read_request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """HTTP requests arriving as Parquet files in ``path``, as a stream."""
    reader = spark.readStream.schema(REQUEST_DDL).option("maxFileAge", EVERY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_handle_requests(requests: DataFrame, responses_path: str, log_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Classify and answer requests as they arrive; write responses and outcome log lines.

    Each request is answered once, however late it or a copy of it arrives.
    The answers go to ``responses_path`` (read them with ``read_first_copies``),
    the function's outcome log to ``log_path``: text, one line per request, in
    a folder per micro-batch.
    """
    answered = classify_requests(requests).select(*RESPONSE_COLUMNS, "received_at")

    def write_log(answers: DataFrame, batch_id: int) -> None:
        answers.select("outcome_line", F.lit(batch_id).alias("batch_id")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(log_path)

    return start_first_copies(answered, "request_id", "received_at", F.col("received_at"), responses_path, checkpoint,
                              then=write_log, trigger=trigger)
