"""Running the function's request handler over a table of requests."""

from pyspark.sql import DataFrame

from logspark.operators.requests import classify_requests, distinct_requests

RESPONSE_COLUMNS = ["request_id", "status_code", "response_body", "outcome_line"]


def handle_requests(requests: DataFrame, log_path: str) -> DataFrame:
    """Classify and answer each distinct request; write its outcome line to ``log_path``.

    The outcome log is text, one line per request.  Classification is
    deterministic (copies of a request are identical rows), so the returned
    rows, computed again when read, equal the logged ones.  Returns
    ``request_id, status_code, response_body, outcome_line``.
    """
    answered = classify_requests(distinct_requests(requests)).select(*RESPONSE_COLUMNS)
    answered.select("outcome_line").write.mode("errorifexists").text(log_path)
    return answered
