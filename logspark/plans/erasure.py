"""Deleting what the log table holds about one client."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.functions.json import is_json_object
from logspark.operators.joins import broadcast_if_small
from logspark.plans import versions
from logspark.plans.staging import Stage

UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def erase_client(spark: SparkSession, table: str, ip: str) -> int:
    """Delete all rows that mention a client address or one of that client's requests; gives the table's version.

    Client rows contain the address, with no digit directly before or after
    it.  Gateway lines among them name the function's request in
    ``integrationRequestId``; every row that contains such an id, in upper or
    lower case, goes too.  Only parts of hours that hold such rows are
    rewritten.  Earlier versions still hold the rows: to delete these for good,
    call ``versions.drop_old_versions`` afterwards.
    """
    message = F.col("event_message")
    rows = spark.table(table)
    about = message.rlike(rf"(?<![0-9]){re.escape(ip)}(?![0-9])")
    named = F.lower(F.when(is_json_object(message), F.get_json_object(message, "$.integrationRequestId")))
    digest = F.unhex(F.sha2(message, 256)).alias("digest")
    with Stage(spark, "requests") as requests, Stage(spark, "erased") as erased:
        ids = requests.put(rows.where(about).select(named.alias("id")).where(F.col("id").rlike(f"^{UUID}$")).distinct())
        # The look-ahead finds ids that overlap, too.
        mentioned = rows.where(message.rlike(f"(?i){UUID}")).select(digest, F.explode(F.regexp_extract_all(
            F.lower(message), F.lit(f"(?=({UUID}))"), F.lit(1))).alias("id")).join(
            broadcast_if_small(ids, 1_000_000), "id", "left_semi").select("digest")
        gone = erased.put(rows.where(about).select(digest).unionByName(mentioned).distinct())

        def matching(stored: DataFrame, how: str) -> DataFrame:
            return stored.withColumn("digest", digest).join(broadcast_if_small(gone, 1_000_000), "digest", how)

        return versions.delete_rows(spark, table, matching)
