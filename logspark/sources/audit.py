"""Per-file decoding audit and quarantine of files that yield no events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.sources.decode import decode_objects
from logspark.sources.envelopes import envelope_array


def _per_object(objects: DataFrame, split_documents: bool = True) -> DataFrame:
    """One row per object with document, envelope and event counts.

    Envelopes are counted per document without exploding them, then summed
    per object in one partial aggregation.
    """
    docs = decode_objects(objects, split_documents, on_error="keep")
    envs = envelope_array(F.col("payload"), F.col("is_json"))
    valid_envs = F.filter(envs, lambda e: e.isNotNull())
    per_doc = docs.select(
        "object_path",
        "error",
        "is_json",
        "raw_length",
        (F.col("payload").isNotNull() & (F.length("payload") > 0)).alias("_nonempty"),
        F.when(F.length("payload") > 0, F.size(valid_envs)).otherwise(0).alias("_n_env"),
        F.when(
            F.length("payload") > 0,
            F.aggregate(
                valid_envs,
                F.lit(0).cast("bigint"),
                lambda acc, e: acc + F.size(F.coalesce(e["logEvents"], F.array())).cast("bigint"),
            ),
        ).otherwise(0).alias("_n_ev"),
    )
    return per_doc.groupBy("object_path").agg(
        F.max("error").alias("error"),
        F.count_if("_nonempty").cast("int").alias("n_documents"),
        F.sum("_n_env").cast("int").alias("n_envelopes"),
        F.sum("_n_ev").cast("bigint").alias("n_events"),
        F.bool_or(F.col("is_json") & F.col("_nonempty")).alias("_any_json"),
        F.max("raw_length").alias("length"),
    )


def object_decode_audit(objects: DataFrame, split_documents: bool = True) -> DataFrame:
    """Per raw file: documents, envelopes and events it yields, and how decoding went.

    ``outcome`` is ``corrupt_gzip`` or ``bad_utf8`` when decoding failed, else
    ``no_events`` when nothing flattens to a row, else ``ok``.
    """
    per = _per_object(objects, split_documents)
    failed = F.col("error").isNotNull()
    return per.select(
        "object_path",
        F.when(failed, 0).otherwise(F.col("n_documents")).cast("int").alias("n_documents"),
        F.when(failed, 0).otherwise(F.col("n_envelopes")).cast("int").alias("n_envelopes"),
        F.when(failed, 0).otherwise(F.col("n_events")).cast("bigint").alias("n_events"),
        F.when(failed, F.col("error"))
        .when(F.col("n_events") == 0, F.lit("no_events"))
        .otherwise(F.lit("ok"))
        .alias("outcome"),
    )


def quarantine_bad_objects(objects: DataFrame, quarantine_path: str | None = None,
                           split_documents: bool = True) -> DataFrame:
    """Raw files that yield no log events, with the reason, so the rest can be loaded.

    Reasons, first that applies: ``corrupt_gzip``, ``bad_utf8``, ``empty``
    (zero bytes), ``not_json`` (no document parses), ``no_events``.  With
    ``quarantine_path`` the bad files (path, length, reason and their exact
    bytes) are also written aside as a Parquet dataset, without the input
    being touched.
    """
    per = _per_object(objects, split_documents)
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(~F.coalesce(F.col("_any_json"), F.lit(False)), F.lit("not_json"))
        .when(F.col("n_events") == 0, F.lit("no_events"))
    )
    bad = per.select("object_path", "length", reason.alias("reason")).where(F.col("reason").isNotNull())
    if quarantine_path is not None:
        # Only the bad files' bytes are written; the join key is the (few) bad paths.
        keys = bad.select("object_path", "length", "reason")
        aside = objects.select("object_path", "content").join(keys, "object_path")
        aside.write.mode("append").parquet(quarantine_path)
    return bad.select("object_path", "length", "reason")
