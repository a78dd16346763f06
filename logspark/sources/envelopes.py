"""Parsing decoded documents into delivery envelopes, and flattening them to events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logspark.functions.json import json_head
from logspark.schema import ENVELOPE_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_OPTS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _CORRUPT}

ENVELOPE_COLUMNS = {
    "message_type": "messageType",
    "owner": "owner",
    "log_group": "logGroup",
    "log_stream": "logStream",
    "subscription_filters": "subscriptionFilters",
    "log_events": "logEvents",
}


def _parse_object(text: Column) -> Column:
    """An envelope from JSON object text; a field of the wrong type alone becomes null."""
    parsed = F.from_json(text, _PARSE_SCHEMA, _OPTS)
    return F.struct(*[parsed[f.name].alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def is_json_document(payload: Column) -> Column:
    """Whether a document starts with a syntactically valid JSON object or array.

    Only the first value counts, as when the document is parsed; the check
    walks the structure without converting any value.
    """
    head = json_head(payload)
    return (
        F.when(head.startswith("{"), F.json_object_keys(payload).isNotNull())
        .when(head.startswith("["), F.json_array_length(payload).isNotNull())
        .otherwise(F.lit(False))
    )


def envelope_array(payload: Column, valid: Column | None = None) -> Column:
    """The envelopes of one document: an object gives one, an array one per object element.

    Positions of non-object elements hold null, so indexes match the array.
    Text that is not JSON (``valid`` false; checked here when not given) and
    scalars give an empty array.
    """
    ok = F.coalesce(valid if valid is not None else is_json_document(payload), F.lit(False))
    head = json_head(payload)
    elements = F.from_json(payload, "array<variant>", {"allowSingleQuotes": "false"})
    from_array = F.transform(
        elements,
        lambda x: F.when(F.schema_of_variant(x).startswith("OBJECT"), _parse_object(F.to_json(x))),
    )
    # Variants refuse objects that repeat a key; the elements' own text does not.
    texts = F.from_json(payload, "array<string>", {"allowSingleQuotes": "false"})
    from_texts = F.transform(texts, lambda x: F.when(F.json_object_keys(x).isNotNull(), _parse_object(x)))
    return (
        F.when(ok & head.startswith("{"), F.array(_parse_object(payload)))
        .when(ok & head.startswith("["), F.coalesce(from_array, from_texts, F.array()))
        .otherwise(F.array())
    )


def parse_envelopes(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse documents into envelopes with the fixed, declared schema.

    One row per envelope: ``object_path, doc_index, element`` and the six
    envelope fields renamed to snake case.  Unknown keys are ignored; missing
    or null keys, and keys holding the wrong JSON type, are null.  Documents
    that are not JSON give no envelope.  When the frame carries the decoder's
    ``is_json`` flag it is used instead of checking the syntax again.  Further
    columns named in ``keep`` are carried along.
    """
    valid = F.col("is_json") if "is_json" in df.columns else None
    exploded = df.select(
        "object_path", "doc_index", *keep,
        F.posexplode(envelope_array(F.col("payload"), valid)).alias("element", "env"),
    ).where(F.col("env").isNotNull())
    return exploded.select(
        "object_path",
        "doc_index",
        F.col("element").cast("int").alias("element"),
        *[F.col("env")[src].alias(dst) for dst, src in ENVELOPE_COLUMNS.items()],
        *keep,
    )


def flatten_log_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per log event with the envelope fields repeated (eight columns).

    Null or empty ``log_events`` gives no row; nothing is filtered or
    deduplicated.  Columns named in ``keep`` follow the eight.
    """
    ev = df.select(
        *keep,
        "message_type",
        "owner",
        "log_group",
        "log_stream",
        "subscription_filters",
        F.explode("log_events").alias("ev"),
    )
    return ev.select(
        "message_type",
        "owner",
        "log_group",
        "log_stream",
        "subscription_filters",
        F.col("ev.id").alias("event_id"),
        F.col("ev.timestamp").alias("event_timestamp"),
        F.col("ev.message").alias("event_message"),
        *keep,
    )
