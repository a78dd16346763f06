"""Load and failures over time: concurrent invocations, bursts of errors, kinds of messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.json import is_json_object
from logspark.operators.filters import filter_outcomes
from logspark.schema import EVENT_COLUMNS

DAY_MS, SLICE_MS, MINUTE_MS = 86_400_000, 3_600_000, 60_000


def peak_concurrency(df: DataFrame) -> DataFrame:
    """Per UTC day and log group, the most invocations running in one millisecond, and the first such one.

    An invocation is a report line with a billed duration; it ran for that
    long, up to its event time (exclusive).  Redelivered lines count once.

    Starts and ends are added up per millisecond and then along time.  Time is
    cut into hours: each hour's changes are summed first, so that every hour
    of a busy group starts from a known level and can be swept by itself.
    """
    ran = df.where((F.col("message_type") == "DATA_MESSAGE") & F.col("billed_duration_ms").isNotNull()).select(
        "log_group", F.col("event_timestamp").alias("stop"), F.ceil("billed_duration_ms").alias("ms"),
        F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256).alias("line")).distinct()
    ran = ran.select("log_group", (F.col("stop") - F.col("ms")).alias("start"), "stop").where("start < stop")
    day = lambda at: F.floor(at / DAY_MS)
    # A day that an invocation runs into begins with a change of zero, so that its level there counts.
    midnights = F.transform(F.filter(F.sequence(day(F.col("start")), day(F.col("stop") - 1)), lambda d: d > day(F.col("start"))),
                            lambda d: F.struct((d * DAY_MS).alias("at"), F.lit(0).alias("change")))
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))
    changes = ran.select("log_group", F.explode(F.concat(ends, midnights)).alias("e")).groupBy(
        "log_group", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change")).withColumn(
        "slice", F.floor(F.col("at") / SLICE_MS))
    earlier = Window.partitionBy("log_group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    levels = changes.groupBy("log_group", "slice").agg(F.sum("change").alias("total")).select(
        "log_group", "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("level"))
    within = Window.partitionBy("log_group", "slice").orderBy("at")
    running = changes.withColumn("more", F.sum("change").over(within)).join(levels, ["log_group", "slice"]).select(
        "log_group", "at", (F.col("level") + F.col("more")).alias("n")).where("n > 0")
    peak = F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak")
    return running.groupBy(F.date_from_unix_date(day(F.col("at")).cast("int")).alias("day"), "log_group").agg(peak).select(
        "day", "log_group", F.col("peak.n").alias("peak"), F.timestamp_millis(-F.col("peak.before")).alias("peak_at"))


def error_burst_minutes(df: DataFrame, window_minutes: int = 5, threshold_pct: float = 50) -> DataFrame:
    """The minutes in which more than ``threshold_pct`` percent of a group's recent outcomes were not 200.

    Recent means that minute and the ``window_minutes - 1`` before it.  Each
    minute's counts are passed on to the minutes whose window holds it, so that
    minutes without outcomes of their own are found too.
    """
    minute = F.floor(F.col("event_timestamp") / MINUTE_MS)
    counts = filter_outcomes(df).groupBy("log_group", minute.alias("minute")).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") != 200).alias("n_bad"))
    seen = F.explode(F.sequence(F.col("minute"), F.col("minute") + (window_minutes - 1)))
    windows = counts.select("log_group", seen.alias("minute"), "n", "n_bad").groupBy("log_group", "minute").agg(
        F.sum("n").alias("n_outcomes"), F.sum("n_bad").alias("n_non_200"))
    return windows.where(F.col("n_non_200") * 100 > F.col("n_outcomes") * F.lit(threshold_pct)).select(
        "log_group", F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("minute_start"), "n_outcomes", "n_non_200",
        (F.lit(100.0) * F.col("n_non_200") / F.col("n_outcomes")).alias("non_200_pct"))


def message_pattern(message: Column) -> Column:
    """What messages have in common that differ only in ids, numbers or field values.

    A JSON object gives its keys, ``{a,b}``.  Of other text it is the first
    line, with ``#`` for every run of letters, digits and hyphens with a digit.
    """
    keys = F.array_join(F.array_sort(F.array_distinct(F.json_object_keys(message))), ",")
    line = F.regexp_extract(message, r"^[^\r\n]*", 0)
    text = F.regexp_replace(line, r"(?<![A-Za-z0-9-])[A-Za-z-]*+[0-9][A-Za-z0-9-]*+", "#")
    return F.when(is_json_object(message), F.concat(F.lit("{"), keys, F.lit("}"))).otherwise(F.trim(text, F.lit(" \t")))


def log_message_patterns(lines: DataFrame) -> DataFrame:
    """Per log group and kind of message, the number of lines and when the first and last one happened."""
    used = lines.where((F.col("message_type") == "DATA_MESSAGE") & F.col("event_message").isNotNull())
    return used.groupBy("log_group", message_pattern(F.col("event_message")).alias("pattern")).agg(
        F.count("*").alias("n_lines"), F.timestamp_millis(F.min("event_timestamp")).alias("first_event"),
        F.timestamp_millis(F.max("event_timestamp")).alias("last_event"))
