"""Time handling that never depends on the session time zone.

Instants are built from epoch values; wall-clock fields in a zone come from a
TIMESTAMP_NTZ shifted with ``convert_timezone``, whose field extraction is
zone-free.
"""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def whole_seconds_ms(epoch_ms: Column) -> Column:
    """epoch_ms cut down to a whole second (floor), in integer arithmetic."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(1000))


def whole_seconds(epoch_ms: Column) -> Column:
    """floor(epoch_ms / 1000), exact for negative values too."""
    return (whole_seconds_ms(epoch_ms) / F.lit(1000)).cast("bigint")


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """An instant with milliseconds kept."""
    return F.timestamp_millis(epoch_ms)


def epoch_seconds_to_timestamp(epoch_s: Column) -> Column:
    return F.timestamp_seconds(epoch_s)


def local_wall_clock_ms(epoch_ms: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ wall clock of an epoch-millisecond instant in ``tz``."""
    utc_ntz = F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def date_of_epoch_ms(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an epoch-millisecond instant."""
    return F.to_date(local_wall_clock_ms(epoch_ms, tz))


def local_wall_clock(epoch_s: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ wall clock of an epoch-second instant in ``tz``."""
    utc_ntz = F.timestamp_add("SECOND", epoch_s, F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def instant_wall_clock(ts: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ wall clock of a TIMESTAMP column in ``tz``, to the microsecond."""
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of a TIMESTAMP column in ``tz``."""
    return F.to_date(instant_wall_clock(ts, tz))


def to_day(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip())


def day_bounds(day, tz: str = "UTC") -> tuple[int, int]:
    """Epoch seconds of [day 00:00, next day 00:00) on ``tz``'s wall clock."""
    d = to_day(day)
    zone = ZoneInfo(tz)
    start = datetime(d.year, d.month, d.day, tzinfo=zone)
    nxt = d + timedelta(days=1)
    end = datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return int(start.timestamp()), int(end.timestamp())


def to_epoch_seconds(moment) -> int:
    """Epoch seconds of a datetime (naive means UTC) or an ISO text."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.strip().replace("Z", "+00:00"))
    if isinstance(moment, date) and not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=ZoneInfo("UTC"))
    return int(moment.timestamp())


def hour_key(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """One sortable integer per hour partition: yyyymmddhh."""
    return year * 1000000 + month * 10000 + day * 100 + hour


def hour_key_of_epoch(epoch_s: int, tz: str) -> int:
    t = datetime.fromtimestamp(epoch_s, ZoneInfo(tz))
    return t.year * 1000000 + t.month * 10000 + t.day * 100 + t.hour
