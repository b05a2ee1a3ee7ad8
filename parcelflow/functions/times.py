"""Time parsing rules.

Every rule returns NULL for input it does not accept, so ANSI mode can stay on.
A regular expression states the accepted shape; Spark's parser then checks the
calendar (month 13, day 31 of February and hour 24 give NULL).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict event time: yyyy-MM-ddTHH:mm:ss followed by Z, +HH or +HHmm (or minus).
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

# Lenient ISO-8601 date-time: space or T, optional seconds, fraction and zone.
ISO_TIMESTAMP_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
)

# Inventory update time: two-digit dd-MM-yyyy HH:mm and nothing more.
LAST_UPDATE_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$"
LAST_UPDATE_FORMAT = "dd-MM-yyyy HH:mm"
LAST_UPDATE_OUTPUT = "yyyy-MM-dd'T'HH:mm:ss"

# Stamp embedded in landed file names.
FILE_STAMP_PATTERN = r"(\d{8}_\d{6})"
FILE_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Strict event time in UTC; fractions, ``+HH:mm``, no zone, spaces give NULL."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def parse_iso_timestamp(c: Column | str) -> Column:
    """Lenient ISO-8601 date-time; outer white space ignored, zone-less read as UTC."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(ISO_TIMESTAMP_SHAPE), trimmed.try_cast("timestamp"))


def parse_last_update(c: Column | str) -> Column:
    """Inventory update time as a timestamp: spaces trimmed, strict dd-MM-yyyy HH:mm."""
    trimmed = F.trim(_col(c))
    return F.when(
        trimmed.rlike(LAST_UPDATE_SHAPE), F.try_to_timestamp(trimmed, F.lit(LAST_UPDATE_FORMAT))
    )


def reformat_last_update(c: Column | str) -> Column:
    """Inventory update time rewritten as zone-less ISO text, NULL when invalid."""
    return F.date_format(parse_last_update(c), LAST_UPDATE_OUTPUT)


def file_stamp(c: Column | str) -> Column:
    """Timestamp of the first ``yyyyMMdd_HHmmss`` run in a file name, else NULL."""
    raw = F.regexp_extract(_col(c), FILE_STAMP_PATTERN, 1)
    return F.when(raw != "", F.try_to_timestamp(raw, F.lit(FILE_STAMP_FORMAT)))


def file_name(c: Column | str) -> Column:
    """Last segment of a path, so stamped parent folders cannot hide the name."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)
