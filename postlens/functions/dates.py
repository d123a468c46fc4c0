"""Timestamp parsing and truncation.

Timestamps are stored in UTC as ``timestamp_ntz``. Results are independent of the system and session time zones.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# ISO 8601. The capture groups are the local datetime and the signed UTC offset.
_ISO_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
# DD.MM.YYYY HH:MM
_DAY_FIRST_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z"


def parse_utc(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a scraped date to UTC, assuming UTC if it has no offset. Return null for malformed or invalid dates.

    ISO 8601 and ``DD.MM.YYYY HH:MM`` are always supported. ``extra_formats`` are fallback Spark datetime patterns.
    """
    trimmed = trim(text)
    iso_text = regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    local_time = regexp_extract(iso_text, _ISO_PATTERN, 1).try_cast("timestamp_ntz")
    offset = regexp_extract(iso_text, _ISO_PATTERN, 2)
    utc_time = local_time - when(offset == "", "00:00").otherwise(offset).cast(
        "interval hour to minute"
    )
    return coalesce(
        utc_time, *[_parse_format(trimmed, pattern) for pattern in extra_formats]
    )


def _parse_format(text: Column, pattern: str) -> Column:
    # The first attempt parses strings without an offset as UTC; the second handles strings with an explicit offset.
    instant = coalesce(
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X")),
        try_to_timestamp(text, lit(pattern)),
    )
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_day(time: Column) -> Column:
    """Cast a timestamp to a date."""
    return time.cast("date")


def week_of(time: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_day(time), "week")


def trunc_to_month(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(time), "month")
