"""Parsing raw reading-time text into wall-clock timestamps.

Accepted forms, after trimming spaces: day-first ``d/M/yyyy H:mm`` with
optional ``:ss``, and ISO ``yyyy-M-d H:mm:ss``.  Day, month and hour have one
or two digits, the year four.  Anything else, impossible dates (31/02) and
out-of-range clock parts give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first: day/month/year hour:minute[:second]
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$"
# ISO: year-month-day hour:minute:second
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"


def parse_reading_time(col: str | Column) -> Column:
    """Timestamp (``timestamp_ntz``) of a raw reading-time text, or null.

    The shape is checked by one regular expression per form, so only one- or
    two-digit day, month and hour and four-digit years pass; the strict
    datetime parser then rejects impossible dates and clock parts.  Jobs run
    with ``spark.sql.timestampType=TIMESTAMP_NTZ`` and a UTC session zone, so
    the parse is a pure wall-clock reading.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    day_first = F.coalesce(F.try_to_timestamp(text, F.lit("d/M/yyyy H:mm")),
                           F.try_to_timestamp(text, F.lit("d/M/yyyy H:mm:ss")))
    iso = F.try_to_timestamp(text, F.lit("yyyy-M-d H:mm:ss"))
    return (F.when(text.rlike(DAY_FIRST_PATTERN), day_first)
            .when(text.rlike(ISO_PATTERN), iso)).cast("timestamp_ntz")
