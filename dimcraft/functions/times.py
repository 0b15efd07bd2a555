"""Strict parsing of event-time text into ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, a space or 'T', time, and an optional fraction of 1-6 digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_event_time(text: Column) -> Column:
    """The time named by ``text`` (no zone applied), or NULL if the text is not valid.

    The pattern fixes the layout; the cast then rejects impossible calendar values
    (month 0, day 31 of a 30-day month, hour 24, ...), returning NULL, never failing.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))
