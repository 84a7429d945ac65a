"""Parsing exported timestamp text into UTC instants, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, a date, a space or 'T', a clock time, an optional fraction of up to
# six digits and an optional 'Z' or +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\s*$"


def parse_utc_text(text: Column) -> Column:
    """The instant written in ``text``, or NULL when the text is not a full timestamp.

    One regular expression accepts only the full timestamp shape (so dates
    alone, epoch digits and words are rejected); Spark's own string cast then
    reads it, applying the offset, UTC when there is none, and rejecting
    impossible dates and times (February 30, hour 24).
    """
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))


def nan_to_null(c: Column, dtype: str = "float") -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    return F.nanvl(c, F.lit(None).cast(dtype)).cast(dtype)
