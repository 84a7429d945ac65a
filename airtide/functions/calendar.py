"""Calendar parts and their cyclical encodings, as column expressions (UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour 0-23, weekday with Monday 0 (``weekday``, not ``dayofweek``), month 1-12, weekend flag."""
    dow = F.weekday(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
    }


def cyclical_columns(hour: Column, month: Column) -> dict[str, Column]:
    """Sine and cosine of the hour on a 24-hour circle and of the month on a 12-month circle."""
    hour_angle = F.lit(2 * math.pi) * hour / F.lit(24.0)
    month_angle = F.lit(2 * math.pi) * month / F.lit(12.0)
    return {
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
    }
