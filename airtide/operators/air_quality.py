"""Index scoring and reporting over clean readings: sub-indices, categories, current conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtide.functions import air_index as ai
from airtide.operators.series import MICROS, range_windows
from airtide.schemas import POLLUTANTS, SERIES_KEY


def pollutant_sub_index(readings: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per reading, the breakpoint sub-index ``si_<pollutant>`` of each pollutant (hourly values)."""
    return readings.select(*keys, "timestamp",
                           *[ai.sub_index(F.col(p), p).alias(f"si_{p}") for p in ai.BREAKPOINTS])


def overall_aqi(readings: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per reading, ``computed_aqi``: the largest available sub-index to 2 decimals."""
    return readings.select(*keys, "timestamp", ai.aqi_from_pollutants().alias("computed_aqi"))


def aqi_category(readings: DataFrame, value_col: str = "us_aqi", keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    cat = ai.aqi_category(F.col(value_col))
    return readings.select(*keys, "timestamp", cat.alias("category"), ai.category_label(cat).alias("label"))


def display_band(readings: DataFrame, value_col: str = "us_aqi", keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    return readings.select(*keys, "timestamp", ai.display_band(F.col(value_col)).alias("_b")).select(
        *keys, "timestamp", "_b.band", "_b.colour")


def alert_level(readings: DataFrame, value_col: str = "us_aqi", keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    cat = ai.aqi_category(F.col(value_col))
    return readings.select(*keys, "timestamp", ai.alert_level(cat).alias("alert_level"),
                           ai.health_advice(cat).alias("advice"))


def current_conditions(readings: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per station, its newest reading's weather, fine particulates and index.

    The index is the reported one, or computed from the pollutants when none
    is reported.  The newest row comes from a grouped ``max_by``, which
    aggregates partially before the shuffle.
    """
    keys = list(keys)
    row = F.struct("timestamp", "temperature_2m", "relative_humidity_2m", "us_aqi", *POLLUTANTS)
    newest = readings.groupBy(*keys).agg(F.max_by(row, F.col("timestamp")).alias("_r")).select(*keys, "_r.*")
    computed = ai.aqi_from_pollutants()
    return newest.select(
        *keys, "timestamp",
        F.col("temperature_2m").cast("double").alias("temperature"),
        F.col("relative_humidity_2m").cast("double").alias("humidity"),
        F.col("pm2_5").cast("double").alias("pm25"),
        F.coalesce(F.col("us_aqi").cast("double"), computed).alias("current_aqi"),
    )


# Averaging period (hours) the index expects per pollutant; 1 hour means the reading itself.
AVERAGING_HOURS = {"pm2_5": 24, "pm10": 24, "o3": 8, "co": 8, "no2": 1, "so2": 1}


def pollutant_averages(readings: DataFrame, keys: Sequence[str] = SERIES_KEY,
                       block_seconds: int = 7 * 86400) -> DataFrame:
    """Per reading at time t, means over the station's readings in (t - P, t] by time, not rows.

    A mean is the difference of two running sums, up to t and up to t - P, so
    the cost is linear in the readings however many of them fall into P.
    """
    keys = list(keys)
    longest = max(AVERAGING_HOURS.values()) * 3600

    def compute(frame: DataFrame, spec: WindowSpec) -> DataFrame:
        cols = {}
        for p, hours in AVERAGING_HOURS.items():
            name = f"{p}_{hours}h"
            if hours == 1:
                cols[name] = F.col(p).cast("double")
            else:
                value = F.col(p).cast("double")
                until_now = spec.rangeBetween(Window.unboundedPreceding, 0)
                too_old = spec.rangeBetween(Window.unboundedPreceding, -hours * 3600 * MICROS)
                n = F.count(value).over(until_now) - F.count(value).over(too_old)
                total = F.sum(value).over(until_now) - F.coalesce(F.sum(value).over(too_old), F.lit(0.0))
                cols[name] = F.when(n > 0, total / n)
        return frame.withColumns(cols)

    out = range_windows(readings.select(*keys, "timestamp", *POLLUTANTS), keys, compute, before_seconds=longest,
                        block_seconds=block_seconds)
    return out.select(*keys, "timestamp", *[f"{p}_{h}h" for p, h in AVERAGING_HOURS.items()])


def reported_vs_computed(readings: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per station and UTC month: how often reported and computed index fall in different categories."""
    keys = list(keys)
    reported = F.col("us_aqi").cast("double")
    computed = ai.aqi_from_pollutants()
    scored = readings.select(*keys, F.trunc(F.to_date("timestamp"), "month").alias("month"),
                             reported.alias("_r"), computed.alias("_c"))
    both = F.col("_r").isNotNull() & F.col("_c").isNotNull()
    cat_r, cat_c = ai.aqi_category(F.col("_r")), ai.aqi_category(F.col("_c"))
    mismatch = both & ~cat_r.eqNullSafe(cat_c)
    return scored.groupBy(*keys, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("both"),
        F.avg(F.when(both, F.abs(F.col("_r") - F.col("_c")))).alias("mean_abs_diff"),
        F.count_if(mismatch).alias("category_mismatch"),
    )


def daily_category_hours(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per city, UTC day and category: station-hours, distinct stations and the worst station.

    The worst station has the most readings in category 5 or 6 that day and
    city (smallest id on ties).  ``stations`` grows with the data, so the join
    is left to adaptive execution, which broadcasts it only when it is small.
    """
    scored = (readings.select("station_id", F.to_date("timestamp").alias("day"),
                              ai.aqi_category(F.col("us_aqi")).alias("category"))
              .join(stations.select("station_id", "city"), "station_id"))
    counts = scored.groupBy("city", "day", "category").agg(
        F.count(F.lit(1)).alias("station_hours"), F.countDistinct("station_id").alias("stations"))
    severe = (scored.filter(F.col("category") >= 5).groupBy("city", "day", "station_id")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("city", "day")
              .agg(F.min_by("station_id", F.struct(-F.col("_n"), F.col("station_id"))).alias("worst_station")))
    return counts.join(severe, ["city", "day"], "left").select(
        "city", "day", "category", "station_hours", "stations", "worst_station")
