"""Feature engineering per station: calendar, index, rolling, lag, change-rate and target columns.

Every ordered feature counts rows of a station in time order, not hours: after
a gap, "24 rows back" reaches further back in time.  All of them are computed
in one pass of ``row_windows``, so they share a single exchange and window
evaluation, and no station is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtide.functions.calendar import calendar_columns, cyclical_columns
from airtide.operators.series import row_windows
from airtide.schemas import (CHANGE_RATES, FEATURE_TABLE_COLUMNS, HORIZONS, LAGS, MEASUREMENTS, POLLUTANTS, ROLLING,
                             SERIES_KEY, TARGETS)

# Trailing windows over the index, in rows: short, daily and 30-day.
ROLLING_MEAN_ROWS = {"aqi_rolling_6h": 6, "aqi_rolling_24h": 24, "rolling_30day_avg": 720}
ROLLING_STD_ROWS = {"rolling_30day_std": 720}
LAG_ROWS = HORIZONS
CHANGE_RATE_ROWS = {"aqi_change_rate_1h": 1, "aqi_change_rate_24h": 24}
MAX_BACK = 719
MAX_AHEAD = max(HORIZONS)


def calendar_features(readings: DataFrame) -> DataFrame:
    """Add UTC hour, Monday-0 weekday, month and weekend flag."""
    return readings.withColumns(calendar_columns(F.col("timestamp")))


def cyclical_features(readings: DataFrame) -> DataFrame:
    """Add sine/cosine pairs of hour and month (computes the calendar parts if absent)."""
    hour = F.col("hour") if "hour" in readings.columns else F.hour("timestamp")
    month = F.col("month") if "month" in readings.columns else F.month("timestamp")
    return readings.withColumns(cyclical_columns(hour, month))


# Frames at least this long use differences of running sums instead of a sliding frame,
# which Spark re-aggregates row by row (cost rows x width).
LONG_FRAME_ROWS = 100


def _rolling_stats(frame: DataFrame, spec: WindowSpec, means: dict, stds: dict) -> DataFrame:
    """Trailing means and sample deviations of ``aqi`` over row frames.

    Long frames come from running counts and sums differenced over the frame
    length with ``lag``: linear in the rows.  Sums of float readings are exact
    in double precision, so the means equal a direct average; the deviations
    use sums of values centred on the partition's first value, for stability.  A frame with no value gives
    NULL, as does a deviation over fewer than two values.
    """
    x = F.col("aqi").cast("double")
    long_frames = sorted({n for n in list(means.values()) + list(stds.values()) if n >= LONG_FRAME_ROWS})
    cols = {}
    for name, n in means.items():
        if n < LONG_FRAME_ROWS:
            cols[name] = F.avg(x).over(spec.rowsBetween(-(n - 1), 0))
    if long_frames:
        whole = spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        running = spec.rowsBetween(Window.unboundedPreceding, 0)
        frame = frame.withColumn("_ref", F.first(x, ignorenulls=True).over(whole))
        d = x - F.col("_ref")
        frame = frame.withColumns({"_c": F.count(x).over(running),
                                   "_t": F.coalesce(F.sum(x).over(running), F.lit(0.0)),
                                   "_s": F.coalesce(F.sum(d).over(running), F.lit(0.0)),
                                   "_q": F.coalesce(F.sum(d * d).over(running), F.lit(0.0))})
        for n in long_frames:
            c = F.col("_c") - F.coalesce(F.lag("_c", n).over(spec), F.lit(0))
            total = F.col("_t") - F.coalesce(F.lag("_t", n).over(spec), F.lit(0.0))
            sm = F.col("_s") - F.coalesce(F.lag("_s", n).over(spec), F.lit(0.0))
            sq = F.col("_q") - F.coalesce(F.lag("_q", n).over(spec), F.lit(0.0))
            frame = frame.withColumns({f"_c{n}": c, f"_t{n}": total, f"_s{n}": sm, f"_q{n}": sq})
        for name, n in means.items():
            if n >= LONG_FRAME_ROWS:
                cols[name] = F.when(F.col(f"_c{n}") > 0, F.col(f"_t{n}") / F.col(f"_c{n}"))
        for name, n in stds.items():
            c, sm, sq = F.col(f"_c{n}"), F.col(f"_s{n}"), F.col(f"_q{n}")
            var = F.greatest((sq - sm * sm / c) / (c - 1), F.lit(0.0))
            cols[name] = F.when(c > 1, F.sqrt(var))
    for name, n in stds.items():
        if n < LONG_FRAME_ROWS:
            cols[name] = F.stddev_samp(x).over(spec.rowsBetween(-(n - 1), 0))
    helpers = ["_ref", "_c", "_t", "_s", "_q"] + [f"{p}{n}" for n in long_frames for p in ("_c", "_t", "_s", "_q")]
    return frame.withColumns(cols).drop(*helpers)


def _lags(spec: WindowSpec) -> dict:
    cols = {}
    for n in LAG_ROWS:
        cols[f"aqi_lag_{n}h"] = F.lag("aqi", n).over(spec)
        cols[f"pm2_5_lag_{n}h"] = F.lag("pm2_5", n).over(spec)
    return cols


def _change_rates(spec: WindowSpec) -> dict:
    return {name: ((F.col("aqi").cast("double") - F.lag("aqi", n).over(spec)) / F.lit(float(n))).cast("float")
            for name, n in CHANGE_RATE_ROWS.items()}


def _targets(spec: WindowSpec) -> dict:
    return {f"target_aqi_{n}h": F.lead("aqi", n).over(spec) for n in HORIZONS}


def _with_index(readings: DataFrame) -> DataFrame:
    return readings if "aqi" in readings.columns else readings.withColumn("aqi", F.col("us_aqi").cast("float"))


def _windowed(readings: DataFrame, parts, before: int, after: int, keys, block_rows, select,
              means: dict | None = None, stds: dict | None = None) -> DataFrame:
    def compute(frame: DataFrame, spec: WindowSpec) -> DataFrame:
        if means or stds:
            frame = _rolling_stats(frame, spec, means or {}, stds or {})
        cols = {}
        for part in parts:
            cols.update(part(spec))
        return frame.withColumns(cols)

    out = row_windows(_with_index(readings), keys, ["timestamp"], compute, before=before, after=after,
                      block_rows=block_rows)
    return out.select(*select)


def rolling_aqi_means(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Trailing means of the index over the last 6, 24 and 720 rows (current row included)."""
    return _windowed(readings, [], MAX_BACK, 0, keys, block_rows, [*keys, "timestamp", *ROLLING_MEAN_ROWS],
                     means=ROLLING_MEAN_ROWS)


def rolling_aqi_std(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Sample standard deviation of the index over the last 720 rows; NULL below two values."""
    return _windowed(readings, [], MAX_BACK, 0, keys, block_rows, [*keys, "timestamp", *ROLLING_STD_ROWS],
                     stds=ROLLING_STD_ROWS)


def lag_features(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Index and fine particulates 24, 48 and 72 rows earlier."""
    return _windowed(readings, [_lags], MAX_AHEAD, 0, keys, block_rows, [*keys, "timestamp", *LAGS])


def change_rates(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Slope of the index over the last 1 and 24 rows: (aqi - aqi n rows back) / n."""
    return _windowed(readings, [_change_rates], 24, 0, keys, block_rows, [*keys, "timestamp", *CHANGE_RATES])


def lead_targets(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Index 24, 48 and 72 rows ahead, and ``has_target`` when all three exist."""
    out = _windowed(readings, [_targets], 0, MAX_AHEAD, keys, block_rows, [*keys, "timestamp", *TARGETS])
    return out.withColumn("has_target", _has_target())


def _has_target():
    present = F.lit(True)
    for t in TARGETS:
        present = present & F.col(t).isNotNull()
    return present.cast("int")


def engineer_features(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """The feature-table row per station and hour: readings, calendar, index, rolling, lag, change and targets.

    ``aqi`` is the feed's reported ``us_aqi`` copied, not recomputed.  Needs
    ``timestamp``, ``us_aqi`` and the six pollutants.
    """
    required = ["timestamp", "us_aqi", *POLLUTANTS]
    missing = [c for c in required if c not in readings.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    keys = list(keys)
    absent = {c: F.lit(None).cast("float") for c in MEASUREMENTS if c not in readings.columns}
    base = readings.withColumns(absent).withColumn("aqi", F.col("us_aqi").cast("float"))
    windowed = _windowed(base, [_lags, _change_rates, _targets], MAX_BACK, MAX_AHEAD, keys, block_rows,
                         [c for c in base.columns] + ROLLING + LAGS + CHANGE_RATES + TARGETS,
                         means=ROLLING_MEAN_ROWS, stds=ROLLING_STD_ROWS)
    # Columns that a row gives by itself are added last, so that they need not move with it.
    out = cyclical_features(calendar_features(windowed)).withColumn("has_target", _has_target())
    ordered = [*keys] + [c for c in FEATURE_TABLE_COLUMNS if c not in keys]
    return out.select(*ordered)

