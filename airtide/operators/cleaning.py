"""Cleaning raw readings: parse times, bound pollutants, fill short gaps, drop and deduplicate.

``clean_readings`` is the composition used by every job that starts from
exported lines.  Deduplication runs last on purpose: repeated and revised
lines of one hour stay separate rows while filling, so they use up the
three-row fill limit exactly as they appear in the export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airtide.functions.timeparse import nan_to_null, parse_utc_text
from airtide.operators.series import BLOCK, row_windows
from airtide.schemas import FEATURE_TABLE_COLUMNS, MEASUREMENTS, POLLUTANTS, READING_COLUMNS, SERIES_KEY, feature_type

# Upper caps of fine and coarse particulates (µg/m³); other pollutants are only floored at zero.
POLLUTANT_CAPS = {"pm2_5": 1000.0, "pm10": 1500.0}
FILL_LIMIT_ROWS = 3

RAW_COLUMNS = READING_COLUMNS + ["ingest_seq"]


def parse_timestamps(export: DataFrame, text_col: str = "ts_text") -> DataFrame:
    """Parse the exported time text to a UTC ``timestamp`` and drop unparseable lines.

    One row per parseable line, repeats included; NaN measurements become NULL.
    """
    parsed = export.select(
        "station_id",
        parse_utc_text(F.col(text_col)).alias("timestamp"),
        *[nan_to_null(F.col(c)).alias(c) for c in MEASUREMENTS],
        "ingest_seq",
    )
    return parsed.filter(F.col("timestamp").isNotNull())


def clip_pollutants(readings: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Missing stays missing, negatives become 0 and particulates are capped.

    Written with ``when`` rather than ``greatest``/``least``, which would turn a
    missing reading into a real 0 or cap value.
    """
    caps = POLLUTANT_CAPS if caps is None else caps
    cols = []
    for name in readings.columns:
        if name in POLLUTANTS:
            c = nan_to_null(F.col(name))
            bounded = F.when(c.isNull(), F.lit(None)).when(c < 0, F.lit(0.0))
            if name in caps:
                bounded = bounded.when(c > caps[name], F.lit(caps[name]))
            cols.append(bounded.otherwise(c).cast("float").alias(name))
        elif name in MEASUREMENTS:
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return readings.select(*cols)


def forward_fill_pollutants(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, limit: int = FILL_LIMIT_ROWS,
                            columns: Sequence[str] = POLLUTANTS, block_rows: int | None = None,
                            keep_block: bool = False) -> DataFrame:
    """Fill each missing pollutant from the nearest present value at most ``limit`` rows earlier.

    Rows of a station are ordered by time, then ``ingest_seq``.  Only input
    values feed the fill, so a long missing run gets its first ``limit`` rows
    filled and the rest stays missing.
    """
    def fill(frame: DataFrame, spec: WindowSpec) -> DataFrame:
        frame_spec = spec.rowsBetween(-limit, 0)
        return frame.withColumns({c: F.last(F.col(c), ignorenulls=True).over(frame_spec) for c in columns})

    return row_windows(readings, keys, ["timestamp", "ingest_seq"], fill, before=limit, block_rows=block_rows,
                       keep_block=keep_block)


def drop_incomplete_rows(readings: DataFrame, columns: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Keep rows where every pollutant is present; weather and index NULLs do not drop a row."""
    missing = [c for c in columns if c not in readings.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return readings.dropna(subset=list(columns))


def dedup_latest(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, order_col: str = "ingest_seq") -> DataFrame:
    """One row per series and timestamp: the row with the largest ``order_col``.

    A grouped ``max_by`` rather than a ranking window: it aggregates partially
    before the shuffle, so many copies of one hour never meet in one task.
    """
    keys = list(keys)
    values = [c for c in readings.columns if c not in keys + ["timestamp", order_col]]
    latest = (readings.groupBy(*keys, "timestamp")
              .agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_row")))
    return latest.select(*keys, "timestamp", *[F.col("_row")[c].alias(c) for c in values])


def dedup_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ascending (ties broken by later columns)."""
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*values), rank).alias("_row"))
    return first.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def clean_after_parse(readings: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Clip, fill, drop incomplete rows and keep the latest arrival of each hour.

    All arrivals of an hour are in one block of the fill, so they are compared where they are.
    """
    clipped = clip_pollutants(readings)
    filled = forward_fill_pollutants(clipped, keys, block_rows=block_rows, keep_block=True)
    return dedup_latest(drop_incomplete_rows(filled), [*keys, BLOCK]).drop(BLOCK)


def clean_readings(export: DataFrame, keys: Sequence[str] = SERIES_KEY, block_rows: int | None = None) -> DataFrame:
    """Exported lines to clean readings: one row per station and hour that survives."""
    out = clean_after_parse(parse_timestamps(export), keys, block_rows=block_rows)
    return out.select(*READING_COLUMNS)


def conform_feature_types(features: DataFrame) -> DataFrame:
    """Drop rows with any NULL and cast to the stored narrow types (float, int, double)."""
    return features.dropna().select(*[F.col(c).cast(feature_type(c)).alias(c) for c in FEATURE_TABLE_COLUMNS])


def labelled_rows(features: DataFrame) -> DataFrame:
    """Feature rows that carry all three future targets."""
    return features.filter(F.col("has_target") == 1)


def latest_row(rows: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per station, its row with the greatest timestamp, all columns unchanged.

    A grouped ``max_by`` (partial aggregation) rather than a ranking window,
    so a station with many rows is never ordered in one task.
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("timestamp")).alias("_r"))
    return newest.select(*keys, *[F.col("_r")[c].alias(c) for c in values]).select(*rows.columns)


def recent_history(features: DataFrame, as_of, hours: int = 80) -> DataFrame:
    """Rows with ``as_of - hours <= timestamp``; later rows are kept too.

    ``as_of`` is a timestamp literal or column, never the clock, so the filter
    is pushed into the Parquet scan when ``features`` is a stored table.
    """
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return features.filter(F.col("timestamp") >= bound - F.make_dt_interval(hours=F.lit(hours)))


def trailing_days(readings: DataFrame, days: int = 7, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series, rows within ``days`` of its newest timestamp, both ends included."""
    keys = list(keys)
    newest = readings.groupBy(*keys).agg(F.max("timestamp").alias("_newest"))
    return (readings.join(newest, keys)
            .filter(F.col("timestamp") >= F.col("_newest") - F.make_dt_interval(days=F.lit(days)))
            .drop("_newest"))


def new_rows(fresh: DataFrame, stored: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Fresh rows whose series and hour are not stored yet (an anti-join)."""
    pk = list(keys) + ["timestamp"]
    return fresh.join(stored.select(*pk).distinct(), pk, "left_anti")
