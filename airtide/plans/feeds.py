"""Feed ingestion jobs: decode payloads, combine feeds, export CSV and maintain the feature table.

Jobs that write take their output folder from ``spark.checkpoint.dir`` (see
``airtide.session``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions.timeparse import parse_utc_text
from airtide.operators import cleaning, features, feeds, forecast_log
from airtide.operators.quantiles import median_of
from airtide.schemas import (AQ_VARIABLES, FEATURE_TABLE_SCHEMA, FORECAST_LOG, MODEL_RUNS, READING_COLUMNS, READINGS_SCHEMA,
                             WEATHER_VARIABLES)
from airtide.session import work_path
from airtide.sources import csv_export, keyed_table, payloads, results
from airtide.sources.tables import read_table

FEATURE_KEY = ["station_id", "timestamp"]


def aq_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_air_quality(read_table(spark, data_dir, "aq_payloads"))


def weather_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_weather(read_table(spark, data_dir, "weather_payloads"))


def decode_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality payloads expanded to one row per fetch and hour."""
    return aq_decoded(spark, data_dir)


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather payloads expanded to one row per fetch and hour."""
    return weather_decoded(spark, data_dir)


def dedup_first_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour, the air-quality values of the earliest fetch."""
    return feeds.first_fetch(aq_decoded(spark, data_dir), AQ_VARIABLES)


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from both feeds (latest fetch per hour and feed), inner-joined per station and hour."""
    return feeds.readings_from_fetches(aq_decoded(spark, data_dir), weather_decoded(spark, data_dir))


def feed_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, whether both feeds cover the same hours."""
    return feeds.feed_alignment(aq_decoded(spark, data_dir), weather_decoded(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often later fetches changed a value, by its age: how far back the hourly job must fetch again."""
    return feeds.revisions(aq_decoded(spark, data_dir), AQ_VARIABLES).unionByName(
        feeds.revisions(weather_decoded(spark, data_dir), WEATHER_VARIABLES))


def plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, whether the mean fine-particulate level of the joined feeds is plausible."""
    return feeds.plausibility_check(join_feeds(spark, data_dir))


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings written as header CSV files and read back."""
    path = work_path(spark, "readings-csv")
    csv_export.write_csv(join_feeds(spark, data_dir), path)
    return csv_export.read_csv(spark, path, READINGS_SCHEMA)


def fetch_and_export_raw(spark: SparkSession, data_dir: str, reports: dict | None = None) -> DataFrame:
    """Decode both feeds, report alignment and plausibility, join and export raw readings.

    Misaligned or implausible stations are reported in ``reports`` (when a
    dict is passed), never dropped.
    """
    aq, wx = aq_decoded(spark, data_dir), weather_decoded(spark, data_dir)
    joined = feeds.readings_from_fetches(aq, wx)
    path = work_path(spark, "raw-export")
    alignment_path, plausibility_path = path + "-alignment", path + "-plausibility"
    feeds.feed_alignment(aq, wx).write.parquet(alignment_path)
    feeds.plausibility_check(joined).write.parquet(plausibility_path)
    if reports is not None:
        reports["alignment"] = spark.read.parquet(alignment_path)
        reports["plausibility"] = spark.read.parquet(plausibility_path)
    csv_export.write_csv(joined, path)
    return csv_export.read_csv(spark, path, READINGS_SCHEMA)


def clean_joined(joined: DataFrame) -> DataFrame:
    """Clean joined feed rows from the clipping step on: one row per hour, no arrival order needed."""
    return cleaning.clean_after_parse(joined.withColumn("ingest_seq", F.lit(0).cast("long"))).select(
        *READING_COLUMNS)


def _in_range(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return df


def upsert_features(batch: DataFrame, table: str, deletes: DataFrame | None = None) -> dict:
    """Upsert feature rows keyed by station and hour into the date-partitioned table at ``table``."""
    return keyed_table.upsert(batch, table, FEATURE_KEY, F.to_date("timestamp"), deletes=deletes)


def read_features(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table.read_keyed(spark, table, FEATURE_TABLE_SCHEMA)


def backfill(spark: SparkSession, data_dir: str, table: str, csv_path: str, start=None, end=None) -> dict:
    """Backfill: decode both feeds, keep the first fetch per hour, join, clean, features, CSV and table.

    Hours in ``[start, end)`` only (default: everything).  Raw joined rows are
    exported as header CSV to ``csv_path``; features are upserted into
    ``table``, so running it twice leaves the same table.
    """
    aq = _in_range(aq_decoded(spark, data_dir), start, end)
    wx = _in_range(weather_decoded(spark, data_dir), start, end)
    joined = feeds.readings_from_fetches(aq, wx, latest=False)
    csv_export.write_csv(joined, csv_path)
    raw = csv_export.read_csv(spark, csv_path, READINGS_SCHEMA)
    rows = features.engineer_features(clean_joined(raw))
    return upsert_features(rows, table)


def backfill_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after a backfill over the whole span of both feeds."""
    table = work_path(spark, "feature-table")
    backfill(spark, data_dir, table, work_path(spark, "backfill-csv"))
    return read_features(spark, table)


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows from exported lines below the median ``ingest_seq``, then all lines, upserted in turn."""
    lines = read_table(spark, data_dir, "readings_export")
    cut = median_of(lines, F.col("ingest_seq"))
    table = work_path(spark, "feature-table")
    upsert_features(features.engineer_features(cleaning.clean_readings(lines.filter(F.col("ingest_seq") < cut))),
                    table)
    upsert_features(features.engineer_features(cleaning.clean_readings(lines)), table)
    return read_features(spark, table)


def import_readings_export(spark: SparkSession, data_dir: str, report: dict | None = None,
                           table: str | None = None) -> DataFrame:
    """Load exported lines into the feature table: parse, clean, engineer, drop incomplete, narrow, upsert.

    ``report`` (when a dict is passed) receives rows read, rows dropped for
    unparseable times, and rows written.
    """
    lines = read_table(spark, data_dir, "readings_export")
    table = table or work_path(spark, "feature-table")
    rows = cleaning.conform_feature_types(features.engineer_features(cleaning.clean_readings(lines)))
    result = upsert_features(rows, table)
    if report is not None:
        counts = lines.select(F.count(F.lit(1)).alias("read"),
                              F.count_if(parse_utc_text(F.col("ts_text")).isNull()).alias("dropped")).first()
        report.update({"rows_read": counts["read"], "rows_unparseable": counts["dropped"],
                       "rows_written": result["rows_written"]})
    return read_features(spark, table)


def log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast log after applying every logged write as an upsert keyed by station, generation and horizon."""
    log = read_table(spark, data_dir, "forecast_log")
    table = work_path(spark, "forecast-log")
    keyed_table.upsert(forecast_log.latest_logging(log), table, forecast_log.LOG_KEY, F.to_date("generated_at"))
    return keyed_table.read_keyed(spark, table, FORECAST_LOG)


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows appended in two batches, the second without ``n_features``; duplicates stay."""
    runs = read_table(spark, data_dir, "model_runs")
    cut = median_of(runs, F.unix_micros("recorded_at"))
    early = F.unix_micros("recorded_at") < cut
    table = work_path(spark, "results")
    results.append_results(runs.filter(early), table)
    results.append_results(runs.filter(~early).drop("n_features"), table)
    return spark.read.schema(MODEL_RUNS).parquet(table)



def _decoded_sql(table: str, variables: list[str]) -> str:
    values = ",\n    ".join(f"CASE WHEN isnan({v}[i + 1]) THEN NULL ELSE {v}[i + 1] END AS {v}" for v in variables)
    return f"""
SELECT fetch_id, station_id, fetched_at, to_timestamp(window_start + i * step_seconds) AS timestamp,
    {values}
FROM (
  SELECT *, unnest(range(0, CAST(ceil((window_end - window_start) / step_seconds) AS BIGINT))) AS i
  FROM (SELECT DISTINCT ON (fetch_id) * FROM {table})
  WHERE step_seconds > 0 AND window_end > window_start
)"""


# DuckDB statements of the decoded feeds (one row per distinct payload and step).
DECODE_AIR_QUALITY_SQL = _decoded_sql("aq_payloads", AQ_VARIABLES)
DECODE_WEATHER_SQL = _decoded_sql("weather_payloads", ["temperature_2m", "relative_humidity_2m", "wind_speed_10m",
                                                       "pressure_msl", "precipitation", "cloud_cover"])

# DuckDB statement of dedup_first_fetch: the earliest fetch per station and hour.
DEDUP_FIRST_FETCH_SQL = f"""
SELECT station_id, timestamp, pm2_5, pm10, no2, o3, so2, co, us_aqi FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, timestamp ORDER BY fetched_at, fetch_id) AS rn
  FROM ({DECODE_AIR_QUALITY_SQL})
) WHERE rn = 1"""

# DuckDB statement of join_feeds: latest fetch per feed and hour, inner-joined.
JOIN_FEEDS_SQL = f"""
WITH aq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
                                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM ({DECODE_AIR_QUALITY_SQL})) WHERE rn = 1
), wx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, timestamp
                                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM ({DECODE_WEATHER_SQL})) WHERE rn = 1
)
SELECT aq.station_id, aq.timestamp, pm2_5, pm10, no2, o3, so2, co, us_aqi, temperature_2m, relative_humidity_2m,
  wind_speed_10m, pressure_msl, precipitation, cloud_cover
FROM aq JOIN wx ON aq.station_id = wx.station_id AND aq.timestamp = wx.timestamp"""

# DuckDB statement of feed_alignment.
FEED_ALIGNMENT_SQL = f"""
WITH a AS (SELECT DISTINCT station_id, timestamp FROM ({DECODE_AIR_QUALITY_SQL})),
w AS (SELECT DISTINCT station_id, timestamp FROM ({DECODE_WEATHER_SQL})),
b AS (
  SELECT coalesce(a.station_id, w.station_id) AS station_id, a.station_id IS NOT NULL AS in_aq,
    w.station_id IS NOT NULL AS in_wx
  FROM a FULL JOIN w ON a.station_id = w.station_id AND a.timestamp = w.timestamp
)
SELECT station_id, count(*) FILTER (WHERE in_aq) AS aq_hours, count(*) FILTER (WHERE in_wx) AS weather_hours,
  count(*) FILTER (WHERE NOT in_wx) AS only_aq, count(*) FILTER (WHERE NOT in_aq) AS only_weather,
  count(*) FILTER (WHERE NOT in_wx) = 0 AND count(*) FILTER (WHERE NOT in_aq) = 0 AS aligned
FROM b GROUP BY station_id"""
