"""Jobs over the exported readings: cleaning, features, splits and the persistence baseline.

Each public function takes a session and the folder holding the landed
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables (views named after them); the tests
compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import cleaning, evaluation, features, splits
from airtide.operators.quantiles import median_of
from airtide.schemas import READING_COLUMNS
from airtide.sources.staging import stage
from airtide.sources.tables import read_table


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings_export")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_readings(export(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows over the staged clean readings, staged in turn for splits and models."""
    return stage(features.engineer_features(stage(clean(spark, data_dir), "clean_readings")), "feature_rows")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with a parsed UTC ``timestamp``; unparseable lines dropped."""
    return cleaning.parse_timestamps(export(spark, data_dir))


def clip_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with pollutants floored at 0 and particulates capped."""
    return cleaning.clip_pollutants(parse_timestamps(spark, data_dir))


def forward_fill_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped lines with short pollutant gaps filled from at most three rows back."""
    return cleaning.forward_fill_pollutants(clip_pollutants(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled lines that have all six pollutants."""
    return cleaning.drop_incomplete_rows(forward_fill_pollutants(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines reduced to the latest arrival per station and hour."""
    return cleaning.dedup_latest(drop_incomplete_rows(spark, data_dir)).select(*READING_COLUMNS)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings: one row per station and hour."""
    return clean(spark, data_dir)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column feature row per station and hour."""
    return feature_rows(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with UTC calendar parts."""
    return features.calendar_features(clean(spark, data_dir))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of hour and month per clean reading."""
    return features.cyclical_features(features.calendar_features(clean(spark, data_dir))).select(
        "station_id", "timestamp", "hour_sin", "hour_cos", "month_sin", "month_cos")


def rolling_aqi_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 6/24/720-row index means per station."""
    return features.rolling_aqi_means(clean(spark, data_dir))


def rolling_aqi_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 720-row sample deviation of the index per station."""
    return features.rolling_aqi_std(clean(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and fine particulates 24/48/72 rows back per station."""
    return features.lag_features(clean(spark, data_dir))


def change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index slope over 1 and 24 rows per station."""
    return features.change_rates(clean(spark, data_dir))


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index 24/48/72 rows ahead and the all-targets flag."""
    return features.lead_targets(clean(spark, data_dir))


def conform_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows in the stored narrow types."""
    return cleaning.conform_feature_types(feature_rows(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with all three targets."""
    return cleaning.labelled_rows(feature_rows(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str, hours: int = 80) -> DataFrame:
    """Feature rows of the last ``hours`` before the newest reading of all stations.

    The moment is a parameter of the operator; this job takes the greatest
    timestamp of the table as it, through a scalar subquery.
    """
    rows = feature_rows(spark, data_dir)
    newest = rows.select(F.max("timestamp")).scalar()
    return cleaning.recent_history(rows, newest, hours)


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the newest feature row: the starting point for forecasts."""
    return cleaning.latest_row(feature_rows(spark, data_dir))


def trailing_days(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per station, clean readings within ``days`` of its newest reading."""
    return cleaning.trailing_days(clean(spark, data_dir), days)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh clean readings (exported at or after the median export time) not yet stored."""
    lines = export(spark, data_dir)
    cut = median_of(lines, F.unix_micros("exported_at"))
    fresh_line = F.unix_micros("exported_at") >= cut
    stored = cleaning.clean_readings(lines.filter(~fresh_line))
    fresh = cleaning.clean_readings(lines.filter(fresh_line))
    return cleaning.new_rows(fresh, stored)


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Per station, the first 80% of labelled rows train and the rest hold out."""
    return splits.chronological_split(cleaning.labelled_rows(feature_rows(spark, data_dir)), fraction)


def walk_forward_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over each station's training rows."""
    train = splits.with_chronological_split(cleaning.labelled_rows(feature_rows(spark, data_dir)))
    return splits.walk_forward_folds(train.filter(F.col("split") == "train"), k)


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecast error per station and horizon on the chronological holdout."""
    return evaluation.naive_forecast_metrics(cleaning.labelled_rows(feature_rows(spark, data_dir)))


# DuckDB statement of clean_readings over the readings_export view.
CLEAN_READINGS_SQL = r"""
WITH trimmed AS (
  SELECT *, regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS s FROM readings_export
), parsed AS (
  SELECT station_id, ingest_seq,
    CASE WHEN regexp_matches(s, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
    THEN try_strptime(
      regexp_extract(s, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(s, '[ T](\d{2}:\d{2}:\d{2})', 1)
      || rpad(coalesce(nullif(regexp_extract(s, ':\d{2}(\.\d{1,6})', 1), ''), '.'), 7, '0')
      || CASE WHEN regexp_extract(s, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00'
              ELSE regexp_extract(s, '([+-]\d{2}:\d{2})$', 1) END,
      '%Y-%m-%d %H:%M:%S.%f%z') END AS ts,
    CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
    CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
    CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
    CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
    CASE WHEN isnan(us_aqi) THEN NULL ELSE us_aqi END AS us_aqi,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END AS pressure_msl,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover
  FROM trimmed
), clipped AS (
  SELECT station_id, ingest_seq, ts,
    CASE WHEN pm2_5 < 0 THEN 0 WHEN pm2_5 > 1000 THEN 1000 ELSE pm2_5 END::FLOAT AS pm2_5,
    CASE WHEN pm10 < 0 THEN 0 WHEN pm10 > 1500 THEN 1500 ELSE pm10 END::FLOAT AS pm10,
    CASE WHEN no2 < 0 THEN 0 ELSE no2 END::FLOAT AS no2,
    CASE WHEN o3 < 0 THEN 0 ELSE o3 END::FLOAT AS o3,
    CASE WHEN so2 < 0 THEN 0 ELSE so2 END::FLOAT AS so2,
    CASE WHEN co < 0 THEN 0 ELSE co END::FLOAT AS co,
    us_aqi, temperature_2m, relative_humidity_2m, wind_speed_10m, pressure_msl, precipitation, cloud_cover
  FROM parsed WHERE ts IS NOT NULL
), filled AS (
  SELECT station_id, ingest_seq, ts,
    last_value(pm2_5 IGNORE NULLS) OVER w AS pm2_5,
    last_value(pm10 IGNORE NULLS) OVER w AS pm10,
    last_value(no2 IGNORE NULLS) OVER w AS no2,
    last_value(o3 IGNORE NULLS) OVER w AS o3,
    last_value(so2 IGNORE NULLS) OVER w AS so2,
    last_value(co IGNORE NULLS) OVER w AS co,
    us_aqi, temperature_2m, relative_humidity_2m, wind_speed_10m, pressure_msl, precipitation, cloud_cover
  FROM clipped
  WINDOW w AS (PARTITION BY station_id ORDER BY ts, ingest_seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
), complete AS (
  SELECT * FROM filled
  WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL
    AND so2 IS NOT NULL AND co IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY ingest_seq DESC) AS rn FROM complete
)
SELECT station_id, ts AS timestamp, pm2_5, pm10, no2, o3, so2, co, us_aqi, temperature_2m, relative_humidity_2m,
  wind_speed_10m, pressure_msl, precipitation, cloud_cover
FROM ranked WHERE rn = 1
"""

# DuckDB statement of engineer_features over clean_readings.
ENGINEER_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL}), base AS (
  SELECT *, hour(timestamp) AS hour, isodow(timestamp) - 1 AS day_of_week, month(timestamp) AS month,
    us_aqi AS aqi FROM clean
), feat AS (
  SELECT station_id, timestamp, pm2_5, pm10, no2, o3, so2, co, us_aqi, temperature_2m, relative_humidity_2m,
    wind_speed_10m, pressure_msl, precipitation, cloud_cover,
    hour, day_of_week, month, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
    sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
    sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
    aqi,
    avg(aqi) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS aqi_rolling_6h,
    avg(aqi) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS aqi_rolling_24h,
    avg(aqi) OVER (w ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) AS rolling_30day_avg,
    stddev_samp(aqi) OVER (w ROWS BETWEEN 719 PRECEDING AND CURRENT ROW) AS rolling_30day_std,
    lag(aqi, 24) OVER w AS aqi_lag_24h, lag(pm2_5, 24) OVER w AS pm2_5_lag_24h,
    lag(aqi, 48) OVER w AS aqi_lag_48h, lag(pm2_5, 48) OVER w AS pm2_5_lag_48h,
    lag(aqi, 72) OVER w AS aqi_lag_72h, lag(pm2_5, 72) OVER w AS pm2_5_lag_72h,
    ((aqi::DOUBLE - lag(aqi, 1) OVER w) / 1.0)::FLOAT AS aqi_change_rate_1h,
    ((aqi::DOUBLE - lag(aqi, 24) OVER w) / 24.0)::FLOAT AS aqi_change_rate_24h,
    lead(aqi, 24) OVER w AS target_aqi_24h, lead(aqi, 48) OVER w AS target_aqi_48h,
    lead(aqi, 72) OVER w AS target_aqi_72h
  FROM base
  WINDOW w AS (PARTITION BY station_id ORDER BY timestamp)
)
SELECT *, CASE WHEN target_aqi_24h IS NOT NULL AND target_aqi_48h IS NOT NULL AND target_aqi_72h IS NOT NULL
  THEN 1 ELSE 0 END AS has_target FROM feat
"""

# DuckDB statement of naive_forecast_metrics.
NAIVE_FORECAST_METRICS_SQL = f"""
WITH f AS ({ENGINEER_FEATURES_SQL}), lab AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp) - 1 AS pos,
    count(*) OVER (PARTITION BY station_id) AS n FROM f WHERE has_target = 1
), hold AS (SELECT * FROM lab WHERE pos >= floor(n * 0.8)),
pairs AS (
  SELECT station_id, 24 AS horizon, aqi::DOUBLE AS p, target_aqi_24h::DOUBLE AS y FROM hold
  UNION ALL SELECT station_id, 48, aqi, target_aqi_48h FROM hold
  UNION ALL SELECT station_id, 72, aqi, target_aqi_72h FROM hold
), ok AS (SELECT station_id, horizon, p - y AS e, y FROM pairs WHERE p IS NOT NULL AND y IS NOT NULL),
agg AS (
  SELECT station_id, horizon, count(*) AS n, sum(e * e) AS sse, avg(abs(e)) AS mae, var_pop(y) * count(*) AS sst
  FROM ok GROUP BY 1, 2
)
SELECT s.station_id, s.horizon::INT AS horizon, coalesce(a.n, 0) AS n, sqrt(a.sse / a.n) AS rmse, a.mae,
  CASE WHEN a.n IS NULL THEN NULL WHEN a.sst = 0 THEN CASE WHEN a.sse = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - a.sse / a.sst END AS r2
FROM (SELECT DISTINCT station_id, horizon FROM pairs) s LEFT JOIN agg a USING (station_id, horizon)
"""


def _from_features(columns: str, where: str = "") -> str:
    return f"SELECT {columns} FROM ({ENGINEER_FEATURES_SQL}) {where}"


# DuckDB statements of queries that project or filter the feature rows.
LABELLED_ROWS_SQL = _from_features("*", "WHERE has_target = 1")
CALENDAR_FEATURES_SQL = _from_features(
    "station_id, timestamp, pm2_5, pm10, no2, o3, so2, co, us_aqi, temperature_2m, relative_humidity_2m, "
    "wind_speed_10m, pressure_msl, precipitation, cloud_cover, hour, day_of_week, month, is_weekend")
CYCLICAL_FEATURES_SQL = _from_features("station_id, timestamp, hour_sin, hour_cos, month_sin, month_cos")
ROLLING_AQI_MEANS_SQL = _from_features("station_id, timestamp, aqi_rolling_6h, aqi_rolling_24h, rolling_30day_avg")
ROLLING_AQI_STD_SQL = _from_features("station_id, timestamp, rolling_30day_std")
LAG_FEATURES_SQL = _from_features(
    "station_id, timestamp, aqi_lag_24h, pm2_5_lag_24h, aqi_lag_48h, pm2_5_lag_48h, aqi_lag_72h, pm2_5_lag_72h")
CHANGE_RATES_SQL = _from_features("station_id, timestamp, aqi_change_rate_1h, aqi_change_rate_24h")
LEAD_TARGETS_SQL = _from_features(
    "station_id, timestamp, target_aqi_24h, target_aqi_48h, target_aqi_72h, has_target")
CONFORM_FEATURE_TYPES_SQL = f"SELECT * FROM ({ENGINEER_FEATURES_SQL}) WHERE COLUMNS(*) IS NOT NULL"

# DuckDB statement of latest_row.
LATEST_ROW_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC) AS rn FROM ({ENGINEER_FEATURES_SQL})
) WHERE rn = 1"""

# DuckDB statement of trailing_days.
TRAILING_DAYS_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT c.* FROM clean c JOIN (SELECT station_id, max(timestamp) AS m FROM clean GROUP BY station_id) n
  USING (station_id)
WHERE c.timestamp >= n.m - INTERVAL 7 DAY"""

# DuckDB statement of chronological_split.
CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT station_id, timestamp,
  CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY timestamp) - 1
            < floor(count(*) OVER (PARTITION BY station_id) * 0.8) THEN 'train' ELSE 'holdout' END AS split
FROM ({LABELLED_ROWS_SQL})"""
