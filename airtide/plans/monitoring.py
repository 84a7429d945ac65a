"""Index, alert and forecast-monitoring jobs over the landed tables.

Functions of (spark, data_dir) returning lazy DataFrames; ``*_SQL`` constants
state some of the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtide.operators import air_quality, forecast_log
from airtide.plans.readings import CLEAN_READINGS_SQL, clean
from airtide.sources.tables import read_table


def pollutant_sub_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakpoint sub-index of each pollutant per clean reading."""
    return air_quality.pollutant_sub_index(clean(spark, data_dir))


def overall_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index computed from the pollutants per clean reading."""
    return air_quality.overall_aqi(clean(spark, data_dir))


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each reported index value."""
    return air_quality.aqi_category(clean(spark, data_dir))


def display_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display band and colour of each reported index value."""
    return air_quality.display_band(clean(spark, data_dir))


def alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level and health advice of each reported index value."""
    return air_quality.alert_level(clean(spark, data_dir))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the newest clean reading's conditions and index."""
    return air_quality.current_conditions(clean(spark, data_dir))


def pollutant_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the 24 h particulate, 8 h ozone and CO, and 1 h averages."""
    return air_quality.pollutant_averages(clean(spark, data_dir))


def reported_vs_computed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, disagreement between reported and computed index categories."""
    return air_quality.reported_vs_computed(clean(spark, data_dir))


def daily_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, day and category: station-hours, stations and the worst station."""
    return air_quality.daily_category_hours(clean(spark, data_dir), read_table(spark, data_dir, "stations"))


def logged_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast log after all writes: newest logging per station, generation time and horizon."""
    return forecast_log.latest_logging(read_table(spark, data_dir, "forecast_log"))


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_log.forecast_vs_actual(logged_forecasts(spark, data_dir), clean(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged forecast joined to the index realised at its target time."""
    return forecast_pairs(spark, data_dir).drop("holdout_rmse")


def forecast_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast accuracy per horizon."""
    return forecast_log.accuracy_by_day(forecast_pairs(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model and horizon with each model's mean RMSE."""
    return forecast_log.metrics_table(forecast_pairs(spark, data_dir))


def forecast_bias_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, horizon and week, mean signed and absolute forecast error: drift per station."""
    return forecast_log.bias_by_station_week(forecast_pairs(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and width of the logged ±1.28 RMSE bands per horizon."""
    return forecast_log.interval_coverage(forecast_pairs(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-conformal widening of the logged bands per horizon."""
    return forecast_log.conformal_intervals(forecast_pairs(spark, data_dir))


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each station's newest forecast run with a zero-width origin point."""
    current = air_quality.current_conditions(clean(spark, data_dir))
    return forecast_log.forecast_band(logged_forecasts(spark, data_dir), current)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, alert summary over the current index and the newest forecast run."""
    current = air_quality.current_conditions(clean(spark, data_dir))
    return forecast_log.alert_summary(logged_forecasts(spark, data_dir), current)


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, misses and false alarms of forecast alerts, per station and horizon."""
    return forecast_log.alert_verification(forecast_pairs(spark, data_dir))


# DuckDB statement of forecast_vs_actual over the newest logging per key and clean readings.
FORECAST_VS_ACTUAL_SQL = f"""
WITH log AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, generated_at, horizon_hours
                                              ORDER BY logged_at DESC, predicted_aqi DESC) AS rn
                 FROM forecast_log) WHERE rn = 1
), clean AS ({CLEAN_READINGS_SQL})
SELECT l.station_id, l.generated_at, l.horizon_hours, l.forecast_for, l.model_type, l.predicted_aqi,
  c.us_aqi::DOUBLE AS actual_aqi, l.predicted_aqi - c.us_aqi::DOUBLE AS error
FROM log l LEFT JOIN clean c ON c.station_id = l.station_id AND c.timestamp = l.forecast_for"""

_METRICS = """count(*) FILTER (WHERE e IS NOT NULL) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  CASE WHEN count(e) = 0 THEN NULL
       WHEN var_pop(y) FILTER (WHERE e IS NOT NULL) = 0 THEN CASE WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / (var_pop(y) FILTER (WHERE e IS NOT NULL) * count(e)) END AS r2"""

# DuckDB statement of forecast_accuracy_by_day.
FORECAST_ACCURACY_BY_DAY_SQL = f"""
SELECT horizon_hours, CAST(forecast_for AS DATE) AS day, count(*) AS rows, {_METRICS}
FROM (SELECT *, error AS e, actual_aqi AS y FROM ({FORECAST_VS_ACTUAL_SQL})) GROUP BY ALL"""

# DuckDB statement of interval_coverage.
INTERVAL_COVERAGE_SQL = f"""
WITH f AS ({FORECAST_VS_ACTUAL_SQL}), b AS (
  SELECT f.horizon_hours, f.actual_aqi AS y,
    greatest(f.predicted_aqi - 1.28 * coalesce(r.holdout_rmse, 0), 0) AS lo,
    f.predicted_aqi + 1.28 * coalesce(r.holdout_rmse, 0) AS hi
  FROM f JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, generated_at, horizon_hours
                                                ORDER BY logged_at DESC, predicted_aqi DESC) AS rn
                   FROM forecast_log) WHERE rn = 1
  ) r USING (station_id, generated_at, horizon_hours)
)
SELECT horizon_hours, count(y) AS n,
  round(avg(CASE WHEN y IS NULL THEN NULL WHEN lo <= y AND y <= hi THEN 1.0 ELSE 0.0 END), 4) AS coverage,
  avg(CASE WHEN y IS NOT NULL THEN hi - lo END) AS mean_width
FROM b GROUP BY horizon_hours"""

# DuckDB statement of forecast_bias_by_station.
FORECAST_BIAS_BY_STATION_SQL = f"""
SELECT station_id, horizon_hours, CAST(date_trunc('week', forecast_for) AS DATE) AS week, count(*) AS rows,
  count(error) AS n, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
  count(*) FILTER (WHERE error > 0) AS over_forecasts
FROM ({FORECAST_VS_ACTUAL_SQL}) GROUP BY ALL"""

# DuckDB statement of aqi_category over clean readings.
AQI_CATEGORY_SQL = f"""
SELECT station_id, timestamp,
  CASE WHEN us_aqi BETWEEN 0 AND 50 THEN 1 WHEN us_aqi BETWEEN 51 AND 100 THEN 2
       WHEN us_aqi BETWEEN 101 AND 150 THEN 3 WHEN us_aqi BETWEEN 151 AND 200 THEN 4
       WHEN us_aqi BETWEEN 201 AND 300 THEN 5 WHEN us_aqi BETWEEN 301 AND 500 THEN 6
       WHEN us_aqi > 500 THEN 6 END AS category,
  CASE WHEN us_aqi BETWEEN 0 AND 50 THEN 'Good' WHEN us_aqi BETWEEN 51 AND 100 THEN 'Moderate'
       WHEN us_aqi BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'
       WHEN us_aqi BETWEEN 151 AND 200 THEN 'Unhealthy'
       WHEN us_aqi BETWEEN 201 AND 300 THEN 'Very Unhealthy' WHEN us_aqi >= 301 THEN 'Hazardous' END AS label
FROM ({CLEAN_READINGS_SQL})"""

# DuckDB statement of display_band over clean readings.
DISPLAY_BAND_SQL = f"""
SELECT station_id, timestamp,
  CASE WHEN us_aqi IS NULL THEN NULL WHEN us_aqi >= 0 AND us_aqi < 50 THEN 'Good'
       WHEN us_aqi >= 50 AND us_aqi < 100 THEN 'Moderate' WHEN us_aqi >= 100 AND us_aqi < 150 THEN 'Unhealthy (Sensitive)'
       WHEN us_aqi >= 150 AND us_aqi < 200 THEN 'Unhealthy' WHEN us_aqi >= 200 AND us_aqi < 300 THEN 'Very Unhealthy'
       ELSE 'Hazardous' END AS band,
  CASE WHEN us_aqi IS NULL THEN NULL WHEN us_aqi >= 0 AND us_aqi < 50 THEN '#2ecc71'
       WHEN us_aqi >= 50 AND us_aqi < 100 THEN '#f4d03f' WHEN us_aqi >= 100 AND us_aqi < 150 THEN '#e67e22'
       WHEN us_aqi >= 150 AND us_aqi < 200 THEN '#e74c3c' WHEN us_aqi >= 200 AND us_aqi < 300 THEN '#9b59b6'
       ELSE '#7b241c' END AS colour
FROM ({CLEAN_READINGS_SQL})"""
