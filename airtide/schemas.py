"""Column names and explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

POLLUTANTS = ["pm2_5", "pm10", "no2", "o3", "so2", "co"]
AQ_VARIABLES = POLLUTANTS + ["us_aqi"]
WEATHER_VARIABLES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "pressure_msl",
                     "precipitation", "cloud_cover"]
MEASUREMENTS = AQ_VARIABLES + WEATHER_VARIABLES

SERIES_KEY = ["station_id"]
HORIZONS = [24, 48, 72]

CALENDAR = ["hour", "day_of_week", "month", "is_weekend"]
CYCLICAL = ["hour_sin", "hour_cos", "month_sin", "month_cos"]
ROLLING = ["aqi_rolling_6h", "aqi_rolling_24h", "rolling_30day_avg", "rolling_30day_std"]
LAGS = ["aqi_lag_24h", "pm2_5_lag_24h", "aqi_lag_48h", "pm2_5_lag_48h", "aqi_lag_72h", "pm2_5_lag_72h"]
CHANGE_RATES = ["aqi_change_rate_1h", "aqi_change_rate_24h"]
TARGETS = [f"target_aqi_{h}h" for h in HORIZONS]

READING_COLUMNS = ["station_id", "timestamp"] + MEASUREMENTS
FEATURE_TABLE_COLUMNS = (READING_COLUMNS + CALENDAR + CYCLICAL + ["aqi"] + ROLLING + LAGS + CHANGE_RATES
                         + TARGETS + ["has_target"])
# The model inputs: every feature-table column except the key, the targets and the label flag.
FEATURE_COLUMNS = MEASUREMENTS + CALENDAR + CYCLICAL + ["aqi"] + ROLLING + LAGS + CHANGE_RATES

FLOAT_FEATURES = set(MEASUREMENTS + ["aqi"] + LAGS + CHANGE_RATES + TARGETS)
INT_FEATURES = set(CALENDAR + ["has_target"])


def feature_type(name: str) -> T.DataType:
    if name == "station_id":
        return T.LongType()
    if name == "timestamp":
        return T.TimestampType()
    if name in FLOAT_FEATURES:
        return T.FloatType()
    if name in INT_FEATURES:
        return T.IntegerType()
    return T.DoubleType()


FEATURE_TABLE_SCHEMA = T.StructType([T.StructField(c, feature_type(c)) for c in FEATURE_TABLE_COLUMNS])
READINGS_SCHEMA = T.StructType([T.StructField(c, feature_type(c)) for c in READING_COLUMNS])


def _floats(names):
    return [T.StructField(n, T.FloatType()) for n in names]


def _float_arrays(names):
    return [T.StructField(n, T.ArrayType(T.FloatType())) for n in names]


STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("elevation_m", T.FloatType()),
    T.StructField("utc_offset", T.StringType()), T.StructField("site_type", T.StringType()),
    T.StructField("opened_on", T.DateType()), T.StructField("notes", T.StringType()),
])

READINGS_EXPORT = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("station_id", T.LongType()),
     T.StructField("ts_text", T.StringType())]
    + _floats(MEASUREMENTS)
    + [T.StructField("exported_at", T.TimestampType()), T.StructField("source_file", T.StringType())])

_PAYLOAD_HEAD = [
    T.StructField("fetch_id", T.LongType()), T.StructField("station_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()), T.StructField("step_seconds", T.IntegerType()),
]
AQ_PAYLOADS = T.StructType(_PAYLOAD_HEAD + _float_arrays(AQ_VARIABLES))
WEATHER_PAYLOADS = T.StructType(_PAYLOAD_HEAD + _float_arrays(WEATHER_VARIABLES))

FORECAST_LOG = T.StructType([
    T.StructField("generated_at", T.TimestampType()), T.StructField("station_id", T.LongType()),
    T.StructField("horizon_hours", T.IntegerType()), T.StructField("forecast_for", T.TimestampType()),
    T.StructField("predicted_aqi", T.DoubleType()), T.StructField("model_type", T.StringType()),
    T.StructField("model_version", T.IntegerType()), T.StructField("holdout_rmse", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("horizon", T.IntegerType()), T.StructField("split", T.StringType()),
    T.StructField("n_features", T.IntegerType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

MEDIAN_ENTRY = T.StructType([T.StructField("feature", T.StringType()), T.StructField("median", T.DoubleType())])
MODEL_CATALOG = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("horizon", T.IntegerType()), T.StructField("model_type", T.StringType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_holdout", T.LongType()), T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("medians", T.ArrayType(MEDIAN_ENTRY)), T.StructField("registered_at", T.TimestampType()),
])

SHAP_RANKINGS = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("mean_abs_shap", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])

_WEIGHT = T.StructType([T.StructField("feature", T.StringType())]
                       + [T.StructField(c, T.DoubleType()) for c in ("mean", "scale", "weight")])
_NODE = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("below", T.IntegerType()), T.StructField("above", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])
MODEL_PARAMETERS = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()), T.StructField("weights", T.ArrayType(_WEIGHT)),
    T.StructField("trees", T.ArrayType(T.ArrayType(_NODE))),
])

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "readings_export": READINGS_EXPORT,
    "aq_payloads": AQ_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "forecast_log": FORECAST_LOG,
    "model_runs": MODEL_RUNS,
    "model_catalog": MODEL_CATALOG,
    "shap_rankings": SHAP_RANKINGS,
    "model_parameters": MODEL_PARAMETERS,
}
