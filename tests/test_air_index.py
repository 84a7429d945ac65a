import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtide.functions import air_index as ai
from airtide.operators import air_quality


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def _values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_sub_index_fine_particulates(spark):
    df = _one_column(spark, [-1.0, 9.0, 9.05, 9.1, 35.45, 400.0, None])
    got = _values(df, ai.sub_index(F.col("v"), "pm2_5"))
    assert got[0] is None and got[-1] is None
    assert [round(x, 4) for x in got[1:-1]] == [50.0, 50.2778, 51.0, 100.0932, 500.0]


def test_sub_index_ozone(spark):
    got = _values(_one_column(spark, [140.9, 141.0, 400.0, 400.1]), ai.sub_index(F.col("v"), "o3"))
    assert [round(x, 4) for x in got] == [101.4226, 101.0, 300.0, 500.0]


def test_overall_index(spark):
    df = spark.createDataFrame([(20.0, 100.0, None), (None, None, 5000.0), (None, None, None)],
                               "pm2_5 double, pm10 double, co double")
    cols = {p: (F.col(p) if p in ("pm2_5", "pm10", "co") else F.lit(None).cast("double")) for p in ai.BREAKPOINTS}
    assert _values(df, ai.aqi_from_pollutants(cols)) == [73.27, 50.0, None]


def test_categories_leave_holes(spark):
    got = _values(_one_column(spark, [-1.0, 50.0, 50.5, 51.0, 150.5, 501.0, None]), ai.aqi_category(F.col("v")))
    assert got == [None, 1, None, 2, None, 6, None]


def test_display_bands(spark):
    df = _one_column(spark, [-1.0, 49.9, 50.0, 500.0, None])
    got = [tuple(r) for r in df.select(ai.display_band(F.col("v")).alias("b")).select("b.*").collect()]
    assert [g[0] for g in got] == ["Hazardous", "Good", "Moderate", "Hazardous", None]


def test_alert_levels_and_advice_per_category(spark):
    df = _one_column(spark, [10.0, 60.0, 120.0, 160.0, 250.0, 400.0, 150.5])
    cat = ai.aqi_category(F.col("v"))
    rows = df.select(ai.alert_level(cat).alias("l"), ai.health_advice(cat).alias("a")).collect()
    assert [r["l"] for r in rows] == ["normal", "normal", "watch", "warning", "critical", "critical", "unknown"]
    assert len({r["a"] for r in rows}) == 7


def _log(spark, station, values):
    gen = dt.datetime(2024, 5, 1)
    rows = [(gen, station, h, gen + dt.timedelta(hours=h), v, "ridge", 1, 10.0, gen) for h, v in values]
    return spark.createDataFrame(rows, "generated_at timestamp, station_id long, horizon_hours int, "
                                       "forecast_for timestamp, predicted_aqi double, model_type string, "
                                       "model_version int, holdout_rmse double, logged_at timestamp")


def test_averages_of_dense_readings_use_growing_frames(spark):
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), None if h == 3 else float(h), *[0.0] * 5) for h in range(60)]
    df = spark.createDataFrame(rows, "station_id long, timestamp timestamp, pm2_5 float, pm10 float, no2 float, o3 float, "
                                     "so2 float, co float")
    out = air_quality.pollutant_averages(df, block_seconds=86400)
    got = [r["pm2_5_24h"] for r in out.orderBy("timestamp").collect()]
    kept = [[v for v in range(max(0, h - 23), h + 1) if v != 3] for h in range(60)]
    assert got == pytest.approx([sum(k) / len(k) for k in kept])
    # A frame with two moving ends would add up all readings of the period again for each reading.
    assert "RangeFrame, -" not in out._jdf.queryExecution().executedPlan().toString()
