import datetime as dt

from pyspark.sql import functions as F

from airtide.operators import features
from airtide.plans import readings
from conftest import assert_frames_match, duck


def _readings(spark, aqi, station=1, start=dt.datetime(2024, 1, 1)):
    rows = [(station, start + dt.timedelta(hours=i), v) for i, v in enumerate(aqi)]
    df = spark.createDataFrame(rows, "station_id long, timestamp timestamp, us_aqi float")
    return df.withColumns({c: F.lit(5.0).cast("float") for c in ["pm2_5", "pm10", "no2", "o3", "so2", "co"]})


def test_rolling_mean_and_deviation_of_two_values(spark):
    got = features.engineer_features(_readings(spark, [10.0, 20.0])).orderBy("timestamp").collect()
    assert [r["aqi_rolling_6h"] for r in got] == [10.0, 15.0]
    assert [r["rolling_30day_avg"] for r in got] == [10.0, 15.0]
    assert got[0]["rolling_30day_std"] is None
    assert abs(got[1]["rolling_30day_std"] - 7.0710678) < 1e-6


def test_hundred_complete_rows_give_28_labelled(spark):
    out = features.lead_targets(_readings(spark, [float(i) for i in range(100)]))
    assert out.filter("has_target = 1").count() == 28


def test_calendar_parts(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (1, dt.datetime(2024, 1, 6, 13))],
                               "station_id long, timestamp timestamp")
    got = features.calendar_features(df).orderBy("timestamp").collect()
    assert [(r["day_of_week"], r["is_weekend"]) for r in got] == [(0, 0), (5, 1)]
    assert got[1]["hour"] == 13 and got[1]["month"] == 1


def test_long_frames_slide_past_720_rows(spark):
    values = [float((i * 37) % 101) for i in range(1500)]
    got = features.rolling_aqi_means(_readings(spark, values)).orderBy("timestamp").collect()
    for i in (719, 720, 1499):
        window = values[max(0, i - 719): i + 1]
        assert abs(got[i]["rolling_30day_avg"] - sum(window) / len(window)) < 1e-9


def test_block_borders_do_not_show(spark):
    values = [float((i * 13) % 97) if i % 11 else None for i in range(2500)]
    df = _readings(spark, values).unionByName(_readings(spark, values[:900], station=2))
    blocked = features.engineer_features(df, block_rows=800).toPandas()
    plain = features.engineer_features(df).toPandas()
    assert_frames_match(blocked, plain, ["station_id", "timestamp"], tol=1e-9)


def test_stations_do_not_affect_each_other(spark):
    one = features.engineer_features(_readings(spark, [float(i) for i in range(200)]))
    both = features.engineer_features(_readings(spark, [float(i) for i in range(200)]).unionByName(
        _readings(spark, [1.0] * 50, station=2))).filter("station_id = 1")
    assert one.exceptAll(both).count() == 0


def test_engineer_features_requires_index_column(spark):
    df = _readings(spark, [1.0]).drop("us_aqi")
    try:
        features.engineer_features(df)
    except ValueError as err:
        assert "us_aqi" in str(err)
    else:
        raise AssertionError("missing column accepted")


def test_engineer_features_matches_sql(spark, small):
    got = readings.engineer_features(spark, small).toPandas()
    assert_frames_match(got, duck(readings.ENGINEER_FEATURES_SQL, small), ["station_id", "timestamp"])


def test_naive_metrics_match_sql(spark, small):
    got = readings.naive_forecast_metrics(spark, small).toPandas()
    assert_frames_match(got, duck(readings.NAIVE_FORECAST_METRICS_SQL, small), ["station_id", "horizon"])
