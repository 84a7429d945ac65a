import datetime as dt

from pyspark.sql import functions as F

from airtide.functions.timeparse import parse_utc_text
from airtide.operators import cleaning
from airtide.plans import readings
from conftest import assert_frames_match, duck

NAN = float("nan")


def test_parse_accepts_full_timestamps_only(spark):
    rows = [("2024-01-01 08:00:00+00:00",), ("2024-01-01T08:00:00Z",), ("  2024-01-01 13:00:00+05:00 ",),
            ("2024-01-01T08:00:00.500000Z",), ("2024-01-01 08:00:00",), ("2024-01-01 03:00:00-05:00",),
            ("2024-02-30 01:00:00",), ("2024-01-01 24:00:00",), ("2024-01-01",), ("1708012800",), ("NaT",),
            ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_utc_text(F.col("t"))).collect()]
    eight = dt.datetime(2024, 1, 1, 8)
    assert got[:3] == [eight, eight, eight]
    assert got[3] == dt.datetime(2024, 1, 1, 8, 0, 0, 500000)
    assert got[4] == eight and got[5] == eight
    assert got[6:] == [None] * 7


def test_clip_bounds_pollutants(spark):
    df = spark.createDataFrame([(-5.0,), (1200.0,), (NAN,), (None,), (12.5,)], "pm2_5 float")
    got = [r[0] for r in cleaning.clip_pollutants(df).collect()]
    assert got == [0.0, 1000.0, None, None, 12.5]


def test_clip_is_idempotent(spark, small):
    once = readings.clip_pollutants(spark, small)
    assert once.subtract(cleaning.clip_pollutants(once)).count() == 0


def _series(spark, values, seq=None):
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), v, (seq or list(range(len(values))))[i])
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "station_id long, timestamp timestamp, pm2_5 float, ingest_seq long")
    return df.withColumns({c: F.lit(1.0).cast("float") for c in ["pm10", "no2", "o3", "so2", "co"]})


def test_forward_fill_fills_first_three_rows_of_a_run(spark):
    filled = cleaning.forward_fill_pollutants(_series(spark, [1.0, None, None, None, None, None, 7.0]))
    got = [r["pm2_5"] for r in filled.orderBy("timestamp").collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, None, None, 7.0]


def test_forward_fill_across_block_borders(spark):
    values = [float(i) if i % 7 else None for i in range(300)]
    df = _series(spark, values)
    df = df.unionByName(df.withColumn("station_id", F.lit(None).cast("long")))
    filled = cleaning.forward_fill_pollutants(df, block_rows=16)
    got = {(r["station_id"], r["timestamp"]): r["pm2_5"] for r in filled.collect()}
    stamps = sorted(t for s, t in got if s is None)
    expected = [None] + [float(i) if i % 7 else float(i - 1) for i in range(1, 300)]
    assert len(got) == 600
    for station in {s for s, _ in got}:
        assert [got[station, t] for t in stamps] == expected


def test_fill_precedes_dedup(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 10.0, 1), (1, dt.datetime(2024, 1, 1), None, 2)]
    df = spark.createDataFrame(rows, "station_id long, timestamp timestamp, pm2_5 float, ingest_seq long")
    df = df.withColumns({c: F.lit(1.0).cast("float") for c in ["pm10", "no2", "o3", "so2", "co"]})
    out = cleaning.dedup_latest(cleaning.drop_incomplete_rows(cleaning.forward_fill_pollutants(df))).collect()
    assert len(out) == 1 and out[0]["pm2_5"] == 10.0


def test_clean_readings_matches_sql(spark, small):
    got = readings.clean_readings(spark, small).toPandas()
    assert_frames_match(got, duck(readings.CLEAN_READINGS_SQL, small), ["station_id", "timestamp"])


def test_clean_readings_ignores_input_order(spark, small):
    lines = readings.export(spark, small)
    a = cleaning.clean_readings(lines)
    b = cleaning.clean_readings(lines.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_readings_of_empty_input_is_empty(spark, small):
    assert cleaning.clean_readings(readings.export(spark, small).limit(0)).count() == 0
