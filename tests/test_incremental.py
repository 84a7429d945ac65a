"""The incrementally kept feature table against one run over all fetches. The readings are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from airtide.schemas import AQ_VARIABLES, TABLE_SCHEMAS, WEATHER_VARIABLES

START = int(dt.datetime(2024, 3, 1, tzinfo=dt.UTC).timestamp())


def _fetches(spark, fetches):
    """Both feeds of ``(fetch_id, station, first hour, hours, pm2_5 missing)``; later fetches arrive later."""
    feeds = []
    for name, variables, shift in (("aq_payloads", AQ_VARIABLES, 0), ("weather_payloads", WEATHER_VARIABLES, 1000)):
        rows = []
        for fetch, station, first, hours, missing in fetches:
            begin = START + first * 3600
            row = {"fetch_id": fetch + shift, "station_id": station, "window_start": begin,
                   "fetched_at": dt.datetime(2024, 6, 1) + dt.timedelta(hours=fetch),
                   "window_end": begin + hours * 3600, "step_seconds": 3600}
            for i, v in enumerate(variables):
                row[v] = [None if missing and v == "pm2_5" else float((h * (i + 3) + fetch) % 50)
                          for h in range(first, first + hours)]
            rows.append(row)
        schema = TABLE_SCHEMAS[name]
        feeds.append(spark.createDataFrame([[r[f] for f in schema.fieldNames()] for r in rows], schema))
    return feeds


def test_averages_by_time(spark):
    from airtide.operators.air_quality import pollutant_averages
    hours = [h for h in range(0, 200) if h not in (60, 61, 62)]
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), float(h) if h % 5 else None) for h in hours]
    readings = spark.createDataFrame(rows, "station_id long, timestamp timestamp, pm2_5 float").withColumns(
        {p: F.col("pm2_5") for p in ("pm10", "o3", "co", "no2", "so2")})
    start = dt.datetime(2024, 1, 1)
    found = {int((r["timestamp"] - start).total_seconds() // 3600): r for r in pollutant_averages(readings).collect()}
    assert sorted(found) == hours
    for h in hours:
        for column, period in (("pm2_5_24h", 24), ("o3_8h", 8)):
            values = [x for x in hours if h - period < x <= h and x % 5]
            expected = sum(values) / len(values) if values else None
            assert found[h][column] == (expected if expected is None else pytest.approx(expected))
        assert found[h]["no2_1h"] == (h if h % 5 else None)
