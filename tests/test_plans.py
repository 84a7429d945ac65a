"""Physical-plan properties: native evaluation, partitioned windows, pushed-down scans."""

import pytest

from airtide.plans import monitoring, readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [readings.clean_readings, readings.naive_forecast_metrics, monitoring.alert_summary,
                                 monitoring.metrics_table, monitoring.pollutant_sub_index])
def test_jobs_stay_in_the_jvm(spark, small, job):
    plan = _plan(job(spark, small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_reading_windows_are_partitioned(spark, small):
    plan = _plan(readings.clean_readings(spark, small))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[station_id" in line for line in windows)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    from pyspark.sql import functions as F
    df = readings.export(spark, small).filter(F.col("station_id") == 99991).select("station_id", "ts_text")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,99991)]" in plan
    assert "ReadSchema: struct<station_id:bigint,ts_text:string>" in plan
