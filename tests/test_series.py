"""Windows and positions over series that are cut into blocks."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtide.operators import cleaning, series
from airtide.plans import readings

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def uneven(spark):
    """Days of 1 to 40 rows; series 1 is long, series 2 short, and one has no name."""
    rows = [(key, START + dt.timedelta(days=day, minutes=i), float(day * 100 + i))
            for key, days in ((1, 30), (2, 2), (None, 12)) for day in range(days) for i in range(1 + day * 17 % 40)]
    return spark.createDataFrame(rows, "station_id long, timestamp timestamp, v double")


def test_blocks_of_days_equal_whole_series(uneven):
    def compute(frame, spec):
        return frame.withColumns({"back": F.lag("v", 25).over(spec), "ahead": F.lead("v", 28).over(spec),
                                  "total": F.sum("v").over(spec.rowsBetween(-30, 0))})

    blocked = series.row_windows(uneven, ["station_id"], ["timestamp"], compute, before=30, after=28, block_rows=30)
    plain = compute(uneven, Window.partitionBy("station_id").orderBy("timestamp"))
    order = lambda df: sorted(map(tuple, df.select(*plain.columns).collect()), key=str)
    assert order(blocked) == order(plain)


def test_positions_and_counts_of_blocks_equal_whole_series(uneven):
    whole = Window.partitionBy("station_id")
    got = series.add_positions(uneven, ["station_id"], ["timestamp"], count_col="n", block_rows=30)
    plain = uneven.withColumns({"_pos": F.row_number().over(whole.orderBy("timestamp")) - 1, "n": F.count("*").over(whole)})
    assert sorted(map(tuple, got.select(*plain.columns).collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_cleaning_moves_each_reading_once(spark, small):
    plan = cleaning.clean_readings(readings.export(spark, small))._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # The other two move only counts per day.
    assert len(moves) == 3 and sum("_blk" in line for line in moves) == 1


def test_long_series_are_cut_without_settings(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("station_id"), F.timestamp_seconds(F.col("id") * 60).alias("timestamp"))
    days = series.long_series_days(rows, ["station_id"], "timestamp", series.block_rows_setting(rows))
    assert days.select("_start").distinct().count() == 2
