"""Statistics, selections and model fits with values worked out by hand."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from airtide.operators.cleaning import new_rows, recent_history
from airtide.operators.model_results import select_winner
from airtide.operators.profiling import correlation_matrix, histogram
from airtide.operators.quantiles import column_percentiles
from airtide.session import work_path
from airtide.sources.csv_export import read_csv, write_csv

DAY = dt.datetime(2024, 5, 1)


def test_histogram_counts_edges_constants_and_missing_columns(spark):
    rows = spark.createDataFrame([(0.0, 7.0, None), (1.0, 7.0, None), (2.0, None, None), (4.0, 7.0, None)],
                                 "a double, b double, c double")
    found = {(r["column"], r["bin"]): (r["bin_lo"], r["bin_hi"], r["count"])
             for r in histogram(rows, ["a", "b", "c"], bins=4).collect()}
    assert [found["a", b] for b in (1, 2, 3, 4)] == [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1)]
    assert [found["b", b][2] for b in (1, 2, 3, 4)] == [3, 0, 0, 0]
    assert not [k for k in found if k[0] == "c"]


def test_correlations_of_all_pairs_are_few_aggregates(spark):
    rows = spark.createDataFrame([(float(i), float(i * i), 7.1 if i % 2 else None, 3.0 + i % 2) for i in range(9)],
                                 "a double, b double, c double, d double")
    matrix = correlation_matrix(rows, ["a", "b", "c", "d"])
    assert "regr_" not in matrix._jdf.queryExecution().optimizedPlan().toString()
    found = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in matrix.collect()}
    assert len(found) == 16 and found["a", "a"] == (9, 1.0) and found["a", "b"] == found["b", "a"]
    # c is constant, and so is d where c is known.
    assert found["c", "a"] == found["d", "c"] == (4, None)


def test_correlations_use_complete_pairs(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 4.0, 1.0), (2.0, 4.0, 3.0, 1.0), (3.0, None, 2.0, 1.0), (4.0, 8.0, 9.0, 1.0)],
                                 "a double, b double, c double, d double")
    found = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in correlation_matrix(rows, ["a", "b", "c", "d"]).collect()}
    assert len(found) == 16 and found["a", "a"] == (4, 1.0)
    assert found["a", "b"][0] == 3 and found["a", "b"][1] == pytest.approx(1.0)
    assert found["c", "a"] == found["a", "c"]
    assert found["a", "c"][1] == pytest.approx(np.corrcoef([1, 2, 3, 4], [4, 3, 2, 9])[0, 1])
    assert found["a", "d"] == (4, None) and found["d", "d"] == (4, None)


def test_new_and_recent_rows(spark):
    at = lambda *hours: spark.createDataFrame([(s, DAY + dt.timedelta(hours=h)) for s, h in hours],
                                              "station_id long, timestamp timestamp")
    fresh = new_rows(at((1, 0), (1, 1), (2, 0)), at((1, 0), (1, 0), (2, 5)))
    assert sorted((r[0], r[1].hour) for r in fresh.select("station_id", "timestamp").collect()) == [(1, 1), (2, 0)]
    recent = recent_history(at((1, 0), (1, 1), (1, 2), (1, 9)), DAY + dt.timedelta(hours=4), hours=3)
    assert sorted(r["timestamp"].hour for r in recent.collect()) == [1, 2, 9]


def test_csv_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, 'made, "up"', 0.1, DAY.replace(microsecond=123456)), (2, None, None, None), (3, "x", 1e-30, DAY)],
        "id long, name string, value float, at timestamp")
    path = work_path(spark, "csv")
    write_csv(rows, path)
    assert sorted(read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_percentiles_of_columns_are_exact(spark, accuracy):
    rng = np.random.default_rng(6)
    frame = pd.DataFrame({"a": rng.normal(size=3001), "b": rng.integers(0, 3, 3001).astype(float), "c": np.nan, "d": 7.0})
    frame.loc[::7, "a"] = np.nan
    frame.loc[1:, "d"] = np.nan
    rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "a double, b double, c double, d double")
    shares = [0.0, 0.25, 0.5, 0.999, 1.0]
    got = column_percentiles(rows, list("abcd"), shares, accuracy)
    for c in "abd":
        values = frame[c].dropna()
        assert got[c][0] == len(values) and got[c][1] == pytest.approx(list(np.quantile(values, shares)))
    assert got["c"] == (0, [None] * 5)


def test_a_model_without_every_error_never_wins(spark):
    runs = [(1, "a", 15, h, "holdout", rmse) for h, rmse in ((24, 1.0), (48, 1.0), (72, None))]
    runs += [(1, "b", None, h, "holdout", 9.0 + h) for h in (24, 48, 72)] + [(2, "a", 15, 24, "holdout", 1.0)]
    table = spark.createDataFrame(runs, "run_id long, model string, n_features int, horizon int, split string, rmse double")
    table = table.withColumns({"mae": F.lit(None).cast("double"), "r2": F.lit(None).cast("double"), "recorded_at": F.lit(DAY)})
    assert [tuple(r) for r in select_winner(table).collect()] == [(1, "b", None, 57.0)]
