"""The monthly retraining replay against a plain fit per month."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from airtide.operators.quantiles import medians_before

CHOSEN = {24: ["aqi", "month", "temperature_2m", "aqi_lag_24h"], 48: ["pm2_5", "rolling_30day_std"], 72: ["aqi_lag_72h"]}


def solve(x: np.ndarray, y: np.ndarray, alpha: float):
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = (x - mean) / scale
    b = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return lambda new: y.mean() + (new - mean) / scale @ b


def rmse(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(np.mean((a - b) ** 2)))


def test_medians_before_each_cut(spark):
    values = [("a", 1, 5.0), ("a", 1, 1.0), ("a", 2, 100.0), ("a", 3, 7.0), ("a", 2, None), ("b", 3, 4.0)]
    found = medians_before(spark.createDataFrame(values, "g string, p int, v double"), ["g"], "p", "v",
                           F.array(*map(F.lit, (1, 2, 3, 4))), buckets=4)
    assert {(r["g"], r["cut"]): r["median"] for r in found.collect()} == {
        ("a", 2): 3.0, ("a", 3): 5.0, ("a", 4): 6.0, ("b", 4): 4.0}
