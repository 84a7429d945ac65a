"""Evaluating forecasts: persistence baseline and per-group error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.metrics import regression_metrics
from airtide.operators.splits import with_chronological_split
from airtide.schemas import HORIZONS, SERIES_KEY


def horizons_long(rows: DataFrame, keep: Sequence[str], prediction_of=None, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per input row and horizon, with ``horizon``, ``prediction`` and ``actual``.

    ``prediction_of(h)`` gives the prediction column for horizon ``h``; by
    default the current index (persistence).
    """
    prediction_of = prediction_of or (lambda h: F.col("aqi"))
    entries = [F.struct(F.lit(h).alias("horizon"), prediction_of(h).cast("double").alias("prediction"),
                        F.col(f"target_aqi_{h}h").cast("double").alias("actual")) for h in horizons]
    return rows.select(*keep, F.explode(F.array(*entries)).alias("_h")).select(*keep, "_h.*")


def naive_forecast_metrics(labelled: DataFrame, fraction: float = 0.8, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per station and horizon, error of 'the index stays as it is now' on the chronological holdout."""
    keys = list(keys)
    holdout = with_chronological_split(labelled, fraction, keys=keys).filter(F.col("split") == "holdout")
    pairs = horizons_long(holdout, keys)
    metrics = regression_metrics(F.col("prediction"), F.col("actual"))
    return (pairs.groupBy(*keys, "horizon").agg(*[v.alias(k) for k, v in metrics.items()])
            .select(*keys, F.col("horizon").cast("int"), "n", "rmse", "mae", "r2"))
