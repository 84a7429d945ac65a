"""Model jobs: training statistics, ridge and tree forecasts, penalty search, champions and serving.

Training rows are the labelled feature rows of every station, split per
station in time order (first 80% train).  Models are fitted on all stations
pooled, one per horizon; only model-sized results (medians, moments,
coefficients, feature lists) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.functions.metrics import regression_metrics
from airtide.ml import boosting, explain, preprocessing, ridge, trees
from airtide.ml.search import side_by_side
from airtide.operators import cleaning, model_results, splits
from airtide.plans.readings import feature_rows
from airtide.schemas import FEATURE_COLUMNS, HORIZONS
from airtide.sources.tables import read_table

TRAIN_FRACTION = 0.8
TOP_N = 15
PREDICTION_COLUMNS = ["station_id", "timestamp", "horizon", "split", "prediction", "actual"]


def labelled_split(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled rows of the stored feature rows, with their chronological ``split``."""
    return splits.with_chronological_split(cleaning.labelled_rows(feature_rows(spark, data_dir)), fraction)


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def horizon_features(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> dict[int, list[str]]:
    """The newest stored top-``top_n`` feature list per horizon (small: one name per rank)."""
    ranked = model_results.top_features(read_table(spark, data_dir, "shap_rankings"), top_n).collect()
    out: dict[int, list[str]] = {}
    for r in sorted(ranked, key=lambda r: (r["horizon"], r["rank"])):
        out.setdefault(r["horizon"], []).append(r["feature"])
    return out


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each of the 34 features over the training rows."""
    return preprocessing.feature_medians(train_rows(labelled_split(spark, data_dir)), FEATURE_COLUMNS)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based training medians, within 1% rank error, for very large tables."""
    return preprocessing.feature_medians(train_rows(labelled_split(spark, data_dir)), FEATURE_COLUMNS,
                                         approximate=True)


def _imputed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    rows = labelled_split(spark, data_dir)
    medians = preprocessing.collect_medians(preprocessing.feature_medians(train_rows(rows), FEATURE_COLUMNS))
    return preprocessing.median_impute(rows, medians, FEATURE_COLUMNS), medians


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout rows with missing features filled by the training medians."""
    imputed, _ = _imputed(spark, data_dir)
    return imputed.select("station_id", "timestamp", "split", *FEATURE_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows standardised with the training mean and population deviation."""
    imputed, _ = _imputed(spark, data_dir)
    stats = preprocessing.scaling_stats(train_rows(imputed), FEATURE_COLUMNS)
    return preprocessing.standard_scale(imputed, stats, FEATURE_COLUMNS).select(
        "station_id", "timestamp", "split", *FEATURE_COLUMNS)


def design(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> tuple[DataFrame, dict[int, list[str]], dict[str, float | None]]:
    """Labelled rows with the features of every horizon imputed, these features, and their medians."""
    rows = labelled_split(spark, data_dir)
    chosen = horizon_features(spark, data_dir, top_n)
    needed = sorted({f for fs in chosen.values() for f in fs})
    medians = preprocessing.collect_medians(preprocessing.feature_medians(train_rows(rows), needed))
    return preprocessing.median_impute(rows, medians, needed), chosen, medians


def _predictions(rows: DataFrame, h: int, prediction) -> DataFrame:
    return rows.select("station_id", "timestamp", F.lit(h).alias("horizon"), "split",
                       prediction.cast("double").alias("prediction"),
                       F.col(f"target_aqi_{h}h").cast("double").alias("actual"))


def ridge_forecast(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Per horizon, ridge on the top features fitted on pooled training rows; every labelled row predicted."""
    rows, chosen, _ = design(spark, data_dir)
    train = train_rows(rows)
    moments = side_by_side(lambda h: ridge.collect_moments(train, chosen[h], f"target_aqi_{h}h")[()], HORIZONS)
    parts = [_predictions(rows, h, ridge.fit_ridge(m, alpha).prediction(chosen[h])) for h, m in zip(HORIZONS, moments, strict=True)]
    return reduce(DataFrame.unionByName, parts)


def grid_search_ridge(spark: SparkSession, data_dir: str, alphas: Sequence[float] = ridge.ALPHA_GRID,
                      k: int = 5) -> DataFrame:
    """Per horizon and penalty, mean walk-forward RMSE over the training rows; the lowest is chosen."""
    rows, chosen, _ = design(spark, data_dir)
    folded = splits.walk_forward_folds(train_rows(rows), k, keep_columns=True)
    results = []
    for h in HORIZONS:
        moments = ridge.collect_moments(folded, chosen[h], f"target_aqi_{h}h", ["fold", "role"])
        scores = ridge.walk_forward_scores(moments, alphas)
        best = ridge.best_penalty(scores)
        results += [(h, a, s, a == best) for a, s in scores]
    schema = "horizon int, alpha double, mean_rmse double, chosen boolean"
    return spark.createDataFrame(results, schema)


def fit_per_horizon(fit: Callable, train: DataFrame, chosen: dict[int, list[str]], **settings) -> dict:
    """One model per horizon; the fits are submitted from threads so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=max(len(chosen), 1)) as pool:
        futures = {h: pool.submit(fit, train, feats, f"target_aqi_{h}h", **settings) for h, feats in chosen.items()}
        return {h: f.result() for h, f in futures.items()}


def _tree_forecast(spark: SparkSession, data_dir: str, fit: Callable, **settings) -> DataFrame:
    rows, chosen, _ = design(spark, data_dir)
    models = fit_per_horizon(fit, train_rows(rows), chosen, **settings)
    out = None
    for h in HORIZONS:
        part = _predictions(trees.predict(models[h], rows), h, F.col("prediction"))
        out = part if out is None else out.unionByName(part)
    return out


def forest_forecast(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per horizon, a 200-tree depth-12 random forest on pooled training rows; every labelled row predicted."""
    return _tree_forecast(spark, data_dir, trees.fit_forest, **settings)


def fit_boosted(train: DataFrame, chosen: dict[int, list[str]], **settings) -> dict[int, boosting.Boosted]:
    """Gradient-boosted trees with the champion settings for every horizon of ``chosen``, fitted together."""
    s = {**trees.BOOSTED_SETTINGS, **settings}
    fits = boosting.fit(train, [boosting.Target(features, f"target_aqi_{h}h") for h, features in chosen.items()],
                        s["maxIter"], s["maxDepth"], s["stepSize"], s["minInstancesPerNode"], s["subsamplingRate"])
    return dict(zip(chosen, fits, strict=True))


def boosted_forecast(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per horizon, gradient-boosted trees with the champion settings; every labelled row predicted."""
    rows, chosen, _ = design(spark, data_dir)
    models = fit_boosted(train_rows(rows), chosen, **settings)
    predicted = rows.withColumn("_predicted", boosting.predictions([(chosen[h], models[h]) for h in HORIZONS]))
    each = [F.struct(F.lit(h).alias("horizon"), "split", F.col("_predicted")[i].alias("prediction"),
                     F.col(f"target_aqi_{h}h").cast("double").alias("actual")) for i, h in enumerate(HORIZONS)]
    return predicted.select("station_id", "timestamp", F.inline(F.array(*each)))


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and R² per horizon on the holdout rows."""
    m = regression_metrics(F.col("prediction"), F.col("actual"))
    return predictions.filter(F.col("split") == "holdout").groupBy("horizon").agg(*[v.alias(k) for k, v in m.items()])


def shap_importance(spark: SparkSession, data_dir: str, **boosted_settings) -> DataFrame:
    """Per horizon, features ranked by mean absolute TreeSHAP attribution of the boosted model.

    The model uses all 34 features and is fitted on the pooled training rows;
    attributions are taken over those training rows, so the ranking never
    looks at the holdout it will later be scored on.
    """
    rows, _ = _imputed(spark, data_dir)
    train = train_rows(rows)
    models = fit_boosted(train, {h: FEATURE_COLUMNS for h in HORIZONS}, **boosted_settings)
    out = None
    for h in HORIZONS:
        ranked = explain.mean_abs_attribution(train, explain.trees_of(models[h]), FEATURE_COLUMNS)
        part = ranked.select(F.lit(h).alias("horizon"), "rank", "feature", "mean_abs_shap")
        out = part if out is None else out.unionByName(part)
    return out
