"""Jobs over the training logs: recorded results, importance rankings and the model catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtide.operators import model_results
from airtide.sources.tables import read_table


def weighted_horizon_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon-weighted validation loss per run group, with each run's best group."""
    return model_results.weighted_horizon_loss(read_table(spark, data_dir, "model_runs"))


def select_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the model with the lowest mean holdout RMSE across horizons."""
    return model_results.select_winner(read_table(spark, data_dir, "model_runs"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout results ranked per horizon by R²."""
    return model_results.leaderboard(read_table(spark, data_dir, "model_runs"))


def top_features(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """The most important features per horizon from the newest stored ranking."""
    return model_results.top_features(read_table(spark, data_dir, "shap_rankings"), top_n)


def best_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the registered champion version with the best R²."""
    return model_results.best_model_version(read_table(spark, data_dir, "model_catalog"))


def regression_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the newest champions may be published (no R² drop above 0.15)."""
    return model_results.regression_guard(read_table(spark, data_dir, "model_catalog"))


# DuckDB statement of leaderboard.
LEADERBOARD_SQL = """
SELECT horizon, row_number() OVER (PARTITION BY horizon ORDER BY r2 DESC NULLS LAST, rmse, model,
    n_features NULLS FIRST, run_id, mae, recorded_at) AS rank, run_id, model, n_features, rmse, mae, r2
FROM (SELECT DISTINCT * FROM model_runs WHERE split = 'holdout')"""

# DuckDB statement of top_features.
TOP_FEATURES_SQL = """
WITH newest AS (
  SELECT horizon, arg_max(run_id, (computed_at, run_id)) AS run_id FROM shap_rankings GROUP BY horizon
), run AS (
  SELECT DISTINCT s.horizon, s.feature, s.mean_abs_shap FROM shap_rankings s JOIN newest USING (horizon, run_id)
)
SELECT * FROM (
  SELECT horizon, row_number() OVER (PARTITION BY horizon ORDER BY mean_abs_shap DESC, feature) AS rank, feature,
    mean_abs_shap FROM run
) WHERE rank <= 15"""

# DuckDB statement of best_model_version.
BEST_MODEL_VERSION_SQL = """
SELECT horizon, name, version, model_type, rmse, r2, features FROM (
  SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY r2 DESC NULLS LAST, version DESC) AS rk
  FROM (SELECT DISTINCT ON (name, version) * FROM model_catalog
        WHERE regexp_matches(name, '^aqi_champion_[0-9]+h$'))
) WHERE rk = 1"""

# DuckDB statement of select_winner.
SELECT_WINNER_SQL = """
WITH rows AS (SELECT DISTINCT * FROM model_runs WHERE split = 'holdout'),
per_h AS (
  SELECT run_id, model, n_features, horizon, avg(DISTINCT rmse) AS rmse FROM rows
  WHERE horizon IN (24, 48, 72) GROUP BY ALL
), grouped AS (
  SELECT run_id, model, n_features, avg(rmse) AS mean_rmse FROM per_h GROUP BY ALL HAVING count(*) = 3
)
SELECT run_id, model, n_features, mean_rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_rmse, model, n_features NULLS FIRST) AS rk
  FROM grouped
) WHERE rk = 1"""

# DuckDB statement of weighted_horizon_loss.
WEIGHTED_HORIZON_LOSS_SQL = """
WITH rows AS (SELECT DISTINCT run_id, model, n_features, horizon, rmse FROM model_runs WHERE split = 'validation'),
groups AS (
  SELECT run_id, model, n_features,
    count(DISTINCT rmse) FILTER (WHERE horizon = 24) AS n24, count(DISTINCT rmse) FILTER (WHERE horizon = 48) AS n48,
    count(DISTINCT rmse) FILTER (WHERE horizon = 72) AS n72,
    max(rmse) FILTER (WHERE horizon = 24) AS r24, max(rmse) FILTER (WHERE horizon = 48) AS r48,
    max(rmse) FILTER (WHERE horizon = 72) AS r72
  FROM rows GROUP BY ALL
), scored AS (
  SELECT run_id, model, n_features, 1.0 * r24 * r24 + 1.2 * r48 * r48 + 1.5 * r72 * r72 AS loss FROM groups
  WHERE n24 = 1 AND n48 = 1 AND n72 = 1
)
SELECT run_id, model, n_features, loss,
  row_number() OVER (PARTITION BY run_id ORDER BY loss, model, n_features NULLS FIRST) = 1 AS is_best
FROM scored"""

# DuckDB statement of regression_guard.
REGRESSION_GUARD_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY version DESC) AS rk
  FROM (SELECT DISTINCT ON (name, version) * FROM model_catalog
        WHERE regexp_matches(name, '^aqi_champion_[0-9]+h$'))
), per AS (
  SELECT horizon, max(version) FILTER (WHERE rk = 1) AS new_version, max(r2) FILTER (WHERE rk = 1) AS new_r2,
    max(r2) FILTER (WHERE rk = 2) AS previous_r2
  FROM c WHERE rk <= 2 GROUP BY horizon
), g AS (SELECT *, previous_r2 - new_r2 AS "drop", coalesce(previous_r2 - new_r2 > 0.15, false) AS failed FROM per)
SELECT *, NOT bool_or(failed) OVER () AS publish FROM g"""
