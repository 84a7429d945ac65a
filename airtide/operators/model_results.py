"""Training results, importance rankings and the model catalog: choosing, ranking and guarding models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.schemas import HORIZONS

# Weight of each horizon's squared error in the combined validation loss.
HORIZON_LOSS_WEIGHTS = {24: 1.0, 48: 1.2, 72: 1.5}
R2_DROP_LIMIT = 0.15
GROUP = ["run_id", "model", "n_features"]


def _complete_groups(runs: DataFrame, split: str) -> DataFrame:
    """Distinct result rows of one split, grouped by run, model and feature count (NULL its own group)."""
    return runs.filter(F.col("split") == split).distinct()


def weighted_horizon_loss(runs: DataFrame, weights: dict[int, float] | None = None) -> DataFrame:
    """Per validation group with one distinct RMSE per horizon: the weighted squared loss and the run's best."""
    weights = weights or HORIZON_LOSS_WEIGHTS
    rows = _complete_groups(runs, "validation").select(*GROUP, "horizon", "rmse").distinct()
    per = rows.groupBy(*GROUP).agg(
        *[F.count_distinct(F.when(F.col("horizon") == h, F.col("rmse"))).alias(f"_n{h}") for h in weights],
        *[F.max(F.when(F.col("horizon") == h, F.col("rmse"))).alias(f"_r{h}") for h in weights])
    complete = per.filter(" AND ".join(f"_n{h} = 1" for h in weights))
    loss = sum(F.lit(w) * F.col(f"_r{h}") * F.col(f"_r{h}") for h, w in weights.items())
    scored = complete.select(*GROUP, loss.alias("loss"))
    best = scored.groupBy("run_id").agg(
        F.min_by(F.struct("model", "n_features"),
                 F.struct("loss", "model", F.col("n_features").isNotNull().alias("_nn"), "n_features")).alias("_b"))
    return scored.join(best, "run_id").select(
        *GROUP, "loss",
        ((F.col("model") == F.col("_b.model")) & F.col("n_features").eqNullSafe(F.col("_b.n_features"))).alias("is_best"))


def select_winner(runs: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per run, the holdout group with the lowest mean RMSE over the three horizons."""
    rows = _complete_groups(runs, "holdout")
    per_h = rows.groupBy(*GROUP, "horizon").agg(
        (F.sum_distinct("rmse") / F.count_distinct("rmse")).alias("_rmse"))
    grouped = per_h.filter(F.col("horizon").isin(*horizons)).groupBy(*GROUP).agg(
        F.count_distinct(F.when(F.col("_rmse").isNotNull(), F.col("horizon"))).alias("_h"), F.avg("_rmse").alias("mean_rmse"))
    complete = grouped.filter(F.col("_h") == len(horizons))
    order = F.struct("mean_rmse", "model", F.col("n_features").isNotNull().alias("_nn"), "n_features")
    return complete.groupBy("run_id").agg(F.min_by(F.struct("model", "n_features", "mean_rmse"), order).alias("_w")) \
        .select("run_id", "_w.model", "_w.n_features", "_w.mean_rmse")


def leaderboard(runs: DataFrame) -> DataFrame:
    """Distinct holdout results ranked per horizon by R² (NULL last), then RMSE, model, features, run."""
    rows = _complete_groups(runs, "holdout")
    w = Window.partitionBy("horizon").orderBy(
        F.col("r2").desc_nulls_last(), F.col("rmse").asc(), F.col("model").asc(),
        F.col("n_features").asc_nulls_first(), F.col("run_id").asc(), F.col("mae").asc(), F.col("recorded_at").asc())
    return rows.withColumn("rank", F.row_number().over(w)).select(
        "horizon", "rank", "run_id", "model", "n_features", "rmse", "mae", "r2")


def top_features(rankings: DataFrame, top_n: int = 15) -> DataFrame:
    """Per horizon, the ``top_n`` features of the newest ranking by mean absolute attribution."""
    newest = rankings.groupBy("horizon").agg(
        F.max_by("run_id", F.struct("computed_at", "run_id")).alias("run_id"))
    run = rankings.join(newest, ["horizon", "run_id"], "left_semi").dropDuplicates(["horizon", "run_id", "feature"])
    w = Window.partitionBy("horizon").orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return (run.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
            .select("horizon", "rank", "feature", "mean_abs_shap"))


def champion_entries(catalog: DataFrame) -> DataFrame:
    """Catalog rows of the per-horizon champions (names ``aqi_champion_{h}h``), copies removed."""
    return catalog.filter(F.col("name").rlike(r"^aqi_champion_[0-9]+h$")).dropDuplicates(["name", "version"])


def best_model_version(catalog: DataFrame) -> DataFrame:
    """Per horizon, the champion version with the highest R² (NULL last), ties to the higher version."""
    champions = champion_entries(catalog)
    w = Window.partitionBy("horizon").orderBy(F.col("r2").desc_nulls_last(), F.col("version").desc())
    return (champions.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1)
            .select("horizon", "name", "version", "model_type", "rmse", "r2", "features"))


def regression_guard(catalog: DataFrame, limit: float = R2_DROP_LIMIT) -> DataFrame:
    """Per horizon, whether the newest champion's R² fell by more than ``limit`` from the previous version.

    ``publish`` is true only when no horizon failed; it is the same on every row.
    """
    champions = champion_entries(catalog)
    w = Window.partitionBy("horizon").orderBy(F.col("version").desc())
    ranked = champions.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= 2)
    per = ranked.groupBy("horizon").agg(
        F.max_by("version", F.when(F.col("_rk") == 1, F.lit(1))).alias("new_version"),
        F.max_by("r2", F.when(F.col("_rk") == 1, F.lit(1))).alias("new_r2"),
        F.max_by("r2", F.when(F.col("_rk") == 2, F.lit(1))).alias("previous_r2"))
    dropped = per.withColumn("drop", F.col("previous_r2") - F.col("new_r2")).withColumn(
        "failed", F.coalesce(F.col("drop") > F.lit(limit), F.lit(False)))
    any_failed = dropped.select(F.bool_or("failed")).scalar()
    return dropped.select("horizon", "new_version", "new_r2", "previous_r2", "drop", "failed",
                          (~F.coalesce(any_failed, F.lit(False))).alias("publish"))
