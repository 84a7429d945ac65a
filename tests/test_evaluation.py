import datetime as dt

from pyspark.sql import functions as F
from airtide.operators import model_results, splits


def _rows(spark, n, station=1):
    return spark.createDataFrame([(station, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(n)],
                                 "station_id long, timestamp timestamp")


def test_chronological_split_counts(spark):
    got = splits.chronological_split(_rows(spark, 18192)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 14553, "holdout": 3639}


def test_rows_are_split_where_they_are(spark):
    rows = _rows(spark, 50).withColumn("reading", F.rand(1))
    for parts in (splits.with_chronological_split(rows), splits.walk_forward_folds(rows, 5, keep_columns=True)):
        assert "hashpartitioning" not in parts._jdf.queryExecution().executedPlan().toString()


def test_splits_count_rows_of_repeated_times_and_unnamed_stations(spark):
    hours = [0, 1, 2, 2, 2, 2, 3, 30, 30, 31]
    rows = spark.createDataFrame([(s, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), i) for s in (1, None)
                                  for i, h in enumerate(hours)], "station_id long, timestamp timestamp, i int")
    for fraction, gap in ((0.4, 0), (0.8, 0), (0.3, 2), (1.0, 0), (0.0, 0)):
        cut = int(10 * fraction)
        got = splits.with_chronological_split(rows, fraction, gap).collect()
        for station in (1, None):
            own = [(r["split"], r["timestamp"].hour + 24 * (r["timestamp"].day - 1)) for r in got if r["station_id"] == station]
            assert sorted(h for part, h in own if part == "train") == hours[:cut]
            assert sorted(h for part, h in own if part == "holdout") == hours[cut + gap:]
    folds = splits.walk_forward_folds(rows, 3).groupBy("station_id", "fold", "role").count().collect()
    assert sorted((r["fold"], r["role"], r["count"]) for r in folds if r["station_id"] is None) == [
        (0, "test", 2), (0, "train", 4), (1, "test", 2), (1, "train", 6), (2, "test", 2), (2, "train", 8)]


def test_three_way_split_counts(spark):
    got = splits.three_way_split(_rows(spark, 100)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 76, "validation": 9, "holdout": 15}


def test_walk_forward_fold_starts(spark):
    folds = splits.walk_forward_folds(_rows(spark, 20), 5, keep_columns=True)
    first_hour = dt.datetime(2024, 1, 1)
    tests = folds.filter("role = 'test'").groupBy("fold").agg(F.min("timestamp").alias("t"), F.count("*").alias("n"))
    got = sorted((r["fold"], int((r["t"] - first_hour).total_seconds() // 3600), r["n"]) for r in tests.collect())
    assert got == [(0, 5, 3), (1, 8, 3), (2, 11, 3), (3, 14, 3), (4, 17, 3)]
    train = folds.filter("role = 'train'").groupBy("fold").count().collect()
    assert sorted((r["fold"], r["count"]) for r in train) == [(0, 5), (1, 8), (2, 11), (3, 14), (4, 17)]


def _catalog(spark, r2_pairs):
    rows = []
    for h, (old, new) in r2_pairs.items():
        for version, r2 in ((1, old), (2, new)):
            if r2 == "absent":
                continue
            rows.append((f"aqi_champion_{h}h", version, h, "ridge", 1.0, 1.0, r2, 10, 2, ["aqi"], None,
                         dt.datetime(2024, 1, version)))
    schema = ("name string, version int, horizon int, model_type string, rmse double, mae double, r2 double, "
              "n_train long, n_holdout long, features array<string>, "
              "medians array<struct<feature:string,median:double>>, registered_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_regression_guard(spark):
    got = {r["horizon"]: r for r in model_results.regression_guard(
        _catalog(spark, {24: (0.5, 0.3), 48: (0.5, 0.4)})).collect()}
    assert got[24]["failed"] and not got[48]["failed"]
    assert not got[24]["publish"] and not got[48]["publish"]
    passing = model_results.regression_guard(_catalog(spark, {48: (0.5, 0.4), 72: (0.4, "absent")})).collect()
    assert all(r["publish"] for r in passing)


def test_best_version_prefers_r2_not_recency(spark):
    got = model_results.best_model_version(_catalog(spark, {24: (0.5, 0.3)})).first()
    assert got["version"] == 1


def test_kth_smallest_matches_sorting(spark):
    import random

    from airtide.operators.quantiles import kth_smallest
    rng = random.Random(5)
    rows = [(g, float(rng.choice([rng.random(), 0.5, 0.25]))) for g in (1, 2) for _ in range(3000)]
    rows += [(3, 1.0)]
    df = spark.createDataFrame(rows + [(1, None)], "g int, v double")
    ks = spark.createDataFrame([(1, 1), (2, 2400), (3, 2)], "g int, k long")
    got = {r["g"]: r["value"] for r in kth_smallest(df, ["g"], "v", ks, buckets=16).collect()}
    for g, k in ((1, 1), (2, 2400)):
        assert got[g] == sorted(v for gg, v in rows if gg == g)[k - 1]
    assert got[3] is None


def test_percentiles_interpolate(spark):
    from airtide.operators.quantiles import median_of, percentiles
    groups = {"even": [10.0, 1.0, 3.0, 2.0], "odd": [5.0, 1.0, 1.0], "one": [7.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {(r["g"], r["share"]): (r["n"], r["percentile"]) for r in percentiles(df, ["g"], "v", [0.25, 0.5]).collect()}
    assert got == {("even", 0.25): (4, 1.75), ("even", 0.5): (4, 2.5), ("odd", 0.25): (3, 1.0), ("odd", 0.5): (3, 1.0),
                   ("one", 0.25): (1, 7.0), ("one", 0.5): (1, 7.0)}
    assert df.select(median_of(df, F.col("v"))).first()[0] == 2.5
    assert df.select(median_of(df.where("false"), F.col("v"))).first()[0] is None
