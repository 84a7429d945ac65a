"""Profiling readings and features: column summaries, histograms, correlations, data quality.

Summaries are single aggregations over the table (partial aggregation on
every task, one small merge), reshaped to long form afterwards, so the data
is scanned once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions.timeparse import parse_utc_text
from airtide.operators.quantiles import column_percentiles
from airtide.schemas import MEASUREMENTS, POLLUTANTS
from airtide.sources.staging import stage

HISTOGRAM_BINS = 30
LATE_EXPORT_HOURS = 24


def profile_columns(rows: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per column: count, nulls, mean, sample std, min, interpolated quartiles, max; plus row count and span.

    Columns without values have NULL quartiles.
    """
    rows = stage(rows.select("timestamp", *columns), "profiled-rows")
    aggs = [F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")]
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.count(v).alias("count"), F.count_if(v.isNull()).alias("nulls"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
            F.max(v).alias("max")).alias(c))
    quartiles = column_percentiles(rows, columns, [0.25, 0.5, 0.75])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("s"), *[
        F.lit(q).cast("double").alias(name) for name, q in zip(("q25", "q50", "q75"), quartiles[c][1], strict=True)])
        for c in columns])
    return rows.agg(*aggs).select("_rows", "_first", "_last", F.explode(entries).alias("e")).select(
        F.col("e.column").alias("column"), F.col("e.s.count").alias("count"), F.col("e.s.nulls").alias("nulls"),
        F.col("e.s.mean").alias("mean"), F.col("e.s.std").alias("std"), F.col("e.s.min").alias("min"),
        "e.q25", "e.q50", "e.q75", F.col("e.s.max").alias("max"), F.col("_rows").alias("rows"),
        F.col("_first").alias("first_ts"), F.col("_last").alias("last_ts"))


def _long(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    return rows.select(F.explode(entries).alias("e")).select("e.column", "e.value")


def histogram(rows: DataFrame, columns: Sequence[str] = MEASUREMENTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per column in ``bins`` equal-width bins between its min and max; empty bins give 0.

    Bin b holds ``[lo + (b-1) w, lo + b w)``, the last bin also holds the
    maximum, and a constant column puts every value in bin 1.  The per-column
    bounds are one small aggregate, broadcast to the unpivoted values, which
    are partially counted before the shuffle.
    """
    bounds = rows.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                 F.max(F.col(c).cast("double")).alias("hi")).alias(c) for c in columns])
    bounds = bounds.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c + ".lo").alias("lo"),
                                                        F.col(c + ".hi").alias("hi")) for c in columns])).alias("b"))
    bounds = bounds.select("b.*").filter(F.col("lo").isNotNull()).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    values = _long(rows, columns).filter(F.col("value").isNotNull())
    scaled = values.join(F.broadcast(bounds), "column")
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1
    edge_lo = F.col("lo") + (F.col("_b") - 1) * F.col("width")
    edge_hi = F.col("lo") + F.col("_b") * F.col("width")
    binned = (scaled.withColumn("_b", F.when(F.col("width") == 0, F.lit(1)).otherwise(guess))
              .withColumn("_b", F.when((F.col("width") > 0) & (F.col("value") < edge_lo), F.col("_b") - 1)
                          .when((F.col("width") > 0) & (F.col("value") >= edge_hi), F.col("_b") + 1)
                          .otherwise(F.col("_b")))
              .withColumn("bin", F.least(F.greatest(F.col("_b"), F.lit(1)), F.lit(bins))))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _pearson(x: str, y: str):
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sxy, sxx, syy = F.regr_sxy(ys, xs), F.regr_sxx(ys, xs), F.regr_syy(ys, xs)
    return F.struct(F.regr_count(ys, xs).alias("n"),
                    F.try_divide(sxy, F.sqrt(sxx * syy)).alias("r"), sxx.alias("sxx"))


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    Each task adds up products of all columns at once, as matrix products over
    Arrow batches, so that more pairs hardly cost more.  Values are taken from
    their column's mean, for stability.  A column that is constant where the other
    is known gives NULL; mirrored pairs share one value and the diagonal is
    exactly 1 where defined.  The input is read twice, so pass a stored table.
    """
    columns = list(columns)
    numbers = rows.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    centre = np.array([m or 0.0 for m in numbers.agg(*[F.avg(c) for c in numbers.columns]).first()])
    first, second = np.triu_indices(len(columns))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, square, product = (np.zeros((len(centre), len(centre))) for _ in range(4))
        low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
        for batch in (b for b in batches if b.num_rows):
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.where(known, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centre, 0.0)
            there = known.astype(float)
            n += there.T @ there
            total += x.T @ there
            square += (x * x).T @ there
            product += x.T @ x
            for j in range(len(centre)):
                both = known & known[:, [j]]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0))
        sums = {"a": (first, second), "b": (second, first)}
        yield pa.RecordBatch.from_pydict({
            "a": first, "b": second, "n": n[first, second].astype(int), "xy": product[first, second],
            **{f"{kind}_{side}": of[at] for side, at in sums.items()
               for kind, of in (("sum", total), ("square", square), ("low", low), ("high", high))}})

    kinds = {f"{kind}_{side}": add for side in "ab" for kind, add in (("sum", F.sum), ("square", F.sum), ("low", F.min), ("high", F.max))}
    schema = "a long, b long, n long, xy double, " + ", ".join(f"{k} double" for k in kinds)
    totals = numbers.mapInArrow(added, schema).groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("xy").alias("xy"), *[add(k).alias(k) for k, add in kinds.items()])
    pairs = rows.sparkSession.createDataFrame([(int(i), int(j)) for i, j in zip(first, second, strict=True)], "a long, b long")
    spread = [F.greatest(F.col(f"square_{s}") - F.try_divide(F.col(f"sum_{s}") * F.col(f"sum_{s}"), "n"), F.lit(0.0)) for s in "ab"]
    r = F.try_divide(F.col("xy") - F.try_divide(F.col("sum_a") * F.col("sum_b"), "n"), F.sqrt(spread[0] * spread[1]))
    varied = (F.col("n") >= 2) & (F.col("high_a") > F.col("low_a")) & (F.col("high_b") > F.col("low_b"))
    name = F.array(*[F.lit(c) for c in columns])
    sides = [F.struct(name[F.col(i)].alias("col_a"), name[F.col(j)].alias("col_b")) for i, j in (("a", "b"), ("b", "a"))]
    return pairs.join(totals, ["a", "b"], "left").select(
        F.inline(F.array_distinct(F.array(*sides))), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(varied, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(r)).alias("r"))


def target_correlation_ranking(rows: DataFrame, features: Sequence[str], target: str = "target_aqi_24h") -> DataFrame:
    """Rank features by signed Pearson correlation with ``target``: largest first, NULL last, then by name."""
    summary = rows.agg(*[_pearson(f, target).alias(f) for f in features])
    entries = [F.struct(F.lit(f).alias("feature"),
                        F.when(F.col(f"`{f}`")["n"] >= 2, F.col(f"`{f}`")["r"]).alias("r")) for f in features]
    ranked = summary.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def station_data_quality(export: DataFrame, late_hours: int = LATE_EXPORT_HOURS) -> DataFrame:
    """Per station, a quality report of exported lines.

    Lines, unparseable times, exact repeats, revised hours, late lines,
    negative pollutants, missing fine particulates, and the parsed time span.
    """
    ts = parse_utc_text(F.col("ts_text"))
    lines = export.select("station_id", "ingest_seq", "exported_at", ts.alias("timestamp"),
                          *[F.col(p) for p in POLLUTANTS])
    parsed = F.col("timestamp").isNotNull()
    negative = F.lit(False)
    for p in POLLUTANTS:
        negative = negative | F.coalesce(F.col(p) < 0, F.lit(False))
    late = parsed & (F.col("exported_at") > F.col("timestamp") + F.make_dt_interval(hours=F.lit(late_hours)))
    pm = F.col("pm2_5")
    per_station = lines.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~parsed).alias("unparseable"),
        (F.count(F.lit(1)) - F.count_distinct("ingest_seq")).alias("exact_repeats"),
        F.count_if(late).alias("late"), F.count_if(parsed & negative).alias("negative"),
        F.count_if(parsed & (pm.isNull() | F.isnan(pm))).alias("nan_or_null_pm2_5"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    revised = (lines.filter(parsed).groupBy("station_id", "timestamp")
               .agg(F.count_distinct("ingest_seq").alias("_n")).filter(F.col("_n") >= 2)
               .groupBy("station_id").agg(F.count(F.lit(1)).alias("revised")))
    return per_station.join(revised, "station_id", "left").select(
        "station_id", "lines", "unparseable", "exact_repeats", F.coalesce("revised", F.lit(0)).alias("revised"),
        "late", "negative", "nan_or_null_pm2_5", "first_ts", "last_ts")
