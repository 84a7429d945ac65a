"""Chronological splits and walk-forward folds per station.

A split is a column.  Rows get it by comparing their time with the times at
which their station is cut, so they stay where they are and only counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.operators.series import MICROS, join_keyed
from airtide.schemas import SERIES_KEY
from airtide.sources.staging import stage

_DAY = 86400 * MICROS


def _cut(n, fraction: float):
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("long")


def _with_parts(rows: DataFrame, keys: Sequence[str], cuts: Callable[[Column], list[Column]]) -> DataFrame:
    """``rows`` with ``_n``, the rows of their series, and ``_part``, how many of the positions ``cuts(_n)`` they have reached.

    Counts per day tell which days hold a cut, and counts per time in these days
    tell its time.  This gives a small row per series, which is stored and sent to the rows.
    Rows are numbered only where a cut falls between rows of the same time.
    The input is read several times, so pass a stored table.
    """
    keys = list(keys)
    timed = rows.withColumn("_at", F.coalesce(F.unix_micros("timestamp"), F.lit(-(1 << 63))))
    dated = timed.select(*keys, "_at", F.floor(F.col("_at") / _DAY).alias("_day"))

    def reached(counts: DataFrame, group: Sequence[str], order: str, wanted: Column) -> DataFrame:
        """``counts`` that hold some of the ``wanted`` positions, which are then in ``_cuts``; ``_from`` is their first row."""
        running = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        placed = counts.withColumn("_from", F.col("_from") + F.sum("_c").over(running) - F.col("_c"))
        held = F.filter(wanted, lambda c: (c >= F.col("_from")) & (c < F.col("_from") + F.col("_c")))
        return placed.withColumn("_cuts", held).where(F.size("_cuts") > 0)

    days = dated.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_c")).withColumns(
        {"_n": F.sum("_c").over(Window.partitionBy(*keys)), "_from": F.lit(0).cast("long")})
    cut_days = reached(days, keys, "_day", F.array(*[c.cast("long") for c in cuts(F.col("_n"))])).drop("_c", "_n")
    times = (join_keyed(dated, F.broadcast(cut_days), [*keys, "_day"])
             .groupBy(*keys, "_day", "_at", "_from", "_cuts").agg(F.count(F.lit(1)).alias("_c")))
    found = reached(times, [*keys, "_day"], "_at", F.col("_cuts")).select(
        *keys, F.transform("_cuts", lambda c: F.struct(F.col("_at").alias("at"), (c - F.col("_from")).alias("ahead"))).alias("_cuts"))
    found = found.groupBy(*keys).agg(F.flatten(F.collect_list("_cuts")).alias("_cuts"))
    series = stage(join_keyed(days.groupBy(*keys).agg(F.sum("_c").alias("_n")), found, keys, "left"), "series-cuts")

    def parted(some: DataFrame, rank: Column) -> DataFrame:
        past = F.filter("_cuts", lambda c: (c["at"] < F.col("_at")) | ((c["at"] == F.col("_at")) & (c["ahead"] <= rank)))
        return some.select(*rows.columns, "_n", F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(past)).alias("_part"))

    placed = join_keyed(timed, F.broadcast(series), keys)
    between = F.coalesce(F.exists("_cuts", lambda c: (c["at"] == F.col("_at")) & (c["ahead"] > 0)), F.lit(False))
    if series.where(F.exists("_cuts", lambda c: c["ahead"] > 0)).isEmpty():
        return parted(placed, F.lit(0))
    rank = F.row_number().over(Window.partitionBy(*keys, "_at").orderBy("timestamp")) - 1
    numbered = placed.where(between).withColumn("_rank", rank)
    return parted(placed.where(~between), F.lit(0)).unionByName(parted(numbered, F.col("_rank")))


def with_chronological_split(rows: DataFrame, fraction: float = 0.8, gap: int = 0,
                             keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``split``: the first ``int(n * fraction)`` rows of each station train, the rest hold out.

    ``gap`` rows after the cut are dropped so that training targets cannot
    overlap the holdout period (0 keeps every row).
    """
    parts = _with_parts(rows, keys, lambda n: [_cut(n, fraction), _cut(n, fraction) + gap])
    out = parts.withColumn("split", F.when(F.col("_part") == 0, F.lit("train")).otherwise(F.lit("holdout")))
    return out.filter(F.col("_part") != 1).drop("_part", "_n")


def chronological_split(rows: DataFrame, fraction: float = 0.8, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per input row: the key and its ``split`` label."""
    return with_chronological_split(rows, fraction, keys=keys).select(*keys, "timestamp", "split")


def three_way_split(rows: DataFrame, holdout_fraction: float = 0.85, validation_fraction: float = 0.9,
                    keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per station: positions below ``v`` train, ``[v, h)`` validate and ``[h, n)`` hold out.

    ``h = int(0.85 n)`` and ``v = int(0.9 h)``.
    """
    def cuts(n: Column) -> list[Column]:
        h = _cut(n, holdout_fraction)
        return [_cut(h, validation_fraction), h]

    split = F.element_at(F.array(*[F.lit(s) for s in ("train", "validation", "holdout")]), F.col("_part") + 1)
    return _with_parts(rows, keys, cuts).withColumn("split", split).drop("_part", "_n")


def walk_forward_folds(rows: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEY,
                       keep_columns: bool = False) -> DataFrame:
    """Expanding-window folds: fold i tests block ``[n-(k-i)t, n-(k-i-1)t)`` and trains on all earlier rows.

    ``t = n div (k + 1)``; a station with ``t = 0`` gives no rows.  Each row
    appears once per fold that uses it, with ``role`` 'train' or 'test'.
    """
    keys = list(keys)
    parts = _with_parts(rows, keys, lambda n: [n - (k - i) * F.floor(n / (k + 1)) for i in range(k)])
    # Part 0 is before all test blocks, and part i + 1 is the test block of fold i.
    folds = parts.filter(F.col("_n") > k).withColumn(
        "fold", F.explode(F.sequence(F.greatest(F.col("_part") - 1, F.lit(0)), F.lit(k - 1))))
    role = F.when(F.col("_part") <= F.col("fold"), F.lit("train")).otherwise(F.lit("test"))
    out = folds.withColumn("role", role).drop("_part", "_n")
    if keep_columns:
        return out
    return out.select(*keys, "timestamp", F.col("fold").cast("int").alias("fold"), "role")
