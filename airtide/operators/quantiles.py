"""Exact order statistics per group without ordering a whole group in one task.

A ranking window over a group sends all of its rows to one task; with three
horizons, each group is a third of the data.  ``kth_smallest`` instead:

1. splits each group into about ``buckets`` ranges at sketch quantiles
   (``percentile_approx``, one small row per group);
2. counts rows per (group, range) with partial aggregation and finds, from
   the running counts, the range holding rank ``k`` and the rank inside it;
3. counts distinct values in that one range (ties collapse before the
   shuffle) and picks the value whose running count first reaches that rank.

The answer is exact; the sketch only decides how the work is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256
SKETCH_ACCURACY = 10_000


def kth_smallest(values: DataFrame, groups: Sequence[str], value: str, ranks: DataFrame,
                 buckets: int = BUCKETS) -> DataFrame:
    """Per group, the ``k``-th smallest non-NULL ``value`` (1-based), as ``groups, k, value``.

    ``ranks`` holds ``groups`` and ``k``, any number of ranks per group.  A
    ``k`` outside ``1..n`` gives NULL.
    """
    groups = list(groups)
    rows = values.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy(*groups).agg(F.percentile_approx("_v", probs, SKETCH_ACCURACY).alias("_b"))
    tagged = rows.join(bounds, groups).withColumn(
        "_bucket", F.size(F.filter(F.col("_b"), lambda b: b < F.col("_v")))).drop("_b")
    per_bucket = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    located = (per_bucket.withColumn("_through", F.sum("_c").over(running))
               .join(ranks.select(*groups, F.col("k").cast("long").alias("_k")), groups)
               .filter((F.col("_through") >= F.col("_k")) & (F.col("_through") - F.col("_c") < F.col("_k")))
               .select(*groups, "_k", "_bucket", (F.col("_k") - (F.col("_through") - F.col("_c"))).alias("_need")))
    distinct = (tagged.join(located, [*groups, "_bucket"]).groupBy(*groups, "_k", "_need", "_v")
                .agg(F.count(F.lit(1)).alias("_c")))
    inside = Window.partitionBy(*groups, "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (distinct.withColumn("_through", F.sum("_c").over(inside))
              .filter(F.col("_through") >= F.col("_need"))
              .groupBy(*groups, F.col("_k").alias("k")).agg(F.min("_v").alias("value")))
    return ranks.select(*groups, F.col("k").cast("long").alias("k")).join(picked, [*groups, "k"], "left")


def percentiles(values: DataFrame, groups: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Exact percentiles per group, interpolated between neighbouring values: ``groups, share, n, percentile``.

    NULL values don't count, and a group without others gives no row.  The
    input is read several times, so pass a stored table.
    """
    groups = list(groups)
    counts = values.groupBy(*groups).agg(F.count(value).alias("n")).filter(F.col("n") > 0)
    at = F.col("share") * (F.col("n") - 1)
    wanted = counts.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares]))).withColumns(
        {"_low": F.floor(at) + 1, "_high": F.ceil(at) + 1, "_part": at - F.floor(at)})
    ranks = wanted.select(*groups, F.explode(F.array("_low", "_high")).alias("k")).distinct()
    found = kth_smallest(values, groups, value, ranks)
    low, high = (found.withColumnsRenamed({"k": f"_{side}", "value": f"_{side}_value"}) for side in ("low", "high"))
    between = F.col("_low_value") + F.col("_part") * (F.col("_high_value") - F.col("_low_value"))
    return wanted.join(low, [*groups, "_low"]).join(high, [*groups, "_high"]).select(
        *groups, "share", "n", between.alias("percentile"))


def column_percentiles(rows: DataFrame, columns: Sequence[str], shares: Sequence[float],
                       accuracy: int = SKETCH_ACCURACY) -> dict[str, tuple[int, list[float | None]]]:
    """Per column, its non-NULL values and their exact percentiles, interpolated between neighbouring values.

    A sketch gives two bounds around each wanted rank.  The values below them
    are counted, and only those between them, a few in ``accuracy``, are
    shuffled.  The input is read three times, so pass a stored table.
    """
    columns, shares = list(columns), list(shares)
    if not columns:
        return {}
    value = {c: F.col(c).cast("double") for c in columns}
    # The sketch misses a rank by one in ``accuracy`` of the rows at most.
    around = [min(max(s + d * 2 / accuracy, 0.0), 1.0) for s in shares for d in (-1, 1)]
    sketch = rows.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"), F.percentile_approx(
        v, around, accuracy).alias("at")).alias(f"c{i}") for i, v in enumerate(value.values())]).first()
    spans = {}
    for i, c in enumerate(columns):
        found = sketch[f"c{i}"]
        for k, share in enumerate(shares if found["n"] else []):
            at, last = share * (found["n"] - 1), found["n"] - 1
            low = found["low"] if at * accuracy <= 3 * last else found["at"][2 * k]
            high = found["high"] if (last - at) * accuracy <= 3 * last else found["at"][2 * k + 1]
            # In a short column the neighbour of a rank may lie outside the sketch's bounds.
            spans[c, k] = (found["low"], found["high"]) if last < 2 * accuracy else (low, high)
    if not spans:
        return {c: (0, [None] * len(shares)) for c in columns}
    below = rows.agg(*[F.count_if(value[c] < low).alias(f"b{i}") for i, ((c, _), (low, _)) in enumerate(spans.items())]).first()
    inside = F.array(*[F.when(value[c].between(low, high), F.struct(F.lit(i).alias("span"), value[c].alias("v")))
                       for i, ((c, _), (low, high)) in enumerate(spans.items())])
    counted = rows.select(F.inline(F.filter(inside, lambda e: e.isNotNull()))).groupBy("span", "v").count()
    running = Window.partitionBy("span").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranks = []
    for i, (c, k) in enumerate(spans):
        at = shares[k] * (sketch[f"c{columns.index(c)}"]["n"] - 1)
        ranks.append(F.array(*[F.lit(int(r) + 1 - below[f"b{i}"]).cast("long") for r in (at // 1, -(-at // 1))]))
    wanted = F.element_at(F.array(*ranks), F.col("span") + 1)
    reached = counted.withColumn("through", F.sum("count").over(running)).select(
        "span", "v", F.posexplode(wanted).alias("side", "rank"), "through").where("through >= rank")
    ends = {(r["span"], r["side"]): r["v"] for r in reached.groupBy("span", "side").agg(F.min("v").alias("v")).collect()}
    out = {c: (sketch[f"c{i}"]["n"], [None] * len(shares)) for i, c in enumerate(columns)}
    for i, (c, k) in enumerate(spans):
        part = shares[k] * (out[c][0] - 1) % 1
        out[c][1][k] = ends[i, 0] + part * (ends[i, 1] - ends[i, 0])
    return out


def medians_before(values: DataFrame, groups: Sequence[str], period: str, value: str, cuts: Column,
                   buckets: int = BUCKETS) -> DataFrame:
    """Per group and cut, the exact median of the values whose ``period`` is before the cut.

    ``cuts`` is an array of periods, and the result has ``groups, cut,
    median``; a cut without earlier values has no row.  Values are counted once
    per period and the counts added up, so more cuts don't mean more passes.
    The input is read several times, so pass a stored table.
    """
    groups = list(groups)
    rows = values.select(*groups, F.col(period).alias("_p"), F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy(*groups).agg(F.percentile_approx("_v", probs, SKETCH_ACCURACY).alias("_b"))
    tagged = rows.join(bounds, groups).withColumn(
        "_bucket", F.size(F.filter(F.col("_b"), lambda b: b < F.col("_v")))).drop("_b")
    later = F.explode(F.filter(cuts, lambda cut: cut > F.col("_p"))).alias("cut")
    counted = (tagged.groupBy(*groups, "_p", "_bucket").count().select(*groups, "_bucket", "count", later)
               .groupBy(*groups, "cut", "_bucket").agg(F.sum("count").alias("_c")))
    of_cut = Window.partitionBy(*groups, "cut")
    running = of_cut.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumns({"_n": F.sum("_c").over(of_cut), "_through": F.sum("_c").over(running)})
    middle = F.array_distinct(F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))
    need = F.col("_k") - F.col("_through") + F.col("_c")
    located = placed.withColumn("_k", F.explode(middle)).where(need.between(1, F.col("_c"))).select(
        *groups, "cut", "_bucket", need.alias("_need"))
    distinct = (tagged.join(located, [*groups, "_bucket"]).where("_p < cut")
                .groupBy(*groups, "cut", "_bucket", "_need", "_v").agg(F.count(F.lit(1)).alias("_c")))
    inside = Window.partitionBy(*groups, "cut", "_bucket", "_need").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    reached = distinct.withColumn("_through", F.sum("_c").over(inside)).where("_through >= _need")
    return (reached.groupBy(*groups, "cut", "_bucket", "_need").agg(F.min("_v").alias("_v"))
            .groupBy(*groups, "cut").agg(F.avg("_v").alias("median")))


def median_of(rows: DataFrame, value: Column) -> Column:
    """The exact median of ``value`` over all rows, as a literal (NULL for none)."""
    found = percentiles(rows.select(F.lit(0).alias("_all"), value.alias("_value")), ["_all"], "_value", [0.5]).first()
    return F.lit(None if found is None else found["percentile"]).cast("double")
