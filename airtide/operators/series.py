"""Ordered windows over many time series that stay parallel when one series is huge.

The features of this package count *rows* of a series in time order (the
value 24 rows back, the mean of the last 720 rows, the fill from at most three
rows earlier).  The plain way to compute them is one window partitioned by the
series key, which sends each series to a single task: fine for ordinary
stations, a straggler for a station that holds a large share of all rows.

``row_windows`` avoids that.  It counts the rows of each series per day, cuts
series with more than a fixed number of rows into blocks of whole days, and
copies the days that hold the few rows a window needs into the neighbouring
blocks (a halo).  Every window then runs per block; the halo copies are
dropped afterwards.  Results equal the per-series window exactly.  Only the days
of long series take part in the join that names the blocks, so this table is
small and every row moves once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS_CONF = "airtide.series.blockRows"
DEFAULT_BLOCK_ROWS = 1 << 17
POS = "_pos"
BLOCK = _BLK = "_blk"
_CORE = "_core"
MICROS = 1_000_000


def block_rows_setting(df: DataFrame, block_rows: int | None = None) -> int:
    """Rows per block: the argument, else the session setting, else about 130,000."""
    if block_rows is not None:
        return int(block_rows)
    value = df.sparkSession.conf.get(BLOCK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BLOCK_ROWS


def join_keyed(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL: a series without a name is a series too."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


def long_series_days(df: DataFrame, keys: Sequence[str], ts_col: str, size: int, before: int = 0, after: int = 0) -> DataFrame:
    """The days of series with more than ``size`` rows, with the blocks that need them.

    A block holds the days that begin within the same ``size`` rows of the
    series.  ``_homes`` has the block of the day and every block whose first or
    last row reaches the day with ``before`` rows back or ``after`` ahead.
    """
    series = Window.partitionBy(*keys)
    earlier = series.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*keys, F.date_trunc("day", F.col(ts_col)).alias("_bkt")).agg(F.count(F.lit(1)).alias("_n"))
    days = (days.withColumns({"_total": F.sum("_n").over(series), "_off": F.coalesce(F.sum("_n").over(earlier), F.lit(0))})
            .where(F.col("_total") > size).withColumn("_own", F.floor(F.col("_off") / size)))
    block = Window.partitionBy(*keys, "_own")
    days = days.withColumns({"_start": F.min("_off").over(block), "_end": F.max(F.col("_off") + F.col("_n")).over(block)})
    blocks = F.collect_set(F.struct("_own", "_start", "_end")).over(series)
    needed = F.filter(blocks, lambda b: (b["_own"] == F.col("_own"))
                      | ((b["_start"] > F.col("_off")) & (b["_start"] < F.col("_off") + F.col("_n") + before))
                      | ((b["_end"] <= F.col("_off")) & (b["_end"] > F.col("_off") - after)))
    homes = F.transform(needed, lambda b: F.struct(b["_own"].alias(_BLK), (b["_own"] == F.col("_own")).alias(_CORE)))
    return days.select(*keys, "_bkt", homes.alias("_homes"), "_start", "_total")


def with_days(df: DataFrame, days: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """``df`` with the columns of ``long_series_days``, NULL in the rows of other series."""
    bucketed = df.withColumn("_bkt", F.date_trunc("day", F.col(ts_col)))
    return join_keyed(bucketed, F.broadcast(days), [*keys, "_bkt"], "left").drop("_bkt")


def add_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ts_col: str = "timestamp",
                  pos_col: str = POS, count_col: str | None = None, block_rows: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its series in ``order``, and optionally the series' row count.

    ``order`` must start with ``ts_col``.  Rows are numbered within their
    block, whose first position is known from the counts per day.
    """
    keys = list(keys)
    days = long_series_days(df, keys, ts_col, block_rows_setting(df, block_rows))
    placed = with_days(df, days, keys, ts_col).drop("_homes").withColumn("_start", F.coalesce("_start", F.lit(0)))
    block = Window.partitionBy(*keys, "_start")
    columns = {pos_col: F.col("_start") + F.row_number().over(block.orderBy(*order)) - 1}
    if count_col:
        columns[count_col] = F.coalesce("_total", F.count(F.lit(1)).over(block))
    return placed.withColumns(columns).drop("_start", "_total")


def row_windows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                compute: Callable[[DataFrame, WindowSpec], DataFrame], before: int, after: int = 0,
                ts_col: str = "timestamp", block_rows: int | None = None, keep_block: bool = False) -> DataFrame:
    """Run ``compute(frame, spec)`` where ``spec`` orders each series by ``order``.

    ``compute`` may only use row frames reaching at most ``before`` rows back
    and ``after`` rows ahead (``lag``, ``lead`` and ``rowsBetween``).  With
    ``keep_block``, the result keeps the column ``BLOCK``: rows of one series
    and day share it, and grouping by it too needs no further exchange.
    """
    keys = list(keys)
    size = block_rows_setting(df, block_rows)
    if size < max(before, after, 1):
        raise ValueError(f"block of {size} rows is smaller than the window reach {max(before, after)}")
    whole = F.array(F.struct(F.lit(0).cast("long").alias(_BLK), F.lit(True).alias(_CORE)))
    placed = with_days(df, long_series_days(df, keys, ts_col, size, before, after), keys, ts_col)
    spread = placed.select(*df.columns, F.inline(F.coalesce("_homes", whole)))
    out = compute(spread, Window.partitionBy(*keys, _BLK).orderBy(*order)).filter(F.col(_CORE)).drop(_CORE)
    return out if keep_block else out.drop(_BLK)


def range_windows(df: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame, WindowSpec], DataFrame],
                  before_seconds: int, ts_col: str = "timestamp", block_seconds: int = 7 * 86400) -> DataFrame:
    """Run ``compute(frame, spec)`` where ``spec`` orders each series by the microseconds of ``ts_col``.

    ``compute`` may use range frames, in microseconds, reaching at most
    ``before_seconds`` back.  Series are cut into time blocks of
    ``block_seconds``; rows within reach of the next block are copied there as
    halo, so each task holds one block.
    """
    keys = list(keys)
    if block_seconds < before_seconds:
        raise ValueError("time block shorter than the window reach")
    length, reach = block_seconds * MICROS, before_seconds * MICROS
    x = df.withColumn("_at", F.unix_micros(F.col(ts_col)))
    blk = F.floor(F.col("_at") / length)
    homes = F.array(
        F.struct(blk.alias(_BLK), F.lit(True).alias(_CORE)),
        F.when(F.col("_at") >= (blk + 1) * length - reach, F.struct((blk + 1).alias(_BLK), F.lit(False).alias(_CORE))),
    )
    spread = (x.withColumn("_home", F.explode(F.filter(homes, lambda h: h.isNotNull())))
              .withColumn(_BLK, F.col("_home")[_BLK]).withColumn(_CORE, F.col("_home")[_CORE]).drop("_home"))
    spec = Window.partitionBy(*keys, _BLK).orderBy("_at")
    return compute(spread, spec).filter(F.col(_CORE)).drop(_BLK, _CORE, "_at")


def series_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ts_col: str = "timestamp",
                     pos_col: str = POS, count_col: str | None = None) -> DataFrame:
    """Positions within each series, and optionally the series' row count, with bounded tasks."""
    return add_positions(df, keys, order, ts_col=ts_col, pos_col=pos_col, count_col=count_col)
