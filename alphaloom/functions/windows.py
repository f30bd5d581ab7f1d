"""Per-series window helpers.

Every time-series operator works on ``Window.partitionBy(key).orderBy(order)``.
Frames count rows, not calendar days.  Windows with the same partition and
order share one shuffle and one sort, so operators put related windows in a
single ``withColumns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .columns import col_of


def series_window(key: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def dealt_by_series(rows: DataFrame, key: str | list[str] = "ticker") -> DataFrame:
    """``rows`` partitioned for windows over ``key``, in as many parts as the session shuffles into.

    Adaptive execution would merge shuffled parts up to a compressed size.  A chain of
    windows takes many times that in memory: its sorts can spill, and few tasks end unevenly.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The row and the n - 1 rows before it."""
    return w.rowsBetween(-(int(n) - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling(agg, c: str | Column, n: int, w: WindowSpec) -> Column:
    """``agg`` over the trailing n rows, NULL until the frame holds n non-null values."""
    c = col_of(c)
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == F.lit(int(n)), agg(c).over(frame))


def rolling_zscore(c: str | Column, n: int, w: WindowSpec, epsilon: float = 1e-12) -> Column:
    """(x - mean) / (sample sd + epsilon) over the trailing n rows, current row included.

    NULL until n non-null values exist; exactly 0 when all n values are equal, so
    rounding noise of the mean in a constant window is not magnified by the
    epsilon.  Spark's sample deviation is a running-moment update that is exactly
    0 for a constant frame and positive otherwise, so it doubles as the flatness
    test without extra max/min aggregates over the frame.
    """
    c = col_of(c)
    frame = trailing(w, n)
    full = F.count(c).over(frame) == F.lit(int(n))
    sd = F.stddev_samp(c).over(frame)
    z = (c - F.avg(c).over(frame)) / (sd + F.lit(float(epsilon)))
    return F.when(full, F.when(sd == F.lit(0.0), F.lit(0.0)).otherwise(z))


def with_rolling_zscores(rows: DataFrame, inputs: dict[str, str], n: int, key: str | list[str] = "ticker",
                         order: str | list[str] = "date", epsilon: float = 1e-12) -> DataFrame:
    """Add the ``rolling_zscore`` of several columns, named by the keys of ``inputs``, at a cost that doesn't grow with n.

    Each series is cut into blocks of n rows.  A frame of n rows is the end of one block
    and the start of the next, so its mean and deviation are those of two parts, which
    running aggregates give for every row.  Only values in the frame enter them: nothing is
    subtracted from longer sums, and a frame of equal values has a deviation of exactly 0.
    """
    keys, n = [key] if isinstance(key, str) else list(key), int(n)
    out = rows.withColumn("_at", F.row_number().over(series_window(keys, order)) - F.lit(1)).withColumns({
        "_block": F.floor(F.col("_at") / F.lit(n)), "_size": F.col("_at") % F.lit(n) + F.lit(1)})

    def moments(w: WindowSpec) -> Column:
        return F.struct(*[F.struct(F.count(c).over(running(w)).alias("n"), F.avg(c).over(running(w)).alias("mean"),
                                   F.var_pop(c).over(running(w)).alias("var"), F.col(c).alias("x")).alias(name)
                          for name, c in inputs.items()])

    blocks = Window.partitionBy(*keys, "_block")
    out = out.withColumn("_end", moments(blocks.orderBy(F.desc("_at")))).withColumn("_start", moments(blocks.orderBy("_at")))
    # Ordered by block and place, which is the order the rows are in already.
    out = out.withColumn("_end", F.lag("_end", n - 1).over(series_window(keys, ["_block", "_at"])))

    def zscore(name: str, c: str) -> Column:
        a, b = F.col(f"_start.{name}"), F.col(f"_end.{name}")
        whole = F.col("_size") == F.lit(n)  # the frame is a block
        step = F.when(whole, F.lit(0.0)).otherwise(b["mean"] - a["mean"])
        size, rest = F.col("_size"), F.lit(n) - F.col("_size")
        mean = a["mean"] + step * rest / F.lit(n)
        squares = a["var"] * size + F.when(whole, F.lit(0.0)).otherwise(b["var"] * rest) + step * step * size * rest / F.lit(n)
        full = F.lit(n > 1) & (a["n"] == size) & (whole | (b["n"] == rest))
        flat = (a["var"] == F.lit(0.0)) & (whole | ((b["var"] == F.lit(0.0)) & (b["x"] == F.col(c))))
        z = (F.col(c) - mean) / (F.sqrt(squares / F.lit(max(n - 1, 1))) + F.lit(float(epsilon)))
        return F.when(full, F.when(flat, F.lit(0.0)).otherwise(z))

    return out.withColumns({name: zscore(name, c) for name, c in inputs.items()}).drop("_at", "_block", "_size", "_start", "_end")


def forward_fill(c: str | Column, w: WindowSpec, default: float | None = 0.0) -> Column:
    """Latest non-null value up to the row; ``default`` before the first one."""
    filled = F.last(col_of(c), ignorenulls=True).over(running(w))
    return filled if default is None else F.coalesce(filled, F.lit(float(default)))
