"""Walk-forward evaluation windows.

Training always starts at a ticker's first date (an expanding window).  The
first training end is two calendar years later; each next one steps a month
and a clamped day of month sticks (Jan 31, Feb 28, Mar 28, ...), which
``add_months`` alone would undo.  The sticky day is the running minimum of the
day of month over the steps so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import sharpe_expr
from ..functions.windows import running, series_window


def walk_forward_splits(dates: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """(ticker, split_id, train_start, train_end, test_start, test_end) from a (ticker, date) table."""
    spans = dates.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    base = F.add_months(F.col("first"), 12 * int(params.train_years))
    # Month steps that could still fit before the last date (one extra to be safe).
    n_steps = F.greatest(F.floor(F.months_between(F.col("last"), F.col("_base"))).cast("int") + 1, F.lit(0))
    steps = spans.withColumn("_base", base).withColumn(
        "k", F.explode(F.sequence(F.lit(0), n_steps)))
    month_k = F.add_months(F.col("_base"), F.col("k"))
    sticky_day = F.array_min(F.transform(F.sequence(F.lit(0), F.col("k")),
                                         lambda j: F.dayofmonth(F.add_months(F.col("_base"), j))))
    train_end = F.make_date(F.year(month_k), F.month(month_k), sticky_day)
    out = steps.withColumn("train_end", train_end).withColumn("test_start", F.date_add("train_end", 1))
    out = out.withColumn("test_end", F.add_months("test_start", int(params.test_months)))
    # test_end never decreases with k, so keeping test_end <= last is the prefix that fits.
    return (out.where(F.col("test_end") <= F.col("last"))
            .select("ticker", (F.col("k") + 1).cast("int").alias("split_id"),
                    F.col("first").alias("train_start"), "train_end", "test_start", "test_end"))


def rows_in_test_windows(rows: DataFrame, windows: DataFrame, key: str | list[str] = "ticker") -> DataFrame:
    """Each row of a dated series with every test window of its key that holds its date.

    A range join made exact with an equi-join on (key, month): each window is
    listed under every calendar month it touches, so a row only meets the few
    windows that overlap its month, never all windows of its key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    months = windows.withColumn("month", F.explode(F.sequence(F.trunc("test_start", "month"),
                                                              F.trunc("test_end", "month"),
                                                              F.expr("interval 1 month"))))
    return (rows.withColumn("month", F.trunc("date", "month")).join(months, [*keys, "month"])
            .where((F.col("date") >= F.col("test_start")) & (F.col("date") <= F.col("test_end"))).drop("month"))


def state_at_train_end(series: DataFrame, windows: DataFrame, key: str | list[str] = "ticker") -> DataFrame:
    """Add to each window the ``state`` of its key's latest series row dated ``train_end`` or earlier (NULL without one).

    With running statistics as the state, any number of overlapping training
    windows costs one pass over each series.
    """
    keys = [key] if isinstance(key, str) else list(key)
    marks = series.select(*keys, "date", "state").unionByName(
        windows.withColumn("date", F.col("train_end")), allowMissingColumns=True)
    # A date's series row sorts before the windows that end on it, as it has no split_id.
    w = running(series_window(keys, ["date", "split_id"]))
    return marks.withColumn("state", F.last("state", ignorenulls=True).over(w)).where("split_id IS NOT NULL").drop("date")


def walk_forward_test_metrics(splits: DataFrame, backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS,
                              key: str | list[str] = "ticker") -> DataFrame:
    """Return, Sharpe and drawdown of the continuous backtest inside each test window of an account."""
    keys = [key] if isinstance(key, str) else list(key)
    inside = rows_in_test_windows(backtest.select(*keys, "date", "nav", "strategy_ret_1d"),
                                  splits.select(*keys, "split_id", "test_start", "test_end"), keys)
    w = series_window([*keys, "split_id"])
    dd = inside.withColumn("_dd", F.col("nav") / F.max("nav").over(running(w)) - F.lit(1.0))
    r = F.col("strategy_ret_1d")
    stats = dd.groupBy(*keys, "split_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.product(F.lit(1.0) + r) - F.lit(1.0)).alias("_ret"),
        F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_sd"),
        F.min("_dd").alias("_mdd"))
    joined = splits.join(stats, [*keys, "split_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return joined.select(
        *keys, "split_id", "test_start", "test_end", n.alias("n_rows"),
        F.coalesce(F.col("_ret"), F.lit(0.0)).alias("test_return"),
        F.when(n >= 2, sharpe_expr(F.col("_mean"), F.col("_sd"), params.bars_per_year)).alias("test_sharpe"),
        F.col("_mdd").alias("test_max_drawdown"))


# Reference SQL (DuckDB) for the splits and per-window figures.
def _splits_cte() -> str:
    from .ledger import BACKTEST_CTE
    return BACKTEST_CTE + """,
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM sized GROUP BY ticker),
steps AS (SELECT ticker, first_date, last_date, k,
                 CAST(first_date + to_months(24 + k) AS DATE) AS month_k
          FROM spans, range(0, 1 + GREATEST(0, CAST(datediff('month', first_date, last_date) AS BIGINT))) AS r(k)),
sticky AS (SELECT *, min(dayofmonth(month_k)) OVER (PARTITION BY ticker ORDER BY k
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day_k FROM steps),
split_rows AS (SELECT ticker, CAST(k + 1 AS INTEGER) AS split_id, first_date AS train_start,
                      make_date(year(month_k), month(month_k), day_k) AS train_end, last_date FROM sticky),
splits AS (SELECT ticker, split_id, train_start, train_end, train_end + 1 AS test_start,
                  CAST(train_end + 1 + INTERVAL 3 MONTH AS DATE) AS test_end, last_date FROM split_rows)"""


SPLITS_CTE = _splits_cte()
WALK_FORWARD_SPLITS_SQL = ("WITH RECURSIVE " + SPLITS_CTE + " SELECT ticker, split_id, train_start, train_end, "
                           "test_start, test_end FROM splits WHERE test_end <= last_date")
WALK_FORWARD_TEST_METRICS_SQL = "WITH RECURSIVE " + SPLITS_CTE + """,
kept AS (SELECT * FROM splits WHERE test_end <= last_date),
inside AS (SELECT k.ticker, k.split_id, l.date, l.nav, l.strategy_ret_1d,
                  l.nav / max(l.nav) OVER (PARTITION BY k.ticker, k.split_id ORDER BY l.date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
           FROM kept k JOIN ledger l ON l.ticker = k.ticker AND l.date BETWEEN k.test_start AND k.test_end),
stats AS (SELECT ticker, split_id, count(*) AS n, product(1 + strategy_ret_1d) - 1 AS ret,
                 avg(strategy_ret_1d) AS mean_r, stddev_samp(strategy_ret_1d) AS sd, min(dd) AS mdd
          FROM inside GROUP BY ticker, split_id)
SELECT k.ticker, k.split_id, k.test_start, k.test_end, coalesce(s.n, 0) AS n_rows,
       coalesce(s.ret, 0.0) AS test_return,
       CASE WHEN coalesce(s.n, 0) < 2 THEN NULL WHEN s.sd < 1e-12 THEN 0.0 ELSE sqrt(252) * s.mean_r / s.sd END
         AS test_sharpe,
       s.mdd AS test_max_drawdown
FROM kept k LEFT JOIN stats s ON k.ticker = s.ticker AND k.split_id = s.split_id"""
