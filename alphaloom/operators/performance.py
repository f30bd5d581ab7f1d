"""Performance analytics over the backtest table.

Per-ticker figures are one ``groupBy(ticker)`` on data already partitioned by
ticker, so they reuse the ledger's partitioning; the per-day panel view is a
partial aggregation by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import sharpe_expr
from ..functions.windows import rolling, running, series_window
from ..sources.schemas import METRIC_COLUMNS


def drawdown(nav: str = "nav", key: str | list[str] = "ticker") -> Column:
    """nav / running peak - 1 (at most 0)."""
    return F.col(nav) / F.max(nav).over(running(series_window(key))) - F.lit(1.0)


def performance_metrics(backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS,
                        key: str | list[str] = "ticker") -> DataFrame:
    """The ten figures per account (ticker by default)."""
    keys = [key] if isinstance(key, str) else list(key)
    r = F.col("strategy_ret_1d")
    bpy = params.bars_per_year
    stats = (backtest.withColumn("_dd", drawdown(key=keys))
             .groupBy(*keys).agg(
                 F.min_by("nav", "date").alias("_first_nav"),
                 F.max_by("nav", "date").alias("final_nav"),
                 F.count(F.lit(1)).alias("_n"),
                 F.stddev_samp(r).alias("_sd"),
                 F.avg(r).alias("avg_daily_return"),
                 F.count_if(r > 0).alias("_wins"),
                 F.avg("turnover").alias("avg_turnover"),
                 F.sum("trade_cost").alias("total_cost"),
                 F.min("_dd").alias("max_drawdown")))
    out = stats.withColumn("total_return", F.col("final_nav") / F.col("_first_nav") - F.lit(1.0))
    out = out.withColumns({
        "annual_return": F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(bpy)) / F.col("_n")) - F.lit(1.0),
        "annual_vol": F.col("_sd") * F.lit(float(bpy) ** 0.5),
        "sharpe": sharpe_expr(F.col("avg_daily_return"), F.col("_sd"), bpy),
        "win_rate": F.col("_wins") / F.col("_n"),
    })
    return out.select(*keys, *METRIC_COLUMNS)


def tear_sheet_series(backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """nav, drawdown, position_weight and the 63-bar rolling Sharpe per ticker and day."""
    w = series_window()
    n = params.rolling_sharpe_window
    r = "strategy_ret_1d"
    rs = (rolling(F.avg, r, n, w) / (rolling(F.stddev_samp, r, n, w) + F.lit(1e-12))
          * F.lit(float(params.bars_per_year) ** 0.5))
    return backtest.select("ticker", "date", "nav", drawdown().alias("drawdown"), "position_weight",
                           rs.alias("rolling_sharpe"))


def drawdown_episodes(backtest: DataFrame) -> DataFrame:
    """Maximal runs of rows with nav below its running high: peak, trough, recovery, depth, length."""
    w = series_window()
    flagged = backtest.select("ticker", "date", "nav").withColumn(
        "_under", F.col("nav") < F.max("nav").over(running(w)))
    # Each row at a new high starts a group; the rows under water that follow join it.
    grouped = flagged.withColumn("_grp", F.sum(F.when(F.col("_under"), 0).otherwise(1)).over(running(w)))
    under = F.col("_under")
    groups = grouped.groupBy("ticker", "_grp").agg(
        F.min(F.when(~under, F.col("date"))).alias("peak_date"),
        F.max(F.when(~under, F.col("nav"))).alias("_peak_nav"),
        F.min(F.when(under, F.struct("nav", "date"))).alias("_trough"),
        F.count_if(under).alias("n_rows"))
    with_next = groups.withColumn("recovery_date",
                                  F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("_grp")))
    return (with_next.where(F.col("n_rows") > 0)
            .select("ticker", "peak_date", F.col("_trough.date").alias("trough_date"), "recovery_date",
                    (F.col("_trough.nav") / F.col("_peak_nav") - F.lit(1.0)).alias("depth"), "n_rows"))


def monthly_strategy_returns(backtest: DataFrame) -> DataFrame:
    """Compounded calendar-month return and month-end NAV per ticker."""
    return (backtest.withColumn("month", F.trunc("date", "month"))
            .groupBy("ticker", "month").agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.product(F.lit(1.0) + F.col("strategy_ret_1d")) - F.lit(1.0)).alias("month_return"),
                F.max_by("nav", "date").alias("end_nav")))


def benchmark_relative_returns(backtest: DataFrame) -> DataFrame:
    """Per ticker and month: strategy return, buy-and-hold return and the panel's mean buy-and-hold return.

    A month runs from the ticker's last row before it, in its first month from its
    first row, so the months of a ticker compound to its whole return.
    """
    by_month = backtest.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.struct("nav", "close"), "date").alias("first"), F.max_by(F.struct("nav", "close"), "date").alias("last"))
    # One row per ticker and month: a window holds a ticker's calendar months.
    begin = F.coalesce(F.lag("last").over(series_window("ticker", "month")), F.col("first"))
    returns = by_month.withColumn("begin", begin).select(
        "ticker", "month", "n_rows", *[(F.try_divide(F.col(f"last.{c}"), F.col(f"begin.{c}")) - 1).alias(name)
                                       for c, name in (("nav", "strategy_return"), ("close", "buy_hold_return"))])
    panel = returns.groupBy("month").agg(F.avg("buy_hold_return").alias("panel_return"))
    return returns.join(panel, "month").select(
        "ticker", "month", "n_rows", "strategy_return", "buy_hold_return", "panel_return",
        (F.col("strategy_return") - F.col("buy_hold_return")).alias("excess_over_hold"),
        (F.col("strategy_return") - F.col("panel_return")).alias("excess_over_panel"))


def panel_daily_returns(backtest: DataFrame) -> DataFrame:
    """All accounts per day: count, equal-weighted mean return, total NAV and cost."""
    return backtest.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("strategy_ret_1d").alias("mean_ret"),
        F.sum("nav").alias("total_nav"),
        F.sum("trade_cost").alias("total_cost"))


def sector_metrics(metrics: DataFrame, tickers: DataFrame) -> DataFrame:
    """Mean Sharpe, return and drawdown and total cost per sector (missing sector is one group)."""
    sectors = tickers.select("ticker", "sector")
    return (metrics.join(sectors, "ticker", "left")
            .groupBy("sector").agg(
                F.count(F.lit(1)).alias("n_tickers"),
                F.avg("sharpe").alias("mean_sharpe"),
                F.avg("total_return").alias("mean_total_return"),
                F.avg("max_drawdown").alias("mean_max_drawdown"),
                F.sum("total_cost").alias("total_cost")))


def regime_performance(backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Mean return, Sharpe and win rate of strategy returns per (ticker, regime)."""
    r = F.col("strategy_ret_1d")
    stats = backtest.groupBy("ticker", "regime").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(r).alias("mean_ret"),
        F.stddev_samp(r).alias("_sd"), F.count_if(r > 0).alias("_wins"))
    return stats.select("ticker", "regime", "n_rows", "mean_ret",
                        sharpe_expr(F.col("mean_ret"), F.col("_sd"), params.bars_per_year).alias("sharpe"),
                        (F.col("_wins") / F.col("n_rows")).alias("win_rate"))


def top_tickers_by_sharpe(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k best tickers by Sharpe (ties by ticker); a top-k report, so the limit is the feature."""
    order = [F.col("sharpe").desc(), F.col("ticker").asc()]
    best = metrics.where(F.col("sharpe").isNotNull()).orderBy(*order).limit(k)
    # Ranking the k kept rows only: the unpartitioned window sees at most k rows.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("sharpe_rank"),
                       "ticker", "sharpe", "total_return", "max_drawdown")


def trading_activity_summary(backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """How often each account rebalances, trades, hits the cap and pays the cost ceiling."""
    from .ledger import is_rebalance

    w = series_window()
    prev_w = F.lag("position_weight", 1, 0.0).over(w)
    ceiling = float(params.base_cost_bps + params.slip_bps + params.cost_bump_bps)
    flagged = backtest.withColumns({
        "_reb": is_rebalance(params),
        "_capped": is_rebalance(params) & (F.abs(F.col("target_weight_raw") - prev_w) > F.lit(float(params.max_turnover))),
    })
    return flagged.groupBy("ticker").agg(
        F.count_if(F.col("_reb")).alias("rebalance_rows"),
        F.count_if(F.col("turnover") > 0).alias("trading_rows"),
        F.count_if(F.col("_capped")).alias("capped_rows"),
        F.count_if(F.col("exec_cost_bps") == F.lit(ceiling)).alias("ceiling_cost_rows"),
        F.max("target_weight_raw").alias("max_target"),
        F.max("turnover").alias("max_turnover"),
        F.sum("turnover").alias("total_turnover"))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both values exist; NULL below 2 rows or at zero variance.

    Built from the sample covariance and deviations of the paired rows, whose
    aggregates guard their own small-n cases; Spark's corr() would raise on a
    zero-variance series under ANSI mode.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    ok = (F.count_if(both) >= 2) & (sx > 0) & (sy > 0)
    return F.when(ok, F.try_divide(F.covar_samp(xs, ys), sx * sy))


def alpha_forward_correlation(alphas: DataFrame) -> DataFrame:
    """Pearson correlation of each signal with the five-bar forward return, per ticker."""
    fwd = "fwd_ret_5d"
    both = F.col("alpha_combined").isNotNull() & F.col(fwd).isNotNull()
    return alphas.groupBy("ticker").agg(
        pearson("alpha_trend", fwd).alias("ic_trend"),
        pearson("alpha_reversion", fwd).alias("ic_reversion"),
        pearson("alpha_sentiment", fwd).alias("ic_sentiment"),
        pearson("alpha_combined", fwd).alias("ic_combined"),
        F.count_if(both).alias("n_combined"))


# Reference SQL (DuckDB) for the per-ticker figures, on the recursive ledger.
def _with_ledger(select: str) -> str:
    from .ledger import BACKTEST_CTE
    return "WITH RECURSIVE " + BACKTEST_CTE + ", " + select


PERFORMANCE_METRICS_SQL = _with_ledger("""
dd AS (SELECT *, nav / max(nav) OVER (PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown FROM ledger),
agg AS (SELECT ticker, arg_min(nav, date) AS first_nav, arg_max(nav, date) AS final_nav, count(*) AS n,
               stddev_samp(strategy_ret_1d) AS sd, avg(strategy_ret_1d) AS mean_r,
               count(*) FILTER (WHERE strategy_ret_1d > 0) AS wins, avg(turnover) AS avg_turnover,
               sum(trade_cost) AS total_cost, min(drawdown) AS max_drawdown
        FROM dd GROUP BY ticker)
SELECT ticker, final_nav / first_nav - 1 AS total_return,
       pow(final_nav / first_nav, 252.0 / n) - 1 AS annual_return,
       sd * sqrt(252) AS annual_vol,
       CASE WHEN sd < 1e-12 THEN 0.0 ELSE sqrt(252) * mean_r / sd END AS sharpe,
       max_drawdown, avg_turnover, total_cost, final_nav, wins / n AS win_rate, mean_r AS avg_daily_return
FROM agg""")

MONTHLY_STRATEGY_RETURNS_SQL = _with_ledger("""
m AS (SELECT ticker, date_trunc('month', date)::DATE AS month, date, nav, strategy_ret_1d FROM ledger)
SELECT ticker, month, count(*) AS n_rows, product(1 + strategy_ret_1d) - 1 AS month_return,
       arg_max(nav, date) AS end_nav
FROM m GROUP BY ticker, month""")

PANEL_DAILY_RETURNS_SQL = _with_ledger("""
d AS (SELECT date, count(*) AS n_tickers, avg(strategy_ret_1d) AS mean_ret, sum(nav) AS total_nav,
             sum(trade_cost) AS total_cost FROM ledger GROUP BY date)
SELECT * FROM d""")

TEAR_SHEET_SERIES_SQL = _with_ledger("""
s AS (SELECT ticker, date, nav,
        nav / max(nav) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
          AS drawdown,
        w AS position_weight,
        CASE WHEN count(strategy_ret_1d) OVER w63 = 63 THEN
          avg(strategy_ret_1d) OVER w63 / (stddev_samp(strategy_ret_1d) OVER w63 + 1e-12) * sqrt(252) END
          AS rolling_sharpe
      FROM ledger
      WINDOW w63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW))
SELECT * FROM s""")

LEDGER_WITH_TARGETS = """
bt AS (SELECT l.ticker, l.date, l.w AS position_weight, l.turnover, l.trade_cost, l.nav, l.strategy_ret_1d,
              s.regime, s.target_weight_raw, s.exec_cost_bps
       FROM ledger l JOIN sized s ON l.ticker = s.ticker AND l.date = s.date)"""

REGIME_PERFORMANCE_SQL = _with_ledger(LEDGER_WITH_TARGETS + """,
g AS (SELECT ticker, regime, count(*) AS n_rows, avg(strategy_ret_1d) AS mean_ret, stddev_samp(strategy_ret_1d) AS sd,
             count(*) FILTER (WHERE strategy_ret_1d > 0) AS wins FROM bt GROUP BY ticker, regime)
SELECT ticker, regime, n_rows, mean_ret,
       CASE WHEN sd < 1e-12 THEN 0.0 ELSE sqrt(252) * mean_ret / sd END AS sharpe, wins / n_rows AS win_rate
FROM g""")

TRADING_ACTIVITY_SUMMARY_SQL = _with_ledger(LEDGER_WITH_TARGETS + """,
f AS (SELECT *, coalesce(lag(position_weight) OVER (PARTITION BY ticker ORDER BY date), 0.0) AS prev_w FROM bt)
SELECT ticker, count(*) FILTER (WHERE dayofweek(date) = 5) AS rebalance_rows,
       count(*) FILTER (WHERE turnover > 0) AS trading_rows,
       count(*) FILTER (WHERE dayofweek(date) = 5 AND abs(target_weight_raw - prev_w) > 0.25) AS capped_rows,
       count(*) FILTER (WHERE exec_cost_bps = 25) AS ceiling_cost_rows,
       max(target_weight_raw) AS max_target, max(turnover) AS max_turnover, sum(turnover) AS total_turnover
FROM f GROUP BY ticker""")

_METRICS_BODY = PERFORMANCE_METRICS_SQL[PERFORMANCE_METRICS_SQL.index("dd AS ("):]

SECTOR_METRICS_SQL = _with_ledger(_METRICS_BODY.replace("\nSELECT ticker, final_nav", ",\nm AS (SELECT ticker, final_nav", 1)
                                  + """),
j AS (SELECT m.*, t.sector FROM m LEFT JOIN tickers t ON m.ticker = t.ticker)
SELECT sector, count(*) AS n_tickers, avg(sharpe) AS mean_sharpe, avg(total_return) AS mean_total_return,
       avg(max_drawdown) AS mean_max_drawdown, sum(total_cost) AS total_cost
FROM j GROUP BY sector""")

TOP_TICKERS_BY_SHARPE_SQL = _with_ledger(
    _METRICS_BODY.replace("\nSELECT ticker, final_nav", ",\nm AS (SELECT ticker, final_nav", 1) + """)
SELECT CAST(row_number() OVER (ORDER BY sharpe DESC, ticker) AS INTEGER) AS sharpe_rank, ticker, sharpe,
       total_return, max_drawdown
FROM m WHERE sharpe IS NOT NULL ORDER BY sharpe DESC, ticker LIMIT 10""")

DRAWDOWN_EPISODES_SQL = _with_ledger("""
f AS (SELECT ticker, date, nav, nav < max(nav) OVER (PARTITION BY ticker ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS under FROM ledger),
g AS (SELECT *, sum(CASE WHEN under THEN 0 ELSE 1 END) OVER (PARTITION BY ticker ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f),
e AS (SELECT ticker, grp, min(date) FILTER (WHERE NOT under) AS peak_date, max(nav) FILTER (WHERE NOT under) AS peak_nav,
             arg_min(date, (nav, date)) FILTER (WHERE under) AS trough_date, min(nav) FILTER (WHERE under) AS trough_nav,
             count(*) FILTER (WHERE under) AS n_rows
      FROM g GROUP BY ticker, grp),
r AS (SELECT *, lead(peak_date) OVER (PARTITION BY ticker ORDER BY grp) AS recovery_date FROM e)
SELECT ticker, peak_date, trough_date, recovery_date, trough_nav / peak_nav - 1 AS depth, n_rows
FROM r WHERE n_rows > 0""")


def _ic_sql(x: str) -> str:
    both = f"{x} IS NOT NULL AND fwd_ret_5d IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({x}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop(fwd_ret_5d) FILTER (WHERE {both}) > 0 THEN corr({x}, fwd_ret_5d) END")


def _alpha_ic_sql() -> str:
    from .signals import SIGNALS_CTE
    return f"""WITH {SIGNALS_CTE}
SELECT ticker, {_ic_sql('alpha_trend')} AS ic_trend, {_ic_sql('alpha_reversion')} AS ic_reversion,
       {_ic_sql('alpha_sentiment')} AS ic_sentiment, {_ic_sql('alpha_combined')} AS ic_combined,
       count(*) FILTER (WHERE alpha_combined IS NOT NULL AND fwd_ret_5d IS NOT NULL) AS n_combined
FROM alphas GROUP BY ticker"""


ALPHA_FORWARD_CORRELATION_SQL = _alpha_ic_sql()

ROUNDED_METRICS_SQL = ("SELECT ticker, " + ", ".join(f"round({c}, 10) AS {c}" for c in METRIC_COLUMNS)
                       + " FROM (" + PERFORMANCE_METRICS_SQL + ")")


def signal_decay(alphas: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Correlation of the blended signal with forward returns over several horizons, per ticker.

    One row per (ticker, horizon): how fast the signal's predictive edge fades.
    Forward returns count rows (bars); the correlation uses rows where both the
    signal and that horizon's return exist, NULL below 2 rows or at zero variance.
    """
    w = series_window()
    fwd = {h: F.lead("close", h).over(w) / F.col("close") - F.lit(1.0) for h in horizons}
    wide = alphas.select("ticker", "alpha_combined", *[fwd[h].alias(f"_fwd{h}") for h in horizons])
    aggs = []
    for h in horizons:
        both = F.col("alpha_combined").isNotNull() & F.col(f"_fwd{h}").isNotNull()
        aggs += [pearson("alpha_combined", f"_fwd{h}").alias(f"_ic{h}"), F.count_if(both).alias(f"_n{h}")]
    per_ticker = wide.groupBy("ticker").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_ic{h}").alias("ic"),
                              F.col(f"_n{h}").alias("n_rows")) for h in horizons])
    return per_ticker.select("ticker", F.inline(rows))


def regime_transition_returns(backtest: DataFrame, horizon: int = 10) -> DataFrame:
    """What follows each regime flip: strategy and buy-and-hold returns over the next ``horizon`` bars.

    One row per row whose regime differs from the previous row's.  strategy_ret
    compounds strategy_ret_1d over the ``horizon`` rows after the flip; hold_ret
    is close ``horizon`` rows later over the flip day's close, minus 1.  Both are
    NULL when fewer than ``horizon`` rows follow.
    """
    w = series_window()
    ahead = w.rowsBetween(1, int(horizon))
    flagged = backtest.select(
        "ticker", "date", "regime", "close",
        F.lag("regime").over(w).alias("from_regime"),
        F.when(F.count("strategy_ret_1d").over(ahead) == F.lit(int(horizon)),
               F.product(F.lit(1.0) + F.col("strategy_ret_1d")).over(ahead) - F.lit(1.0)).alias("strategy_ret"),
        (F.lead("close", int(horizon)).over(w) / F.col("close") - F.lit(1.0)).alias("hold_ret"))
    return flagged.where(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("regime"))).select(
        "ticker", "date", "from_regime", F.col("regime").alias("to_regime"), "strategy_ret", "hold_ret")


def sector_rotation_exposure(targets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per sector and week (Monday start): tickers with a row, mean target weight, share of liquid rows.

    Shows how sizing rotates across sectors.  Tickers without a sector (or
    without a master row) form one group with a NULL sector.
    """
    sectors = tickers.select("ticker", "sector")
    rows = targets.select("ticker", "date", "target_weight_raw", "liquidity_ok").join(sectors, "ticker", "left")
    return (rows.withColumn("week", F.date_trunc("week", F.col("date")).cast("date"))
            .groupBy("sector", "week").agg(
                F.count_distinct("ticker").alias("n_tickers"),
                F.avg("target_weight_raw").alias("mean_target"),
                F.avg(F.col("liquidity_ok").cast("double")).alias("liquid_share")))


def cost_attribution(backtest: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker and calendar year: trading days and trade cost split by its cost components.

    Each day's trade cost is divided in proportion to its basis points: the fixed
    base, the fixed slippage, and the volatility bump (the rest of exec_cost_bps).
    The three parts add up to total_cost.
    """
    base, slip = float(params.base_cost_bps), float(params.slip_bps)
    share = F.try_divide(F.col("trade_cost"), F.col("exec_cost_bps"))
    rows = backtest.select("ticker", F.year("date").alias("year"), "turnover", "trade_cost",
                           (share * F.lit(base)).alias("_base"), (share * F.lit(slip)).alias("_slip"),
                           (share * (F.col("exec_cost_bps") - F.lit(base + slip))).alias("_bump"))
    return rows.groupBy("ticker", "year").agg(
        F.count_if(F.col("turnover") > 0).alias("trading_rows"),
        F.sum("trade_cost").alias("total_cost"),
        F.sum("_base").alias("base_cost"),
        F.sum("_slip").alias("slippage_cost"),
        F.sum("_bump").alias("volatility_cost"))
