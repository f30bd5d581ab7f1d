"""Walk-forward learning: what a training window would have chosen, judged on the window after it.

Training windows all start at a ticker's first date, so their statistics are running
ones, sampled where each window ends.  Nothing later enters them: a choice never
changes when more data arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import sharpe_expr
from ..functions.windows import running, series_window
from ..sources.warehouse import Warehouse
from .performance import pearson
from .splits import rows_in_test_windows, state_at_train_end, walk_forward_splits, walk_forward_test_metrics

SLEEVES = ["alpha_trend", "alpha_reversion", "alpha_sentiment"]
WEIGHTS = ["w_trend", "w_reversion", "w_sentiment"]
# Sharpe ratios so close to the best are tied with it.
TIE = 1e-9
# Weight of the squared signal weights against the mean squared error.
RIDGE = 0.001


def select_parameters(backtests: DataFrame, warehouse: Warehouse, default_config: int = 1,
                      params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker and split, the parameter set with the best training Sharpe and how it does on the test window.

    ``backtests`` holds the daily backtest of every (config_id, ticker).  Of tied sets
    the smallest config_id wins.  The figures of ``default_config`` are there to compare.
    """
    account = ["config_id", "ticker"]
    r, so_far = "strategy_ret_1d", running(series_window(account))
    sharpe = sharpe_expr(F.avg(r).over(so_far), F.stddev_samp(r).over(so_far), params.bars_per_year)
    splits = walk_forward_splits(backtests.select("ticker", "date"), params)
    windows = backtests.select(*account).distinct().join(splits, "ticker")
    trained = state_at_train_end(backtests.select(*account, "date", sharpe.alias("state")), windows, account)

    rivals = Window.partitionBy("ticker", "split_id")
    best = F.max("state").over(rivals)
    tied = trained.withColumn("_tied", F.coalesce(F.col("state") >= best - F.lit(TIE), best.isNull()))
    chosen = F.col("config_id") == F.min(F.when(F.col("_tied"), F.col("config_id"))).over(rivals)
    # Stored: the test windows and the result both read it.
    wanted = warehouse.save(
        tied.withColumn("_chosen", chosen).where(F.col("_chosen") | (F.col("config_id") == default_config)), "chosen_parameters")
    tested = walk_forward_test_metrics(wanted, backtests, params, account).select(
        *account, "split_id", "test_return", "test_sharpe")
    figures = wanted.select(*account, "split_id", "state", "_chosen").join(tested, [*account, "split_id"])
    # Each condition holds for one row of a split, so every maximum is that row's value.
    default = F.col("config_id") == default_config
    found = figures.groupBy("ticker", "split_id").agg(
        *(F.max(F.when(F.col("_chosen"), F.col(c))).alias(name) for c, name in (
            ("config_id", "config_id"), ("state", "train_sharpe"), ("test_return", "test_return"), ("test_sharpe", "test_sharpe"))),
        *(F.max(F.when(default, F.col(c))).alias(f"default_{c}") for c in ("test_return", "test_sharpe")))
    return splits.join(found, ["ticker", "split_id"], "left").select(
        "ticker", "split_id", "test_start", "test_end", "config_id", "train_sharpe", "test_return", "test_sharpe",
        "default_test_return", "default_test_sharpe")


def _determinant(m: list[list[Column]]) -> Column:
    """Determinant of a 3 x 3 matrix of columns."""
    return reduce(lambda a, b: a + b, (
        m[0][i] * (m[1][(i + 1) % 3] * m[2][(i + 2) % 3] - m[1][(i + 2) % 3] * m[2][(i + 1) % 3]) for i in range(3)))


def learn_signal_weights(alphas: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker and split, signal weights fitted to the forward return by ridge regression, tested on the next window.

    A row is known once its forward return is, at its ticker's fifth later row; only
    rows known by the end of training are learned from.  Running means and covariances
    over the known rows hold all that the fit needs, and the three normal equations are
    solved by Cramer's rule, so no row is read once per window.
    """
    y = "fwd_ret_5d"
    rows = alphas.select("ticker", "date", *SLEEVES, "alpha_combined", y,
                         F.lead("date", params.forward_horizon).over(series_window()).alias("known"))
    complete = rows.where(reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in (*SLEEVES, y))))
    so_far = running(series_window(order="known"))
    moments = F.struct(
        F.count(F.lit(1)).over(so_far).alias("n"),
        *(F.avg(c).over(so_far).alias(f"mean_{c}") for c in (*SLEEVES, y)),
        *(F.covar_pop(a, b).over(so_far).alias(f"{a}_{b}") for i, a in enumerate(SLEEVES) for b in (*SLEEVES[i:], y)))
    splits = walk_forward_splits(alphas.select("ticker", "date"), params)
    trained = state_at_train_end(complete.select("ticker", F.col("known").alias("date"), moments.alias("state")), splits)

    def covariance(a: str, b: str) -> Column:
        first, second = sorted((a, b), key=[*SLEEVES, y].index)
        return F.col(f"state.{first}_{second}") + (F.lit(RIDGE) if a == b else F.lit(0.0))

    left = [[covariance(a, b) for b in SLEEVES] for a in SLEEVES]
    solved = trained.withColumn("_det", _determinant(left))
    for i, name in enumerate(WEIGHTS):
        swapped = [[covariance(a, y) if j == i else left[k][j] for j in range(3)] for k, a in enumerate(SLEEVES)]
        solved = solved.withColumn(name, _determinant(swapped) / F.col("_det"))
    explained = reduce(lambda a, b: a + b, (F.col(w) * F.col(f"state.mean_{s}") for w, s in zip(WEIGHTS, SLEEVES)))
    learned = solved.select(*splits.columns, F.coalesce("state.n", F.lit(0)).cast("long").alias("n_train"),
                            (F.col(f"state.mean_{y}") - explained).alias("intercept"), *WEIGHTS)

    forecast = reduce(lambda a, b: a + b, (F.col(w) * F.col(s) for w, s in zip(WEIGHTS, SLEEVES))) + F.col("intercept")
    tests = rows_in_test_windows(complete, learned).withColumn("_forecast", forecast)
    scores = tests.groupBy("ticker", "split_id").agg(pearson("_forecast", y).alias("learned_ic"),
                                                     pearson("alpha_combined", y).alias("fixed_ic"))
    return learned.join(scores, ["ticker", "split_id"], "left").select(
        "ticker", "split_id", "n_train", "intercept", *WEIGHTS, "learned_ic", "fixed_ic")
