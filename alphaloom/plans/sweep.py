"""The strategy once per parameter set.

Parameters come in two kinds.  Window lengths and lags (vol_lookback,
mom_lookback, rev_lookback, z_window) shape the plan itself, so each distinct
combination of them gets its own signal plan.  Every other parameter is a
plain number: the parameter table is joined onto the signal rows, and
regime, sizing, costs, the ledger and the metrics run once for all parameter
sets, with (config_id, ticker) as the account key.

Stages no parameter touches (clean bars, clean and scored news, daily
sentiment) are built and stored once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..operators import features, ledger, performance, signals, sizing
from ..sources.warehouse import Warehouse
from .pipeline import BACKTEST_OUTPUT, StrategyPipeline

STRUCTURAL = ("vol_lookback", "mom_lookback", "rev_lookback", "z_window")
SCALAR = ("vol_regime_threshold", "max_position", "min_adv_dollars", "vol_target", "base_cost_bps", "slip_bps",
          "initial_capital", "max_turnover")
# The parameters that the ledger reads.
LEDGER_PARAMS = ("initial_capital", "max_turnover", "rebalance_weekday")

ACCOUNT = ["config_id", "ticker"]


def sweep_backtests(raw_bars: DataFrame, raw_news: DataFrame, scores: DataFrame, configs: DataFrame,
                    warehouse: Warehouse, base: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The backtest of every (config_id, ticker), day by day."""
    shared = StrategyPipeline(raw_bars, raw_news, scores, base, warehouse)
    clean_bars, daily = shared.clean_bars, shared.daily_sentiment

    # Distinct window shapes: a handful of rows read on the driver to build one plan each.
    shapes = configs.select(*STRUCTURAL).distinct().orderBy(*STRUCTURAL).collect()
    feature_stores: dict[int, DataFrame] = {}
    parts = []
    for shape in shapes:
        params = base.with_overrides(shape.asDict())
        if params.vol_lookback not in feature_stores:
            feature_stores[params.vol_lookback] = warehouse.save_bucketed(
                features.build_feature_store_from_bars(clean_bars, daily, params),
                f"feature_store_vol{params.vol_lookback}")
        z = signals.with_raw_signal_zscores(feature_stores[params.vol_lookback], params)
        parts.append(z.select("ticker", "date", "close", "ret_1d", "adv_dollars_20d", "v", *signals.RAW_Z_COLUMNS,
                              *[F.lit(int(shape[c])).alias(c) for c in STRUCTURAL]))
    if not parts:
        return warehouse.spark.createDataFrame(
            [], "config_id bigint, ticker string, date date, " + ", ".join(f"{c} double" for c in BACKTEST_OUTPUT[2:]))

    cfg = configs.select("config_id", *[F.col(c).cast("int") for c in STRUCTURAL],
                         *[F.col(c).cast("double") for c in SCALAR], "rebalance_weekday")
    rows = reduce(DataFrame.unionByName, parts).join(F.broadcast(cfg), list(STRUCTURAL))
    as_columns = replace(base, rebalance_weekday=F.col("rebalance_weekday"),
                         **{c: F.col(c) for c in SCALAR})
    # Stored: the ledger reads the targets twice.  There is a row per parameter set, so only what the ledger needs.
    targets = warehouse.save(sizing.with_position_sizing(signals.gate_signals(rows, as_columns), as_columns).select(
        *ACCOUNT, "date", "ret_1d", "target_weight_raw", "exec_cost_bps", *LEDGER_PARAMS), "sweep_targets")
    return ledger.backtest_weekly(targets, as_columns, key=ACCOUNT).select(
        F.col("config_id").cast("long").alias("config_id"), *BACKTEST_OUTPUT)


def parameter_sweep(raw_bars: DataFrame, raw_news: DataFrame, scores: DataFrame, configs: DataFrame,
                    warehouse: Warehouse, base: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Ten performance figures per (config_id, ticker)."""
    backtests = sweep_backtests(raw_bars, raw_news, scores, configs, warehouse, base)
    return warehouse.save(performance.performance_metrics(backtests, base, key=ACCOUNT), "sweep_metrics")
