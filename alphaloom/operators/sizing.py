"""Long-only position sizing and execution costs (row-wise, no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import clip, param


def liquidity_ok(params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """1 when 20-bar dollar ADV (NULL read as 0) reaches the minimum, else 0."""
    adv = F.coalesce(F.col("adv_dollars_20d"), F.lit(0.0))
    return (adv >= param(params.min_adv_dollars)).cast("long")


def base_weight(params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """Sigmoid of the blended signal; a NULL signal counts as 0 (half of max_position)."""
    a = F.coalesce(F.col("alpha_combined"), F.lit(0.0))
    return param(params.max_position) * (F.lit(1.0) / (F.lit(1.0) + F.exp(-a)))


def annual_vol(v: Column, params: StrategyParams = DEFAULT_PARAMS) -> Column:
    return v * F.lit(float(params.bars_per_year) ** 0.5)


def vol_scale(av: Column, params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """Scale down only: min(1, vol_target / annual vol), 0 when the volatility is ~0."""
    return F.when(av > param(params.vol_floor),
                  clip(param(params.vol_target) / av, 0.0, 1.0)).otherwise(F.lit(0.0))


def exec_cost_bps(v: Column, params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """base + slippage + a volatility bump that saturates at cost_bump_vol."""
    bump = param(params.cost_bump_bps) * clip(v / param(params.cost_bump_vol), 0.0, 1.0)
    return param(params.base_cost_bps) + param(params.slip_bps) + bump


def with_position_sizing(alphas: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Add liquidity_ok, base_weight, annual_vol, vol_scale, target_weight_raw, exec_cost_bps.

    Expects the carried volatility ``v`` (added by the signal step).
    """
    sized = alphas.withColumns({
        "liquidity_ok": liquidity_ok(params),
        "base_weight": base_weight(params),
        "annual_vol": annual_vol(F.col("v"), params),
    }).withColumn("vol_scale", vol_scale(F.col("annual_vol"), params))
    return sized.withColumns({
        "target_weight_raw": F.when(F.col("liquidity_ok") == 1, F.col("base_weight") * F.col("vol_scale"))
                              .otherwise(F.lit(0.0)),
        "exec_cost_bps": exec_cost_bps(F.col("v"), params),
    })
