"""Strategy parameters.

One frozen dataclass carries every tunable of the strategy, including the
constants the method fixes (forward horizon, volume window, clip bound, gate
weights).  Jobs take a ``StrategyParams`` so a parameter sweep only builds the
same plan with other literals.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import Any, Mapping

# Weekday names accepted for the rebalance schedule, mapped to Spark's
# dayofweek() numbering (Sunday = 1 ... Saturday = 7).
WEEKDAY_CODES = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}


@dataclass(frozen=True)
class StrategyParams:
    # Market features.
    vol_lookback: int = 21
    forward_horizon: int = 5
    adv_window: int = 20
    # Signals.
    mom_lookback: int = 20
    rev_lookback: int = 5
    z_window: int = 60
    vol_regime_threshold: float = 0.02
    clip_bound: float = 3.0
    epsilon: float = 1e-12
    # Gate weights (trend, reversion, sentiment) in each regime.
    risk_on_weights: tuple[float, float, float] = (0.6, 0.2, 0.2)
    risk_off_weights: tuple[float, float, float] = (0.2, 0.6, 0.2)
    # Sizing and costs.
    max_position: float = 1.0
    min_adv_dollars: float = 5_000_000.0
    vol_target: float = 0.10
    bars_per_year: int = 252
    vol_floor: float = 1e-6
    base_cost_bps: float = 10.0
    slip_bps: float = 5.0
    cost_bump_bps: float = 10.0
    cost_bump_vol: float = 0.03
    # Ledger.
    rebalance_weekday: str = "FRI"
    initial_capital: float = 100_000.0
    max_turnover: float = 0.25
    # Evaluation.
    train_years: int = 2
    test_months: int = 3
    rolling_sharpe_window: int = 63

    @property
    def rebalance_dow(self) -> int:
        """Spark dayofweek() code of the rebalance weekday."""
        return WEEKDAY_CODES[self.rebalance_weekday.strip().upper()[:3]]

    def with_overrides(self, values: Mapping[str, Any]) -> "StrategyParams":
        """Copy with the known fields of ``values`` replaced (unknown keys ignored)."""
        names = {f.name for f in fields(self)}
        kept = {k: v for k, v in values.items() if k in names and v is not None}
        for key in ("vol_lookback", "mom_lookback", "rev_lookback", "z_window",
                    "train_years", "test_months"):
            if key in kept:
                kept[key] = int(kept[key])
        for key in ("vol_regime_threshold", "max_position", "min_adv_dollars", "vol_target",
                    "base_cost_bps", "slip_bps", "initial_capital", "max_turnover"):
            if key in kept:
                kept[key] = float(kept[key])
        return replace(self, **kept)


DEFAULT_PARAMS = StrategyParams()

# Columns of the strategy_configs table that map onto StrategyParams fields.
CONFIG_COLUMNS = (
    "vol_lookback", "mom_lookback", "rev_lookback", "z_window", "vol_regime_threshold",
    "max_position", "min_adv_dollars", "vol_target", "base_cost_bps", "slip_bps",
    "rebalance_weekday", "initial_capital", "max_turnover", "train_years", "test_months",
)
