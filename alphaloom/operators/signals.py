"""Trend, reversion and sentiment signals, the volatility regime and the gated blend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.columns import clip, param
from ..functions.windows import forward_fill, series_window, with_rolling_zscores

ALPHA_COLUMNS = ["alpha_trend", "alpha_reversion", "alpha_sentiment", "regime", "alpha_combined"]
RAW_Z_COLUMNS = ["trend_z", "reversion_z", "sentiment_z"]


def carried_volatility(c: str = "vol_21d") -> Column:
    """v: the latest non-null volatility up to the row, 0 during warm-up."""
    return forward_fill(c, series_window(), 0.0)


def regime_of(v: Column, params: StrategyParams = DEFAULT_PARAMS) -> Column:
    return F.when(v > param(params.vol_regime_threshold), F.lit("risk_off")).otherwise(F.lit("risk_on"))


def with_volatility_regime(panel: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Add v (carried volatility) and regime; vol_21d itself is unchanged."""
    return panel.withColumn("v", carried_volatility()).withColumn("regime", regime_of(F.col("v"), params))


def _blend(weights: tuple[float, float, float]) -> Column:
    a, b, c = (F.lit(float(x)) for x in weights)
    return a * F.col("alpha_trend") + b * F.col("alpha_reversion") + c * F.col("alpha_sentiment")


def with_raw_signal_zscores(features: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Unclipped z-scores of the three signal inputs, plus v and regime."""
    w = series_window()
    inputs = features.withColumns({
        "_mom": F.col("close") / F.lag("close", params.mom_lookback).over(w) - F.lit(1.0),
        "_rev": F.col("close") / F.lag("close", params.rev_lookback).over(w) - F.lit(1.0),
        "_sent": F.coalesce(F.col("sent_mean"), F.lit(0.0)),
        "v": carried_volatility(),
    })
    scored = with_rolling_zscores(inputs, {"trend_z": "_mom", "reversion_z": "_rev", "sentiment_z": "_sent"},
                                  params.z_window, epsilon=params.epsilon)
    return scored.withColumns({
        "reversion_z": -F.col("reversion_z"),
        "regime": regime_of(F.col("v"), params),
    }).drop("_mom", "_rev", "_sent")


def with_alphas(features: DataFrame, params: StrategyParams = DEFAULT_PARAMS,
                keep_raw: bool = False) -> DataFrame:
    """Clipped sleeves, regime and the regime-gated blend (NULL when any sleeve is NULL).

    With ``keep_raw`` the unclipped z-scores and the pre-clip blend stay as columns.
    """
    return gate_signals(with_raw_signal_zscores(features, params), params, keep_raw)


def gate_signals(z: DataFrame, params: StrategyParams = DEFAULT_PARAMS, keep_raw: bool = False) -> DataFrame:
    """From unclipped z-scores and v: clipped sleeves, regime and the gated, clipped blend.

    Row-wise only, so the regime threshold may be a column (one plan for many parameter sets).
    """
    b = params.clip_bound
    sleeves = z.withColumns({
        "alpha_trend": clip("trend_z", -b, b),
        "alpha_reversion": clip("reversion_z", -b, b),
        "alpha_sentiment": clip("sentiment_z", -b, b),
        "regime": regime_of(F.col("v"), params),
    })
    blend = F.when(F.col("regime") == "risk_on", _blend(params.risk_on_weights)).otherwise(
        _blend(params.risk_off_weights))
    out = sleeves.withColumn("blend_raw", blend).withColumn("alpha_combined", clip("blend_raw", -b, b))
    if keep_raw:
        return out
    return out.drop(*RAW_Z_COLUMNS, "blend_raw")


# Reference SQL (DuckDB) for the feature store, signals and regime.
def clip_sql(expr: str, bound: float = 3.0) -> str:
    """SQL text of the null-keeping fixed-bound clip."""
    return (f"(CASE WHEN ({expr}) < -{bound} THEN -{bound}::DOUBLE WHEN ({expr}) > {bound} THEN {bound}::DOUBLE "
            f"ELSE ({expr}) END)")


def zscore_sql(x: str, window: str = "w60", n: int = 60) -> str:
    """SQL text of the rolling z-score: NULL before n values, 0 for a flat window."""
    return (f"(CASE WHEN count({x}) OVER {window} = {n} THEN CASE WHEN max({x}) OVER {window} = min({x}) OVER "
            f"{window} THEN 0.0::DOUBLE ELSE ({x} - avg({x}) OVER {window}) / (stddev_samp({x}) OVER {window} "
            f"+ 1e-12) END END)")


def _signals_cte() -> str:
    from .features import BAR_FEATURES_CTE
    from .sentiment import SCORED_NEWS_CTE
    blend_on = "0.6::DOUBLE * alpha_trend + 0.2::DOUBLE * alpha_reversion + 0.2::DOUBLE * alpha_sentiment"
    blend_off = "0.2::DOUBLE * alpha_trend + 0.6::DOUBLE * alpha_reversion + 0.2::DOUBLE * alpha_sentiment"
    return f"""{BAR_FEATURES_CTE}, {SCORED_NEWS_CTE},
feature_store AS (
  SELECT p.*, coalesce(d.sent_mean, 0.0::DOUBLE) AS sent_mean, coalesce(d.sent_sum, 0.0::DOUBLE) AS sent_sum,
         coalesce(d.sent_count, 0)::BIGINT AS sent_count
  FROM returns_panel p LEFT JOIN daily_sentiment d ON p.ticker = d.ticker AND p.date = d.date),
signal_inputs AS (
  SELECT *,
    close / lag(close, 20) OVER w - 1 AS mom,
    close / lag(close, 5) OVER w - 1 AS rev,
    coalesce(last_value(vol_21d IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0::DOUBLE) AS v
  FROM feature_store WINDOW w AS (PARTITION BY ticker ORDER BY date)),
signal_z AS (
  SELECT *, {zscore_sql('mom')} AS trend_z, -{zscore_sql('rev')} AS reversion_z,
         {zscore_sql('sent_mean')} AS sentiment_z,
         CASE WHEN v > 0.02 THEN 'risk_off' ELSE 'risk_on' END AS regime
  FROM signal_inputs
  WINDOW w60 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)),
sleeves AS (
  SELECT *, {clip_sql('trend_z')} AS alpha_trend, {clip_sql('reversion_z')} AS alpha_reversion,
         {clip_sql('sentiment_z')} AS alpha_sentiment
  FROM signal_z),
alphas AS (
  SELECT *, CASE WHEN regime = 'risk_on' THEN {blend_on} ELSE {blend_off} END AS blend_raw,
         {clip_sql(f"CASE WHEN regime = 'risk_on' THEN {blend_on} ELSE {blend_off} END")} AS alpha_combined
  FROM sleeves),
targets AS (
  SELECT *,
    (CASE WHEN coalesce(adv_dollars_20d, 0) >= 5000000 THEN 1 ELSE 0 END)::BIGINT AS liquidity_ok,
    1.0::DOUBLE / (1.0::DOUBLE + exp(-coalesce(alpha_combined, 0.0::DOUBLE))) AS base_weight,
    v * sqrt(252) AS annual_vol,
    CASE WHEN v * sqrt(252) > 1e-6 THEN least(1.0::DOUBLE, 0.10::DOUBLE / (v * sqrt(252))) ELSE 0.0::DOUBLE END
      AS vol_scale,
    10.0::DOUBLE + 5.0::DOUBLE + 10.0::DOUBLE * least(1.0::DOUBLE, v / 0.03::DOUBLE) AS exec_cost_bps
  FROM alphas),
sized AS (
  SELECT *, CASE WHEN liquidity_ok = 1 THEN base_weight * vol_scale ELSE 0.0::DOUBLE END AS target_weight_raw
  FROM targets)"""


SIGNALS_CTE = _signals_cte()
FEATURE_STORE_SQL = f"WITH {SIGNALS_CTE} SELECT * FROM feature_store"
ALPHAS_SQL = (f"WITH {SIGNALS_CTE} SELECT ticker, date, alpha_trend, alpha_reversion, alpha_sentiment, regime, "
              f"alpha_combined FROM alphas")
RAW_SIGNAL_ZSCORES_SQL = f"WITH {SIGNALS_CTE} SELECT ticker, date, trend_z, reversion_z, sentiment_z FROM signal_z"
VOLATILITY_REGIME_SQL = f"WITH {SIGNALS_CTE} SELECT ticker, date, vol_21d, v, regime FROM signal_z"
REGIME_CHANGES_SQL = f"""WITH {SIGNALS_CTE},
flips AS (SELECT ticker, date, lag(regime) OVER (PARTITION BY ticker ORDER BY date) AS from_regime,
                 regime AS to_regime, v FROM signal_z)
SELECT * FROM flips WHERE from_regime IS NOT NULL AND from_regime <> to_regime"""
LIQUIDITY_FLAG_SQL = f"WITH {SIGNALS_CTE} SELECT ticker, date, adv_dollars_20d, liquidity_ok FROM sized"
EXECUTION_COST_SQL = f"WITH {SIGNALS_CTE} SELECT ticker, date, v, exec_cost_bps FROM sized"
POSITION_SIZING_SQL = (f"WITH {SIGNALS_CTE} SELECT ticker, date, base_weight, annual_vol, vol_scale, "
                       f"target_weight_raw FROM sized")
TARGETS_SQL = (f"WITH {SIGNALS_CTE} SELECT ticker, date, close, ret_1d, liquidity_ok, target_weight_raw, "
               f"exec_cost_bps FROM sized")
REBALANCE_CALENDAR_SQL = (f"WITH {SIGNALS_CTE} SELECT ticker, date, dayofweek(date) = 5 AS is_rebalance "
                          f"FROM returns_panel")
LATEST_TARGETS_SQL = f"""WITH {SIGNALS_CTE}
SELECT ticker, date, close, regime, alpha_combined, liquidity_ok, target_weight_raw, exec_cost_bps FROM sized
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""
FEATURE_WARMUP_DATES_SQL = f"""WITH {SIGNALS_CTE}
SELECT ticker, count(*) AS panel_rows, min(date) AS first_date,
  min(date) FILTER (WHERE adv_dollars_20d IS NOT NULL) AS first_adv,
  min(date) FILTER (WHERE vol_21d IS NOT NULL) AS first_vol,
  min(date) FILTER (WHERE alpha_sentiment IS NOT NULL) AS first_sentiment,
  min(date) FILTER (WHERE alpha_reversion IS NOT NULL) AS first_reversion,
  min(date) FILTER (WHERE alpha_trend IS NOT NULL) AS first_trend,
  min(date) FILTER (WHERE alpha_combined IS NOT NULL) AS first_combined
FROM alphas GROUP BY ticker"""
CLIPPED_SIGNAL_COUNTS_SQL = f"""WITH {SIGNALS_CTE}
SELECT ticker, count(*) AS n_rows,
  count(*) FILTER (WHERE abs(trend_z) > 3) AS trend_clipped,
  count(*) FILTER (WHERE abs(reversion_z) > 3) AS reversion_clipped,
  count(*) FILTER (WHERE abs(sentiment_z) > 3) AS sentiment_clipped,
  count(*) FILTER (WHERE abs(blend_raw) > 3) AS blend_clipped,
  count(*) FILTER (WHERE regime = 'risk_off') AS risk_off_rows,
  count(alpha_combined) AS combined_rows
FROM alphas GROUP BY ticker"""
SENTIMENT_COVERAGE_SQL = f"""WITH {SIGNALS_CTE},
panel AS (SELECT ticker, count(*) AS panel_rows, count(*) FILTER (WHERE sent_count > 0) AS panel_rows_with_news
          FROM feature_store GROUP BY ticker),
lost AS (SELECT d.ticker, count(*) AS sentiment_days, count(*) FILTER (WHERE f.date IS NULL) AS days_without_bar,
                coalesce(sum(d.sent_count) FILTER (WHERE f.date IS NULL), 0) AS articles_without_bar
         FROM daily_sentiment d LEFT JOIN feature_store f ON d.ticker = f.ticker AND d.date = f.date
         GROUP BY d.ticker)
SELECT coalesce(panel.ticker, lost.ticker) AS ticker, coalesce(panel_rows, 0) AS panel_rows,
       coalesce(panel_rows_with_news, 0) AS panel_rows_with_news, coalesce(sentiment_days, 0) AS sentiment_days,
       coalesce(days_without_bar, 0) AS days_without_bar, coalesce(articles_without_bar, 0) AS articles_without_bar
FROM panel FULL JOIN lost ON panel.ticker = lost.ticker"""
