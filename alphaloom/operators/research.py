"""Studies of what the strategy rests on: news reactions, ablations, revised bars and simulated years."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, StrategyParams
from ..functions.windows import running, series_window
from ..sources.schemas import BAR_VALUE_COLUMNS
from . import ledger, signals, sizing

# Trading days looked at around an article, its own session being 0.
REACTION_DAYS = range(-5, 11)
SENTIMENTS = {1: "positive", 0: "neutral", -1: "negative"}

VARIANTS = ("full", "no_sentiment", "no_gate", "next_day")

STRETCH_DAYS = 21
STRETCHES = 12
# Keeps the sampling error of a 5% quantile's rank near 0.2 points.
SIMULATED_YEARS = 10_000


def news_price_reaction(panel: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Mean return in excess of the panel's, per sentiment and trading day around an article.

    An article counts on its ticker's first trading day at or after its date.  Articles
    are summed per ticker and day first; every later step runs on the ticker's daily
    series, where neighbouring sessions are reached with lags instead of a join.
    """
    market = panel.groupBy("date").agg(F.avg("ret_1d").alias("_market"))
    days = panel.select("ticker", "date", "ret_1d").join(market, "date").select(
        "ticker", "date", F.lit(True).alias("_traded"), (F.col("ret_1d") - F.col("_market")).alias("_abnormal"))
    counts = {name: F.count_if(F.col("sentiment_score") == score) for score, name in SENTIMENTS.items()}
    articles = scored_news.groupBy("ticker", "date").agg(*(c.alias(name) for name, c in counts.items()))
    both = days.unionByName(articles, allowMissingColumns=True)
    # Backwards in time, a day's trading row comes before its articles, which then take the row last seen.
    backwards = running(series_window().orderBy(F.desc("date"), F.col("_traded").desc_nulls_last()))
    traded_date = F.when(F.col("_traded"), F.col("date"))
    placed = both.withColumns({
        "_session": F.last(traded_date, ignorenulls=True).over(backwards),
        "_first": F.min(traded_date).over(series_window().rowsBetween(-2**63, 2**63 - 1)),
    }).where("date >= _first AND _session IS NOT NULL")
    sessions = placed.groupBy("ticker", F.col("_session").alias("date")).agg(
        F.max("_abnormal").alias("_abnormal"), *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts))
    w = series_window()
    around = [F.struct(F.lit(name).alias("sentiment"), F.lit(k).alias("day_offset"), F.lag(name, k).over(w).alias("n"))
              for name in counts for k in REACTION_DAYS]
    reactions = (sessions.select("_abnormal", F.array(*around).alias("_around"))
                 .select("_abnormal", F.inline("_around")).where("n > 0")
                 .groupBy("sentiment", "day_offset").agg(
                     F.sum("n").alias("n_articles"),
                     (F.sum(F.col("n") * F.col("_abnormal")) / F.sum("n")).alias("mean_abnormal")))
    return reactions.withColumn("cumulative_abnormal",
                                F.sum("mean_abnormal").over(running(series_window("sentiment", "day_offset"))))


def strategy_variants(feature_store: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Targets of the full strategy and of three runs that each differ in one point, told apart by ``variant``.

    ``no_sentiment`` scores every article 0, ``no_gate`` blends every row with the
    risk_on weights, and ``next_day`` trades on the target of the row before.
    """
    # The signal windows run once, for all variants.
    z = signals.with_raw_signal_zscores(feature_store, params).select(
        "ticker", "date", "ret_1d", "adv_dollars_20d", "v", *signals.RAW_Z_COLUMNS)
    rows = z.withColumn("variant", F.explode(F.array(*map(F.lit, VARIANTS))))
    # A signal that never changes has a score of 0 wherever its window is full.
    silent = (F.col("variant") == "no_sentiment") & F.col("sentiment_z").isNotNull()
    rows = rows.withColumn("sentiment_z", F.when(silent, F.lit(0.0)).otherwise(F.col("sentiment_z")))
    # No volatility exceeds a missing threshold, so every row counts as risk_on.
    own = replace(params, vol_regime_threshold=F.when(F.col("variant") != "no_gate", F.lit(float(params.vol_regime_threshold))))
    targets = sizing.with_position_sizing(signals.gate_signals(rows, own), own).select(
        "variant", "ticker", "date", "ret_1d", "target_weight_raw", "exec_cost_bps")
    late = F.lag("target_weight_raw", 1, 0.0).over(series_window(["variant", "ticker"]))
    return targets.withColumn("target_weight_raw", F.when(F.col("variant") == "next_day", late).otherwise(F.col("target_weight_raw")))


def backtest_variants(targets: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The weekly backtest of every (variant, ticker) account."""
    return ledger.backtest_weekly(targets, params, ["variant", "ticker"])


def revision_impact(bars_before: DataFrame, bars_after: DataFrame, run_before: DataFrame, run_after: DataFrame) -> DataFrame:
    """Per ticker, how many bars a merge adds or revises, and what that changes in the backtest.

    Regimes, targets and account values are compared on dates that both runs hold.
    """
    def bars(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("ticker", "date", F.struct(*BAR_VALUE_COLUMNS).alias(name))

    def run(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("ticker", "date", F.struct("regime", "target_weight_raw", "nav").alias(name))

    added = F.col("_old").isNull()
    # Dates that only the stored bars hold don't occur: a merge removes nothing.
    changes = (bars(bars_after, "_new").join(bars(bars_before, "_old"), ["ticker", "date"], "left")
               .where(added | ~F.col("_new").eqNullSafe(F.col("_old")))
               .groupBy("ticker").agg(F.count_if(added).alias("bars_added"), F.count_if(~added).alias("bars_revised"),
                                      F.min("date").alias("first_change")))
    both = F.col("_b").isNotNull()
    effects = (run(run_after, "_a").join(run(run_before, "_b"), ["ticker", "date"], "left").groupBy("ticker").agg(
        F.count_if(both & ~F.col("_a.regime").eqNullSafe(F.col("_b.regime"))).alias("regimes_changed"),
        F.count_if(both & (F.abs(F.col("_a.target_weight_raw") - F.col("_b.target_weight_raw")) > 1e-9)).alias("targets_changed"),
        F.max(F.when(both, F.struct("date", F.col("_b.nav").alias("b"), F.col("_a.nav").alias("a")))).alias("_last")))
    return effects.join(changes, "ticker", "left").select(
        "ticker", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars_added", "bars_revised")), "first_change",
        "regimes_changed", "targets_changed", F.col("_last.b").alias("nav_before"), F.col("_last.a").alias("nav_after"))


def simulated_years(returns: np.ndarray, seed: int, years: int = SIMULATED_YEARS) -> tuple[np.ndarray, np.ndarray]:
    """Return and deepest drawdown of years that join random stretches of ``returns``."""
    starts = np.random.default_rng(seed).integers(0, len(returns) - STRETCH_DAYS + 1, (years, STRETCHES))
    drawn = returns[(starts[:, :, None] + np.arange(STRETCH_DAYS)).reshape(years, -1)]
    values = np.cumprod(np.hstack([np.ones((years, 1)), 1.0 + drawn]), axis=1)
    return values[:, -1] - 1.0, (values / np.maximum.accumulate(values, axis=1)).min(axis=1) - 1.0


def yearly_risk(backtest: DataFrame) -> DataFrame:
    """Chance of a losing year, and bad years' return and drawdown, per ticker with a year of history or more.

    A ticker's daily returns, a few thousand at most, are one group.  The draws depend
    on its name only, so a rerun gives the same figures and other tickers change nothing.
    """
    def simulate(rows: pd.DataFrame) -> pd.DataFrame:
        ticker = rows["ticker"].iloc[0]
        found = []
        if len(rows) >= STRETCH_DAYS * STRETCHES:
            returns, drawdowns = simulated_years(rows.sort_values("date")["strategy_ret_1d"].to_numpy(), zlib.crc32(ticker.encode()))
            found.append((ticker, len(rows), (returns < -1e-9).mean(), np.quantile(returns, 0.05), np.quantile(drawdowns, 0.05)))
        return pd.DataFrame(found, columns=["ticker", "n_rows", "loss_probability", "return_5pct", "drawdown_5pct"])

    return backtest.select("ticker", "date", "strategy_ret_1d").groupBy("ticker").applyInPandas(
        simulate, "ticker string, n_rows long, loss_probability double, return_5pct double, drawdown_5pct double")
