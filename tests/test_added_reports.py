"""Reports beyond the core strategy, checked against brute-force pandas versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from alphaloom.plans import jobs
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.sources.raw import read_table


def _pipeline(spark, data_dir):
    raw = [read_table(spark, data_dir, n) for n in ("bar_history", "news_raw", "article_scores")]
    return StrategyPipeline(*raw)


def _same(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=tol,
                                                                                          abs_tol=tol)


def test_news_sentiment_drift_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = _pipeline(spark, data_dir).scored_news.select("ticker", "date", "sentiment_score").toPandas()
    scored["m"] = [d.year * 12 + d.month for d in scored["date"]]
    monthly = scored.groupby(["ticker", "m"]).agg(n=("sentiment_score", "size"), s=("sentiment_score", "sum"))
    expected = {}
    for (t, m), row in monthly.iterrows():
        prev = monthly.loc[t]
        prev = prev[(prev.index >= m - 12) & (prev.index <= m - 1)]
        trailing = prev["s"].sum() / prev["n"].sum() if len(prev) else None
        mean = row["s"] / row["n"]
        expected[(t, m)] = (int(row["n"]), mean, trailing, None if trailing is None else mean - trailing)
    out = jobs.news_sentiment_drift_job(spark, data_dir).collect()
    assert len(out) == len(expected)
    for r in out:
        e = expected[(r.ticker, r.month.year * 12 + r.month.month)]
        assert r.n_articles == e[0] and _same(r.mean_score, e[1])
        assert _same(r.trailing_mean, e[2]) and _same(r.drift, e[3])


def test_signal_decay_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    alphas = _pipeline(spark, data_dir).alphas.select("ticker", "date", "close", "alpha_combined").toPandas()
    out = {(r.ticker, r.horizon): r for r in jobs.signal_decay_job(spark, data_dir).collect()}
    assert len(out) == 3 * alphas["ticker"].nunique()
    for t, g in alphas.sort_values("date").groupby("ticker"):
        for h in (1, 5, 20):
            fwd = g["close"].shift(-h) / g["close"] - 1
            both = pd.DataFrame({"a": g["alpha_combined"], "f": fwd}).dropna()
            r = out[(t, h)]
            assert r.n_rows == len(both)
            ic = float(np.corrcoef(both["a"], both["f"])[0, 1]) if len(both) >= 2 else None
            assert _same(r.ic, ic, 1e-7)


def test_regime_transition_returns_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    bt = _pipeline(spark, data_dir).backtest.select("ticker", "date", "regime", "close", "strategy_ret_1d").toPandas()
    expected = {}
    for t, g in bt.sort_values("date").groupby("ticker"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            if g.regime[i] != g.regime[i - 1]:
                nxt = g.strategy_ret_1d[i + 1:i + 11]
                strat = float(np.prod(1 + nxt) - 1) if len(nxt) == 10 else None
                hold = float(g.close[i + 10] / g.close[i] - 1) if i + 10 < len(g) else None
                expected[(t, g.date[i])] = (g.regime[i - 1], g.regime[i], strat, hold)
    out = jobs.regime_transition_returns_job(spark, data_dir).collect()
    assert len(out) == len(expected) and len(out) > 0
    for r in out:
        e = expected[(r.ticker, r.date)]
        assert (r.from_regime, r.to_regime) == e[:2]
        assert _same(r.strategy_ret, e[2], 1e-9) and _same(r.hold_ret, e[3], 1e-12)


def test_sector_rotation_exposure_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    targets = _pipeline(spark, data_dir).targets.select("ticker", "date", "target_weight_raw",
                                                        "liquidity_ok").toPandas()
    sectors = read_table(spark, data_dir, "tickers").select("ticker", "sector").toPandas()
    df = targets.merge(sectors, on="ticker", how="left")
    df["week"] = [d - dt.timedelta(days=d.weekday()) for d in df["date"]]
    df["sector"] = df["sector"].where(df["sector"].notna(), None)
    grouped = df.groupby(["sector", "week"], dropna=False).agg(
        n=("ticker", "nunique"), m=("target_weight_raw", "mean"), l=("liquidity_ok", "mean"))
    expected = {(s if isinstance(s, str) else None, w): row for (s, w), row in grouped.iterrows()}
    out = jobs.sector_rotation_exposure_job(spark, data_dir).collect()
    assert len(out) == len(expected)
    for r in out:
        e = expected[(r.sector, r.week)]
        assert r.n_tickers == e["n"] and _same(r.mean_target, e["m"]) and _same(r.liquid_share, e["l"])


def test_cost_attribution_parts_add_up(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    bt = _pipeline(spark, data_dir).backtest.select("ticker", "date", "turnover", "trade_cost",
                                                    "exec_cost_bps").toPandas()
    bt["year"] = [d.year for d in bt["date"]]
    share = bt["trade_cost"] / bt["exec_cost_bps"]
    bt["b"], bt["s"], bt["v"] = share * 10.0, share * 5.0, share * (bt["exec_cost_bps"] - 15.0)
    grouped = bt.groupby(["ticker", "year"]).agg(n=("turnover", lambda x: int((x > 0).sum())), t=("trade_cost", "sum"),
                                                 b=("b", "sum"), s=("s", "sum"), v=("v", "sum"))
    out = jobs.cost_attribution_job(spark, data_dir).collect()
    assert len(out) == len(grouped)
    for r in out:
        e = grouped.loc[(r.ticker, r.year)]
        assert r.trading_rows == e["n"]
        for got, want in ((r.total_cost, e["t"]), (r.base_cost, e["b"]), (r.slippage_cost, e["s"]),
                          (r.volatility_cost, e["v"])):
            assert _same(got, float(want), 1e-9)
        assert _same(r.base_cost + r.slippage_cost + r.volatility_cost, r.total_cost, 1e-9)


def test_benchmark_relative_returns_match_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    days = _pipeline(spark, data_dir).backtest.select("ticker", "date", "nav", "close").toPandas().sort_values(["ticker", "date"])
    days["month"] = [d.replace(day=1) for d in days["date"]]
    expected = {}
    for ticker, own in days.groupby("ticker"):
        begin = own.iloc[0]
        for month, part in own.groupby("month"):
            end = part.iloc[-1]
            expected[ticker, month] = (len(part), end["nav"] / begin["nav"] - 1, end["close"] / begin["close"] - 1)
            begin = end
    out = jobs.benchmark_relative_returns_job(spark, data_dir).collect()
    assert len(out) == len(expected)
    totals = {r.ticker: r.total_return for r in jobs.performance_metrics_job(spark, data_dir).collect()}
    growth = dict.fromkeys(totals, 1.0)
    for r in out:
        panel = np.mean([v[2] for (_, month), v in expected.items() if month == r.month])
        n, strategy, hold = expected[r.ticker, r.month]
        assert r.n_rows == n
        for got, want in ((r.strategy_return, strategy), (r.buy_hold_return, hold), (r.panel_return, panel),
                          (r.excess_over_hold, strategy - hold), (r.excess_over_panel, strategy - panel)):
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
        growth[r.ticker] *= 1 + r.strategy_return
    assert all(math.isclose(growth[t] - 1, total, rel_tol=1e-9, abs_tol=1e-9) for t, total in totals.items())
