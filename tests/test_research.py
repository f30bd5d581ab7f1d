"""News reactions, ablations, revised bars and simulated years, against plain pandas versions."""

import bisect
from collections import defaultdict

import numpy as np
import pytest

from alphaloom.operators import research
from alphaloom.plans import jobs
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.sources.raw import RawInputs
from alphaloom.sources.warehouse import Warehouse

from .compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def run(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    return StrategyPipeline(raw.bar_history, raw.news_raw, raw.article_scores, warehouse=Warehouse.for_run(spark, "research-test"),
                            store={"returns_panel", "scored_news", "targets", "backtest", "metrics"})


def test_reactions_match_one_article_at_a_time(run):
    panel = run.returns_panel.select("ticker", "date", "ret_1d").toPandas().sort_values("date")
    panel["abnormal"] = panel.ret_1d - panel.groupby("date").ret_1d.transform("mean")
    series = {t: (list(p.date), list(p.abnormal)) for t, p in panel.groupby("ticker")}
    seen = defaultdict(list)
    for a in run.scored_news.collect():
        dates, abnormal = series.get(a.ticker, ([], []))
        if dates and dates[0] <= a.date <= dates[-1]:
            at = bisect.bisect_left(dates, a.date)
            for k in range(-5, 11):
                if 0 <= at + k < len(dates):
                    seen[research.SENTIMENTS[a.sentiment_score], k].append(abnormal[at + k])
    expected, total = [], defaultdict(float)
    for (name, k), values in sorted(seen.items()):
        total[name] += np.mean(values)
        expected.append({"sentiment": name, "day_offset": k, "n_articles": len(values), "mean_abnormal": np.mean(values),
                         "cumulative_abnormal": total[name]})
    found = research.news_price_reaction(run.returns_panel, run.scored_news)
    assert_same_rows(spark_rows(found), expected, ["sentiment", "day_offset"])


def test_variants_equal_whole_runs(spark, data_root, run):
    found = {(r.variant, r.ticker): r for r in jobs.strategy_ablation_job(spark, f"{data_root}/sf0.001").collect()}
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    silent = StrategyPipeline(raw.bar_history, raw.news_raw, None, warehouse=Warehouse.for_run(spark, "silent-test"), store={"targets"})
    for variant, metrics in (("full", run.metrics), ("no_sentiment", silent.metrics)):
        rows = metrics.collect()
        assert len(found) == 4 * len(rows)
        for r in rows:
            assert found[variant, r.ticker].final_nav == pytest.approx(r.final_nav, rel=1e-9)
            assert found[variant, r.ticker].max_drawdown == pytest.approx(r.max_drawdown, abs=1e-9)


def test_unrevised_tickers_keep_their_accounts(spark, data_root):
    rows = jobs.vendor_revision_impact_job(spark, f"{data_root}/sf0.001").collect()
    assert any(r.bars_added for r in rows) and any(r.bars_revised for r in rows)
    for r in rows:
        if r.first_change is None:
            assert (r.bars_added, r.bars_revised, r.regimes_changed, r.targets_changed) == (0, 0, 0, 0)
            assert r.nav_before == pytest.approx(r.nav_after, rel=1e-12)


def test_one_revised_bar_shows(spark):
    # Made-up rows: B's second bar is revised, its third is new.
    def bars(rows):
        return spark.createDataFrame([(t, d, float(c), float(c), float(c), float(c), 1.0) for t, d, c in rows],
                                     "ticker string, day string, open double, high double, low double, close double, volume double"
                                     ).selectExpr("ticker", "date(day) AS date", "open", "high", "low", "close", "volume")

    def backtest(rows):
        return spark.createDataFrame(rows, "ticker string, day string, regime string, target_weight_raw double, nav double"
                                     ).selectExpr("ticker", "date(day) AS date", "regime", "target_weight_raw", "nav")

    a, b = ("A", "2024-01-02", 5), ("B", "2024-01-02", 7)
    found = research.revision_impact(
        bars([a, b, ("B", "2024-01-03", 8)]), bars([a, b, ("B", "2024-01-03", 9), ("B", "2024-01-04", 9)]),
        backtest([("B", "2024-01-03", "risk_on", 0.5, 100.0)]),
        backtest([("A", "2024-01-02", "risk_on", 0.5, 90.0), ("B", "2024-01-03", "risk_off", 0.4, 101.0), ("B", "2024-01-04", "risk_on", 0.1, 7.0)]))
    assert sorted((r.ticker, r.bars_added, r.bars_revised, str(r.first_change), *r[4:]) for r in found.collect()) == [
        ("A", 0, 0, "None", 0, 0, None, None), ("B", 1, 1, "2024-01-03", 1, 1, 100.0, 101.0)]


def test_simulated_years(spark, run):
    # Constant growth leaves nothing to chance.
    returns, drawdowns = research.simulated_years(np.full(300, 0.001), 1, 10)
    assert np.allclose(returns, 1.001 ** 252 - 1) and np.allclose(drawdowns, 0)
    # The same chances drawn with other seeds, by a plain loop.
    history = np.random.default_rng(1).normal(0.0003, 0.01, 600)
    chance, ends, depths = np.random.default_rng(2), [], []
    for _ in range(4_000):
        value = peak = 1.0
        depth = 0.0
        for start in chance.integers(0, 580, 12):
            for r in history[start:start + 21]:
                value *= 1 + r
                peak = max(peak, value)
                depth = min(depth, value / peak - 1)
        ends.append(value - 1)
        depths.append(depth)
    returns, drawdowns = research.simulated_years(history, 3)
    assert abs((returns < 0).mean() - np.mean(np.array(ends) < 0)) < 0.03
    for found, plain in ((returns, ends), (drawdowns, depths)):
        assert np.quantile(plain, 0.035) < np.quantile(found, 0.05) < np.quantile(plain, 0.065)
    once = research.yearly_risk(run.backtest)
    some = once.first().ticker
    assert research.yearly_risk(run.backtest.where(f"ticker = '{some}'")).collect() == once.where(f"ticker = '{some}'").collect()
