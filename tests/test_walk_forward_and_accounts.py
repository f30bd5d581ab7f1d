"""Walk-forward learning, schedules and the shared account, against plain pandas versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from alphaloom.operators import ledger, performance, selection, splits
from alphaloom.plans.pipeline import StrategyPipeline
from alphaloom.plans.sweep import sweep_backtests
from alphaloom.sources.raw import RawInputs
from alphaloom.sources.warehouse import Warehouse

from .compare import assert_same_rows, frame_rows, spark_rows


@pytest.fixture(scope="module")
def run(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse.for_run(spark, "walk-forward-test")
    return StrategyPipeline(raw.bar_history, raw.news_raw, raw.article_scores, warehouse=wh, store={"targets", "backtest"})


@pytest.fixture(scope="module")
def backtests(spark, data_root):
    raw = RawInputs(spark, f"{data_root}/sf0.001")
    wh = Warehouse.for_run(spark, "selection-test")
    # Set 21 repeats the default under a larger id, so the two always tie.
    default = raw.strategy_configs.where("config_id = 1")
    configs = raw.strategy_configs.where("config_id <= 4").unionByName(default.withColumn("config_id", F.lit(21).cast("long")))
    found = sweep_backtests(raw.bar_history, raw.news_raw, raw.article_scores, configs, wh)
    return wh.save(found, "backtests")


def _sharpe(r):
    if len(r) < 2:
        return None
    sd = r.std(ddof=1)
    return 0.0 if sd < 1e-12 else math.sqrt(252) * r.mean() / sd


def test_selection_matches_pandas(spark, backtests):
    rows = backtests.toPandas().sort_values("date")
    accounts = {k: g for k, g in rows.groupby(["config_id", "ticker"])}
    expected = []
    for s in splits.walk_forward_splits(backtests.select("ticker", "date")).collect():
        mine = {c: g for (c, t), g in accounts.items() if t == s.ticker}
        trained = {c: _sharpe(g[g.date <= s.train_end].strategy_ret_1d) for c, g in mine.items()}
        best = max(trained.values())
        config = min(c for c, x in trained.items() if x >= best - 1e-9)
        figures = []
        for c in (config, 1):
            r = mine[c][(mine[c].date >= s.test_start) & (mine[c].date <= s.test_end)].strategy_ret_1d
            figures += [(1 + r).prod() - 1, _sharpe(r)]
        expected.append(dict(zip(("ticker", "split_id", "test_start", "test_end", "config_id", "train_sharpe", "test_return",
                                  "test_sharpe", "default_test_return", "default_test_sharpe"),
                                 (s.ticker, s.split_id, s.test_start, s.test_end, config, trained[config], *figures))))
    assert len({e["config_id"] for e in expected}) > 1 and all(e["config_id"] != 21 for e in expected)
    assert_same_rows(spark_rows(selection.select_parameters(backtests, Warehouse.for_run(spark, "choice"))), frame_rows(pd.DataFrame(expected)), ["ticker", "split_id"], 1e-7)


def test_later_rows_never_change_a_choice(spark, backtests):
    def choices(rows):
        found = selection.select_parameters(rows, Warehouse.for_run(spark, "choice"))
        return {tuple(r) for r in found.select("ticker", "split_id", "config_id", "train_sharpe").collect()}

    early, full = choices(backtests.where("date < '2021-01-01'")), choices(backtests)
    assert early and early < full


def test_learned_weights_match_least_squares(run):
    alphas = run.alphas
    rows = alphas.toPandas().sort_values(["ticker", "date"])
    rows["known"] = rows.groupby("ticker")["date"].shift(-5)
    complete = rows.dropna(subset=[*selection.SLEEVES, "fwd_ret_5d"])
    expected = []
    for s in splits.walk_forward_splits(alphas.select("ticker", "date")).collect():
        mine = complete[complete.ticker == s.ticker]
        train = mine[mine.known <= s.train_end]
        test = mine[(mine.date >= s.test_start) & (mine.date <= s.test_end)]
        x, y = train[selection.SLEEVES].to_numpy(float), train.fwd_ret_5d.to_numpy(float)
        # The penalty enters as three more rows of a least-squares problem.
        scale = math.sqrt(len(x) * 0.001)
        a = np.vstack([np.c_[np.ones(len(x)), x], np.c_[np.zeros(3), np.eye(3) * scale]])
        w = np.linalg.lstsq(a, np.concatenate([y, np.zeros(3)]), rcond=None)[0]
        ics = [np.corrcoef(f, test.fwd_ret_5d)[0, 1] if len(test) > 1 and np.std(f) > 0 else None
               for f in (w[0] + test[selection.SLEEVES].to_numpy(float) @ w[1:], test.alpha_combined.to_numpy(float))]
        expected.append(dict(zip(("ticker", "split_id", "n_train", "intercept", *selection.WEIGHTS, "learned_ic", "fixed_ic"),
                                 (s.ticker, s.split_id, len(x), *w, *ics))))
    assert expected
    assert_same_rows(spark_rows(selection.learn_signal_weights(alphas)), frame_rows(pd.DataFrame(expected)), ["ticker", "split_id"], 1e-6)


def test_weekly_schedule_equals_the_weekly_backtest(run):
    found = performance.performance_metrics(
        ledger.compare_schedules(run.targets, ledger.standard_schedules(run.targets)), key=["schedule", "ticker"])
    weekly = found.where("schedule = 'weekly'").drop("schedule")
    assert_same_rows(spark_rows(weekly), spark_rows(run.metrics), ["ticker"])
    assert found.count() == 3 * run.metrics.count()


def test_standard_schedules_are_calendar_days(spark):
    rows = spark.sql("SELECT date'2020-01-15' AS date UNION ALL SELECT date'2020-06-02'")
    found = {}
    for r in ledger.standard_schedules(rows).collect():
        found.setdefault(r.schedule, []).append(r.date)
    # February 2020 ended on a Saturday, May on a Sunday.
    assert sorted(found["month_end"]) == [dt.date(2020, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30), (5, 29), (6, 30))]
    assert sorted(found["quarter_end"]) == [dt.date(2020, 3, 31), dt.date(2020, 6, 30)]
    assert all(d.weekday() == 4 for d in found["weekly"]) and len(found["weekly"]) == 26


def _shared_account(rows):
    """The account simulated day by day."""
    last = rows.groupby("ticker")["date"].max()
    weights, nav, out = {}, 100_000.0, []
    for date, day in rows.groupby("date"):
        weights = {t: w for t, w in weights.items() if last[t] >= date}
        capital = nav * (1 + sum(weights.get(r.ticker, 0.0) * r.ret_1d for r in day.itertuples()))
        turnover = cost = 0.0
        for r in day.itertuples():
            if date.weekday() == 4:
                w = weights.get(r.ticker, 0.0)
                move = min(0.25, max(-0.25, r.target_weight_raw / len(day) - w))
                weights[r.ticker] = w + move
                turnover += abs(move)
                cost += capital * r.exec_cost_bps / 10_000 * abs(move)
        after = capital - cost
        out.append((date, len(day), sum(weights.values()), turnover, cost, after, after / nav - 1 if out else 0.0))
        nav = after
    return pd.DataFrame(out, columns=["date", "n_tickers", "exposure", "turnover", "trade_cost", "nav", "strategy_ret_1d"])


def test_shared_account_matches_a_daily_simulation(spark, run):
    rows = run.targets.select("ticker", "date", "ret_1d", "target_weight_raw", "exec_cost_bps")
    assert_same_rows(spark_rows(ledger.backtest_shared_account(rows)),
                     frame_rows(_shared_account(rows.toPandas().sort_values("date"))), ["date"], 1e-7)
    # Made-up tickers that come, pause and go.
    chance = np.random.default_rng(3)
    days = pd.bdate_range("2024-01-01", periods=60).date
    some = pd.DataFrame([(t, d, chance.normal() * 0.02, chance.random(), 15.0) for t, (a, b) in {"A": (0, 60), "B": (7, 31), "C": (20, 50)}.items()
                         for d in days[a:b] if chance.random() < 0.8], columns=rows.columns)
    assert_same_rows(spark_rows(ledger.backtest_shared_account(spark.createDataFrame(some))), frame_rows(_shared_account(some)), ["date"])
